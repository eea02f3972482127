"""Extract thirteen structural features from each file's abstract syntax tree (AST)."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeassay.functions.arrays import total
from codeassay.functions.numbers import safe_ratio
from codeassay.operators.syntax import parse
from codeassay.parsing.nodes import DEPTH, KIND_COUNTS, SIGNATURES
from codeassay.schemas import STRUCTURE_COLUMNS

PARTS = {"kind_counts": KIND_COUNTS, "signatures": SIGNATURES, "depth": DEPTH}


def _count_nodes(*kinds: str) -> Column:
    counts = F.col("syntax.kind_counts")
    zero = F.lit(0)
    return sum((F.coalesce(counts[kind], zero) for kind in kinds), zero)


def _mean_over_functions(field: str) -> Column:
    values = F.col("syntax.signatures")[field].cast("array<int>")
    return safe_ratio(total(values), F.array_size(values))


@cache
def _features() -> dict[str, Column]:
    return {
        "ast_functions": _count_nodes("FunctionDef"),
        "ast_classes": _count_nodes("ClassDef"),
        "ast_imports": _count_nodes("Import", "ImportFrom"),
        "ast_max_depth": F.coalesce("syntax.depth", F.lit(0)),
        "ast_avg_args": _mean_over_functions("parameters"),
        "ast_lambdas": _count_nodes("Lambda"),
        "ast_comprehensions": _count_nodes(
            "ListComp", "SetComp", "DictComp", "GeneratorExp"
        ),
        "ast_try_blocks": _count_nodes("Try"),
        "ast_returns": _count_nodes("Return"),
        "ast_global_vars": _count_nodes("Assign", "AnnAssign", "AugAssign"),
        "ast_docstring_ratio": _mean_over_functions("has_docstring"),
        "ast_assert_count": _count_nodes("Assert"),
        "ast_parse_error": (~F.col("parse_ok")).cast("bigint"),
    }


def add_structure(parsed: DataFrame) -> DataFrame:
    """Add the AST features to rows parsed with ``PARTS``.

    On a parse failure, ``ast_parse_error`` is 1 and the other twelve features are 0.

    Counts include nodes at every depth. Saved models rely on two quirks: ``ast_functions`` excludes
    async functions, and ``ast_global_vars`` counts assignments in every scope.
    """
    return parsed.withColumns(_features())


def structure_features(files: DataFrame) -> DataFrame:
    """Return the thirteen AST features for each file with non-null code."""
    return add_structure(parse(files, **PARTS)).select("file_id", *STRUCTURE_COLUMNS)
