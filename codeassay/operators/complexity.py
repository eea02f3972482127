"""Cyclomatic complexity (McCabe, 1976) of blocks and files.

A block is a top-level function or class, or a method of such a class. Only decision points in the
block's own body are counted; those inside nested definitions, decorators, default arguments, base
class expressions and assertions are excluded.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeassay.functions.arrays import let, record, total
from codeassay.functions.numbers import round_exact
from codeassay.operators.syntax import parse
from codeassay.parsing.nodes import BODIES

PARTS = {"bodies": BODIES}


def _count_decision_points(branch: Column) -> Column:
    kind = branch["kind"]
    arms = branch["arms"]
    has_default = branch["has_default"].cast("int")
    return (
        F.when(branch["in_assert"], 0)
        .when(kind.isin("If", "IfExp", "Assert"), 1)
        .when(kind.isin("For", "AsyncFor", "While"), 1 + has_default)
        .when(kind == "BoolOp", arms - 1)
        .when(kind == "comprehension", 1 + arms)
        .when(kind == "Try", arms + has_default)
        .when(kind == "Match", arms - has_default)
    )


def _cyclomatic_complexity(body: Column) -> Column:
    """Return 1 plus the number of decision points in a body."""
    return 1 + total(F.transform(body["branches"], _count_decision_points))


def _module_body() -> Column:
    return F.col("syntax.bodies")[0]


def _nested_definitions(body: Column) -> Column:
    return F.transform(body["inner"], lambda index: F.col("syntax.bodies")[index])


def _complexity_block(
    body: Column, kind: Column, complexity: Column, file_contribution: Column
) -> Column:
    fields = {"line": body["line"], "kind": kind, "name": body["name"]}
    return record(
        **fields, complexity=complexity, adds_to_file=file_contribution.cast("bigint")
    )


def _definition_blocks(outermost: Column) -> Column:
    """Return the block for a top-level definition, followed by the blocks for its methods."""
    is_class = outermost["is_class"]

    def prepend_definition_block(methods: Column) -> Column:
        n_methods = F.array_size(methods)
        total_cc = _cyclomatic_complexity(outermost) + total(methods["complexity"])
        kind = F.when(is_class, "class").otherwise("function")

        def build_block(total_cc: Column) -> Column:
            score = F.when(n_methods < 2, total_cc).otherwise(
                F.floor(total_cc / n_methods) + 1
            )
            return _complexity_block(outermost, kind, score, total_cc - 1)

        return F.array_prepend(methods, let(total_cc, build_block))

    method_bodies = F.filter(
        _nested_definitions(outermost), lambda child: is_class & ~child["is_class"]
    )
    methods = F.transform(
        method_bodies,
        lambda m: _complexity_block(
            m, F.lit("method"), _cyclomatic_complexity(m), F.lit(0)
        ),
    )
    return let(methods, prepend_definition_block)


@cache
def _file_blocks() -> Column:
    return F.flatten(
        F.transform(_nested_definitions(_module_body()), _definition_blocks)
    )


@cache
def figures() -> Column:
    """Return a struct of file complexity metrics for a row successfully parsed with ``PARTS``."""

    def aggregate_blocks(blocks: Column) -> Column:
        scores = blocks["complexity"]
        n_blocks = F.array_size(blocks)
        return record(
            blocks=n_blocks.cast("bigint"),
            avg_cc=round_exact(
                F.coalesce(F.try_divide(total(scores), n_blocks), F.lit(1)), 2
            ),
            max_cc=F.coalesce(F.array_max(scores), F.lit(1)),
            total_cc=_cyclomatic_complexity(_module_body())
            + total(blocks["adds_to_file"]),
        )

    return let(_file_blocks(), aggregate_blocks)


def block_complexity(files: DataFrame) -> DataFrame:
    """Return one row per block, with its complexity and its file's columns except ``code``.

    A function or method scores 1 plus its decision points. A class scores 1 plus its decision
    points and its methods' scores. With two or more methods, it instead scores
    ``floor(total / n_methods) + 1``, where ``total`` is that sum.
    """
    parsed_df = parse(files, **PARTS).where("parse_ok")
    return parsed_df.select(*files.columns, F.inline(_file_blocks())).drop(
        "code", "adds_to_file"
    )


def file_complexity(files: DataFrame) -> DataFrame:
    """Return the block count and the mean, maximum and total complexity of each parsable file.

    The mean and maximum default to 1 for files with no blocks.
    """
    parsed_df = parse(files, **PARTS).where("parse_ok")
    return parsed_df.withColumn("complexity", figures()).select(
        "file_id", "complexity.*"
    )
