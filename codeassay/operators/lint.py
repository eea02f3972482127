"""Core lint rules and the four lint features derived from them.

Each rule selects its hits from a file's resolved names, mostly from unbound reads and unused
bindings.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeassay.functions.arrays import (
    count_where,
    first_at_least,
    let,
    record,
    filter_with_previous,
)
from codeassay.functions.literals import constant
from codeassay.functions.numbers import round_exact
from codeassay.functions.text import ANY_LINE_END, line_count
from codeassay.operators import scopes
from codeassay.operators.findings import (
    LintCheck,
    Rule,
    hits_to_findings,
    build_file_check,
    is_error,
)
from codeassay.operators.syntax import parse
from codeassay.parsing.names import SIBLING_BINDINGS
from codeassay.schemas import LINT_COLUMNS

PARTS = {**scopes.PARTS, "siblings": SIBLING_BINDINGS}

# Fields of the resolved ``names`` struct that the rules read.
ROLES = ("unmatched",)


def _syntax_errors() -> Column:
    file_level_hits = constant(
        [{"name": "", "position": 0}], "array<struct<name:string,position:long>>"
    )
    return F.when(~F.col("parse_ok"), file_level_hits)


def _undefined_names() -> Column:
    return F.col("names.unmatched.reads.mention")


def _star_imports() -> Column:
    bindings = F.flatten("syntax.scopes.bindings")
    return F.filter(bindings, lambda binding: binding["usage"] == "star_import")


def _unused_imports() -> Column:
    unused_bindings = F.col("names.unmatched.bindings.mention")
    return F.filter(
        unused_bindings,
        lambda binding: binding["usage"].isin("import", "dotted_import"),
    )


def _unused_locals() -> Column:
    """Return the first assignment to each function-local variable that is never read."""

    def is_local_assignment(binding: Column) -> Column:
        mention = binding["mention"]
        scope = binding["scope"]
        return (
            (mention["usage"] == "assign")
            & (scopes.kind_of_scope(scope) == "function")
            & (binding["variable"] == scopes.variable_key(mention["name"], scope))
        )

    def is_first_assignment(previous: Column, binding: Column) -> Column:
        return ~previous["variable"].eqNullSafe(binding["variable"])

    return filter_with_previous(
        F.filter("names.unmatched.bindings", is_local_assignment), is_first_assignment
    )["mention"]


def _redefinitions() -> Column:
    """Find unused names redefined in the same block, so if/try branches never conflict."""

    def is_redefinition(previous: Column, binding: Column) -> Column:
        return (
            ~previous["is_assignment"]
            & (previous["name"] == binding["name"])
            & (previous["block"] == binding["block"])
            & (previous["position"] < binding["position"])
        )

    def sort_key(mention: Column, position_field: str) -> Column:
        return record(name=mention["name"], position=mention[position_field])

    def is_previous_unused(binding: Column, reads: Column) -> Column:
        next_read = first_at_least(reads, sort_key(binding["previous"], "end"))
        return F.coalesce(next_read > sort_key(binding, "end"), F.lit(True))

    def filter_previous_unused(candidates: Column) -> Column:
        read_keys = F.transform(
            F.flatten("syntax.scopes.reads"), lambda read: sort_key(read, "position")
        )
        sorted_reads = F.when(F.array_size(candidates) > 0, F.sort_array(read_keys))
        return let(
            sorted_reads,
            lambda reads: F.filter(
                candidates, lambda binding: is_previous_unused(binding, reads)
            ),
        )

    siblings = F.col("syntax.siblings")
    has_duplicate_names = F.array_size(
        F.array_distinct(siblings["name"])
    ) < F.array_size(siblings)
    return F.when(
        has_duplicate_names,
        let(filter_with_previous(siblings, is_redefinition), filter_previous_unused),
    )


@cache
def core_rules() -> dict[str, Rule]:
    """Return the rules by title. Each yields an array of structs with ``name`` and ``position``."""
    return {
        "syntax_error": Rule(
            _syntax_errors(), "the file is not valid Python", is_error=True
        ),
        "undefined_name": Rule(
            _undefined_names(), "nothing defines '{name}'", is_error=True
        ),
        "star_import": Rule(
            _star_imports(), "a star import hides its names", is_error=True
        ),
        "unused_import": Rule(_unused_imports(), "'{name}' is imported and never used"),
        "unused_local": Rule(
            _unused_locals(), "local '{name}' is assigned and never read"
        ),
        "redefinition": Rule(
            _redefinitions(), "'{name}' is replaced before anything used it"
        ),
    }


@cache
def _build_core_check(*titles: str) -> LintCheck:
    return build_file_check(
        {title: core_rules()[title] for title in titles or core_rules()}
    )


def _with_rule_inputs(parsed: DataFrame, is_resolved: bool = False) -> DataFrame:
    return parsed if is_resolved else scopes.resolve_names(parsed, *ROLES)


def lint_findings(files: DataFrame, *titles: str) -> DataFrame:
    """Return one row per finding of the given core rules (default: all), with the file's metadata."""
    passthrough_cols = [column for column in files.columns if column != "code"]
    resolved_df = _with_rule_inputs(parse(files, **PARTS))
    return hits_to_findings(
        resolved_df.select(
            *passthrough_cols, F.inline(_build_core_check(*titles).hits)
        ),
        core_rules(),
    )


def _measured_line_count() -> Column:
    code = F.col("code")
    return F.when(F.col("parse_ok"), line_count(code)).otherwise(
        line_count(code, ANY_LINE_END)
    )


def with_lint_counts(
    df: DataFrame, check: LintCheck, lines: Column | None = None, so_far: tuple = (0, 0)
) -> DataFrame:
    """Set the four lint features by adding a check's hits to the (errors, total) in ``so_far``."""
    lines = _measured_line_count() if lines is None else lines
    hits = F.col("hits")
    errors = F.col("errors")
    total = F.col("total")
    error_count = count_where(
        hits, lambda hit: is_error(check.rules, hit["lint_rule"], hit["name"])
    )
    counts_df = df.withColumn("hits", check.hits).withColumns(
        {
            "errors": error_count + so_far[0],
            "total": F.array_size(hits).cast("bigint") + so_far[1],
        }
    )
    return counts_df.withColumns(
        {
            "lint_errors": errors,
            "lint_warnings": total - errors,
            "lint_total": total,
            "lint_per_loc": round_exact(total / F.greatest(lines, F.lit(1)), 4),
        }
    )


def add_lint_counts(
    parsed: DataFrame, lines: Column | None = None, is_resolved: bool = False
) -> DataFrame:
    """Add the four lint features to rows parsed with ``PARTS``.

    ``lines`` is the denominator of ``lint_per_loc`` and defaults to the code's line count.
    Set ``is_resolved`` if the ``names`` column has already been resolved for ``ROLES``.
    """
    counts_df = with_lint_counts(
        _with_rule_inputs(parsed, is_resolved), _build_core_check(), lines
    )
    return counts_df.select(*parsed.columns, *LINT_COLUMNS)


def lint_counts(files: DataFrame) -> DataFrame:
    """Compute error, warning, total and per-line finding counts for each file that has code."""
    return add_lint_counts(parse(files, **PARTS)).drop("code", "syntax", "parse_ok")
