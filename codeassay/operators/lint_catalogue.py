"""Extended lint catalogue: rules for ordering, statement placement, format strings and literals.

These findings are excluded from the lint features by default, so saved models stay valid when a
rule is added. A review can opt in to counting them.
"""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeassay.operators import lint, lint_constructs, lint_variables
from codeassay.operators.findings import (
    LintCheck,
    Rule,
    hits_to_findings,
    combine_checks,
)
from codeassay.operators.syntax import parse
from codeassay.schemas import LINT_COLUMNS

PARTS = lint_variables.PARTS | lint_constructs.PARTS
_RULE_MODULES = (lint_variables, lint_constructs)

UNBOUND_READ_RULES = ("use_before_assignment", "use_after_delete")
FORMAT_STRING_RULES = (
    "fstring_without_fields",
    "format_invalid",
    "format_missing_argument",
    "format_unused_argument",
)
MISPLACED_STATEMENT_RULES = (
    "return_outside_function",
    "yield_outside_function",
    "break_outside_loop",
    "continue_outside_loop",
    "bare_except_not_last",
    "late_future_import",
    "unknown_future_feature",
    "duplicate_argument",
    "several_starred_targets",
)
SUSPICIOUS_EXPRESSION_RULES = (
    "repeated_key",
    "is_literal",
    "tuple_condition",
    "raise_not_implemented",
    "print_redirect",
    "bad_annotation",
)


@cache
def _build_catalogue_check() -> LintCheck:
    return combine_checks(*(module.check() for module in _RULE_MODULES))


def catalogue_rules() -> dict[str, Rule]:
    """Return the catalogue rules, keyed by title."""
    return dict(_build_catalogue_check().rules)


def catalogue_findings(files: DataFrame, *titles: str) -> DataFrame:
    """Return findings for the given rules (default: all) in the core findings schema.

    Requires no shuffle. Names are resolved and nodes extracted only if a selected rule needs them.
    """
    selected_titles = set(titles or catalogue_rules())
    modules = [
        module for module in _RULE_MODULES if selected_titles & {*module.check().rules}
    ]
    parsed = parse(
        files,
        **{name: part for module in modules for name, part in module.PARTS.items()}
    )
    if lint_variables in modules:
        parsed = lint_variables.resolve_candidate_names(parsed)
    hits, rules = combine_checks(*(module.check() for module in modules))
    hits_df = parsed.select("file_id", F.inline(hits)).where(
        F.col("lint_rule").isin(sorted(selected_titles))
    )
    return hits_to_findings(hits_df, rules)


def add_to_lint_counts(counts_df: DataFrame) -> DataFrame:
    """Add the catalogue's finding counts to the lint features of rows parsed with ``PARTS``.

    The original values are kept in the ``core_lint`` struct. ``syntax`` is consumed and dropped.
    """
    df = counts_df.withColumn("core_lint", F.struct(*LINT_COLUMNS))
    resolved_df = lint_variables.resolve_candidate_names(df)
    core_counts = F.col("lint_errors"), F.col("lint_total")
    updated_df = lint.with_lint_counts(
        resolved_df, _build_catalogue_check(), so_far=core_counts
    )
    return updated_df.select(df.columns).drop("syntax")
