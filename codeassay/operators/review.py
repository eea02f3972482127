"""Rule-based review of a file: a verdict, a confidence, a score and the reasons behind them.

The verdict is stricter than the training label, as it also considers lint findings, maximum block
complexity and nesting depth. It requires no trained model and no shuffle.
"""

from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeassay.functions.arrays import record
from codeassay.functions.literals import string_array
from codeassay.functions.numbers import at_most, clip, round_exact
from codeassay.functions.text import ANY_LINE_END, has_content, line_count
from codeassay.operators.features import with_named_features
from codeassay.schemas import LINT_COLUMNS, METRIC_COLUMNS, STRUCTURE_COLUMNS

SIGNALS = (
    *METRIC_COLUMNS,
    "ast_functions",
    "ast_classes",
    "ast_imports",
    "ast_try_blocks",
    "ast_returns",
    "ast_docstring_ratio",
    "lint_errors",
    "lint_warnings",
    "lint_total",
)

VERDICT_COLUMNS = ("verdict", "confidence", "quality_score", "parse_error")


class Reason(NamedTuple):
    """A reason reported in a review: its condition, supporting metric and message template."""

    holds: Column
    figure: Column | None
    wording: str


def verdict_rule(
    errors_col: str = "lint_errors", findings_col: str = "lint_total"
) -> Column:
    """Compute the verdict from the 26 named features and the given lint count columns."""
    mi, cc = F.col("mi_score"), F.col("avg_cc")
    is_broken = (F.col("ast_parse_error") == 1) | (F.col(errors_col) >= 3)
    is_too_complex = (mi < 40) | (cc > 10) | (F.col("max_cc") > 15)
    is_clean = (
        (mi >= 65)
        & (cc <= 5)
        & (F.col(findings_col) <= 1)
        & (F.col("ast_max_depth") <= 10)
    )
    return (
        F.when(is_broken | is_too_complex, "bad")
        .when(is_clean, "good")
        .otherwise("medium")
    )


@cache
def _confidence() -> Column:
    mi = F.col("mi_score")
    cc = F.col("avg_cc")
    verdict = F.col("verdict")
    weighted_findings = F.col("lint_errors") + F.col("lint_total")
    bad_conf = (
        0.72 + clip((10 - mi) / 40, 0, 0.12) + at_most(weighted_findings / 60, 0.10)
    )
    good_conf = 0.68 + at_most((mi - 60) / 120, 0.20) + clip((5 - cc) / 50, 0, 0.08)
    medium_conf = 0.60 + at_most(F.abs(mi - 55) / 120, 0.10)
    confidence = (
        F.when(verdict == "bad", bad_conf)
        .when(verdict == "good", good_conf)
        .otherwise(medium_conf)
    )
    return clip(confidence, 0.55, 0.98)


@cache
def _quality_score() -> Column:
    # Score contribution per unit of each signal.
    weights = {
        "mi_score": 0.5,
        "avg_cc": -2.5,
        "lint_total": -1,
        "ast_max_depth": -0.5,
        "ast_docstring_ratio": 10,
        "ast_functions": 2,
    }
    return clip(
        sum(F.col(signal) * weight for signal, weight in weights.items()), 0, 100
    )


def _reasons() -> dict[str, Reason]:
    mi = F.col("mi_score")
    cc = F.col("avg_cc")
    depth = F.col("ast_max_depth")
    errors = F.col("lint_errors")
    findings = F.col("lint_total")
    docstring_ratio = F.col("ast_docstring_ratio")
    reasons = {
        "parse_error": Reason(
            F.col("ast_parse_error") == 1, None, "The file is not valid Python."
        ),
        "lint_errors": Reason(errors > 0, errors, "Lint errors to fix: %.0f."),
        "lint_clean": Reason(findings == 0, findings, "Lint has nothing to report."),
        "mi_strong": Reason(mi >= 65, mi, "Easy to maintain, at %.2f of 100."),
        "mi_low": Reason(mi < 40, mi, "Hard to maintain, at %.2f of 100."),
        "complexity_low": Reason(cc <= 5, cc, "Few branches: %.2f paths per block."),
        "complexity_high": Reason(cc > 10, cc, "Many branches: %.2f paths per block."),
        "docstrings": Reason(
            docstring_ratio > 0, docstring_ratio, "Share of documented functions: %.2f."
        ),
        "deep_nesting": Reason(depth > 10, depth, "Syntax nests %.0f levels deep."),
    }
    no_reason_applies = ~F.greatest(*(reason.holds for reason in reasons.values()))
    return reasons | {
        "general": Reason(no_reason_applies, None, "No single signal stands out.")
    }


@cache
def _explanation() -> Column:
    def build_entry(code: str, reason: Reason) -> Column:
        metric_value = F.lit(reason.figure).cast("double")
        return record(
            reason=F.lit(code), figure=metric_value, message=F.lit(reason.wording)
        )

    def format_message(entry: Column) -> Column:
        message = F.printf(entry["message"], round_exact(entry["figure"], 2))
        return entry.withField("message", message)

    entries = (
        F.when(reason.holds, build_entry(code, reason))
        for code, reason in _reasons().items()
    )
    return F.transform(F.array_compact(F.array(*entries)), format_message)


def with_signals(files: DataFrame, all_lint_rules: bool = False) -> DataFrame:
    """Add the 26 named features, rounded for display in a review, to each non-blank file.

    Files that fail to parse are kept, with all metrics set to 0 except the line count.
    """
    code = F.col("code")
    display_columns = {name: F.coalesce(name, F.lit(0)) for name in METRIC_COLUMNS} | {
        "loc": F.coalesce("loc", line_count(code, ANY_LINE_END)),
        "ast_avg_args": round_exact(F.col("ast_avg_args"), 2),
        "ast_docstring_ratio": round_exact(F.col("ast_docstring_ratio"), 3),
    }
    return with_named_features(
        files.where(has_content(code)), all_lint_rules
    ).withColumns(display_columns)


def with_verdicts(signals_df: DataFrame) -> DataFrame:
    """Add ``VERDICT_COLUMNS`` and ``explanation``: applicable (reason, figure, message) structs."""
    return signals_df.withColumn("verdict", verdict_rule()).withColumns(
        {
            "confidence": _confidence(),
            "quality_score": _quality_score(),
            "parse_error": F.col("ast_parse_error") == 1,
            "explanation": _explanation(),
        }
    )


def review(files: DataFrame, all_lint_rules: bool = False) -> DataFrame:
    """Add the signals and the verdict to each non-blank file.

    With ``all_lint_rules``, the extended lint rules also apply, and ``core_verdict`` is added to
    hold the verdict based on the core rules only.
    """
    reviews_df = with_verdicts(with_signals(files, all_lint_rules))
    if not all_lint_rules:
        return reviews_df
    core_verdict = verdict_rule("core_lint.lint_errors", "core_lint.lint_total")
    return reviews_df.withColumn("core_verdict", core_verdict).drop("core_lint")


def signal_table() -> Column:
    """Return a row's eighteen ``SIGNALS`` as an array of (signal_name, signal_value) structs."""
    values = F.array(*SIGNALS).cast("array<double>")
    return F.arrays_zip(
        string_array(SIGNALS).alias("signal_name"), values.alias("signal_value")
    )


def _one_based_position() -> Column:
    return (F.col("pos") + 1).cast("bigint")


def signal_rows(signals_df: DataFrame) -> DataFrame:
    """Unpivot each file's eighteen ``SIGNALS`` into numbered name/value rows."""
    return signals_df.select("file_id", F.posexplode(F.array(*SIGNALS))).select(
        "file_id",
        string_array(SIGNALS)[F.col("pos")].alias("signal_name"),
        _one_based_position().alias("signal_no"),
        F.col("col").alias("signal_value"),
    )


def reason_rows(reviews_df: DataFrame) -> DataFrame:
    """Explode each review's reasons into numbered rows."""
    reasons_df = reviews_df.select("file_id", F.posexplode_outer("explanation"))
    return reasons_df.select(
        "file_id", _one_based_position().alias("reason_no"), "col.*"
    )


def review_documents(reviews_df: DataFrame) -> DataFrame:
    """Return each review as one nested record, ready for ``to_json`` or a web page."""
    return reviews_df.select(
        "file_id",
        *VERDICT_COLUMNS,
        F.col("explanation.message").alias("rationale"),
        F.struct(*METRIC_COLUMNS).alias("metrics"),
        F.struct(*STRUCTURE_COLUMNS).alias("structure"),
        F.struct(*LINT_COLUMNS).alias("lint"),
    )
