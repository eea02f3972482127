"""Nine static metrics per file, including the maintainability index (Coleman et al., 1994)."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeassay.functions.numbers import clip, safe_ratio, round_exact
from codeassay.operators import complexity, halstead, lines
from codeassay.operators.syntax import parse

PARTS = {**lines.PARTS, **complexity.PARTS, **halstead.PARTS}

_LINE_METRICS = ("loc", "lloc", "sloc", "comments", "blank", "comment_ratio")


@cache
def _maintainability_index() -> Column:
    """Compute the maintainability index on a scale of 0 to 100.

    Halstead volume, cyclomatic complexity and logical line count lower it; comments raise it.
    """
    line_counts = F.col("lines")
    volume = F.col("halstead.volume")
    comment_percent = safe_ratio(
        100 * (line_counts["comments"] + line_counts["multi"]), line_counts["sloc"]
    )
    raw_index = (
        171
        - 5.2 * F.ln(volume)
        - 0.23 * F.col("complexity.total_cc")
        - 16.2 * F.ln(line_counts["lloc"])
        + 50 * F.sin(F.sqrt(2.46 * F.radians(comment_percent)))
    )
    is_trivial = (volume == 0) | (line_counts["lloc"] == 0)
    return F.when(is_trivial, 100.0).otherwise(
        round_exact(clip(raw_index * 100 / 171, 0, 100), 2)
    )


def add_metrics(parsed: DataFrame) -> DataFrame:
    """Add the nine metrics to rows parsed with ``PARTS``; they are null where parsing failed."""
    parse_ok = F.col("parse_ok")
    metrics_df = parsed.withColumns(
        {
            "lines": F.when(parse_ok, lines.figures()),
            "complexity": F.when(parse_ok, complexity.figures()),
            "halstead": F.when(parse_ok, halstead.figures()),
        }
    )
    return metrics_df.select(
        *parsed.columns,
        F.when(parse_ok, _maintainability_index()).alias("mi_score"),
        "complexity.avg_cc",
        "complexity.max_cc",
        *(f"lines.{name}" for name in _LINE_METRICS),
    )


def with_metrics(files_df: DataFrame) -> DataFrame:
    """Add ``parse_ok``, the nine metrics and ``error_message`` to each row that has code.

    Rows are processed independently with no joins, so this also works on streaming DataFrames.
    """
    return (
        add_metrics(parse(files_df, **PARTS))
        .select("*", "syntax.error_message")
        .drop("syntax")
    )
