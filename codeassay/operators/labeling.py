"""Derive the training label (good, medium or bad) from maintainability and mean complexity."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, astuple
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codeassay.functions.literals import constant
from codeassay.functions.numbers import nan_to_null, percent
from codeassay.operators.metrics import with_metrics
from codeassay.schemas import QUALITY_LABELS, to_ddl
from codeassay.settings import STRICT_THRESHOLDS, Thresholds
from codeassay.sources.tables import create_local_df

ERROR_LABEL = "error"

THRESHOLD_COLUMNS = dict.fromkeys(asdict(Thresholds()), "double")


def has_label_metrics() -> Column:
    """Return whether both ``mi_score`` and ``avg_cc`` are present (not null or NaN)."""
    return (
        nan_to_null(F.col("mi_score")).isNotNull()
        & nan_to_null(F.col("avg_cc")).isNotNull()
    )


def _label_from_bounds(bounds: Mapping[str, float] | Column) -> Column:
    mi, cc = F.col("mi_score"), F.col("avg_cc")
    return (
        F.when((mi >= bounds["mi_good"]) & (cc <= bounds["cc_good"]), "good")
        .when((mi < bounds["mi_bad"]) | (cc > bounds["cc_bad"]), "bad")
        .otherwise("medium")
    )


def label_rule(thresholds: Thresholds = Thresholds()) -> Column:
    """Return the label derived from ``mi_score`` and ``avg_cc``, or null if either is missing."""
    return F.when(has_label_metrics(), _label_from_bounds(asdict(thresholds)))


def with_labels(files: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Compute metrics for each row that has code, and label it from the rounded values.

    Rows that fail to parse are kept, with ``parse_ok`` false and the label ``error``.
    """
    label = F.when(F.col("parse_ok"), _label_from_bounds(asdict(thresholds))).otherwise(
        ERROR_LABEL
    )
    return with_metrics(files).withColumn("quality_label", label)


def relabel(labeled: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Recompute labels from the recorded metrics, without reading the code, and flag changes."""
    old_label = F.col("quality_label")
    new_label = label_rule(thresholds)
    changed = ~old_label.eqNullSafe(new_label)
    return labeled.select(
        "file_id",
        old_label.alias("old_label"),
        new_label.alias("new_label"),
        changed.alias("changed"),
    )


def threshold_combinations(
    first: Thresholds = Thresholds(), second: Thresholds = STRICT_THRESHOLDS
) -> list[Thresholds]:
    """Return all distinct combinations of the four thresholds from ``first`` and ``second``."""
    choices = (dict.fromkeys(pair) for pair in zip(astuple(first), astuple(second)))
    return [Thresholds(*combination) for combination in product(*choices)]


def sweep_thresholds(labeled: DataFrame, settings: Sequence[Thresholds]) -> DataFrame:
    """Compute class balance per setting, including empty classes. Settings must be distinct."""
    thresholds_ddl = to_ddl(THRESHOLD_COLUMNS)
    zero_counts_df = create_local_df(
        labeled.sparkSession,
        [
            (*astuple(setting), label, 0)
            for setting in settings
            for label in QUALITY_LABELS
        ],
        f"{thresholds_ddl}, new_label string, files bigint",
    )
    settings_array = constant(
        [asdict(setting) for setting in settings], f"array<struct<{thresholds_ddl}>>"
    )
    total_files = F.sum("files").over(Window.partitionBy(*THRESHOLD_COLUMNS))
    return (
        labeled.where(has_label_metrics())
        .withColumn("setting", F.explode(settings_array))
        .select(
            "setting.*",
            _label_from_bounds(F.col("setting")).alias("new_label"),
            F.lit(1).alias("files"),
        )
        .unionByName(zero_counts_df)
        .groupBy(*THRESHOLD_COLUMNS, "new_label")
        .agg(F.sum("files").alias("files"))
        .withColumn("share_pct", percent(F.col("files"), total_files))
    )
