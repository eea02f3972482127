"""Evaluate predictions with confusion matrices, classification reports and leaderboards.

``count_label_pairs`` aggregates a table of true and predicted labels to one row per label pair.
All reports are computed from that small aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codeassay.functions.literals import constant, string_array
from codeassay.functions.numbers import safe_ratio

_SCORE_COLUMNS = ("precision_value", "recall_value", "f1")


def count_label_pairs(
    predictions: DataFrame,
    label_col: str | Column,
    prediction_col: str | Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count ``files`` per ``truth`` and ``predicted`` label, within each group of ``by``."""
    counts = predictions.groupBy(*by, label_col, prediction_col).count()
    return counts.toDF(*by, "truth", "predicted", "files")


def confusion_matrix(
    pair_counts: DataFrame, labels: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Build a dense confusion matrix, filling missing pairs of ``labels`` with zero.

    With ``by``, build one matrix for each group that has at least one prediction.
    """
    zero_counts = constant(
        [
            {"truth": actual, "predicted": predicted, "files": 0}
            for actual in labels
            for predicted in labels
        ],
        "array<struct<truth string, predicted string, files bigint>>",
    )
    groups = (
        pair_counts.select(*by).distinct()
        if by
        else pair_counts.sparkSession.range(1, numPartitions=1)
    )
    return (
        pair_counts.unionByName(groups.select(*by, F.inline(zero_counts)))
        .groupBy(*by, "truth", "predicted")
        .agg(F.sum("files").alias("files"))
    )


def _per_class_counts(pair_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute per-class metrics, counting each pair toward both its true and predicted class."""

    def sum_files_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("files")).otherwise(0))

    label = F.col("class_label")
    is_actual = F.col("truth") == label
    is_predicted = F.col("predicted") == label
    support, predicted_count, true_positives = map(
        sum_files_where, (is_actual, is_predicted, is_actual & is_predicted)
    )
    return (
        pair_counts.withColumn(
            "class_label", F.explode(F.array_distinct(F.array("truth", "predicted")))
        )
        .groupBy(*by, label)
        .agg(
            support.alias("support"),
            true_positives.alias("hits"),
            safe_ratio(true_positives, predicted_count).alias("precision_value"),
            safe_ratio(true_positives, support).alias("recall_value"),
            safe_ratio(2 * true_positives, support + predicted_count).alias("f1"),
        )
    )


def class_report(pair_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus macro/weighted means and accuracy.

    Each class contributes, with a weight, to its own row and to the three summary rows. Accuracy
    is the support-weighted mean of recall.
    """
    row_kind = F.col("row_kind")
    display_label = F.when(row_kind == "class", F.col("class_label")).otherwise("")
    weight = F.when(row_kind.isin("class", "macro"), 1).otherwise(F.col("support"))

    def weighted_mean(score_col: str) -> Column:
        value = F.when(row_kind == "accuracy", F.col("recall_value")).otherwise(
            F.col(score_col)
        )
        return (F.sum(weight * value) / F.sum(weight)).alias(score_col)

    return (
        _per_class_counts(pair_counts, by)
        .withColumn(
            "row_kind",
            F.explode(string_array(["class", "macro", "weighted", "accuracy"])),
        )
        .groupBy(*by, row_kind, display_label.alias("class_label"))
        .agg(*map(weighted_mean, _SCORE_COLUMNS), F.sum("support").alias("support"))
    )


def leaderboard(pair_counts: DataFrame, by: str) -> DataFrame:
    """Rank the predictors in column ``by`` by weighted F1, marking all tied for first as best."""
    total_files = F.sum("support")
    # Round so that equal scores tie regardless of floating-point summation order.
    rank_window = Window.orderBy(F.desc(F.round("weighted_f1", 12)))
    return (
        _per_class_counts(pair_counts, [by])
        .groupBy(by)
        .agg(
            total_files.alias("files"),
            (F.sum("hits") / total_files).alias("accuracy"),
            (F.sum(F.col("f1") * F.col("support")) / total_files).alias("weighted_f1"),
        )
        .withColumn("predictor_rank", F.rank().over(rank_window).cast("bigint"))
        .withColumn("is_best", F.col("predictor_rank") == 1)
    )
