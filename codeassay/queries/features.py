"""Queries for the feature table, the train/test split and feature statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeassay.functions.literals import string_array
from codeassay.operators import classes, features, reports, statistics
from codeassay.plans import training_set
from codeassay.plans.training_set import FeatureSettings
from codeassay.schemas import LINT_COLUMNS, NAMED_FEATURES, STRUCTURE_COLUMNS
from codeassay.settings import SplitSettings
from codeassay.sources.fitted_state import save_labels
from codeassay.sources.storage import materialize, new_temp_path, write_table
from codeassay.sources.tables import read_labeled, read_table, table_path


def _labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_files")


def feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the unscaled features and labels, and export a CSV with one column per feature."""
    labeled_df = read_labeled(spark, data_dir)
    output_dir = output_dir or new_temp_path(spark, "features")
    return training_set.build_features(
        labeled_df, output_dir, FeatureSettings(csv=True)
    )[0]


def build_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the split, standardised examples and the fitted state, and return the examples."""
    labeled_df = read_labeled(spark, data_dir)
    dataset = training_set.build_training_set(
        labeled_df, output_dir or new_temp_path(spark, "training")
    )
    return dataset.rows.select("file_id", "split", "y", "features")


def encode_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode labels as class indices, count files per class and save the label map."""
    output_dir = output_dir or new_temp_path(spark, "labels")
    encoded_df = classes.encode_labels(
        features.filter_trainable(_labeled(spark, data_dir))
    )
    classes_df = write_table(encoded_df, table_path(output_dir, "classes"))
    save_labels(
        spark,
        output_dir,
        sorted(row.quality_label for row in classes_df.toLocalIterator()),
    )
    return classes_df


def _assign_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    split, keys = training_set.fit_split(_labeled(spark, data_dir), SplitSettings())
    return split.apply(keys)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign files to train or test using an exact 80/20 split, stratified by class."""
    return _assign_splits(spark, data_dir).drop("y")


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of each split and the balanced class weights for training."""
    return classes.split_balance(_assign_splits(spark, data_dir))


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each structure and lint feature."""
    features_df = features.training_features(_labeled(spark, data_dir))
    return statistics.describe(features_df, [*STRUCTURE_COLUMNS, *LINT_COLUMNS])


def lint_means_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average lint features per class, to show whether lower-quality code has more findings."""
    return reports.lint_means_by_label(
        features.lint_features(_labeled(spark, data_dir))
    )


def lint_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each lint signal, per class."""
    features_df = features.lint_features(_labeled(spark, data_dir))
    signal_columns = ["lint_errors", "lint_warnings", "lint_per_loc"]
    return statistics.box_statistics(features_df, signal_columns, by=["quality_label"])


def _with_class_index(
    spark: SparkSession, data_dir: str, order: Sequence[str]
) -> DataFrame:
    features_df = materialize(
        features.training_features(_labeled(spark, data_dir)), "features"
    )
    if not order:
        return classes.with_class_index(features_df, "label_num")
    class_index = F.array_position(string_array(order), F.col("quality_label")) - 1
    features_df = features_df.withColumn("label_num", class_index)
    if (
        unmatched_row := features_df.where(F.col("label_num") < 0)
        .select("quality_label")
        .first()
    ):
        raise ValueError(f"the class order lacks {list(unmatched_row)}")
    return features_df


def feature_correlations(
    spark: SparkSession, data_dir: str, class_order: Sequence[str] = ()
) -> DataFrame:
    """Compute the Pearson correlation matrix of the named features and the class index.

    Classes are indexed alphabetically by default, which puts good between bad and medium. For an
    ordinal scale, pass ``("bad", "medium", "good")`` as ``class_order``.
    """
    columns = [*NAMED_FEATURES, "label_num"]
    features_df = _with_class_index(spark, data_dir, class_order)
    return statistics.correlations(features_df, columns, columns)


def top_label_correlations(
    spark: SparkSession, data_dir: str, class_order: Sequence[str] = ()
) -> DataFrame:
    """Rank the named features by the strength of their correlation with the class index."""
    features_df = _with_class_index(spark, data_dir, class_order)
    ranked_df = statistics.rank_by_correlation(features_df, NAMED_FEATURES, "label_num")
    return ranked_df.withColumn("in_top_15", F.col("feature_rank") <= 15)


CLASS_INDICES_SQL = """
SELECT quality_label, row_number() OVER (ORDER BY quality_label) - 1 AS class_index,
    count(*) AS files
FROM labeled_files WHERE code IS NOT NULL AND quality_label IS NOT NULL GROUP BY quality_label
"""

SPLIT_BALANCE_SQL = f"""
WITH sizes AS (
    SELECT *, sum(files) OVER () AS total, (total + 4) // 5 AS places FROM ({CLASS_INDICES_SQL})
),
quotas AS (
    SELECT *, places * files // total + (
        row_number() OVER (ORDER BY places * files % total DESC, quality_label)
        <= places - sum(places * files // total) OVER ())::INT AS quota
    FROM sizes
),
parts AS (
    SELECT 'test' AS split, quality_label, class_index, quota::BIGINT AS files FROM quotas
    UNION ALL
    SELECT 'train', quality_label, class_index, (files - quota)::BIGINT FROM quotas
)
SELECT *, 100.0::DOUBLE * files / sum(files) OVER part AS share_pct,
    CASE WHEN split = 'train' THEN sum(files) OVER part / (count(*) OVER part * files) END
    AS class_weight
FROM parts WHERE files > 0 WINDOW part AS (PARTITION BY split)
"""
