"""Reports on the labelled dataset and on repository quality."""

from pyspark.sql import DataFrame, SparkSession

from codeassay.operators import reports, statistics
from codeassay.operators.dedupe import drop_copies
from codeassay.operators.labeling import with_labels
from codeassay.operators.selection import eligible_files
from codeassay.plans.dashboard import summarize
from codeassay.schemas import METRIC_COLUMNS
from codeassay.sources.tables import read_table, read_table_or_empty


def _labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_files")


def repo_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files by repository and label, keeping only the first occurrence of duplicates."""
    files = read_table(spark, data_dir, "raw_code").select("file_id", "repo", "code")
    return reports.quality_by_repo(with_labels(drop_copies(files)).where("parse_ok"))


def directory_quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up file quality through each directory tree to locate low-quality code."""
    files = eligible_files(read_table(spark, data_dir, "tree_entries"))
    return reports.quality_by_folder(with_labels(files).where("parse_ok"))


def most_complex_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's ten most complex functions as refactoring candidates."""
    return reports.most_complex_functions(read_table(spark, data_dir, "raw_code"))


def parse_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the parse error rate of the raw files, overall and by repository."""
    return reports.parse_error_rates(read_table(spark, data_dir, "raw_code"))


def lint_rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and how widely each lint rule fires, to explain the lint features."""
    return reports.lint_rule_summary(read_table(spark, data_dir, "raw_code"))


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the project's summary metrics. Missing tables are treated as empty."""
    return summarize(
        read_table_or_empty(spark, data_dir, "labeled_files"),
        read_table_or_empty(spark, data_dir, "run_artifacts"),
    )


def profile_labeled_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and missing values of each column in the labelled dataset."""
    return statistics.profile_columns(_labeled(spark, data_dir))


def preview_labeled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and last five labelled files by ``file_id``."""
    preview_columns = ["repo", "file_path", "mi_score", "avg_cc", "quality_label"]
    return reports.preview(_labeled(spark, data_dir), "file_id", preview_columns)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of the labelled dataset."""
    return reports.label_distribution(_labeled(spark, data_dir))


def quality_by_star_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quality by star band, to show whether popular repositories have better code."""
    return reports.quality_by_star_band(_labeled(spark, data_dir))


def approx_metric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each recorded metric, per class."""
    labeled_df = _labeled(spark, data_dir).dropna(subset="quality_label")
    quartiles = statistics.estimate_quartiles(
        labeled_df, list(METRIC_COLUMNS), by=["quality_label"]
    )
    return quartiles.withColumnRenamed("feature", "metric")


PREVIEW_SQL = """
WITH numbered AS (
    SELECT file_id, row_number() OVER (ORDER BY file_id) - 1 AS row_no,
        repo, file_path, mi_score, avg_cc, quality_label
    FROM labeled_files
)
(SELECT 'head' AS side, * FROM numbered ORDER BY file_id LIMIT 5)
UNION ALL
(SELECT 'tail' AS side, * FROM numbered ORDER BY file_id DESC LIMIT 5)
"""

LABEL_DISTRIBUTION_SQL = """
SELECT quality_label, row_number() OVER (ORDER BY count(*) DESC, quality_label) AS label_rank,
    count(*) AS files, 100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS share_pct
FROM labeled_files WHERE quality_label IS NOT NULL GROUP BY quality_label
"""

STAR_BANDS_SQL = """
SELECT star_band, quality_label, count(*) AS files, count(DISTINCT repo) AS repos,
    100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY star_band) AS share_pct,
    avg(mi_score) FILTER (NOT isnan(mi_score)) AS mean_mi
FROM (
    SELECT *, CASE WHEN stars > 500 THEN 'over_500' WHEN stars > 300 THEN '301_to_500'
        WHEN stars > 200 THEN '201_to_300' WHEN stars <= 200 THEN 'up_to_200'
        ELSE 'unknown' END AS star_band
    FROM labeled_files WHERE quality_label IS NOT NULL
)
GROUP BY star_band, quality_label
"""
