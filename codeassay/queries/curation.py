"""Queries that build the labelled dataset from raw files and keep it up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeassay.operators import dedupe, labeling, reports, versions
from codeassay.plans import curation
from codeassay.plans.upsert import LabeledDataset
from codeassay.schemas import LABELED_COLUMNS, PATH_KEY, RAW_COLUMNS
from codeassay.settings import STRICT_THRESHOLDS, Thresholds
from codeassay.sources.csv_files import read_csv, write_csv
from codeassay.sources.storage import new_temp_path
from codeassay.sources.tables import read_table


def _read_raw_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_code")


def curate_raw_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated files with their metrics and labels, quarantining unparseable ones."""
    output_dir = output_dir or new_temp_path(spark, "curation")
    return curation.curate(_read_raw_code(spark, data_dir), output_dir).labeled


def dedupe_exact_copies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate files by content, keeping the first occurrence and its copy count."""
    return curation.write_distinct_texts(
        _read_raw_code(spark, data_dir), output_dir or new_temp_path(spark, "dedupe")
    )


def curation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files retained and dropped at each curation stage."""
    return reports.curation_funnel(_read_raw_code(spark, data_dir))


def copies_between_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate files, distinct texts and bytes per (original, copy) repository pair."""
    return dedupe.count_cross_repo_duplicates(_read_raw_code(spark, data_dir))


def approx_distinct_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheaply estimate how many files would remain after deduplication."""
    return dedupe.estimate_distinct_texts(_read_raw_code(spark, data_dir))


def raw_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw table as CSV and read it back."""
    columns = {"file_id": "bigint", **RAW_COLUMNS}
    path = f"{output_dir or new_temp_path(spark, 'export')}/raw_code.csv"
    write_csv(_read_raw_code(spark, data_dir).select(*columns), path)
    return read_csv(spark, path, columns)


def ingest_labeled_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV exports into typed and quarantine tables, and return each record with its status."""
    exports = read_table(spark, data_dir, "labeled_exports")
    records = curation.ingest_exports(
        exports, output_dir or new_temp_path(spark, "ingest")
    )
    return records.select("export_id", "status", *LABELED_COLUMNS)


def upsert_labeled_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the labelled dataset, upsert the raw files into it, and return each path's outcome."""
    dataset = LabeledDataset(spark, output_dir or new_temp_path(spark, "dataset"))
    dataset.load(read_table(spark, data_dir, "labeled_files"))
    merged_df = dataset.merge(_read_raw_code(spark, data_dir)).withColumn(
        "content_hash", F.md5("code")
    )
    return merged_df.select(
        *PATH_KEY,
        "outcome",
        "file_id",
        "content_hash",
        "mi_score",
        "avg_cc",
        "quality_label",
    )


def quality_change_on_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files whose code changed between crawls, with their old and new scores and labels."""
    return versions.quality_changes(_read_raw_code(spark, data_dir))


def relabel_strict(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = STRICT_THRESHOLDS
) -> DataFrame:
    """Recompute each file's label using ``thresholds`` (strict by default)."""
    return labeling.relabel(read_table(spark, data_dir, "labeled_files"), thresholds)


def label_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution for all 16 combinations of default and strict thresholds."""
    labeled_df = read_table(spark, data_dir, "labeled_files")
    sweep_df = labeling.sweep_thresholds(labeled_df, labeling.threshold_combinations())
    return sweep_df.withColumns(
        {c: F.col(c).cast("bigint") for c in labeling.THRESHOLD_COLUMNS}
    )


DEDUPLICATED_FILES_SQL = """
SELECT min(file_id) AS file_id, arg_min(repo, file_id) AS repo,
    arg_min(file_path, file_id) AS file_path, md5(code) AS content_hash, count(*) AS copies
FROM raw_code WHERE code IS NOT NULL GROUP BY code
"""

CROSS_REPO_DUPLICATES_SQL = """
SELECT original_repo, repo AS copy_repo, count(*) AS removed_files,
    count(DISTINCT code) AS distinct_texts, sum(strlen(code))::BIGINT AS removed_bytes
FROM (
    SELECT repo, code, first_value(repo) OVER text AS original_repo, row_number() OVER text AS place
    FROM raw_code WHERE code IS NOT NULL
    WINDOW text AS (PARTITION BY code ORDER BY file_id)
)
WHERE place > 1 GROUP BY ALL
"""

CSV_ROUND_TRIP_SQL = """
SELECT file_id, nullif(repo, '') AS repo, nullif(repo_url, '') AS repo_url, stars,
    nullif(file_path, '') AS file_path, file_size, nullif(code, '') AS code
FROM raw_code
"""

STRICT_LABELS_SQL = """
SELECT file_id, quality_label AS old_label,
    CASE WHEN coalesce(isnan(mi_score + avg_cc), true) THEN NULL
        WHEN mi_score >= 70 AND avg_cc <= 4 THEN 'good'
        WHEN mi_score < 45 OR avg_cc > 8 THEN 'bad'
        ELSE 'medium' END AS new_label,
    old_label IS DISTINCT FROM new_label AS changed
FROM labeled_files
"""

THRESHOLD_SWEEP_SQL = """
SELECT mi_good::BIGINT AS mi_good, mi_bad::BIGINT AS mi_bad,
    cc_good::BIGINT AS cc_good, cc_bad::BIGINT AS cc_bad, new_label,
    count(file_id) FILTER (new_label = CASE
        WHEN mi_score >= mi_good AND avg_cc <= cc_good THEN 'good'
        WHEN mi_score < mi_bad OR avg_cc > cc_bad THEN 'bad'
        ELSE 'medium' END) AS files,
    100.0::DOUBLE * files / nullif(count(file_id), 0) AS share_pct
FROM (
    FROM unnest([65, 70]) a(mi_good), unnest([40, 45]) b(mi_bad), unnest([5, 4]) c(cc_good),
        unnest([10, 8]) d(cc_bad), unnest(['good', 'medium', 'bad']) e(new_label)
)
LEFT JOIN labeled_files ON NOT isnan(mi_score) AND NOT isnan(avg_cc)
GROUP BY 1, 2, 3, 4, 5
"""
