"""Queries that search the repository catalogue and collect files from repository trees."""

from pyspark.sql import DataFrame, SparkSession

from codeassay.operators import reports, selection
from codeassay.plans import curation
from codeassay.schemas import LABELED_COLUMNS
from codeassay.sources.storage import materialize, new_temp_path
from codeassay.sources.tables import read_table


def _read_searches_and_listings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    searches = read_table(spark, data_dir, "repo_searches")
    return searches, read_table(spark, data_dir, "repo_listings")


def _read_tree_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tree_entries")


def match_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all repository listings that match each search."""
    return selection.matching_listings(
        *_read_searches_and_listings(spark, data_dir)
    ).drop("repo_url")


def select_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to ten repositories per search, with no duplicates across searches."""
    return selection.select_repositories(*_read_searches_and_listings(spark, data_dir))


def eligible_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readable Python files within the size limits, decoded to text."""
    return selection.eligible_files(_read_tree_entries(spark, data_dir))


def first_files_per_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limit each repository to its 30 shallowest eligible files, so none dominates the corpus."""
    return selection.first_files(_read_tree_entries(spark, data_dir))


def collection_skip_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each repository's collected and skipped tree entries, by skip reason."""
    return selection.skip_reasons(_read_tree_entries(spark, data_dir))


def collect_raw_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Collect files from the selected repositories and write them to the raw table."""
    files = selection.collect_files(
        *_read_searches_and_listings(spark, data_dir),
        _read_tree_entries(spark, data_dir),
    )
    raw_df = curation.write_raw_table(
        files, output_dir or new_temp_path(spark, "collection")
    )
    return files.limit(0) if raw_df is None else raw_df


def collect_and_label_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Collect, deduplicate, measure and label files, writing the raw and labelled tables."""
    labeled_df = curation.collect_and_label(
        *_read_searches_and_listings(spark, data_dir),
        _read_tree_entries(spark, data_dir),
        output_dir or new_temp_path(spark, "collection"),
    )
    return labeled_df.select(*LABELED_COLUMNS)


def search_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable files by search and class, to show which searches are worth running."""
    searches, listings = _read_searches_and_listings(spark, data_dir)
    files = selection.collect_files(
        searches, listings, _read_tree_entries(spark, data_dir)
    )
    return reports.file_outcomes_by_search(searches, materialize(files, "collection"))


MATCHING_LISTINGS_SQL = """
WITH alphabet AS (SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals)
SELECT search_no, listing_id, repo, stars
FROM repo_searches s, repo_listings l, alphabet
WHERE translate(s.main_language, capitals, lower(capitals))
        = translate(l.main_language, capitals, lower(capitals))
    AND stars > stars_above
    AND (size_below_kb IS NULL OR size_kb < size_below_kb)
    AND (topic IS NULL OR list_contains(
        [translate(t, capitals, lower(capitals)) FOR t IN topics],
        translate(topic, capitals, lower(capitals))))
"""

FIRST_FILES_PER_REPO_SQL = """
SELECT repo, file_path, file_size,
    row_number() OVER (
        PARTITION BY repo ORDER BY len(string_split(file_path, '/')), string_split(file_path, '/')
    ) AS file_rank
FROM (SELECT DISTINCT * FROM tree_entries)
WHERE entry_type != 'dir' AND file_path LIKE '%.py'
    AND file_size BETWEEN 500 AND 50000 AND file_bytes IS NOT NULL
QUALIFY file_rank <= 30
"""

SKIP_REASONS_SQL = """
WITH judged AS (
    SELECT repo, CASE
        WHEN entry_type = 'dir' THEN 1
        WHEN file_path NOT LIKE '%.py' THEN 2
        WHEN file_size IS NULL OR file_size NOT BETWEEN 500 AND 50000 THEN 3
        WHEN file_bytes IS NULL THEN 4
        ELSE 5 END AS rule
    FROM (SELECT DISTINCT * FROM tree_entries)
)
SELECT repo, count(*) AS entries,
    count(*) FILTER (rule = 1) AS directories,
    count(*) FILTER (rule = 2) AS not_python,
    count(*) FILTER (rule = 3) AS wrong_size,
    count(*) FILTER (rule = 4) AS unreadable,
    greatest(count(*) FILTER (rule = 5) - 30, 0) AS over_cap,
    least(count(*) FILTER (rule = 5), 30) AS collected
FROM judged GROUP BY repo
"""
