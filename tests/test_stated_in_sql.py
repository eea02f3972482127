"""Test that Spark queries return the same rows as their reference SQL in DuckDB."""

import duckdb
import pytest

from codeassay.queries import collection, curation, features, models, reports, terms
from codeassay.schemas import TABLES
from tests.support import assert_rows_equal

SQL_BY_QUERY = {
    collection.match_repositories: collection.MATCHING_LISTINGS_SQL,
    collection.first_files_per_repo: collection.FIRST_FILES_PER_REPO_SQL,
    collection.collection_skip_reasons: collection.SKIP_REASONS_SQL,
    curation.dedupe_exact_copies: curation.DEDUPLICATED_FILES_SQL,
    curation.copies_between_repos: curation.CROSS_REPO_DUPLICATES_SQL,
    curation.raw_csv_round_trip: curation.CSV_ROUND_TRIP_SQL,
    curation.relabel_strict: curation.STRICT_LABELS_SQL,
    curation.label_threshold_sweep: curation.THRESHOLD_SWEEP_SQL,
    terms.normalize_code_text: terms.NORMALIZED_TEXT_SQL,
    terms.term_counts: terms.TERM_COUNTS_SQL,
    terms.fit_vocabulary: terms.VOCABULARY_SQL,
    terms.preview_vocabulary: terms.FIRST_TERMS_SQL,
    terms.term_weights: terms.TERM_WEIGHTS_SQL,
    terms.top_terms_per_label: terms.TOP_TERMS_PER_LABEL_SQL,
    features.encode_labels: features.CLASS_INDICES_SQL,
    features.split_class_balance: features.SPLIT_BALANCE_SQL,
    reports.preview_labeled_files: reports.PREVIEW_SQL,
    reports.label_distribution: reports.LABEL_DISTRIBUTION_SQL,
    reports.quality_by_star_band: reports.STAR_BANDS_SQL,
    models.rule_classification_report: models.STRICT_RULE_REPORT_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        for table_name in TABLES:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        cursor = connection.execute(SQL_BY_QUERY[query])
        columns = [column[0] for column in cursor.description]
        expected = [dict(zip(columns, row)) for row in cursor.fetchall()]
    assert expected
    assert_rows_equal(query(spark, data_dir), expected)
