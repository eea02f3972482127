"""Test that every built-in query runs on empty tables and returns only its fixed rows."""

import pytest

from codeassay.queries import available_queries
from codeassay.schemas import TABLES
from codeassay.session import run_concurrently
from codeassay.sources.tables import create_empty_df, table_path
from tests.support import records

# Expected row counts for queries that return rows regardless of input.
FIXED_ROW_COUNTS = {
    "approx_distinct_contents": 1,
    "corpus_to_model_run": 1,
    "curation_funnel": 4,
    "dashboard_summary": 1,
    "feature_correlations": 729,
    "feature_summary": 17,
    "label_threshold_sweep": 48,
    "model_verdict_agreement": 9,
    "parse_error_rate": 1,
    "profile_labeled_dataset": 17,
    "run_output_inventory": 7,
    "top_label_correlations": 26,
    "train_and_compare_models": 3,
    "verdict_confusion_matrix": 9,
}


@pytest.fixture
def empty_dir(spark, tmp_path):
    for name, columns in TABLES.items():
        create_empty_df(spark, columns).write.parquet(table_path(tmp_path, name))
    return str(tmp_path)


def test_all_queries_handle_empty_tables(spark, empty_dir):
    queries = available_queries()
    results = run_concurrently(
        spark, lambda query: records(query(spark, empty_dir)), queries.values()
    )
    assert {
        name: len(rows) for name, rows in zip(queries, results) if rows
    } == FIXED_ROW_COUNTS
