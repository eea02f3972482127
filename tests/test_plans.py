"""Tests for the physical plan properties that jobs need to scale on a large cluster."""

import re

import pytest

from codeassay.operators import partitioning, selection
from codeassay.operators.partitioning import (
    WINDOW_GROUP_LIMIT_THRESHOLD,
    broadcast_if_small,
)
from codeassay.plans.prediction import Predictor
from codeassay.plans.training_set import build_training_set
from codeassay.queries import analysis, collection, curation, reports, reviews, terms
from codeassay.session import temporarily
from codeassay.settings import CollectionLimits
from codeassay.sources.tables import read_table
from codeassay.streaming.base import read_landing_stream
from codeassay.streaming.crawl import DailyLabelCounts, LatestVersions
from tests.support import final_plan, physical_plan


@pytest.fixture
def large_input(monkeypatch):
    """Treat every table as large enough to use all cores without repartitioning."""
    monkeypatch.setattr(partitioning, "BYTES_PER_CORE", 0)


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    "query",
    [
        analysis.syntax_nodes,
        analysis.block_complexity,
        analysis.file_metrics,
        analysis.structure_features,
        analysis.lint_findings,
        analysis.lint_counts,
        analysis.lint_full_catalogue,
        reviews.review_signals,
        reviews.review_reasons,
    ],
    ids=lambda query: query.__name__,
)
def test_analysis_parses_once_and_never_shuffles(spark, data_dir, large_input, query):
    plan = physical_plan(query(spark, data_dir))
    assert (
        plan.count("EvalPython"),
        plan.count("ArrowEvalPython"),
        count_shuffles(plan),
    ) == (1, 1, 0)
    assert "ReadSchema: struct<file_id:bigint,code:string>" in plan


def test_names_are_resolved_once_for_all_rules(spark, data_dir, large_input):
    for query in (
        analysis.lint_findings,
        reviews.review_reasons,
        reviews.assess_submissions,
    ):
        assert physical_plan(query(spark, data_dir)).count(".declarations.name") == 1


def test_classification_runs_in_single_stage(spark, data_dir, model_dir, large_input):
    files_df = read_table(spark, data_dir, "raw_code")
    plan = physical_plan(Predictor.load(spark, model_dir).classify(files_df))
    assert (plan.count("EvalPython"), count_shuffles(plan)) == (1, 0)


def test_term_queries_avoid_python_udfs_and_shuffle_only_counts(
    spark, data_dir, large_input
):
    for query, expected_shuffles in ((terms.term_counts, 1), (terms.term_weights, 0)):
        plan = physical_plan(query(spark, data_dir))
        assert (plan.count("EvalPython"), plan.count("array_join")) == (0, 1)
        assert count_shuffles(plan) == expected_shuffles


def test_small_input_is_repartitioned_across_all_cores(spark, data_dir):
    cores = spark.sparkContext.defaultParallelism
    assert f"RoundRobinPartitioning({cores})" in physical_plan(
        analysis.parse_status(spark, data_dir)
    )


def test_partial_deduplication_precedes_shuffle_and_parsing(
    spark, data_dir, large_input
):
    plan = physical_plan(reports.repo_quality_report(spark, data_dir))
    expected_operators = [
        "ArrowEvalPython",
        "Exchange hashpartitioning(content_key",
        "partial_min_by",
        "FileScan",
    ]
    assert sorted(expected_operators, key=plan.index) == expected_operators
    assert count_shuffles(plan) == 2


def test_window_group_limits_apply_before_shuffle(spark, data_dir):
    for query, limit in (
        (collection.first_files_per_repo, 30),
        (reports.most_complex_functions, 10),
    ):
        assert re.search(
            rf"WindowGroupLimit .* {limit}, Partial",
            physical_plan(query(spark, data_dir)),
        )


def test_queries_on_stored_metrics_prune_code_column(spark, data_dir):
    for query in (
        curation.relabel_strict,
        curation.label_threshold_sweep,
        reports.label_distribution,
    ):
        assert "code#" not in physical_plan(query(spark, data_dir))


def test_only_small_tables_are_broadcast(spark):
    df = spark.range(11)
    assert broadcast_if_small(df, max_rows=11) is not df
    assert broadcast_if_small(df, max_rows=10) is df
    assert broadcast_if_small(df, max_rows=100, row_bound=101) is df


def test_window_group_limit_at_threshold_applies_before_shuffle(spark, data_dir):
    catalogue_dfs = [
        read_table(spark, data_dir, name) for name in ("repo_searches", "repo_listings")
    ]
    limits = CollectionLimits(
        repos_per_search=WINDOW_GROUP_LIMIT_THRESHOLD // catalogue_dfs[0].count()
    )
    plan = physical_plan(selection.select_repositories(*catalogue_dfs, limits))
    assert re.search(
        rf"WindowGroupLimit .* {WINDOW_GROUP_LIMIT_THRESHOLD}, Partial", plan
    )


def test_collection_pushes_down_repo_filter_in_single_scan(spark, data_dir):
    table_names = "repo_searches", "repo_listings", "tree_entries"
    files_df = selection.collect_files(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
    with temporarily(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        (scan,) = re.findall("FileScan .*", physical_plan(files_df))
    assert "file_bytes" in scan
    assert "In(repo, [" in scan.partition("PushedFilters")[2]


def test_cross_repo_duplicates_use_single_scan(spark, data_dir):
    assert (
        final_plan(curation.copies_between_repos(spark, data_dir)).count("FileScan")
        == 1
    )


def test_curation_and_ingest_do_not_cache_dataframes(spark, tiny_data_dir, monkeypatch):
    for method in ("persist", "cache"):
        monkeypatch.setattr(
            type(spark.range(0)), method, lambda *_: pytest.fail("rows were kept")
        )
    assert curation.curate_raw_corpus(spark, tiny_data_dir).count()
    assert curation.ingest_labeled_exports(spark, tiny_data_dir).count()


def test_feature_job_scans_code_column_twice(spark, tiny_data_dir, tmp_path):
    def get_recent_plans():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        recent_executions = (
            executions.apply(i)
            for i in range(max(executions.size() - 50, 0), executions.size())
        )
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in recent_executions
        }

    last_execution_id = max(get_recent_plans(), default=-1)
    build_training_set(read_table(spark, tiny_data_dir, "labeled_files"), str(tmp_path))
    scans = [
        (scan, "InMemoryRelation" in plan)
        for execution_id, plan in get_recent_plans().items()
        for scan in re.findall("ReadSchema: .*code:string", plan)
        if execution_id > last_execution_id
    ]
    # The scan behind the cached term counts appears in every plan that uses them, so deduplicate it.
    assert len({scan for scan, is_cached in scans if is_cached}) == 1
    assert len([scan for scan, is_cached in scans if not is_cached]) == 1


def test_streaming_jobs_preserve_micro_batch_partitioning(spark, tmp_path):
    stream_df = read_landing_stream(spark, str(tmp_path), "raw_code", files_per_batch=1)
    for job_class in (DailyLabelCounts, LatestVersions):
        prepared_df = job_class(spark, str(tmp_path)).prepare(stream_df)
        assert (
            "Repartition" not in prepared_df._jdf.queryExecution().analyzed().toString()
        )
