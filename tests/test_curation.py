"""Tests for deduplication, labeling, file versioning and the curation reports."""

import json
import random
from collections import Counter, defaultdict
from datetime import UTC, datetime
from statistics import mean

import pytest

from codeassay.operators import dedupe, labeling, reports
from codeassay.operators.partitioning import with_previous_row
from codeassay.plans.curation import curate
from codeassay.plans.upsert import LabeledDataset
from codeassay.queries import curation as queries
from codeassay.queries import reports as report_queries
from codeassay.queries.reviews import verdict_confusion_matrix
from codeassay.schemas import LABELED_COLUMNS, RAW_COLUMNS
from codeassay.settings import Thresholds
from codeassay.sources.tables import read_table, create_local_df
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    create_code_df,
    records,
    read_parquet_records,
    table,
    to_sorted_tuples,
)
from tests.test_collection import get_eligible_files


@pytest.fixture(scope="module")
def fetches(data_dir):
    """Return the raw records with non-null code, oldest first."""
    min_timestamp = datetime.min.replace(tzinfo=UTC)
    rows = [
        row
        for row in read_parquet_records(data_dir, "raw_code")
        if row["code"] is not None
    ]
    return sorted(
        rows, key=lambda row: (row["fetched_at"] or min_timestamp, row["file_id"])
    )


def add_metrics_and_labels(rows):
    return [
        row
        | brute_force.metrics(row["code"])
        | {"quality_label": brute_force.label(row["code"])}
        for row in rows
        if brute_force.tree_of(row["code"])
    ]


@pytest.fixture(scope="module")
def curated(fetches):
    first_by_code = {
        row["code"]: row for row in sorted(fetches, key=lambda row: -row["file_id"])
    }
    return add_metrics_and_labels(
        {key: row[key] for key in ("file_id", *RAW_COLUMNS)}
        for row in first_by_code.values()
    )


def quality(rows):
    label_counts = Counter(row["quality_label"] for row in rows)
    return {
        "files": len(rows),
        **{
            f"{label}_files": label_counts[label] for label in ("good", "medium", "bad")
        },
        "total_loc": sum(row["loc"] for row in rows),
        "mean_mi": float(mean(row["mi_score"] for row in rows)),
    }


def group_rows(rows, get_keys):
    groups = defaultdict(list)
    for row in rows:
        for key in get_keys(row):
            groups[key].append(row)
    return groups.items()


def test_removes_only_exact_duplicates(spark):
    # The two synthetic strings built from this template differ in one letter but have the same MD5.
    collision_template = (
        "TEXTCOLLBYfGiJUETHQ4h{}cKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak"
    )
    texts = [
        "a",
        "a",
        "a\n",
        "A",
        "",
        None,
        "",
        "é",
        "e\u0301",
        collision_template.format("A"),
        collision_template.format("E"),
    ]
    deduplicated_df = dedupe.drop_copies(create_code_df(spark, texts))
    assert dict(to_sorted_tuples(deduplicated_df, "file_id", "copies")) == {
        0: 2,
        4: 2,
    } | dict.fromkeys([2, 3, 7, 8, 9, 10], 1)
    assert dedupe.drop_copies(deduplicated_df.drop("copies")).count() == 8


def test_label_threshold_boundaries(spark):
    nan = float("nan")
    cases = [
        (65.0, 5.0),
        (64.99, 5.0),
        (40.0, 10.0),
        (39.99, 1.0),
        (90.0, 10.01),
        (nan, 1.0),
        (9.0, None),
    ]
    rows = [
        {"file_id": i, "mi_score": mi, "avg_cc": cc} for i, (mi, cc) in enumerate(cases)
    ]
    relabeled_df = labeling.relabel(table(spark, "labeled_files", rows), Thresholds())
    expected = ["good", "medium", "medium", "bad", "bad", None, None]
    assert to_sorted_tuples(relabeled_df, "file_id", "new_label", "changed") == [
        (i, label, label is not None) for i, label in enumerate(expected)
    ]


def test_curation_output_and_funnel_counts(spark, data_dir, fetches, curated, tmp_path):
    assert_rows_equal(
        queries.curate_raw_corpus(spark, data_dir, str(tmp_path)), curated
    )
    distinct_texts = {row["code"] for row in fetches}
    rejects = read_parquet_records(tmp_path, "rejected_files")
    assert sorted(row["code"] for row in rejects) == sorted(
        distinct_texts - {row["code"] for row in curated}
    )
    assert all(row["error_message"] for row in rejects)

    counts = [
        len(read_parquet_records(data_dir, "raw_code")),
        len(fetches),
        len(distinct_texts),
        len(curated),
    ]
    stages = ["fetched", "collected", "deduplicated", "labeled"]
    report = json.loads((tmp_path / "curation_report.json").read_text())
    assert [report[stage] for stage in stages] == counts
    assert to_sorted_tuples(queries.curation_funnel(spark, data_dir)) == [
        (i + 1, stages[i], counts[i], counts[max(i - 1, 0)] - counts[i])
        for i in range(4)
    ]


def test_rerun_overwrites_output_when_all_rows_are_rejected(spark, tmp_path):
    curate(table(spark, "raw_code", [{"file_id": 1, "code": "x = 1"}]), str(tmp_path))
    result = curate(
        table(spark, "raw_code", [{"file_id": 2, "code": "def ("}]),
        str(tmp_path),
        csv=True,
    )
    assert result.labeled.columns == ["file_id", *LABELED_COLUMNS]
    assert result.labeled.isEmpty()
    assert to_sorted_tuples(result.rejects, "file_id") == [(2,)]


def test_reports_return_fixed_rows_for_empty_corpus(spark):
    empty_df = table(spark, "raw_code", [])
    assert (
        to_sorted_tuples(reports.curation_funnel(empty_df), "files", "removed")
        == [(0, 0)] * 4
    )
    assert to_sorted_tuples(reports.parse_error_rates(empty_df)) == [
        ("corpus", "", 0, 0, None)
    ]
    assert to_sorted_tuples(dedupe.estimate_distinct_texts(empty_df)) == [
        ("corpus", "", 0, 0)
    ]
    sweep_df = labeling.sweep_thresholds(
        table(spark, "labeled_files", []), labeling.threshold_combinations()
    )
    assert to_sorted_tuples(sweep_df, "files", "share_pct") == [(0, None)] * 48


def test_approx_distinct_counts_are_within_tolerance(spark):
    files_df = spark.range(60_000).selectExpr(
        "IF(id < 3, 'tiny', 'large') AS repo",
        "IF(id % 3 = 0, '', string(id div 2)) AS code",
    )
    exact_count = len({"" if i % 3 == 0 else i // 2 for i in range(60_000)})
    by_repo = {
        row["repo"]: row for row in records(dedupe.estimate_distinct_texts(files_df))
    }
    assert (by_repo["tiny"]["files"], by_repo["tiny"]["distinct_estimate"]) == (3, 3)
    assert (by_repo[""]["files"], by_repo[""]["distinct_estimate"]) == (
        60_000,
        pytest.approx(exact_count, rel=0.03),
    )


def test_parse_error_rates(spark, data_dir, fetches):
    expected = [
        {"grain": grain, "repo": repo, "files": len(rows), "parse_errors": errors}
        | {"error_pct": 100 * errors / len(rows)}
        for (grain, repo), rows in group_rows(
            fetches, lambda row: [("repo", row["repo"]), ("corpus", "")]
        )
        for errors in [sum(not brute_force.tree_of(row["code"]) for row in rows)]
    ]
    assert_rows_equal(report_queries.parse_error_rate(spark, data_dir), expected)


def test_quality_by_repository(spark, data_dir, curated):
    expected = [
        {
            "repo": repo,
            **quality(rows),
            "mean_cc": float(mean(row["avg_cc"] for row in rows)),
        }
        | {"max_cc": max(row["max_cc"] for row in rows)}
        for repo, rows in group_rows(curated, lambda row: [row["repo"]])
    ]
    assert_rows_equal(report_queries.repo_quality_report(spark, data_dir), expected)


def test_quality_by_folder(spark, data_dir):
    def get_folder_keys(row):
        parts = row["file_path"].split("/")
        return {(row["repo"], "/".join(parts[:depth])) for depth in range(len(parts))}

    expected = [
        {"repo": repo, "folder": folder, **quality(rows)}
        for (repo, folder), rows in group_rows(
            add_metrics_and_labels(get_eligible_files(data_dir)), get_folder_keys
        )
    ]
    assert_rows_equal(
        report_queries.directory_quality_rollup(spark, data_dir), expected
    )


def test_verdicts_are_never_better_than_labels(spark, data_dir, curated):
    pair_counts = Counter(
        (row["quality_label"], brute_force.review(row["code"])["verdict"])
        for row in curated
        if row["code"].strip()
    )
    labels = ("bad", "good", "medium")
    assert to_sorted_tuples(verdict_confusion_matrix(spark, data_dir)) == [
        (a, b, pair_counts[a, b]) for a in labels for b in labels
    ]
    assert (
        pair_counts["bad", "good"]
        == pair_counts["bad", "medium"]
        == pair_counts["medium", "good"]
        == 0
    )


def test_most_complex_functions(spark, data_dir, fetches):
    latest_by_path = {(row["repo"], row["file_path"]): row for row in fetches}
    blocks = [
        {key: row[key] for key in ("repo", "file_id", "file_path")} | block
        for row in latest_by_path.values()
        if brute_force.tree_of(row["code"])
        for block in brute_force.complexity(row["code"])[0]
        if block["kind"] != "class"
    ]
    blocks.sort(
        key=lambda block: (-block["complexity"], block["file_path"], block["line"])
    )
    expected = [
        block | {"block_rank": rank}
        for _, repo_blocks in group_rows(blocks, lambda block: [block["repo"]])
        for rank, block in enumerate(repo_blocks[:10], 1)
    ]
    assert_rows_equal(report_queries.most_complex_functions(spark, data_dir), expected)


def test_quality_changes(spark, data_dir, fetches):
    def compute_mi_score(row):
        return (brute_force.metrics(row["code"]) or {}).get("mi_score")

    expected = [
        {
            "file_id": new["file_id"],
            "previous_file_id": old["file_id"],
            "repo": repo,
            "file_path": path,
        }
        | {"old_mi": compute_mi_score(old), "new_mi": compute_mi_score(new)}
        | {
            "old_label": brute_force.label(old["code"]),
            "new_label": brute_force.label(new["code"]),
        }
        for (repo, path), rows in group_rows(
            fetches, lambda row: [(row["repo"], row["file_path"])]
        )
        for old, new in zip(rows, rows[1:])
        if old["code"] != new["code"]
    ]
    assert_rows_equal(queries.quality_change_on_refetch(spark, data_dir), expected)


def test_lag_is_correct_across_partition_boundaries(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(["a", "hot", "hot", "z"]), rng.choice([None, 1, 2]), i)
        for i in range(3000)
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        lagged_df = with_previous_row(
            create_local_df(spark, rows, "k string, t int, id int"), ["k"], ["t", "id"]
        )
        actual = dict(
            to_sorted_tuples(lagged_df.selectExpr("id", "previous.id AS before"))
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows.sort(key=lambda row: (row[0], row[1] or 0, row[2]))
    assert actual == {
        row[2]: previous[2] if previous and previous[0] == row[0] else None
        for previous, row in zip([None, *rows], rows)
    }


def test_upsert_is_atomic_and_idempotent(spark, tmp_path):
    def make_row(file_id, path, code, day=None, **extra_fields):
        fetched_at = day and datetime(2025, 3, day, tzinfo=UTC)
        return {
            "file_id": file_id,
            "repo": "r",
            "file_path": path,
            "code": code,
            "fetched_at": fetched_at,
            **extra_fields,
        }

    dataset = LabeledDataset(spark, str(tmp_path))
    existing = [
        make_row(1, "same", "old"),
        make_row(2, "same", "a = 1"),
        make_row(3, "edit", "b"),
        make_row(4, "null", None),
    ]
    dataset.load(
        table(
            spark,
            "labeled_files",
            [*existing, make_row(5, "idle", "c", quality_label="odd")],
        )
    )
    crawl_df = table(
        spark,
        "raw_code",
        [
            make_row(10, "same", "a = 1", 1),
            *(
                make_row(11, "edit", "b = 2", 2),
                make_row(12, "edit", "b = 1", 1),
                make_row(13, "edit", "b = (", 3),
            ),
            make_row(14, "null", ""),
            *(make_row(15, "new", "a = 1", 1), make_row(16, "new", "older")),
            make_row(17, "broken", "def ("),
        ],
    )
    initial_rows = to_sorted_tuples(dataset.read())
    failing_df = crawl_df.selectExpr(
        "* EXCEPT (stars)", "bigint(raise_error('stopped')) AS stars"
    )
    with pytest.raises(Exception, match="stopped"):
        dataset.merge(failing_df)
    assert to_sorted_tuples(dataset.read()) == initial_rows
    assert to_sorted_tuples(
        dataset.merge(crawl_df), "file_id", "file_path", "outcome", "quality_label"
    ) == [
        (2, "same", "kept", None),
        (5, "idle", "kept", "odd"),
        (11, "edit", "updated", "good"),
        (14, "null", "updated", "good"),
        (15, "new", "inserted", "good"),
    ]
    merged_rows = to_sorted_tuples(dataset.read().drop("outcome"))
    rerun_df = dataset.merge(crawl_df)
    assert to_sorted_tuples(rerun_df.drop("outcome")) == merged_rows
    assert set(to_sorted_tuples(rerun_df, "outcome")) == {("kept",)}


def test_upsert_writes_only_changed_rows(spark, data_dir, tmp_path):
    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.glob("*/*/rows/*.parquet")
        }

    dataset = LabeledDataset(spark, str(tmp_path))
    dataset.load(read_table(spark, data_dir, "labeled_files"))
    initial_mtimes = get_file_mtimes()
    row_count = dataset.read().count()
    edited, unchanged = records(dataset.read().where("code IS NOT NULL").limit(2))
    merged_df = dataset.merge(
        table(spark, "raw_code", [edited | {"code": "x = 1"}, unchanged])
    )
    assert dict(to_sorted_tuples(merged_df.groupBy("outcome").count())) == {
        "kept": row_count - 1,
        "updated": 1,
    }
    assert initial_mtimes.items() <= get_file_mtimes().items()
    added_df = spark.read.parquet(*map(str, get_file_mtimes().keys() - initial_mtimes))
    assert to_sorted_tuples(added_df, "code") == [("x = 1",)]
