"""Test that streaming matches batch results despite reordering, micro-batching and restarts."""

import json
import random
from collections import defaultdict
from datetime import UTC, datetime
from hashlib import md5
from statistics import mean

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from codeassay.plans.prediction import Predictor
from codeassay.sources.fitted_state import SavedStateError
from codeassay.sources.tables import read_table
from codeassay.streaming.base import read_landing_stream
from codeassay.streaming.crawl import CurateFiles, DailyLabelCounts, LatestVersions
from codeassay.streaming.submissions import AssessSubmissions, ClassifySubmissions
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    create_code_df,
    records,
    read_parquet_records,
    to_sorted_tuples,
)
from tests.test_submissions import assessments, submitted_texts


def run_with_simulated_crash(spark, data_dir, table_name, make_job, work_dir):
    """Stream a table in random order from three files and return the restarted job.

    The first run crashes after writing the second micro-batch but before committing it.
    """
    source_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    shuffled_indices = random.Random(5).sample(
        range(source_table.num_rows), source_table.num_rows
    )
    landing_dir = work_dir / "landing"
    landing_dir.mkdir()
    for part in range(2):
        pq.write_table(
            source_table.take(shuffled_indices[part::3]),
            landing_dir / f"{part}.parquet",
        )

    failing_job = make_job(str(work_dir / "output"))
    original_store = failing_job.store

    def store_then_crash(batch_df, batch_id):
        original_store(batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped")

    failing_job.store = store_then_crash
    with pytest.raises(StreamingQueryException, match="stopped"):
        failing_job.catch_up(
            read_landing_stream(spark, str(landing_dir), table_name, files_per_batch=1)
        )

    pq.write_table(source_table.take(shuffled_indices[2::3]), landing_dir / "2.parquet")
    job = make_job(str(work_dir / "output"))
    job.catch_up(
        read_landing_stream(spark, str(landing_dir), table_name, files_per_batch=1)
    )
    return job


@pytest.fixture(scope="module")
def fetches(data_dir):
    return [
        row
        for row in read_parquet_records(data_dir, "raw_code")
        if row["code"] is not None
    ]


def test_curation_deduplicates_and_rejects_unparsable_files(
    spark, data_dir, fetches, tmp_path
):
    job = run_with_simulated_crash(
        spark,
        data_dir,
        "raw_code",
        lambda output_dir: CurateFiles(spark, output_dir),
        tmp_path,
    )
    first_row_by_code = {
        row["code"]: row for row in sorted(fetches, key=lambda row: -row["file_id"])
    }
    expected = [
        {key: value for key, value in row.items() if key != "fetched_at"}
        | brute_force.metrics(code)
        | {
            "content_hash": md5(code.encode()).hexdigest(),
            "quality_label": brute_force.label(code),
        }
        for code, row in first_row_by_code.items()
        if brute_force.tree_of(code)
    ]
    assert_rows_equal(job.result(), expected)
    expected_rejects = sorted(
        (row["file_id"],)
        for code, row in first_row_by_code.items()
        if not brute_force.tree_of(code)
    )
    assert to_sorted_tuples(job.rejects(), "file_id") == expected_rejects


def test_daily_counts_use_utc_days(spark, data_dir, fetches, tmp_path):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        job = run_with_simulated_crash(
            spark,
            data_dir,
            "raw_code",
            lambda output_dir: DailyLabelCounts(spark, output_dir),
            tmp_path,
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    metrics_by_day_and_label = defaultdict(list)
    for row in fetches:
        if row["fetched_at"]:
            metrics_by_day_and_label[
                row["fetched_at"].date(), brute_force.label(row["code"])
            ].append(brute_force.metrics(row["code"]))
    expected = [
        {"fetch_day": day, "quality_label": label, "files": len(file_metrics)}
        | {
            "mean_mi": (
                None if label == "error" else mean(m["mi_score"] for m in file_metrics)
            )
        }
        for (day, label), file_metrics in metrics_by_day_and_label.items()
    ]
    assert_rows_equal(job.result(), expected)


def test_keeps_latest_version_per_file_path(spark, data_dir, fetches, tmp_path):
    job = run_with_simulated_crash(
        spark,
        data_dir,
        "raw_code",
        lambda output_dir: LatestVersions(spark, output_dir),
        tmp_path,
    )
    fetches_by_path = defaultdict(list)
    min_timestamp = datetime.min.replace(tzinfo=UTC)
    for row in sorted(
        fetches, key=lambda row: (row["fetched_at"] or min_timestamp, row["file_id"])
    ):
        fetches_by_path[row["repo"], row["file_path"]].append(row)
    expected = [
        {key: rows[-1][key] for key in ("repo", "file_path", "file_id")}
        | {
            "content_hash": md5(rows[-1]["code"].encode()).hexdigest(),
            "fetches": len(rows),
        }
        | {"quality_label": brute_force.label(rows[-1]["code"])}
        for rows in fetches_by_path.values()
    ]
    assert_rows_equal(job.result().drop("fetched_at"), expected)
    assert "RocksDB" in (tmp_path / "output/_progress/offsets/0").read_text()


def test_each_submission_is_assessed_once(spark, data_dir, tmp_path):
    samples_df = read_table(spark, data_dir, "sample_snippets")
    job = run_with_simulated_crash(
        spark,
        data_dir,
        "submissions",
        lambda output_dir: AssessSubmissions(spark, output_dir, samples_df),
        tmp_path,
    )
    result_df = job.result().drop("submitted_at")
    assert_rows_equal(
        result_df,
        [
            {column: row[column] for column in result_df.columns}
            for row in assessments(data_dir)
        ],
    )


def test_streaming_predictions_match_batch_predictions(
    spark, data_dir, model_dir, tmp_path
):
    samples_df = read_table(spark, data_dir, "sample_snippets")

    def make_job(output_dir):
        return ClassifySubmissions(spark, output_dir, samples_df, model_dir)

    job = run_with_simulated_crash(spark, data_dir, "submissions", make_job, tmp_path)
    valid_texts = {
        submission_id: text
        for submission_id, text in submitted_texts(data_dir).items()
        if text and text.strip()
    }
    batch_predictions = records(
        Predictor.load(spark, model_dir).classify(
            create_code_df(spark, valid_texts.values())
        )
    )
    submission_ids = list(valid_texts)
    assert_rows_equal(
        job.result(),
        [
            {"submission_id": submission_ids[row.pop("file_id")], **row}
            for row in batch_predictions
        ],
    )

    stale_output_dir = tmp_path / "other"
    stale_output_dir.mkdir()
    (stale_output_dir / "model_id.json").write_text(json.dumps("an earlier model"))
    with pytest.raises(SavedStateError, match="another model"):
        make_job(str(stale_output_dir))
