"""Test that results are unchanged when tasks fail partway through and are retried."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor

from pyspark import TaskContext

import corpus_pipeline
from codeassay.llm import batches
from codeassay.llm.queries import document_languages, suffix_tree_scores
from codeassay.session import get_spark, ship_module_to_executors
from tests.support import assert_rows_equal, records

JOBS = (corpus_pipeline.run, suffix_tree_scores, document_languages)


def results_with_failures(data_dir, folder):
    """Run the jobs in a separate session, failing the first attempt of each task that reads text."""
    original_iter_chunks = batches._iter_chunks

    def iter_chunks_with_failure(*args):
        task_context = TaskContext.get()
        for chunk in original_iter_chunks(*args):
            yield chunk
            if not task_context.attemptNumber():
                (folder / f"failed-{task_context.stageId()}").touch()
                raise RuntimeError("a failure made up for the test")

    batches._iter_chunks = iter_chunks_with_failure
    ship_module_to_executors(__name__)
    conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.checkpoint.dir": str(folder / "shared"),
    }
    with get_spark("local[2,2]", conf) as spark:
        spark.sparkContext.setLogLevel("OFF")
        return [records(job(spark, data_dir)) for job in JOBS]


def test_task_retries_do_not_change_results(spark, tiny_data_dir, tmp_path):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        future = pool.submit(results_with_failures, tiny_data_dir, tmp_path)
        expected = [records(job(spark, tiny_data_dir)) for job in JOBS]
    for actual_rows, expected_rows in zip(future.result(), expected, strict=True):
        assert expected_rows
        assert_rows_equal(actual_rows, expected_rows)
    assert len(list(tmp_path.glob("failed-*"))) >= 10
