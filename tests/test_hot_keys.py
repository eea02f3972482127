"""Data skew tests: a hot key with a third of all rows must not overload a task or alter results."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from codeassay.operators import classes, statistics
from codeassay.operators.partitioning import with_previous_row, with_running_total
from codeassay.plans import upsert
from codeassay.schemas import PATH_KEY
from codeassay.sources import increments
from codeassay.sources.tables import read_table
from tests.support import assert_rows_equal, records, to_sorted_tuples

NUM_ROWS = 30_000


@pytest.fixture
def numbers(spark):
    """Return a DataFrame of sequential IDs in a session with AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session.range(NUM_ROWS)


def test_lag_distributes_hot_key_evenly_across_partitions(numbers):
    df = numbers.selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    lagged_df = with_previous_row(df, ["key"], ["id"]).withColumn(
        "task", F.spark_partition_id()
    )
    partition_counts_df = lagged_df.groupBy("task").agg(
        F.count("*"), F.count("previous")
    )
    assert (
        max(count for _, count, _ in to_sorted_tuples(partition_counts_df))
        < NUM_ROWS / 5
    )
    pairs_df = lagged_df.selectExpr("previous.id AS earlier", "id").dropna()
    assert to_sorted_tuples(pairs_df) == [
        (row_id - 3, row_id) for row_id in range(3, NUM_ROWS, 3)
    ]


def test_running_total_distributes_hot_key_across_partitions(numbers):
    df = numbers.selectExpr(
        "if(id % 9 > 0, NULL, id % 4) AS key", "id", "id % 5 AS amount"
    )
    actual_df = with_running_total(df, ["key"], ["id"], "amount")
    window = Window.partitionBy("key")
    amount_sum = F.sum("amount")
    expected_df = df.select(
        "*", amount_sum.over(window.orderBy("id")), amount_sum.over(window)
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(expected_df)
    partition_ids_df = actual_df.where("key is null and running_total >= 0").select(
        F.spark_partition_id()
    )
    assert len(set(to_sorted_tuples(partition_ids_df))) > 2


def test_quartiles_of_distinct_values_are_exact_across_range_partitions(numbers):
    df = numbers.selectExpr(
        "if(id % 9 > 0, NULL, 'rare') AS key", "tan(id) AS value_of"
    )
    stats_df = statistics.box_statistics(df, ["value_of"], ["key"])
    quartiles = to_sorted_tuples(stats_df, "key", *statistics.QUARTILES)
    rows = to_sorted_tuples(df)
    assert [key for key, *_ in quartiles] == [None, "rare"]
    for key, *actual in quartiles:
        expected = np.quantile(
            [value for row_key, value in rows if row_key == key], [0.25, 0.5, 0.75]
        )
        assert actual == pytest.approx(expected, rel=1e-12)


def test_refining_oversized_ranges_preserves_split_cutoffs(numbers, monkeypatch):
    label_expr = "CASE WHEN id = 0 THEN 'lone' WHEN id % 3 = 0 THEN 'hot' ELSE string(id % 5) END"
    df = numbers.selectExpr("id AS file_id", f"{label_expr} AS quality_label")
    expected = to_sorted_tuples(classes.StratifiedSplit.fit(df).classes)
    monkeypatch.setattr(classes, "_RANGE_BITS", 3)
    monkeypatch.setattr(classes, "_MAX_SORTED_LOTS", 40)
    assert to_sorted_tuples(classes.StratifiedSplit.fit(df).classes) == expected


def test_upsert_results_match_for_broadcast_and_sort_merge_joins(
    spark, data_dir, monkeypatch, tmp_path
):
    existing_df = read_table(spark, data_dir, "labeled_files")
    hot_row = existing_df.first()
    is_hot = F.col("file_id") % 3 == 0
    crawl_df = read_table(spark, data_dir, "raw_code").withColumns(
        {
            column: F.when(is_hot, hot_row[column]).otherwise(F.col(column))
            for column in PATH_KEY
        }
    )

    def run_upsert(subdir):
        dataset = upsert.LabeledDataset(spark, str(tmp_path / subdir))
        dataset.load(existing_df)
        return records(dataset.merge(crawl_df))

    broadcast_rows = run_upsert("small")
    assert {row["outcome"] for row in broadcast_rows} == {"inserted", "updated", "kept"}
    monkeypatch.setattr(increments, "MAX_PUSHED_VALUES", 0)
    for module in (increments, upsert):
        monkeypatch.setattr(
            module, "broadcast_if_small", lambda df, **_: df.hint("merge")
        )
    assert_rows_equal(run_upsert("large"), broadcast_rows)
