"""Partitioning helpers that balance work across tasks regardless of data size and skew."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codeassay.sources.storage import materialize

# Four default-sized input splits. With fewer, the last wave of tasks can leave most cores idle.
BYTES_PER_CORE = 512 * 1024 * 1024
MAX_BROADCAST_ROWS = 100_000

# Maximum number of values in a filter that is pushed down to a scan.
MAX_PUSHED_VALUES = 5_000

# The largest per-group limit that Spark applies before a shuffle.
WINDOW_GROUP_LIMIT_THRESHOLD = 1_000

_BYTES_PER_TASK = 32 * 1024 * 1024


def spread(rows: DataFrame, bytes_per_core: int | None = None) -> DataFrame:
    """Repartition a small input evenly across all cores before CPU-heavy processing.

    Spark sizes tasks by bytes, but a megabyte of code takes half a second to analyse. An input
    that already yields several tasks per core is returned unchanged to avoid a large shuffle. So
    is a streaming DataFrame, as Spark partitions each micro-batch by its own size.
    """
    if rows.isStreaming:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    source_bytes = _largest_source_bytes(rows)
    if source_bytes >= num_cores * (bytes_per_core or BYTES_PER_CORE):
        return rows
    tasks_per_core = max(math.ceil(source_bytes / (num_cores * _BYTES_PER_TASK)), 1)
    return rows.repartition(tasks_per_core * num_cores)


def _largest_source_bytes(rows: DataFrame) -> int:
    """Return the size of the largest source in the query plan, using only the file listing."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (leaves.apply(i).computeStats().sizeInBytes() for i in range(leaves.size()))
    return max(int(str(size)) for size in sizes)


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, row_bound: int | None = None
) -> DataFrame:
    """Add a broadcast hint if there are at most ``max_rows`` rows; larger inputs join by shuffle.

    Runs a count unless the caller supplies ``row_bound``. The default limit assumes narrow rows.
    """
    if row_bound is None:
        row_bound = rows.count()
    return F.broadcast(rows) if row_bound <= max_rows else rows


def bounded_sample(rows: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the smallest key hashes, or all rows if there are fewer.

    The sample depends only on the keys, and only about ``max_rows`` rows are sorted.
    """
    key_hash = F.xxhash64(key, F.lit("sample"))
    fraction = (1.1 * max_rows + 100) / max(rows.count(), 1)
    return (
        rows.where(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash)
        .limit(max_rows)
    )


def top_k_per_group(
    rows: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[str | Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first ``k`` rows of each group and number them from 1 in ``rank_col``.

    For ``k`` up to ``WINDOW_GROUP_LIMIT_THRESHOLD``, Spark applies the limit both before and after
    the shuffle, so each task shuffles at most ``k`` rows per group regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_k_df = rows.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)
    return top_k_df.withColumn(rank_col, F.col(rank_col).cast("bigint"))


def first_per_group(
    rows: DataFrame, keys: Sequence[str | Column], order: Sequence[str | Column]
) -> DataFrame:
    """Keep the first row of each group."""
    return top_k_per_group(rows, keys, order, 1, "place_in_group").drop(
        "place_in_group"
    )


def with_previous_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``previous``: the preceding row of the same group as a struct, null for the first.

    This is ``lag`` for groups too large for one task. Rows are range-partitioned by (keys, order)
    and ``lag`` runs within each partition. Only the last row of each partition is carried over to
    the next one.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = _materialize_range_partitions(rows, keys, order)
    range_keys = [*keys, "range_no"]
    row_order = [f"row.{column}" for column in order]
    group_window = Window.partitionBy(*keys).orderBy("range_no")
    boundary_df = (
        partitioned_df.groupBy(*range_keys)
        .agg(F.max_by("row", F.struct(*row_order)).alias("last"))
        .select(*range_keys, F.lag("last").over(group_window).alias("row"))
        .where(F.col("row").isNotNull())
    )
    return (
        partitioned_df.withColumn("is_own", F.lit(True))
        .unionByName(boundary_df, allowMissingColumns=True)
        .repartitionById(num_partitions, "range_no")
        .withColumn(
            "previous",
            F.lag("row").over(Window.partitionBy(*range_keys).orderBy(*row_order)),
        )
        .where("is_own")
        .select("row.*", "previous")
    )


def with_running_total(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], amount: str
) -> DataFrame:
    """Add the ``running_total`` and ``group_total`` of ``amount`` within each group.

    This is a cumulative sum for groups too large for one task. Each range partition of (keys, order)
    is summed separately and offset by the totals of the preceding ones. Null keys form a group.
    """
    partitioned_df = _materialize_range_partitions(rows, keys, order).withColumn(
        "piece", F.struct(*keys, "range_no")
    )
    amount_sum = F.sum(f"row.{amount}")
    group_window = Window.partitionBy(*(f"piece.{key}" for key in keys))
    totals_df = partitioned_df.groupBy("piece").agg(amount_sum.alias("own"))
    totals_df = totals_df.select(
        "piece",
        (
            F.sum("own").over(group_window.orderBy("piece.range_no")) - F.col("own")
        ).alias("before"),
        F.sum("own").over(group_window).alias("group_total"),
    )
    range_window = Window.partitionBy("piece").orderBy(
        *(f"row.{column}" for column in order)
    )
    running_total = (F.col("before") + amount_sum.over(range_window)).alias(
        "running_total"
    )
    return partitioned_df.join(totals_df, "piece").select(
        "row.*", running_total, "group_total"
    )


def _materialize_range_partitions(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition the rows and return (keys, range_no, row).

    The result is materialized so that executor loss can't change the partition boundaries.
    """
    with cached(rows):
        partitioned_df = rows.repartitionByRange(*keys, *order).select(
            *keys,
            F.spark_partition_id().alias("range_no"),
            F.struct(*rows.columns).alias("row"),
        )
        return materialize(partitioned_df, "ranges")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lost blocks are recomputed from lineage."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()
