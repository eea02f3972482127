"""Spark session defaults, concurrent job execution, and shipping code to Python workers."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Source code compresses well and is slow to analyse, so smaller-than-default input partitions keep
# a task retry to minutes. Each row holds a whole file, so Parquet read batches are smaller too.
TUNING_CONF = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}

# Approximate on-disk size of the code that expands to a 128 MB shuffle partition.
_STORED_BYTES_PER_PARTITION = 32 * 1024 * 1024
_MAX_SHUFFLE_PARTITIONS = 200_000

_CONCURRENT_JOBS = 4


def get_spark(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured Spark session. Under ``spark-submit``, leave ``master`` unset."""
    builder = SparkSession.builder.appName("codeassay")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**DEFAULT_CONF, **(conf or {})}).getOrCreate()
    set_if_unset(spark, TUNING_CONF)
    return spark


def set_if_unset(spark: SparkSession, conf: Mapping[str, str]) -> None:
    """Set Spark config values that the user or the cluster has not already set."""
    for key, value in conf.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def temporarily(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Override Spark config values within a ``with`` block, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    conf_to_restore = {
        key: old_value
        for key, old_value in original_conf.items()
        if old_value != conf[key]
    }
    for key in conf_to_restore:
        spark.conf.set(key, conf[key])
    try:
        yield
    finally:
        for key, old_value in conf_to_restore.items():
            if old_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, old_value)


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count from the input's on-disk size, unless already configured.

    Adaptive query execution coalesces small partitions, but can't split those of an aggregation.
    """
    estimated_partitions = min(
        input_bytes // _STORED_BYTES_PER_PARTITION, _MAX_SHUFFLE_PARTITIONS
    )
    num_partitions = max(estimated_partitions, spark.sparkContext.defaultParallelism)
    set_if_unset(spark, {"spark.sql.shuffle.partitions": str(num_partitions)})


def run_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``func`` to each item in a thread pool, so independent Spark jobs keep cores busy."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def ship_module_to_executors(module_name: str) -> None:
    """Register a module to be pickled by value, so executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
