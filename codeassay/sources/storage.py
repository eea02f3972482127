"""Helpers for folders, Parquet tables and small JSON files on any file system Spark supports."""

import json
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate data, which must be shared and survive executor loss.

    It is configured by ``spark.checkpoint.dir``. Only local sessions fall back to a temp directory.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="codeassay-"))
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory, if unset, for ``checkpoint()`` and iterative MLlib training."""
    folder = get_checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder under the checkpoint directory and delete it on context exit."""
    folder = new_temp_path(spark, purpose)
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored.select(*rows.columns) if partition_by else stored


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to a new table in the checkpoint directory and read it back to truncate lineage.

    Downstream DataFrames may read the table lazily, so it is deleted only on application exit.
    """
    folder = new_temp_path(rows.sparkSession, purpose)
    stored = write_table(rows, folder)
    file_system, hadoop_path = _resolve_hadoop_path(rows.sparkSession, folder)
    file_system.deleteOnExit(hadoop_path)
    return stored


def observe_metrics(
    rows: DataFrame, **figures: Column
) -> tuple[DataFrame, Observation]:
    """Return the observed DataFrame and an Observation of its metrics, readable after a write."""
    observation = Observation()
    metrics = (metric.alias(name) for name, metric in figures.items())
    return rows.observe(observation, *metrics), observation


def materialize_with_metrics(
    rows: DataFrame, purpose: str, **figures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize rows and compute aggregate metrics in the same pass."""
    rows, observation = observe_metrics(rows, **figures)
    return materialize(rows, purpose), observation.get


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path, so paths resolve the same way as in Spark."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, as Spark resolves it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes, or 0 if the path does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return 0
    return file_system.getContentSummary(hadoop_path).getLength()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Save a small value as a single JSON file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(value, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str, default: Any = None) -> Any:
    """Load a small JSON file, or return ``default`` if it is missing, truncated or malformed."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return default
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
    except ValueError:
        return default
    finally:
        stream.close()
