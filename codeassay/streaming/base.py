"""Shared components for streaming jobs: the file source, job lifecycle and stored key lookups."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from codeassay.operators.partitioning import broadcast_if_small
from codeassay.schemas import TABLES, to_ddl
from codeassay.session import temporarily
from codeassay.sources.increments import IncrementalTable, KeyedTable


def read_landing_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a landing folder, using the declared schema of ``table``."""
    reader = spark.readStream.schema(to_ddl(TABLES[table]))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def lookup_stored_rows(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return the stored rows whose key appears in the batch.

    The keys of a typical batch are broadcast, so the stored table is scanned but not shuffled.
    If keys increase over time, filtering on the batch's key range skips most of the stored data.
    """
    num_rows, min_key, max_key = batch.select(
        F.count("*"), F.min(key), F.max(key)
    ).first()
    keys = broadcast_if_small(batch.select(key), row_bound=num_rows)
    return stored.where(F.col(key).between(min_key, max_key)).join(
        keys, key, "left_semi"
    )


class StreamJob(ABC):
    """A streaming job that maintains tables in ``output_dir`` and resumes from a checkpoint there.

    Writes are versioned by batch ID, so replaying a micro-batch is idempotent.
    """

    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply streaming transformations, which may be stateful, before ``foreachBatch``."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last committed micro-batch."""

    def state_settings(self) -> dict[str, str]:
        """Return Spark configuration overrides for this job's streaming state."""
        return {}

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as "5 minutes", or else ``availableNow``.

        ``partitions`` is the number of shuffle and state partitions and defaults to the session
        setting. It cannot be changed after the query's first start.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        with temporarily(self.spark, self.state_settings() | shuffle_conf):
            return (
                self.prepare(stream)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.output_dir}/_progress")
                .foreachBatch(self.store)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the output table."""
        self.start(stream).awaitTermination()
        return self.result()

    def _table(self, name: str, columns: Mapping[str, str]) -> IncrementalTable:
        return IncrementalTable(self.spark, f"{self.output_dir}/{name}", columns)

    def _keyed_table(
        self, name: str, columns: Mapping[str, str], key: Sequence[str]
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.output_dir}/{name}", columns, key)
