"""Run NumPy code over a DataFrame's text column in chunks of bounded size."""

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from codeassay.llm.ragged import chunk_ranges
from codeassay.operators.partitioning import spread
from codeassay.session import set_if_unset

# Sized so that the arrays derived from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 20
# Approximate number of word keys that a task combines map-side before the shuffle.
COMBINED_ROWS = 1 << 20

_SMALL_INPUT_BYTES_PER_CORE = 4 << 20
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., dict],
    schema: str,
    text_col: str | Column = "text",
    *extra_cols: str | Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, which ``compute(texts, *extra_cols)`` returns keyed by name.

    The rest of each row stays in the JVM. Null texts are passed as empty strings.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute_udf(*columns: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(compute(*chunk), arrow_schema)
            for chunk in _iter_chunks(columns, chunk_bytes)
        ]
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    set_if_unset(df.sparkSession, _ARROW_BATCH_CONF)
    result_col = temp_column_name("computed")
    # Marked non-deterministic only so that Catalyst never duplicates the call in a later filter.
    udf_call = compute_udf.asNondeterministic()(
        F.make_valid_utf8(text_col), *extra_cols
    )
    output_cols = {name: F.col(result_col)[name] for name in spark_schema.names}
    return df.withColumn(result_col, udf_call).withColumns(output_cols).drop(result_col)


def map_chunks(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[dict]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each partition's chunks to any number of rows, yielded as dicts of named columns.

    A chunk is a tuple of the columns of ``df``, the first of which must be the text column.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in _iter_chunks(batch.columns, chunk_bytes)
        )
        for columns in transform(chunks):
            yield from pa.Table.from_batches(
                [_to_record_batch(columns, arrow_schema)]
            ).to_batches(1 << 16)

    set_if_unset(df.sparkSession, _ARROW_BATCH_CONF)
    text_col = df.columns[0]
    return df.withColumn(text_col, F.make_valid_utf8(text_col)).mapInArrow(
        map_partition, schema
    )


def combine_batches(
    batches: Iterable[tuple], min_rows: int = COMBINED_ROWS
) -> Iterator[tuple]:
    """Concatenate tuples of equal-length arrays until they reach ``min_rows`` or the input ends."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch[0])
        if row_count >= min_rows:
            combined = tuple(map(np.concatenate, zip(*buffer)))
            buffer = []
            row_count = 0
            yield combined
    if row_count:
        yield tuple(map(np.concatenate, zip(*buffer)))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input of a few megabytes across all cores; leave larger inputs unchanged."""
    return spread(df, _SMALL_INPUT_BYTES_PER_CORE)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size with its code, so executors don't need it installed."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


class _PickleByValue:
    """Wrapper that serialises an object's classes by value and unpickles to the object itself."""

    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def _iter_chunks(columns: Iterable[pa.Array], chunk_bytes: int) -> Iterator[tuple]:
    """Yield column slices with about ``chunk_bytes`` of text each, never splitting a text."""
    texts, *extra_cols = columns
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    for start, end in chunk_ranges(pc.binary_length(texts).to_numpy(), chunk_bytes):
        yield tuple(column[start:end] for column in (texts, *extra_cols))


def _to_record_batch(columns: dict, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type) if isinstance(values, list) else pa.array(values)
        for field in arrow_schema
        for values in [columns[field.name]]
    ]
    return pa.record_batch(arrays, names=arrow_schema.names).cast(arrow_schema)
