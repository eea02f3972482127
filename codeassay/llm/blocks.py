"""Shuffle small fixed-size records in packed blocks, which is far cheaper than one row each."""

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeassay.llm.batches import combine_batches
from codeassay.llm.ragged import as_binary, changes, from_binary

BLOCK_SCHEMA = "bucket bigint, block binary"
LOOKUP_BLOCK_SCHEMA = "turn bigint, block binary"

_REQUEST_DTYPE = np.dtype([("key", "<i8"), ("holder", "<i8")])

# Block kinds, in processing order within a bucket. The "turn" sort key encodes bucket and kind.
_BLOCK_KINDS = _ENTRIES, _REQUESTS, _KNOWN_SUMS = range(3)


def pack_blocks(
    records: np.ndarray,
    hashes: np.ndarray,
    num_buckets: int,
    mask: np.ndarray | None = None,
) -> dict:
    """Partition records into buckets by ``hashes``, and pack each bucket into one binary row.

    If ``mask`` is given, only the records it selects are included.
    """
    order = np.arange(len(records)) if mask is None else np.flatnonzero(mask)
    bucket_ids = ((hashes >> np.uint64(32)) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = order[np.argsort(bucket_ids[order], kind="stable")]
    bucket_starts = np.flatnonzero(changes(bucket_ids[order]))
    packed = records.view(np.uint8).reshape(-1, records.itemsize).take(order, axis=0)
    blocks = as_binary(
        packed.ravel(), np.append(bucket_starts, len(order)) * records.itemsize
    )
    return {
        "bucket": bucket_ids[order[bucket_starts]].astype(np.int64),
        "block": blocks.cast(pa.binary()),
    }


def unpack_blocks(blocks: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack binary blocks into an array of records with the given dtype."""
    return from_binary(blocks["block"].combine_chunks())[0].view(dtype)


def pack_lookup_requests(
    keys: np.ndarray, holder_ids: np.ndarray, num_buckets: int
) -> dict:
    """Pack (key, holder) lookup requests into ``LOOKUP_BLOCK_SCHEMA`` rows."""
    return _pack_lookup_blocks(
        _REQUESTS, [keys.view(np.int64), holder_ids], _REQUEST_DTYPE, num_buckets
    )


def pack_partial_sums(
    holder_ids: np.ndarray, values: Sequence[np.ndarray], num_buckets: int
) -> dict:
    """Pack each holder's partial sums, one per value column, into ``LOOKUP_BLOCK_SCHEMA`` rows."""
    return _pack_lookup_blocks(
        _KNOWN_SUMS, [holder_ids, *values], _key_value_dtype(len(values)), num_buckets
    )


def lookup_and_sum(
    requests_df: DataFrame, lookup_df: DataFrame, num_buckets: int
) -> DataFrame:
    """Join requests to ``lookup_df`` by key, and sum each value column per ``holder`` (requester).

    ``requests_df`` contains blocks from ``pack_lookup_requests``; any from ``pack_partial_sums``
    are added to the totals. Each task loads one bucket of the lookup table at a time and streams
    the requests against it, so memory use doesn't grow with the number of requests. The resulting
    partial sums, at most one per request, are also packed into blocks and shuffled by holder.
    """
    value_cols = [name for name in lookup_df.columns if name != "key"]
    dtype = _key_value_dtype(len(value_cols))
    value_fields = dtype.names[1:]

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in combine_batches(
            [column.to_numpy() for column in batch.columns] for batch in batches
        ):
            yield pa.record_batch(
                _pack_lookup_blocks(_ENTRIES, columns, dtype, num_buckets)
            )

    def hash_join(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        index, lookup_values = pd.Index(np.zeros(0, np.int64)), [np.zeros(0)] * len(
            value_fields
        )
        for sort_key, chunks in groupby(
            _split_batches_by_group(batches), lambda chunk: chunk["turn"][0].as_py()
        ):
            if sort_key % len(_BLOCK_KINDS) == _ENTRIES:
                entries = unpack_blocks(pa.concat_tables(chunks), dtype)
                keys, *lookup_values = _sum_by_id(
                    *(entries[name] for name in dtype.names)
                )
                index = pd.Index(keys)
            elif sort_key % len(_BLOCK_KINDS) == _REQUESTS:
                for requests in (
                    unpack_blocks(chunk, _REQUEST_DTYPE) for chunk in chunks
                ):
                    row_indices = index.get_indexer(requests["key"])
                    matched = np.flatnonzero(row_indices >= 0)
                    row_indices = row_indices[matched]
                    yield requests["holder"][matched], *(
                        column[row_indices] for column in lookup_values
                    )
            else:
                for partial_sums in (unpack_blocks(chunk, dtype) for chunk in chunks):
                    yield tuple(partial_sums[name] for name in dtype.names)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for combined in combine_batches(
            _sum_by_id(*matches) for matches in hash_join(batches)
        ):
            sums = np.asarray(np.rec.fromarrays(_sum_by_id(*combined), dtype))
            yield pa.record_batch(
                pack_blocks(sums, sums["id"].view(np.uint64), num_buckets)
            )

    def merge_partial_sums(blocks: pa.Table) -> pa.Table:
        sums = unpack_blocks(blocks, dtype)
        return pa.table(
            _sum_by_id(*(sums[name] for name in dtype.names)), ["holder", *value_cols]
        )

    return (
        lookup_df.select("key", *value_cols)
        .mapInArrow(pack_entries, LOOKUP_BLOCK_SCHEMA)
        .unionByName(requests_df)
        .repartition(F.floor(F.col("turn") / len(_BLOCK_KINDS)))
        .sortWithinPartitions("turn")
        .mapInArrow(compute_partial_sums, BLOCK_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(
            merge_partial_sums,
            ", ".join(["holder bigint", *(f"{name} double" for name in value_cols)]),
        )
    )


def _key_value_dtype(num_values: int) -> np.dtype:
    """Return the structured dtype for an ID (a key or a holder) and its values."""
    return np.dtype(
        [("id", "<i8"), *((f"value_{n}", "<f8") for n in range(num_values))]
    )


def _pack_lookup_blocks(
    kind: int, columns: Sequence[np.ndarray], dtype: np.dtype, num_buckets: int
) -> dict:
    """Pack columns into blocks of one kind, partitioned by the first column."""
    records = np.asarray(np.rec.fromarrays(columns, dtype))
    packed = pack_blocks(records, columns[0].view(np.uint64), num_buckets)
    return {
        "turn": len(_BLOCK_KINDS) * packed["bucket"] + kind,
        "block": packed["block"],
    }


def _sum_by_id(ids: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    group_indices, unique_ids = pd.factorize(ids)
    return [unique_ids, *(np.bincount(group_indices, column) for column in columns)]


def _split_batches_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        starts = np.flatnonzero(changes(batch["turn"].to_numpy()))
        yield from (
            pa.table(batch[start:end]) for start, end in pairwise([*starts, len(batch)])
        )
