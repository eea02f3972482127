"""Deduplicate passages across documents using difference-cover anchors, keeping the earliest copy.

A set of residues is a difference cover if every residue is the difference of two of them. For any
two positions, some common shift of less than one period puts both in the cover (Burkhardt and
Kärkkäinen, 2003). Two identical windows therefore share an anchor of ``window - period + 1`` words
at the same offset, which starts at a cover position in both documents.

1. Hash anchors at cover positions only, and shuffle them to find duplicates.
2. Extend each shared anchor left and right to the full windows that contain it. Group the windows
   by hash and compare each with the earliest document in its group, avoiding pairwise comparison.
3. Remove the words covered by the later windows.

Occurrences are shuffled in packed blocks, and the bucket count scales with the corpus. Each task
resolves duplicates locally and routes one representative of each by hash, so even a passage shared
by a third of the corpus doesn't become a hot key. Windows are treated as equal if their bucket and
a further 64 hash bits match, giving less than one false match per 30 trillion windows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeassay.llm.batches import (
    combine_batches,
    map_chunks,
    repartition_small_input,
    with_computed_columns,
)
from codeassay.llm.blocks import BLOCK_SCHEMA, pack_blocks, unpack_blocks
from codeassay.llm.documents import left_join_values, document_key, materialize_step
from codeassay.llm.ragged import (
    SPANS_TYPE,
    as_binary,
    spans_to_mask,
    from_lists,
    mask_to_spans,
    lengths_to_offsets,
    parent_indices,
    sums,
)
from codeassay.llm.words import Words, chain, ngram_hashes

# Approximate maximum number of occurrences per bucket.
BUCKET_ROWS = 1 << 20

# An occurrence record has a hash, the fields that identify its document, a position, and a
# ``settled`` flag that is set if the map task has already identified it as a duplicate.
_POSITION_FIELDS = [("position", "<i4"), ("settled", "?")]
_ANCHOR_DTYPE = np.dtype([("hash", "<u4"), ("holder", "<i8"), *_POSITION_FIELDS])
_WINDOW_DTYPE = np.dtype(
    [("hash", "<u8"), ("rank", "<i8"), ("text_hash", "<i8"), *_POSITION_FIELDS]
)
_BYTES_PER_WORD = 4


@dataclass(frozen=True)
class DifferenceCover:
    """Residues modulo ``period`` whose pairwise differences cover every residue."""

    period: int = 7
    residues: tuple[int, ...] = (0, 1, 3)

    def __post_init__(self) -> None:
        differences = {
            (a - b) % self.period for a in self.residues for b in self.residues
        }
        if len(differences) != self.period:
            raise ValueError(
                f"{self.residues} is no difference cover modulo {self.period}"
            )

    def holds(self, positions: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the positions that are in the cover."""
        in_cover = np.isin(np.arange(self.period), np.mod(self.residues, self.period))
        return in_cover[positions % self.period]


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, cover: DifferenceCover = DifferenceCover()
) -> DataFrame:
    """Remove from ``text`` every ``window``-word span that also occurs under a smaller ``doc_id``.

    Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (half-open word index
    ranges). Words are split on ASCII whitespace and matched on the input, without normalization.
    Retained words keep their trailing whitespace. Texts with nothing to remove, including nulls,
    are returned unchanged.

    Duplicates within a document, or between rows with the same ``doc_id``, are kept. A null
    ``doc_id`` sorts last. Longer windows allow sparser covers, such as
    ``DifferenceCover(31, (0, 1, 3, 8, 12, 18))`` for 50 words.
    """
    if window < cover.period:
        raise ValueError("the window must be at least as long as the cover's period")
    docs = repartition_small_input(docs)
    anchors = materialize_step(
        _find_shared_anchors(docs, window - cover.period + 1, cover), "anchors"
    )
    repeats = materialize_step(
        _find_repeated_windows(docs, anchors, window, cover.period), "repeats"
    )

    def remove_windows(texts: pa.Array, positions: pa.Array, is_null: pa.Array) -> dict:
        words = Words.of(texts)
        starts = _to_word_indices(words, positions)
        removed = spans_to_mask(len(words), starts, starts + window)
        return {
            "text": pc.if_else(is_null, None, _remove_words(words, removed)),
            "n_words": words.counts,
            "n_removed": sums(removed, words.offsets),
            "removed_spans": mask_to_spans(removed, words.offsets),
        }

    joined, positions_col = left_join_values(docs, repeats, document_key())
    schema = (
        f"text string, n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}"
    )
    return with_computed_columns(
        joined, remove_windows, schema, "text", positions_col, F.isnull("text")
    ).drop(positions_col)


def _find_shared_anchors(
    docs: DataFrame, length: int, cover: DifferenceCover
) -> DataFrame:
    """Return (holder, positions) for the anchors that occur more than once in the corpus.

    ``holder`` is the hash of the document key. A collision here only adds a candidate, so short
    hashes are sufficient for both anchors and documents.
    """

    def extract_anchors(texts: pa.Array, doc_hashes: pa.Array) -> tuple:
        words = Words.of(texts)
        starts = np.flatnonzero(
            cover.holds(words.positions) & (words.remaining >= length)
        )
        anchor_hashes = ngram_hashes(words.hashes(), starts, length)
        return (
            anchor_hashes,
            anchor_hashes,
            doc_hashes.to_numpy()[words.owners[starts]],
            words.positions[starts],
        )

    def is_shared(records: np.ndarray) -> np.ndarray:
        return pd.Series(records["hash"]).duplicated(keep=False).to_numpy()

    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    estimated_rows = text_bytes // _BYTES_PER_WORD * len(cover.residues) // cover.period
    texts = docs.select("text", F.xxhash64(document_key()))
    return _find_repeat_positions(
        texts, extract_anchors, _ANCHOR_DTYPE, is_shared, estimated_rows
    )


def _find_repeated_windows(
    docs: DataFrame, anchors: DataFrame, window: int, period: int
) -> DataFrame:
    """Return (key, positions) for the windows that also occur in a document with a smaller rank."""
    half_window = (window + 1) // 2

    def extract_windows(texts: pa.Array, keys: pa.Array, positions: pa.Array) -> tuple:
        words = Words.of(texts)
        anchor_starts = _to_word_indices(words, positions)
        earliest_starts = anchor_starts - np.minimum(
            words.positions[anchor_starts], period - 1
        )
        is_candidate = spans_to_mask(len(words), earliest_starts, anchor_starts + 1)
        starts = np.flatnonzero(is_candidate & (words.remaining >= window))
        head, tail = ngram_hashes(
            words.hashes(),
            np.stack([starts, starts + window - half_window]),
            half_window,
        )
        doc_keys = (field.to_numpy()[words.owners[starts]] for field in keys.flatten())
        return chain(tail, head), chain(head, tail), *doc_keys, words.positions[starts]

    def occurs_in_earlier_doc(records: np.ndarray) -> np.ndarray:
        group_ids, unique_hashes = pd.factorize(records["hash"])
        min_ranks = np.full(len(unique_hashes), np.iinfo(np.int64).max)
        np.minimum.at(min_ranks, group_ids, np.ascontiguousarray(records["rank"]))
        return records["rank"] > min_ranks[group_ids]

    estimated_rows = (
        anchors.agg(F.sum(F.array_size("positions"))).first()[0] or 0
    ) * period
    keyed_docs = docs.select("text", document_key().alias("key"))
    candidate_docs = keyed_docs.join(
        anchors, F.xxhash64("key") == F.col("holder")
    ).drop("holder")
    repeats = _find_repeat_positions(
        candidate_docs,
        extract_windows,
        _WINDOW_DTYPE,
        occurs_in_earlier_doc,
        estimated_rows,
    )
    return repeats.select(F.struct("rank", "text_hash").alias("key"), "positions")


def _find_repeat_positions(
    texts: DataFrame,
    extract_occurrences: Callable[..., tuple],
    record_dtype: np.dtype,
    is_repeat: Callable[[np.ndarray], np.ndarray],
    estimated_rows: int,
) -> DataFrame:
    """Shuffle occurrences by hash and return the positions of the duplicates in each document.

    ``extract_occurrences`` maps a chunk to bucket hashes followed by the ``record_dtype`` fields.
    ``is_repeat`` flags the duplicates in a set of records, first per task and then per bucket.
    """
    n_buckets = max(
        estimated_rows // BUCKET_ROWS + 1,
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    doc_fields = record_dtype.names[1 : -len(_POSITION_FIELDS)]
    result_dtype = np.dtype(
        [(name, record_dtype[name]) for name in (*doc_fields, "position")]
    )

    def partition_occurrences(chunks: Iterator[tuple]) -> Iterator[dict]:
        for bucket_hashes, *fields in combine_batches(
            extract_occurrences(*chunk) for chunk in chunks
        ):
            records = np.zeros(len(bucket_hashes), record_dtype)
            for name, values in zip(record_dtype.names, fields):
                records[name] = values
            records["settled"] = is_repeat(records)
            # Of the duplicates flagged locally, only the first per hash must be compared across
            # tasks. Spread the rest over the buckets to avoid skew.
            is_redundant = (
                records["settled"] & pd.Series(bucket_hashes).duplicated().to_numpy()
            )
            record_hashes = _hash_fields(records, result_dtype.names)
            yield _pack_occurrences(
                records,
                record_hashes,
                np.where(is_redundant, record_hashes, bucket_hashes),
                n_buckets,
            )

    def filter_repeats(blocks: pa.Table) -> pa.Table:
        records = unpack_blocks(blocks, record_dtype)
        repeats = records[list(result_dtype.names)][
            records["settled"] | is_repeat(records)
        ].astype(result_dtype)
        record_hashes = _hash_fields(repeats, result_dtype.names)
        doc_hashes = _hash_fields(repeats, doc_fields)
        return pa.table(
            _pack_occurrences(repeats, record_hashes, doc_hashes, n_buckets)
        )

    def collect_positions(blocks: pa.Table) -> pa.Table:
        repeats = unpack_blocks(blocks, result_dtype)
        by_doc = pa.table(
            {name: repeats[name] for name in result_dtype.names}
        ).group_by(doc_fields, False)
        position_lists = by_doc.aggregate([("position", "list")])
        return position_lists.rename_columns({"position_list": "positions"})

    schema = ", ".join(
        [*(f"{name} bigint" for name in doc_fields), "positions array<int>"]
    )
    return (
        map_chunks(texts, partition_occurrences, BLOCK_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(filter_repeats, BLOCK_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(collect_positions, schema)
    )


def _hash_fields(records: np.ndarray, fields: tuple[str, ...]) -> np.ndarray:
    return reduce(chain, (records[name].astype(np.uint64) for name in fields))


def _pack_occurrences(
    records: np.ndarray, own: np.ndarray, bucket_hashes: np.ndarray, n_buckets: int
) -> dict:
    """Deduplicate the records and pack them into one binary row per bucket.

    ``own`` is the deduplication key: a hash of each record's document and position.
    """
    return pack_blocks(
        records, bucket_hashes, n_buckets, ~pd.Series(own).duplicated().to_numpy()
    )


def _to_word_indices(words: Words, positions: pa.Array) -> np.ndarray:
    """Convert per-text word positions to word indices within the batch."""
    flat_positions, offsets = from_lists(positions)
    flat_positions = flat_positions.to_numpy()
    text_indices = parent_indices(np.diff(offsets))
    return (words.offsets[text_indices] + flat_positions)[
        flat_positions < words.counts[text_indices]
    ]


def _remove_words(words: Words, removed: np.ndarray) -> pa.Array:
    """Return the texts without the words flagged in ``removed`` or their trailing whitespace."""
    next_starts = np.append(words.starts[1:], len(words.data))[: len(words)]
    ends = np.minimum(
        next_starts[removed], words.text_offsets[words.owners[removed] + 1]
    )
    keep_mask = ~spans_to_mask(len(words.data), words.starts[removed], ends)
    return as_binary(
        words.data[keep_mask], lengths_to_offsets(sums(keep_mask, words.text_offsets))
    )
