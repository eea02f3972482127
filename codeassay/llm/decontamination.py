"""Detect benchmark contamination in training documents using winnowing fingerprints.

Document fingerprints are joined with benchmark item fingerprints, and each match is extended word
by word. A benchmark within the size limit is indexed once and broadcast, so the corpus is scanned
once and never shuffled. A larger one uses a shuffle join, with the same result. In that case
matches are extended before the join with the items, so a phrase common to many documents and many
items does not cause a many-to-many join explosion.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeassay.llm.batches import (
    map_chunks,
    broadcast_model,
    repartition_small_input,
    with_computed_columns,
)
from codeassay.llm.documents import (
    left_join_values,
    document_key,
    filter_by_computed,
    salt_column,
    materialize_step,
)
from codeassay.llm.lookup import KeyFilter
from codeassay.llm.ragged import (
    SPANS_TYPE,
    as_lists,
    spans_to_mask,
    from_lists,
    mask_to_spans,
    sums,
)
from codeassay.llm.winnowing import ItemIndex, Winnowing, plain_words
from codeassay.llm.words import Words, ngram_hashes, mix64

# The index is about three times the size of the benchmark text.
MAX_BROADCAST_BYTES = 16 << 20

_BYTES_PER_ITEM = 64
# The fingerprint filter for a large benchmark takes 16 MB.
_FILTER_BITS = 27


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    winnowing: Winnowing = Winnowing(),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated``.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``winnowing.window`` consecutive words
    of an item, or the entire item if shorter, ignoring ASCII case and punctuation. A document word
    counts as a hit if it falls within any occurrence of a window. ``hit_spans`` are half-open word
    index ranges, and ``item_ids`` is sorted and deduplicated.

    Null texts are treated as empty on both sides. Rows with the same ``item_id`` count as one item.
    An item with a null id still matches, but is omitted from ``item_ids``. An empty benchmark flags
    no documents.
    """
    items = benchmark.select("item_id", F.make_valid_utf8("text").alias("text")).where(
        "text != ''"
    )
    schema = f"n_words bigint, n_hit bigint, hit_spans {SPANS_TYPE}, item_ids array<{_item_id_type(items)}>"
    size_bytes = (
        items.agg(F.sum(F.octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 0
    )
    match_fn = (
        _match_by_broadcast if size_bytes <= max_broadcast_bytes else _match_by_shuffle
    )
    return match_fn(
        repartition_small_input(docs), items, winnowing, schema
    ).withColumns(
        {
            "item_ids": F.sort_array(F.array_distinct(F.array_compact("item_ids"))),
            "contaminated": F.col("n_hit") > 0,
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Drop documents that contain any benchmark window, leaving the other rows unchanged."""
    return filter_by_computed(
        docs,
        lambda df: find_contamination(df, benchmark, winnowing),
        ~F.col("contaminated"),
    )


def find_shared_windows(
    docs: DataFrame, items: DataFrame, winnowing: Winnowing
) -> DataFrame:
    """Return (holder, start, end, item_id) for each occurrence of an item window in a document.

    ``holder`` is the hash of the document key. Only fingerprints that pass the benchmark's
    fingerprint filter are extended and shuffled. The join is salted to avoid skew from windows that
    occur in many documents.
    """
    item_windows = materialize_step(_item_windows(items, winnowing), "item-windows")
    lengths = [row.length for row in item_windows.select("length").distinct().collect()]
    fingerprint_filter = broadcast_model(
        docs.sparkSession, _build_fingerprint_filter(items, winnowing)
    )

    def extend_hits(chunks: Iterator[tuple]) -> Iterator[dict]:
        for texts, doc_hashes in chunks:
            words = plain_words(texts)
            hashes = words.hashes()
            for length in lengths:
                starts, fingerprints = winnowing.fingerprints(words, hashes, length)
                hits = starts[fingerprint_filter.value.may_hold(mix64(fingerprints))]
                window_starts, window_hashes = winnowing.extend(
                    words, hashes, hits, length
                )
                yield {
                    "passage": window_hashes.view(np.int64),
                    "holder": doc_hashes.take(words.owners[window_starts]),
                    "start": words.positions[window_starts],
                }

    texts = docs.select("text", F.xxhash64(document_key()))
    doc_windows = map_chunks(
        texts, extend_hits, "passage bigint, holder bigint, start int"
    )
    doc_windows = materialize_step(
        doc_windows.distinct().withColumn("salt", salt_column("holder")),
        "document-windows",
    )
    item_windows = (
        doc_windows.select("passage", "salt").distinct().join(item_windows, "passage")
    )
    end = (F.col("start") + F.col("length")).alias("end")
    return doc_windows.join(item_windows, ["passage", "salt"]).select(
        "holder", "start", end, "item_id"
    )


def _match_by_broadcast(
    docs: DataFrame, items: DataFrame, winnowing: Winnowing, schema: str
) -> DataFrame:
    item_ids, texts = (column.combine_chunks() for column in items.toArrow().columns)
    index_bc = broadcast_model(
        docs.sparkSession, (ItemIndex(texts, winnowing), item_ids)
    )
    return with_computed_columns(
        docs, lambda texts: _match_texts(texts, *index_bc.value), schema
    )


def _match_by_shuffle(
    docs: DataFrame, items: DataFrame, winnowing: Winnowing, schema: str
) -> DataFrame:
    """Match with a shuffle join, attaching only each document's own matched spans and item ids."""
    spans = F.collect_set(F.struct("start", "end")).alias("places")
    matches = F.struct(spans, F.collect_set("item_id").alias("item_ids"))
    doc_matches = (
        find_shared_windows(docs, items, winnowing).groupBy("holder").agg(matches)
    )

    def compute_hits(texts: pa.Array, spans: pa.Array, item_ids: pa.Array) -> dict:
        words, (windows, offsets) = plain_words(texts), from_lists(spans)
        doc_starts = np.repeat(words.offsets[:-1], np.diff(offsets))
        hit_mask = spans_to_mask(
            len(words), *(doc_starts + bound.to_numpy() for bound in windows.flatten())
        )
        return _summarize_matches(words, hit_mask, as_lists(*from_lists(item_ids)))

    joined, match_col = left_join_values(
        docs, materialize_step(doc_matches, "hits"), F.xxhash64(document_key())
    )
    return with_computed_columns(
        joined, compute_hits, schema, "text", match_col.places, match_col.item_ids
    ).drop(match_col)


def _build_fingerprint_filter(items: DataFrame, winnowing: Winnowing) -> KeyFilter:
    """Build a membership filter of item fingerprints, rehashed because minima are not uniform."""

    def compute_fingerprints(chunks: Iterator[tuple]) -> Iterator[dict]:
        for (texts,) in chunks:
            words = plain_words(texts)
            yield {
                "key": mix64(winnowing.of_items(words, words.hashes())[1]).view(
                    np.int64
                )
            }

    keys = map_chunks(items.select("text"), compute_fingerprints, "key bigint")
    return KeyFilter.empty(_FILTER_BITS).with_keys(keys)


def _item_windows(items: DataFrame, winnowing: Winnowing) -> DataFrame:
    """Return distinct (passage, length, item_id) rows, where ``passage`` is a window's hash."""

    def hash_windows(chunks: Iterator[tuple]) -> Iterator[dict]:
        for texts, item_ids in chunks:
            words = plain_words(texts)
            hashes = words.hashes()
            lengths = winnowing.windows_of(words)[words.owners]
            for length in np.unique(lengths).tolist():
                window_starts = np.flatnonzero(
                    (lengths == length) & (words.remaining >= length)
                )
                yield {
                    "passage": ngram_hashes(hashes, window_starts, length).view(
                        np.int64
                    ),
                    "length": lengths[window_starts],
                    "item_id": item_ids.take(words.owners[window_starts]),
                }

    schema = f"passage bigint, length int, item_id {_item_id_type(items)}"
    return map_chunks(items.select("text", "item_id"), hash_windows, schema).distinct()


def _item_id_type(items: DataFrame) -> str:
    return items.schema["item_id"].dataType.simpleString()


def _match_texts(texts: pa.Array, index: ItemIndex, item_ids: pa.Array) -> dict:
    words = plain_words(texts)
    hit_mask = np.zeros(len(words), bool)
    pair_keys = np.zeros(0, np.int64)
    stride = max(len(item_ids), 1)
    for starts, ends, item_indices in index.matches(words):
        hit_mask |= spans_to_mask(len(words), starts, ends)
        pair_keys = np.union1d(pair_keys, words.owners[starts] * stride + item_indices)
    doc_indices, item_indices = np.divmod(pair_keys, stride)
    offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
    return _summarize_matches(
        words, hit_mask, as_lists(item_ids.take(item_indices), offsets)
    )


def _summarize_matches(words: Words, hit_mask: np.ndarray, item_ids: pa.Array) -> dict:
    return {
        "n_words": words.counts,
        "n_hit": sums(hit_mask, words.offsets),
        "hit_spans": mask_to_spans(hit_mask, words.offsets),
        "item_ids": item_ids,
    }
