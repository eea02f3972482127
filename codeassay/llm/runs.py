"""Extract token n-grams from batches of texts and count them across a corpus.

A text is tokenized into ASCII-lowercased words followed by an end token, which also precedes the
first word. An n-gram's *context* is the n-gram without its last token, and its *suffix* is the
n-gram without its first. Tokens and n-grams are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeassay.llm.batches import combine_batches, map_chunks
from codeassay.llm.blocks import BLOCK_SCHEMA, pack_blocks, unpack_blocks
from codeassay.llm.lookup import KeyFilter
from codeassay.llm.ragged import as_lists, lengths_to_offsets
from codeassay.llm.words import Words, chain

# Chunk sizes, in bytes and tokens, that keep all of a chunk's n-gram keys in the CPU cache.
SCAN_BYTES = 1 << 18
_SCAN_TOKENS = 1 << 15

# Approximate maximum number of tokens whose n-grams go to one shuffle bucket.
BUCKET_TOKENS = 1 << 20

# An n-gram count record is three times the size of a word, so each pass shuffles only this many
# n-grams per token.
_NGRAMS_PER_TOKEN = 0.35
_PASS_BITS = 0xFF
_END_TOKEN = np.uint64(1)
_BLOCK_TOKENS = 1 << 21
_TOKEN_BLOCK_SCHEMA = (
    "keys array<bigint>, counts array<bigint>, size bigint, codes binary"
)
_CODE_DTYPE = np.dtype("<u4")
_NGRAM_COUNT_DTYPE = np.dtype([("context", "<u8"), ("suffix", "<u8"), ("n", "<u4")])


def tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the tokens of all texts, and each text's offset into it."""
    words = Words.of(texts, lower=True)
    return np.insert(words.hashes(), words.offsets[1:], _END_TOKEN), lengths_to_offsets(
        words.counts + 1
    )


def prepend_end_token(tokens: np.ndarray) -> np.ndarray:
    """Prepend an end token so that every text, including the first, is preceded by one."""
    return np.concatenate([[_END_TOKEN], tokens])


def iter_ngram_keys(tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n = 1, 2, ..., yield each position's n-gram key and whether it lies within one text.

    An n-gram's context is the (n-1)-gram at the same position; its suffix is the one at the next.
    """
    keys = tokens
    within_text = np.ones(len(tokens), bool)
    yield keys, within_text
    can_extend = within_text[1:]
    while True:
        keys = chain(keys[:-1], keys[1:])
        within_text = within_text[1:] & can_extend
        yield keys, within_text
        can_extend = tokens[1 : len(keys)] != _END_TOKEN


def assign_pass[Keys: (np.ndarray, Column)](keys: Keys, n_passes: int) -> Keys:
    """Assign each key to a pass, for jobs that run several passes to limit scratch disk usage."""
    low_bits = (
        keys.bitwiseAND(_PASS_BITS)
        if isinstance(keys, Column)
        else keys.astype(np.uint8)
    )
    return low_bits % n_passes


def bucket_count(spark: SparkSession, n_tokens: int) -> int:
    """Return the number of buckets needed to shuffle one n-gram per token."""
    return max(n_tokens // BUCKET_TOKENS + 1, spark.sparkContext.defaultParallelism)


def build_token_blocks(texts: DataFrame) -> DataFrame:
    """Dictionary-encode the texts at about two bytes per token, for jobs that scan them repeatedly.

    Each row is a block of whole texts: its distinct token ``keys`` by descending frequency, their
    ``counts``, and compressed ``codes`` that index into the keys for each of its ``size`` tokens.
    """

    def encode(chunks: Iterator[tuple]) -> Iterator[dict]:
        for (tokens,) in combine_batches(
            (tokenize_texts(texts)[:1] for (texts,) in chunks), _BLOCK_TOKENS
        ):
            group_ids, keys = pd.factorize(
                tokens.view(np.int64), size_hint=_SCAN_TOKENS
            )
            counts = np.bincount(group_ids)
            order = np.argsort(-counts)
            codes = np.argsort(order).astype(_CODE_DTYPE)[group_ids]
            # Split into byte planes: the high bytes are mostly zero and compress best together.
            planes = codes.view(np.uint8).reshape(-1, _CODE_DTYPE.itemsize).T.tobytes()
            yield {
                "keys": as_lists(keys[order], [0, len(keys)]),
                "counts": as_lists(counts[order], [0, len(keys)]),
                "size": [len(codes)],
                "codes": [pa.compress(planes, "zstd", asbytes=True)],
            }

    return map_chunks(texts, encode, _TOKEN_BLOCK_SCHEMA, SCAN_BYTES)


def _iter_token_chunks(
    batches: Iterator[pa.RecordBatch], overlap: int
) -> Iterator[np.ndarray]:
    """Decode (keys, size, codes) blocks into small token chunks that overlap within a block."""
    for keys, size, packed in (row for batch in batches for row in zip(*batch.columns)):
        codes = np.empty(size.as_py(), _CODE_DTYPE)
        planes = np.frombuffer(
            pa.decompress(packed.as_buffer(), codes.nbytes, "zstd"), np.uint8
        )
        for byte_index, plane in enumerate(planes.reshape(_CODE_DTYPE.itemsize, -1)):
            codes.view(np.uint8)[byte_index :: _CODE_DTYPE.itemsize] = plane
        # A block's last token is an end token, which must also precede its first text.
        codes = np.concatenate([codes[-1:], codes])
        keys = keys.values.to_numpy().view(np.uint64)
        for start in range(0, len(codes) - overlap, _SCAN_TOKENS):
            yield keys.take(codes[start : start + _SCAN_TOKENS + overlap])


def count_tokens(blocks: DataFrame) -> DataFrame:
    """Return (key, n) token counts from the output of ``build_token_blocks``.

    Counts are pre-aggregated per block, so frequent tokens don't become hot keys.
    """
    block_counts = blocks.select(F.inline(F.arrays_zip("keys", "counts"))).toDF(
        "key", "n"
    )
    return block_counts.groupBy("key").agg(F.sum("n").alias("n"))


def find_frequent_ngrams(
    tokens: DataFrame,
    length: int,
    min_count: int,
    ngram_filter: Broadcast,
    max_candidates: int,
    n_tokens: int,
) -> Iterator[DataFrame]:
    """Find the n-grams of ``length`` tokens that occur at least ``min_count`` times.

    ``tokens`` is the output of ``build_token_blocks``, and ``ngram_filter`` is a membership filter
    of all shorter frequent n-grams. ``max_candidates`` is the number of occurrences of frequent
    (n-1)-grams among the ``n_tokens`` tokens. It bounds the candidates because an n-gram can only
    be frequent if its context and suffix are. Tasks pre-aggregate their counts to avoid hot keys.

    Yields one (key, context, suffix, n) DataFrame per pass, to be materialized sequentially.
    """
    n_passes = (
        math.ceil(max_candidates / (_NGRAMS_PER_TOKEN * n_tokens))
        if max_candidates
        else 1
    )
    n_buckets = bucket_count(tokens.sparkSession, max_candidates // n_passes)

    def find_candidates(chunk: np.ndarray, pass_id: int) -> tuple:
        (subgrams, _), (keys, within_text) = islice(
            iter_ngram_keys(chunk), length - 2, length
        )
        indices = np.flatnonzero(within_text & (assign_pass(keys, n_passes) == pass_id))
        for subgram_keys in (subgrams, subgrams[1:]):
            indices = indices.compress(
                ngram_filter.value.may_hold(subgram_keys[indices])
            )
        return keys[indices], subgrams[indices], subgrams[1:][indices]

    def pre_aggregate(
        pass_id: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        candidates = (
            find_candidates(chunk, pass_id)
            for chunk in _iter_token_chunks(batches, length - 1)
        )
        for keys, contexts, suffixes in combine_batches(candidates):
            keys, indices, counts = _sum_counts_by_key(keys)
            records = np.rec.fromarrays(
                [contexts[indices], suffixes[indices], counts], _NGRAM_COUNT_DTYPE
            )
            yield pa.record_batch(pack_blocks(np.asarray(records), keys, n_buckets))

    def merge_counts(blocks: pa.Table) -> pa.Table:
        records = unpack_blocks(blocks, _NGRAM_COUNT_DTYPE)
        keys, indices, counts = _sum_counts_by_key(
            chain(records["context"], records["suffix"]), records["n"]
        )
        is_frequent = counts >= min_count
        subgrams = {
            name: records[name][indices[is_frequent]] for name in ("context", "suffix")
        }
        columns = {"key": keys[is_frequent], **subgrams, "n": counts[is_frequent]}
        return pa.table(
            {name: values.astype(np.int64) for name, values in columns.items()}
        )

    encoded_df = tokens.select("keys", "size", "codes")
    for pass_id in range(n_passes):
        grouped = encoded_df.mapInArrow(
            partial(pre_aggregate, pass_id), BLOCK_SCHEMA
        ).groupBy("bucket")
        yield grouped.applyInArrow(
            merge_counts, "key bigint, context bigint, suffix bigint, n bigint"
        )


def _sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the distinct keys, the index of one occurrence of each, and their total counts."""
    group_ids, distinct_keys = pd.factorize(keys)
    indices = np.empty(len(distinct_keys), np.int64)
    indices[group_ids] = np.arange(len(keys))
    return distinct_keys, indices, np.bincount(group_ids, counts)
