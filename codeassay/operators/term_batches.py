"""Vectorised term counting for passes over the full training corpus.

Produces the same terms as ``functions.terms``. That expression costs a regex match and several
string allocations per word; here each task tokenises a few megabytes of code into one Arrow array.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeassay.functions.terms import NOISE_PATTERNS
from codeassay.operators.syntax import chunk_by_size
from codeassay.session import ship_module_to_executors

ship_module_to_executors(__name__)

# Sentinel emitted once per file to count the files. Real terms are never empty.
ALL_FILES_TERM = ""

_CHUNK_BYTES = 4 * 1024 * 1024
_NOISE_REGEXES = [re.compile(pattern.encode()) for pattern in NOISE_PATTERNS]


def _strip_noise(code: bytes) -> bytes:
    for pattern in _NOISE_REGEXES:
        code = pattern.sub(b" ", code)
    return code


def _extract_words(files: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all files in order, and the index of the file each word came from."""
    texts = [_strip_noise(code) for code in files]
    chars = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    is_lower, is_upper, is_digit = (
        (low <= chars) & (chars <= high) for low, high in (b"az", b"AZ", b"09")
    )
    is_alnum = is_lower | is_upper | is_digit
    continues_token = is_alnum[:-1] & is_alnum[1:] & ~(is_lower[:-1] & is_upper[1:])
    starts = np.flatnonzero(is_alnum[1:] & ~continues_token) + 1
    lengths = np.flatnonzero(is_alnum[:-1] & ~continues_token) + 1 - starts
    offsets = np.append(0, np.cumsum(lengths))
    token_bytes = chars[is_alnum].tobytes().lower()
    tokens = pa.LargeStringArray.from_buffers(
        len(lengths), *map(pa.py_buffer, (offsets, token_bytes))
    )
    is_word = (lengths > 1) & ~is_digit[starts]
    file_ends = np.cumsum([len(text) + 1 for text in texts])
    return tokens.filter(is_word), np.searchsorted(file_ends, starts[is_word])


def _extract_terms(files: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return the output of ``_extract_words`` with bigrams appended. Bigrams never span files."""
    words, file_idx = _extract_words(files)
    bigram_starts = np.flatnonzero(file_idx[:-1] == file_idx[1:])
    separator = pa.scalar(" ", words.type)
    bigrams = pc.binary_join_element_wise(
        words.take(bigram_starts), words.take(bigram_starts + 1), separator
    )
    return pa.concat_arrays([words, bigrams]), np.concatenate(
        [file_idx, file_idx[bigram_starts]]
    )


def _count_batch_terms(files: list[bytes]) -> pa.RecordBatch:
    terms, file_idx = _extract_terms(files)
    terms = pa.concat_arrays(
        [terms, pa.array([ALL_FILES_TERM] * len(files), terms.type)]
    )
    file_idx = np.concatenate([file_idx, np.arange(len(files))])
    encoded = terms.dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    term_file_keys = np.sort(term_ids * len(files) + file_idx)
    distinct_terms_per_file = term_file_keys[
        np.diff(term_file_keys, prepend=-1) > 0
    ] // len(files)
    return pa.record_batch(
        {
            "term": encoded.dictionary.cast(pa.string()),
            "total_count": np.bincount(term_ids),
            "file_count": np.bincount(distinct_terms_per_file),
        }
    )


def count_terms(df: DataFrame) -> DataFrame:
    """Compute ``total_count`` and ``file_count`` for each term, including ``ALL_FILES_TERM``."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(
                _count_batch_terms, chunk_by_size(batch["code"], _CHUNK_BYTES)
            )

    return (
        df.select(F.col("code").cast("binary"))
        .mapInArrow(
            compute_partial_counts, "term string, total_count bigint, file_count bigint"
        )
        .groupBy("term")
        .agg(*(F.sum(column).alias(column) for column in ("total_count", "file_count")))
    )


def term_frequencies(code: Column, wanted: Sequence[str]) -> Column:
    """Return each ``wanted`` term's count as an array of doubles. ``code`` must be non-null."""

    @F.arrow_udf("array<double>")
    def compute_frequencies(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = pa.array(wanted, pa.large_string())
        vocab_size = len(wanted)
        for batch in batches:
            for files in chunk_by_size(batch, _CHUNK_BYTES):
                terms, file_idx = _extract_terms(files)
                term_ids = pc.index_in(terms, vocab).fill_null(-1).to_numpy()
                flat_idx = (file_idx * vocab_size + term_ids)[term_ids >= 0]
                size = len(files) * vocab_size
                counts = np.bincount(flat_idx, minlength=size).astype(np.float64)
                yield pa.ListArray.from_arrays(
                    np.arange(0, size + 1, vocab_size, np.int32), counts
                )

    return compute_frequencies(code.cast("binary"))
