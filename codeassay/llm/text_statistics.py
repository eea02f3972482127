"""Compute text quality statistics: word lengths, symbols, capitalization and repetition."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeassay.llm.batches import with_computed_columns
from codeassay.llm.ragged import spans_to_mask, sums
from codeassay.llm.words import LINE_FEED, Words, chain, ngram_hashes, in_ranges

SYMBOLS = b"#*$%&|<>"
PUNCTUATION = b"!,.:;?"
PHRASE_WORDS = 3

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_punctuation",
    "n_short_words",
)

# Maps each ratio to its (numerator, denominator) columns.
RATIOS = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "punctuation_per_word": ("n_punctuation", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "short_word_share": ("n_short_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add counts over the full text and the ``RATIOS`` derived from them. All are 0 for null text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. A short word
    has at most three bytes. Lines are split on line feeds, ignoring blank lines; ``n_dup_lines``
    counts those that duplicate an earlier line. ``n_repeat_words`` counts the words in trigrams
    that occur more than once. Only ASCII capitals and digits are counted.
    """
    with_counts = with_computed_columns(
        docs, _compute_counts, ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    )
    return with_counts.withColumns(
        {
            name: F.coalesce(F.try_divide(*operands), F.lit(0.0))
            for name, operands in RATIOS.items()
        }
    )


def _compute_counts(texts: pa.Array) -> dict:
    words = Words.of(texts)
    lines = Words.of(texts, LINE_FEED)

    def count_bytes(*byte_ranges: tuple[int, int]) -> np.ndarray:
        byte_indices = np.flatnonzero(in_ranges(words.data, byte_ranges))
        return np.diff(np.searchsorted(byte_indices, words.text_offsets))

    word_lengths = words.ends - words.starts
    has_word = (
        np.diff(np.searchsorted(words.starts, [lines.starts, lines.ends]), axis=0)[0]
        > 0
    )
    is_duplicate_line = _mark_duplicates(lines.hashes(), lines.owners, keep="first")
    starts = np.flatnonzero(words.remaining >= PHRASE_WORDS)
    phrase_hashes = ngram_hashes(words.hashes(), starts, PHRASE_WORDS)
    repeat_starts = starts[
        _mark_duplicates(phrase_hashes, words.owners[starts], keep=False)
    ]
    repeat_mask = spans_to_mask(len(words), repeat_starts, repeat_starts + PHRASE_WORDS)
    continuation_bytes = count_bytes((0x80, 0xBF))
    return {
        "n_words": words.counts,
        "word_chars": sums(word_lengths, words.offsets) - continuation_bytes,
        "n_symbols": count_bytes(*zip(SYMBOLS, SYMBOLS)),
        "n_dup_lines": sums(has_word & is_duplicate_line, lines.offsets),
        "n_repeat_words": sums(repeat_mask, words.offsets),
        "n_lines": sums(has_word, lines.offsets),
        "n_capitals": count_bytes(tuple(b"AZ")),
        "n_digits": count_bytes(tuple(b"09")),
        "n_punctuation": count_bytes(*zip(PUNCTUATION, PUNCTUATION)),
        "n_short_words": sums(word_lengths <= 3, words.offsets),
    }


def _mark_duplicates(
    hashes: np.ndarray, text_indices: np.ndarray, keep: str | bool
) -> np.ndarray:
    """Flag duplicate hashes within each text. ``keep`` is passed to ``pd.Series.duplicated``."""
    return (
        pd.Series(chain(hashes, text_indices.view(np.uint64)))
        .duplicated(keep)
        .to_numpy()
    )
