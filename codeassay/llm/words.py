"""Vectorized tokenization, word hashing and n-gram hashing for batches of texts.

All separators are ASCII, so UTF-8 can be split as bytes.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from codeassay.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    parent_indices,
    ranges,
    sums,
)

# Inclusive byte ranges of word separators.
WHITESPACE = ((0x09, 0x0D), (0x20, 0x20))
NOT_LOWER_ALPHANUMERIC = ((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
LINE_FEED = ((0x0A, 0x0A),)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

# Number of unused bits in an 8-byte lane, indexed by the bytes remaining in the word.
_SPARE_BITS = np.arange(64, -1, -8).astype(np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= _FIRST_MULTIPLIER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MULTIPLIER
    values ^= values >> np.uint64(31)
    return values


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(left * _GOLDEN_GAMMA + right)


def ngram_hashes(
    hashes: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    """Combine word hashes into a hash of the ``length``-word n-gram at each of ``starts``."""
    gram_hashes = hashes[starts]
    for step in range(1, length):
        gram_hashes = chain(gram_hashes, hashes[step:][starts])
    return gram_hashes


def in_ranges(data: np.ndarray, byte_ranges: tuple) -> np.ndarray:
    """Return a mask of the bytes that fall in any of the inclusive ranges."""
    mask = np.zeros(len(data), bool)
    for low, high in byte_ranges:
        mask |= data - np.uint8(low) <= high - low
    return mask


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed across the whole batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte ``text_offsets[t]`` and at
    word ``offsets[t]``.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: tuple = WHITESPACE, lower: bool = False
    ) -> "Words":
        """Split texts on runs of ``separators``, optionally lower-casing ASCII letters first."""
        data, text_offsets = from_binary(pc.ascii_lower(texts) if lower else texts)
        in_word = ~in_ranges(data, separators)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return parent_indices(self.counts)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return ranges(0, self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.counts, self.counts) - self.positions

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word from its 8-byte lanes. Most words fit in one lane."""
        sizes = self.ends - self.starts
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        keys = mix64(np.arange(1, (sizes.max(initial=0) >> 3) + 2, dtype=np.uint64))

        def hash_lanes(
            starts: np.ndarray, bytes_left: np.ndarray, keys: np.ndarray
        ) -> np.ndarray:
            values = uint64_view[starts]
            values <<= _SPARE_BITS.take(bytes_left, mode="clip")
            values ^= keys
            return mix64(values)

        hash_sums = hash_lanes(self.starts, sizes, keys[:1])
        long_words = np.flatnonzero(sizes > 8)
        n_extra_lanes = (sizes[long_words] - 1) >> 3
        word_idx = np.repeat(long_words, n_extra_lanes)
        lane_idx = ranges(1, n_extra_lanes)
        offsets = lane_idx << 3
        tail_hashes = hash_lanes(
            self.starts[word_idx] + offsets, sizes[word_idx] - offsets, keys[lane_idx]
        )
        np.add.at(hash_sums, word_idx, tail_hashes)
        return chain(hash_sums, sizes.view(np.uint64))

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words as one byte string, each followed by a space, and their offsets."""
        sizes = self.ends - self.starts + 1
        offsets = lengths_to_offsets(sizes)
        buffer = np.append(self.data, np.uint8(0))[ranges(self.starts, sizes)]
        buffer[offsets[1:] - 1] = ord(" ")
        return buffer.tobytes(), offsets
