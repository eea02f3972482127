"""Winnowing fingerprints (Schleimer, Wilkerson and Aiken, 2003) and seed-and-extend matching.

Only the minimum k-gram hash in each window of words is kept. Identical windows select the same
k-gram at the same offset, so texts that share a window always share a fingerprint.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from codeassay.llm.ragged import changes, spans_to_mask, ranges, chunk_ranges
from codeassay.llm.words import NOT_LOWER_ALPHANUMERIC, Words, chain, ngram_hashes

_FILTER_BITS = 22
_HIT_BATCH_SIZE = 1 << 18


def plain_words(texts: pa.Array) -> Words:
    """Tokenize texts, lower-casing ASCII letters and splitting on non-alphanumeric ASCII."""
    return Words.of(texts, NOT_LOWER_ALPHANUMERIC, lower=True)


@dataclass(frozen=True)
class Winnowing:
    """Selects hashes of ``gram`` words that detect every shared sequence of ``window`` words.

    About ``2 / (window - gram + 2)`` of the hashes are kept.
    """

    window: int = 10
    gram: int = 5

    def __post_init__(self) -> None:
        if not 1 <= self.gram <= self.window:
            raise ValueError(
                "a gram needs at least one word, and no more than the window has"
            )

    def fingerprints(
        self, words: Words, hashes: np.ndarray, window: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of the minimum k-gram in each sliding window.

        Ties go to the rightmost k-gram. ``window`` is less than ``self.window`` for short items.
        """
        gram_size = min(self.gram, window)
        n_windows = len(words) - window + 1
        if n_windows <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        gram_hashes = ngram_hashes(
            hashes, slice(0, len(words) - gram_size + 1), gram_size
        )
        min_hashes = gram_hashes[:n_windows].copy()
        offsets = np.zeros(n_windows, np.int32)
        for step in range(1, window - gram_size + 1):
            candidates = gram_hashes[step : step + n_windows]
            np.maximum(
                offsets, (candidates <= min_hashes) * np.int32(step), out=offsets
            )
            np.minimum(min_hashes, candidates, out=min_hashes)
        selected = (np.arange(n_windows) + offsets)[
            words.remaining[:n_windows] >= window
        ]
        selected = selected[changes(selected)]
        return selected, gram_hashes[selected] + np.uint64(window)

    def of_documents(
        self, words: Words, hashes: np.ndarray, window_sizes: Iterable[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprint documents at each window size used by the benchmark items."""
        return _concatenate(
            [self.fingerprints(words, hashes, window) for window in window_sizes]
        )

    def of_items(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprint each benchmark item at its own window size."""
        window_sizes, results = self.windows_of(words), []
        for window in np.unique(window_sizes[window_sizes > 0]).tolist():
            starts, fingerprints = self.fingerprints(words, hashes, window)
            uses_window = window_sizes[words.owners[starts]] == window
            results.append((starts[uses_window], fingerprints[uses_window]))
        return _concatenate(results)

    def extend(
        self, words: Words, hashes: np.ndarray, starts: np.ndarray, window: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each full window containing a k-gram at ``starts``."""
        lookback = np.minimum(words.positions[starts], max(window - self.gram, 0))
        is_candidate = spans_to_mask(len(words), starts - lookback, starts + 1)
        window_starts = np.flatnonzero(is_candidate & (words.remaining >= window))
        return window_starts, ngram_hashes(hashes, window_starts, window)

    def windows_of(self, items: Words) -> np.ndarray:
        """Return each item's window size: ``self.window``, capped at the item's word count."""
        return np.minimum(items.counts, self.window)


class ItemIndex:
    """A fingerprint index of benchmark items, with their word hashes for extending hits."""

    def __init__(self, texts: pa.Array, winnowing: Winnowing):
        words = plain_words(texts)
        hashes = words.hashes()
        starts, fingerprints = winnowing.of_items(words, hashes)
        self.winnowing = winnowing
        self.windows = winnowing.windows_of(words)
        self.lengths = np.unique(self.windows[self.windows > 0]).tolist()
        self.words, positions = _pad_hashes(
            words, hashes, starts, winnowing.window, filler=0
        )

        # Deduplicate fingerprints that repeat within an item with the same surrounding words.
        radius = winnowing.window - 1
        context_hashes = ngram_hashes(self.words, positions - radius, 2 * radius + 1)
        items = words.owners[starts]
        indices = np.unique(
            chain(context_hashes, items.view(np.uint64)), return_index=True
        )[1]
        indices = indices[np.argsort(fingerprints[indices])]
        self.prints = fingerprints[indices]
        self.places = positions[indices]
        self.items = items[indices]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[_filter_slots(self.prints)] = True

    def matches(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (starts, ends, items): spans of ``words`` covering all windows shared with items."""
        hashes = words.hashes()
        starts, fingerprints = self.winnowing.of_documents(words, hashes, self.lengths)
        is_candidate = self.filter[_filter_slots(fingerprints)]
        starts = starts[is_candidate]
        fingerprints = fingerprints[is_candidate]
        first_entries = np.searchsorted(self.prints, fingerprints)
        counts = (
            np.searchsorted(self.prints, fingerprints, side="right") - first_entries
        )
        doc_hashes, positions = _pad_hashes(
            words, hashes, starts, self.winnowing.window, filler=1
        )
        for low, high in chunk_ranges(counts, _HIT_BATCH_SIZE):
            hits = np.repeat(np.arange(low, high), counts[low:high])
            entries = ranges(first_entries[low:high], counts[low:high])
            doc_pos = positions[hits]
            item_pos = self.places[entries]
            items = self.items[entries]
            left = self._agreement(doc_hashes, doc_pos - 1, item_pos - 1, direction=-1)
            right = self._agreement(doc_hashes, doc_pos, item_pos, direction=1)
            is_match = left + right >= self.windows[items]
            yield (starts[hits] - left)[is_match], (starts[hits] + right)[
                is_match
            ], items[is_match]

    def _agreement(
        self,
        doc_hashes: np.ndarray,
        doc_pos: np.ndarray,
        item_pos: np.ndarray,
        direction: int,
    ) -> np.ndarray:
        """Count consecutive matching words, up to one window since each has its own fingerprint."""
        length = np.zeros(len(doc_pos), np.int64)
        still_matching = np.ones(len(doc_pos), bool)
        for step in range(0, direction * self.winnowing.window, direction):
            still_matching &= doc_hashes[doc_pos + step] == self.words[item_pos + step]
            length += still_matching
        return length


def _pad_hashes(
    words: Words, hashes: np.ndarray, starts: np.ndarray, pad_width: int, filler: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text's word hashes so matches stop at its boundaries, and remap ``starts``."""
    positions = np.arange(len(words)) + pad_width * (words.owners + 1)
    padded = np.full(len(words) + pad_width * len(words.offsets), filler, np.uint64)
    padded[positions] = hashes
    return padded, positions[starts]


def _filter_slots(fingerprints: np.ndarray) -> np.ndarray:
    return (fingerprints & np.uint64((1 << _FILTER_BITS) - 1)).view(np.int64)


def _concatenate(results: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    starts, fingerprints = zip(
        (np.zeros(0, np.int64), np.zeros(0, np.uint64)), *results
    )
    return np.concatenate(starts), np.concatenate(fingerprints)
