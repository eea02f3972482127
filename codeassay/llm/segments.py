"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """A half-open range ``start:end`` and the sum of its scores."""

    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    start: int
    end: int
    before: float
    after: float
    # Index of the nearest earlier candidate that starts at a lower prefix sum.
    lower: int


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal scoring segments, ordered by position.

    These are the highest-scoring segment and, recursively, the highest-scoring segments to its
    left and right. Every non-empty prefix and suffix of a segment has a positive sum.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive_idx = np.flatnonzero(scores > 0)
    stack: list[_Candidate] = []
    for i, before, after in zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].data,
        prefix_sums[positive_idx + 1].data,
    ):
        start, prev_idx = i, len(stack) - 1
        while True:
            while prev_idx >= 0 and stack[prev_idx].before >= before:
                prev_idx = stack[prev_idx].lower
            if prev_idx < 0 or stack[prev_idx].after >= after:
                break
            start, _, before, _, lower_idx = stack[prev_idx]
            del stack[prev_idx:]
            prev_idx = lower_idx
        stack.append(_Candidate(start, i + 1, before, after, prev_idx))
    return [
        Segment(entry.start, entry.end, entry.after - entry.before) for entry in stack
    ]


def segments_by_text(
    scores: np.ndarray, offsets: np.ndarray
) -> Iterator[list[Segment]]:
    """Yield the maximal segments of each text in a batch."""
    return (
        maximal_segments(scores[start:end]) for start, end in zip(offsets, offsets[1:])
    )
