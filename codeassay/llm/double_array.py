"""A double-array trie over byte strings (Aoe, 1989), with vectorized prefix search."""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

# Sentinel that separates texts. No key contains it, so it terminates every traversal.
STOP = 256


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie where state ``s`` transitions on byte ``b`` to ``t = base[s] + b`` if ``check[t] == s``.

    The root is state 0. ``value[t]`` is the value of the key ending at ``t``, or -1 if none does.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build the trie, assigning each state the first base where all child slots are free."""
        bases, parents, values = {}, {}, {}
        occupied, search_from = bytearray([1]), 1
        stack = [(0, 0, sorted(entries))]
        while stack:
            state, depth, keys = stack.pop()
            branches = defaultdict(list)
            for key in keys:
                if len(key) == depth:
                    values[state] = entries[key]
                else:
                    branches[key[depth]].append(key)
            if not branches:
                continue
            bases[state] = base = _claim_slots(occupied, list(branches), search_from)
            search_from = max(search_from, base - STOP)
            for byte, child_keys in branches.items():
                parents[base + byte] = state
                stack.append((base + byte, depth + 1, child_keys))
        size = max(bases.values(), default=0) + STOP + 1
        return cls(
            _to_dense_array(bases, size, 0),
            _to_dense_array(parents, size, -1),
            _to_dense_array(values, size, -1),
        )

    def matches(self, symbols: np.ndarray, starts: np.ndarray) -> Iterator[tuple]:
        """Yield (length, starts, values) for the keys that match at ``starts``, shortest first.

        ``symbols`` contains byte values and must end with ``STOP``.
        """
        states = np.zeros(len(starts), np.int64)
        length = 0
        while len(starts):
            next_states = self.base[states] + symbols[length:][starts]
            active = np.flatnonzero(self.check[next_states] == states)
            starts = starts[active]
            states = next_states[active]
            length = length + 1
            values = self.value[states]
            matched = np.flatnonzero(values >= 0)
            yield length, starts[matched], values[matched]


def _claim_slots(occupied: bytearray, labels: list[int], search_from: int) -> int:
    """Find a base where the slots for the sorted ``labels`` are free, and mark them occupied."""
    slot = max(search_from, labels[0])
    while True:
        occupied.extend(bytes(max(slot + 2 * STOP - len(occupied), 0)))
        base = slot - labels[0]
        if not any(occupied[base + label] for label in labels):
            break
        slot = (
            next_free
            if (next_free := occupied.find(0, slot + 1)) >= 0
            else len(occupied)
        )
    for label in labels:
        occupied[base + label] = 1
    return base


def _to_dense_array(entries: dict[int, int], size: int, fill_value: int) -> np.ndarray:
    array = np.full(size, fill_value)
    array[list(entries)] = list(entries.values())
    return array
