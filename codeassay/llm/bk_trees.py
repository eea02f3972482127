"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), built and searched in bulk."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from codeassay.llm.ragged import ranges

_NUM_DISTANCES = 65
_FRONTIER_ROWS = 1 << 17
# Entry d is the bitmask for edges 1 .. d.
_EDGE_MASKS = np.array(
    [(1 << distance) - 1 for distance in range(_NUM_DISTANCES)], np.uint64
)


@dataclass(frozen=True)
class BKForest:
    """A forest of BK-trees with nodes in level order. Node ``t`` is the root of tree ``t``.

    Children are keyed by Hamming distance to their parent: bit ``d - 1`` of ``edges`` marks a
    child at distance ``d``. They are stored contiguously from ``first_child``, in distance order.
    """

    values: np.ndarray
    edges: np.ndarray
    first_child: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray, trees: np.ndarray) -> "BKForest":
        """Insert each fingerprint into its tree. Tree IDs must be consecutive, starting at 0."""
        values = np.zeros(len(fingerprints), np.uint64)
        edges = np.zeros(len(fingerprints), np.uint64)
        first_child = np.full(len(fingerprints), len(fingerprints))
        # A slot is a node's insertion point: initially a root, then an edge (parent, distance).
        pending, slots, num_nodes = fingerprints, trees, 0
        while len(pending):
            unique_slots, first_indices, inverse = np.unique(
                slots, return_index=True, return_inverse=True
            )
            nodes = np.arange(num_nodes, num_nodes + len(unique_slots))
            values[nodes] = pending[first_indices]
            if num_nodes:
                parents, distances = np.divmod(unique_slots, _NUM_DISTANCES)
                np.add.at(
                    edges, parents, np.uint64(1) << (distances - 1).astype(np.uint64)
                )
                np.minimum.at(first_child, parents, nodes)
            distances = np.bitwise_count(pending ^ values[nodes[inverse]])
            slots = (nodes[inverse] * _NUM_DISTANCES + distances)[distances > 0]
            pending = pending[distances > 0]
            num_nodes = num_nodes + len(unique_slots)
        return cls(values[:num_nodes], edges[:num_nodes], first_child[:num_nodes])

    def search(
        self, queries: np.ndarray, trees: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query indices, nodes) for all nodes within ``radius`` of a query in its tree.

        By the triangle inequality, a query at distance ``d`` from a node need only follow the edges
        ``d - radius .. d + radius``. The frontier is processed in chunks to bound memory use.
        """
        frontiers = [(np.arange(len(queries)), trees)]
        while frontiers:
            query_indices, nodes = frontiers.pop()
            if len(query_indices) > _FRONTIER_ROWS:
                frontiers.append(
                    (query_indices[_FRONTIER_ROWS:], nodes[_FRONTIER_ROWS:])
                )
                query_indices = query_indices[:_FRONTIER_ROWS]
                nodes = nodes[:_FRONTIER_ROWS]
            distances = np.bitwise_count(
                queries[query_indices] ^ self.values[nodes]
            ).astype(np.int64)
            if (within_radius := distances <= radius).any():
                yield query_indices[within_radius], nodes[within_radius]
            edges = self.edges[nodes]
            skip_counts = _count_edges_up_to(edges, distances - radius - 1)
            if (
                visit_counts := _count_edges_up_to(edges, distances + radius)
                - skip_counts
            ).any():
                children = ranges(self.first_child[nodes] + skip_counts, visit_counts)
                frontiers.append((np.repeat(query_indices, visit_counts), children))


def _count_edges_up_to(edges: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """Count each node's children up to and including the given distance."""
    return np.bitwise_count(edges & _EDGE_MASKS.take(distances, mode="clip"))
