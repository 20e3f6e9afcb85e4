"""A forest of BK-trees (Burkhard and Keller, 1973) over 64-bit fingerprints, stored in flat arrays.

Each edge is labelled with the Hamming distance from the parent to every node in the child's subtree. By the
triangle inequality, a query at distance `d` from a node can only match in the subtrees labelled `d - radius` to
`d + radius`. Construction and search both proceed level by level, vectorised across trees and queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from citelake.llm.blocks import concat_ranges

_MAX_DISTANCE = 64
_QUERY_BATCH_SIZE = 2048


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def _edge_key(parents: np.ndarray, distances: np.ndarray) -> np.ndarray:
    return parents * (_MAX_DISTANCE + 1) + distances


@dataclass(frozen=True)
class BKForest:
    """Node `i` stores `values[i]`, at Hamming distance `distances[i]` from node `parents[i]`. A root is its own parent."""

    values: np.ndarray
    parents: np.ndarray
    distances: np.ndarray

    @classmethod
    def grow(cls, values: np.ndarray, roots: np.ndarray) -> BKForest:
        """Build the forest by inserting each `values[i]`, in order, into the tree rooted at node `roots[i]`."""
        parents = roots.astype(np.int64)
        distances = np.zeros(len(values), np.int64)
        pending = np.flatnonzero(parents != np.arange(len(values)))
        while pending.size:
            distances[pending] = _hamming_distances(
                values[pending], values[parents[pending]]
            )
            edge_keys = _edge_key(parents[pending], distances[pending])
            _, first_indices, inverse = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            children = pending[first_indices][inverse]
            has_collision = children != pending
            pending = pending[has_collision]
            parents[pending] = children[has_collision]
        return cls(values, parents, distances)

    def search(
        self, queries: np.ndarray, roots: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield arrays of query and node indices for matches within `radius`. Query `i` searches the tree at `roots[i]`."""
        children = np.flatnonzero(self.parents != np.arange(len(self.values)))
        edge_keys = _edge_key(self.parents[children], self.distances[children])
        order = np.argsort(edge_keys)
        children = children[order]
        edge_keys = edge_keys[order]
        for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_indices = np.arange(
                batch_start, min(batch_start + _QUERY_BATCH_SIZE, len(queries))
            )
            nodes = roots[query_indices].astype(np.int64)
            while query_indices.size:
                distances = _hamming_distances(
                    queries[query_indices], self.values[nodes]
                )
                yield query_indices[distances <= radius], nodes[distances <= radius]
                low = np.searchsorted(
                    edge_keys, _edge_key(nodes, np.maximum(distances - radius, 0))
                )
                high = np.searchsorted(
                    edge_keys,
                    _edge_key(nodes, np.minimum(distances + radius, _MAX_DISTANCE)),
                    "right",
                )
                query_indices = np.repeat(query_indices, high - low)
                nodes = children[concat_ranges(low, high - low)]
