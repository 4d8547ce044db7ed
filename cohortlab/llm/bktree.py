"""Burkhard-Keller trees (BK-trees) over 64-bit fingerprints, stored as serializable flat arrays.

Children are keyed by their Hamming distance to the parent. Nodes are stored in breadth-first order,
with siblings sorted by that key. Each node therefore needs only an ``edges`` bitmask instead of
pointers, and children within a distance range are contiguous. Distances 63 and 64 share the last
edge.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from cohortlab.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

NODE_DTYPE = np.dtype([("id", "<i8"), ("fingerprint", "<u8"), ("edges", "<u8")])

_MAX_EDGES = 64

# Maximum number of (query, node) pairs compared in one search step.
_PAIRS_PER_BATCH = 1 << 15


def build_bk_tree(ids: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Build a BK-tree from one or more fingerprints and return it as a ``NODE_DTYPE`` array.

    The tree is built level by level: the first fingerprint to reach an empty slot is inserted
    there, and the rest move down into its subtree.
    """
    nodes = np.zeros(len(ids), NODE_DTYPE)
    pending = np.arange(len(ids))
    slots = np.full(len(ids), -1)
    while len(pending):
        offset = len(nodes) - len(pending)
        filled, first, slot_indices = np.unique(
            slots, return_index=True, return_inverse=True
        )
        level = nodes[offset : offset + len(filled)]
        level["id"], level["fingerprint"] = (
            ids[pending[first]],
            fingerprints[pending[first]],
        )
        if offset:
            np.bitwise_or.at(
                nodes["edges"],
                filled // _MAX_EDGES,
                1 << (filled % _MAX_EDGES).astype("u8"),
            )
        pending = np.delete(pending, first)
        parents = offset + np.delete(slot_indices, first)
        distances = np.bitwise_count(
            fingerprints[pending] ^ nodes["fingerprint"][parents]
        )
        slots = parents * _MAX_EDGES + np.minimum(distances, _MAX_EDGES - 1)
    return nodes


class BKForest:
    """BK-trees searched together, indexed from 0. ``comparisons`` counts distance computations."""

    def __init__(self, trees: Sequence[np.ndarray]) -> None:
        nodes = np.concatenate([np.empty(0, NODE_DTYPE), *trees])
        sizes = np.array([len(tree) for tree in trees], np.intp)
        self._ids, self._prints, self._edges = (
            nodes[field].copy() for field in NODE_DTYPE.names
        )
        self._roots = lengths_to_offsets(sizes)[:-1]
        self._first_children = (
            lengths_to_offsets(np.bitwise_count(self._edges))[:-1]
            + lengths_to_parent_indices(sizes)
            + 1
        )
        self.comparisons = 0

    def search(
        self, trees: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query indices, node ids) batches of all matches within ``radius``.

        Query i searches tree ``trees[i]`` for ``fingerprints[i]``. By the triangle inequality, any
        match below a node at distance d is under an edge in [d - radius, d + radius], so all other
        edges are pruned.
        """
        edge_ranges = [
            (min(max(d - radius, 0), 63), min(d + radius, 63))
            for d in range(_MAX_EDGES + 1)
        ]
        below_range_masks = np.array(
            [(1 << low) - 1 for low, _ in edge_ranges], np.uint64
        )
        in_range_masks = np.array(
            [(2 << high) - (1 << low) for low, high in edge_ranges], np.uint64
        )
        stack = [(np.arange(len(trees)), self._roots[trees])]
        while stack:
            queries, nodes = stack.pop()
            if len(queries) > _PAIRS_PER_BATCH:
                stack.append((queries[_PAIRS_PER_BATCH:], nodes[_PAIRS_PER_BATCH:]))
                queries = queries[:_PAIRS_PER_BATCH]
                nodes = nodes[:_PAIRS_PER_BATCH]
            self.comparisons += len(queries)
            distances = np.bitwise_count(
                fingerprints[queries] ^ self._prints[nodes]
            ).astype(np.intp)
            matches = np.flatnonzero(distances <= radius)
            yield queries[matches], self._ids[nodes[matches]]

            edges = self._edges[nodes]
            child_counts = np.bitwise_count(edges & in_range_masks[distances])
            if len(parents := np.flatnonzero(child_counts)):
                skipped = np.bitwise_count(
                    edges[parents] & below_range_masks[distances[parents]]
                )
                children = concat_ranges(
                    self._first_children[nodes[parents]] + skipped,
                    child_counts[parents],
                )
                stack.append(
                    (np.repeat(queries[parents], child_counts[parents]), children)
                )
