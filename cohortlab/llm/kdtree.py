"""Array-backed kd-trees with batched nearest-first traversal."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class KdTree:
    """Partitions the whole space into ``2 ** depth`` cells by median splits on the widest axis.

    Node n has children 2n + 1 and 2n + 2. Leaves are numbered from 0.
    """

    def __init__(self, points: np.ndarray, depth: int) -> None:
        self.depth, num_internal = depth, (1 << depth) - 1
        self._axes = np.zeros(num_internal, np.intp)
        self._cuts = np.zeros(num_internal)
        points_by_node = {0: points}
        for node in range(num_internal):
            if len(node_points := points_by_node.pop(node)):
                self._axes[node] = np.ptp(node_points, axis=0).argmax()
                self._cuts[node] = np.median(node_points[:, self._axes[node]])
            above = node_points[:, self._axes[node]] > self._cuts[node]
            points_by_node[2 * node + 1], points_by_node[2 * node + 2] = (
                node_points[~above],
                node_points[above],
            )

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), np.intp)
        for _ in range(self.depth):
            nodes = (
                2 * nodes + 1 + (points[rows, self._axes[nodes]] > self._cuts[nodes])
            )
        return nodes - len(self._cuts)


def partition_into_leaves(points: np.ndarray, leaf_size: int) -> list[np.ndarray]:
    """Bisect points into kd-tree leaves of at most ``leaf_size`` and return their row indices."""
    if len(points) <= leaf_size:
        return [np.arange(len(points))]
    order = np.argsort(points[:, np.ptp(points, axis=0).argmax()], kind="stable")
    halves = np.array_split(order, 2)
    return [
        half[leaf]
        for half in halves
        for leaf in partition_into_leaves(points[half], leaf_size)
    ]


def traverse_nearest_leaves(
    points: np.ndarray,
    queries: np.ndarray,
    squared_radii: np.ndarray,
    leaf_size: int = 256,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse the kd-tree leaves of ``points`` for each query, nearest bounding box first.

    Each step yields query indices and the row indices of their next leaf. A query stops at the
    first leaf outside its search radius. The caller may reduce ``squared_radii`` between steps.
    """
    if not len(
        active := np.flatnonzero(
            _squared_box_distances(queries, points) <= squared_radii
        )
    ):
        return
    leaves = partition_into_leaves(points, leaf_size)
    active_queries = queries[active]
    distances = np.array(
        [_squared_box_distances(active_queries, points[rows]) for rows in leaves]
    )
    for next_leaves in np.argsort(distances, axis=0, kind="stable"):
        in_range = (
            distances[next_leaves, np.arange(len(active))] <= squared_radii[active]
        )
        for leaf in np.unique(next_leaves[in_range]):
            yield active[in_range & (next_leaves == leaf)], leaves[leaf]


def _squared_box_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the squared distance from each query to the bounding box of the points."""
    deltas = queries - np.clip(queries, points.min(axis=0), points.max(axis=0))
    return np.einsum("ij,ij->i", deltas, deltas)
