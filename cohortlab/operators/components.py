"""Connected components for graphs with arbitrarily long chains and high-degree nodes.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014). These never increase the edge count, and flatten a
chain in a number of iterations logarithmic in its length. Two optimizations keep iterations cheap:
each task first contracts its local edges, like a map-side combiner, and leaves are pruned and
reattached at the end, so one long chain does not cause converged components to be reprocessed.

An edge always points from a ``child`` to a ``parent`` with a smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, count, least

from cohortlab.operators.joins import salted_join, with_group_min
from cohortlab.sources.workspace import ScratchScope, materialize


def shared_value_edges(
    df: DataFrame, node_col: str, columns: Sequence[str]
) -> DataFrame:
    """Build edges connecting rows that share a non-empty string value in any of ``columns``.

    Each node points to the smallest node with the same value, so n nodes need n - 1 edges instead
    of O(n^2).
    """
    node_values = df.unpivot(node_col, list(columns), "_column", "_value").filter(
        col("_value") != ""
    )
    edges = with_group_min(node_values, ["_column", "_value"], node_col, "parent")
    return edges.select(col(node_col).alias("child"), "parent").filter("child > parent")


def connected_components(edges: DataFrame, block_edges: int = 500_000) -> DataFrame:
    """Map each ``child`` to ``parent``, the minimum id in its component. Roots have no row.

    Each task holds about ``block_edges`` edges in memory at a time.
    """
    with ScratchScope() as scratch:
        pruned_leaves = []
        pending = materialize(edges.distinct())
        while True:
            contracted = materialize(_contract_within_partitions(pending, block_edges))
            non_star_children = materialize(_find_non_star_children(contracted))
            if non_star_children.isEmpty():
                return scratch.keep(
                    reduce(_attach_leaves, reversed(pruned_leaves), contracted)
                )
            pruned_leaves.append(
                materialize(contracted.join(non_star_children, "child", "left_anti"))
            )
            core_edges = materialize(
                _large_star(
                    contracted.join(non_star_children, "child", "left_semi")
                ).distinct()
            )
            scratch.release(pending, contracted, non_star_children)
            pending = materialize(_small_star(core_edges).distinct())
            scratch.release(core_edges)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = edges.selectExpr(
        "stack(2, child, parent, parent, child) AS (node, neighbour)"
    )
    return (
        with_group_min(adjacency, ["node"], "neighbour", "lowest")
        .filter("neighbour > node")
        .select(
            col("neighbour").alias("child"), least("node", "lowest").alias("parent")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    return with_group_min(edges, ["child"], "parent", "lowest").selectExpr(
        "if(parent = lowest, child, parent) AS child", "lowest AS parent"
    )


def _find_non_star_children(edges: DataFrame) -> DataFrame:
    """Return child nodes with degree above one. If there are none, every component is a star."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    nodes = endpoints.groupBy("node").agg(
        (bool_or("is_child") & (count("*") > 1)).alias("tangled")
    )
    return nodes.filter("tangled").select(col("node").alias("child"))


def _attach_leaves(stars: DataFrame, leaves: DataFrame) -> DataFrame:
    """Reattach pruned leaves to converged stars, pointing each leaf at its parent's final root."""
    roots = stars.selectExpr("child AS parent", "parent AS root")
    leaves_with_roots = salted_join(leaves, roots, ["parent"], "child", "left")
    return materialize(
        stars.union(leaves_with_roots.select("child", coalesce("root", "parent")))
    )


def _contract_within_partitions(edges: DataFrame, block_edges: int) -> DataFrame:
    """Replace each block of edges in a partition with stars that preserve its connectivity."""
    edges_per_batch = int(
        edges.sparkSession.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    batches_per_block = (
        max(block_edges // edges_per_batch, 1) if edges_per_batch > 0 else 1
    )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while block := list(islice(batches, batches_per_block)):
            table = pa.Table.from_batches(block)
            ids = np.concatenate(
                [table["child"].to_numpy(), table["parent"].to_numpy()]
            )
            nodes, endpoints = np.unique(ids, return_inverse=True)
            left, right = np.split(endpoints, 2)
            root = np.arange(len(nodes))
            while left.size:
                np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
                while not np.array_equal(root, next_root := root[root]):
                    root = next_root
                is_unmerged = root[left] != root[right]
                left = root[left[is_unmerged]]
                right = root[right[is_unmerged]]
            is_child = nodes != nodes[root]
            yield pa.record_batch(
                {"child": nodes[is_child], "parent": nodes[root[is_child]]}
            )

    coalesced = edges.coalesce(edges.count() // block_edges + 1)
    return coalesced.mapInArrow(contract_partition, "child long, parent long")
