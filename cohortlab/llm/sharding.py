"""Partition documents into balanced shards that co-locate linked documents.

The method follows Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive
Graphs" (WSDM 2013). Linked documents start evenly distributed. In each pass, joins find the shard
that holds most of a document's neighbours, and the proposed moves are accepted up to each shard's
capacity. When capacity runs short, small connected components contained in a single shard are
evicted to free space. Like unlinked documents, these can go to any shard without creating
cross-shard links, so both are assigned last, as whole units, to balance the shard sizes.

Only a bounded number of aggregates per shard is collected to the driver: sums over *buckets*, hash
partitions of documents or components, and over *move groups* (the ``convoy`` column), hash
partitions of the documents with the same target shard.
"""

from __future__ import annotations

import heapq
import logging
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from cohortlab.functions.columns import nested_lit
from cohortlab.operators.components import connected_components
from cohortlab.operators.joins import salt_count, salted_join, split_join
from cohortlab.operators.ordering import number_rows
from cohortlab.operators.reshape import union_all
from cohortlab.sources.workspace import ScratchScope, materialize

logger = logging.getLogger(__name__)

# Components up to this fraction of a shard's capacity are eligible for eviction.
_SMALL_GROUP_FRACTION = 1 / 8

# After this many rejection rounds, quotas no longer include capacity freed by outgoing moves.
_MAX_REJECTIONS = 40

_MAX_SWAPS = 256


def links_by_value(docs: DataFrame, column: str) -> DataFrame:
    """Link each ``doc_id`` to the minimum id, ``other_id``, with the same non-null value.

    A group of n documents yields n - 1 links. ``docs`` is read several times, so should be narrow.
    """
    doc_values = docs.select("doc_id", col(column).alias("value")).dropna()
    groups = doc_values.groupBy("value").agg(
        F.min("doc_id").alias("other_id"), F.count("*").alias("rows")
    )
    linked = split_join(
        doc_values, materialize(groups.filter("rows > 1")), ["value"], "rows"
    )
    return linked.filter("doc_id > other_id").select("doc_id", "other_id")


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    *,
    shards: int = 8,
    slack: float = 0.005,
    passes: int = 10,
) -> DataFrame:
    """Assign every row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it.

    ``docs`` has ``doc_id`` and ``size``, and ``links`` has ``doc_id`` and ``other_id``. No move
    takes a shard more than ``slack`` above the mean size, so a component too large for any shard is
    split. Propagation stops when no move is possible, or after ``passes``; every row is assigned
    either way. ``find_cross_shard_links`` returns the remaining cross-shard links, and their count
    is logged.

    Rows with the same id get the same shard. A null size counts as 0. Links are undirected and
    deduplicated; those with a null or unknown endpoint are ignored. The output is deterministic,
    with ties broken by a hash of the id. Other columns pass through, but existing ``shard`` and
    ``slot`` columns are replaced. Empty input gives empty output, and a document larger than the
    mean shard size is assigned without being split.
    """
    if shards < 1 or slack < 0:
        raise ValueError("shards must be at least 1, and slack must not be negative")
    rows = docs.drop("shard", "slot").select("doc_id", "size", struct("*").alias("row"))
    with ScratchScope() as scratch:
        symmetric_links = links.filter("doc_id != other_id").selectExpr(
            "stack(2, doc_id, other_id, other_id, doc_id) AS (doc_id, other_id)"
        )
        neighbours = materialize(symmetric_links.distinct())
        degrees = neighbours.groupBy("doc_id").agg(F.count("*").alias("degree"))
        sizes = rows.groupBy("doc_id").agg(
            coalesce(F.sum("size"), lit(0)).alias("size")
        )
        nodes = materialize(sizes.join(degrees, "doc_id", "left"))

        balancer = _ShardBalancer(
            shards, (1 + slack) * (nodes.agg(F.sum("size")).first()[0] or 0) / shards
        )
        assigned = scratch.keep(
            balancer.propagate(nodes.dropna(subset="degree"), neighbours, passes)
        )
        unassigned = [nodes.filter(isnull("degree")), assigned.filter(isnull("shard"))]
        fallback_shard = balancer.fill(
            union_all(unassigned), balancer.loads(assigned), passes
        )

    sharded = rows.join(
        assigned.select("doc_id", "shard", "group"), "doc_id", "left"
    ).select(
        "doc_id",
        "row",
        coalesce("shard", fallback_shard).alias("shard"),
        pmod(F.hash("doc_id"), lit(salt_count(rows))).alias("chunk"),
    )
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "%d links run between shards",
            find_cross_shard_links(sharded, links).count(),
        )
    numbered = number_rows(
        sharded, ["shard"], ["chunk", "doc_id"], col("chunk"), "place"
    )
    return numbered.select("row.*", "shard", (col("place") - 1).alias("slot"))


def find_cross_shard_links(sharded: DataFrame, links: DataFrame) -> DataFrame:
    """Return the distinct links whose endpoints are in different shards, larger id first."""
    doc_shards = sharded.select("doc_id", "shard").distinct()
    endpoints = (
        "greatest(doc_id, other_id) AS doc_id",
        "least(doc_id, other_id) AS other_id",
    )
    with_shard = salted_join(
        links.selectExpr(*endpoints).distinct(), doc_shards, ["doc_id"], "other_id"
    )
    with_both_shards = salted_join(
        with_shard, doc_shards.toDF("other_id", "other_shard"), ["other_id"], "doc_id"
    )
    return with_both_shards.filter("shard != other_shard").select("doc_id", "other_id")


@dataclass(frozen=True)
class _ShardBalancer:
    """Balances documents across a fixed number of shards, each with the same ``capacity``."""

    shards: int
    capacity: float

    @property
    def classes(self) -> int:
        """The number of buckets, and of move groups, per shard. Decreases as ``shards`` grows."""
        return min(max((1 << 16) // self.shards, 8), 256)

    def loads(self, assigned: DataFrame) -> np.ndarray:
        """Return the total document size of each shard."""
        shard_sizes = dict(assigned.groupBy("shard").sum("size").collect())
        return np.array([shard_sizes.get(shard, 0) for shard in range(self.shards)])

    def propagate(
        self, linked: DataFrame, neighbours: DataFrame, passes: int
    ) -> DataFrame:
        """Run label propagation and return each document's ``shard``, or ``group`` if evicted."""
        bucket = self._lot("doc_id")
        bucket_shards = _balance_loads(
            dict(linked.groupBy(bucket).sum("size").collect()), np.zeros(self.shards)
        )[0]
        null_group = lit(None).cast("long")
        assigned = linked.withColumns(
            {"shard": _lookup_by_index(bucket_shards, bucket), "group": null_group}
        )
        evicted, idle_passes = [], 0
        for iteration in range(passes):
            salt = pmod(F.hash("doc_id", lit(iteration)), lit(self.classes))
            move_group = col("target") * self.classes + salt
            proposals = materialize(
                _propose_moves(assigned, neighbours, iteration).withColumn(
                    "convoy", move_group
                )
            )
            if proposals.isEmpty():
                break
            accepted, any_rejected = self._admit(
                proposals.filter("may_move"), self.loads(assigned)
            )
            idle_passes = 0 if accepted else idle_passes + 1
            if accepted:
                moves = _filter_by_move_groups(
                    proposals.filter("may_move"), accepted
                ).select("doc_id", "target")
                with_targets = assigned.join(moves, "doc_id", "left")
                shard = coalesce("target", "shard")
                assigned = materialize(
                    with_targets.withColumn("shard", shard).drop("target")
                )
            if any_rejected and (accepted or not evicted):
                after_eviction = self._step_out(
                    assigned if evicted else _with_components(assigned, neighbours)
                )
                evicted.append(after_eviction.filter(isnull("shard")))
                assigned = after_eviction.filter(isnotnull("shard"))
                idle_passes = idle_passes if evicted[-1].isEmpty() else 0
            if idle_passes == 2:
                break
        return union_all([assigned, *evicted])

    def fill(
        self, unassigned: DataFrame, loads: np.ndarray, max_retries: int
    ) -> Column:
        """Return a load-balancing shard expression for unlinked documents and evicted components.

        If components overfill a shard, its smallest component bucket is split by document. This
        repeats while it reduces the overflow, up to ``max_retries`` times.
        """
        n_buckets = self.shards * self.classes
        split_buckets = {}
        best = None
        for _ in range(max_retries + 1):
            group_bucket = n_buckets + self._lot("group")
            keep_together = isnotnull("group") & isnull(
                _lookup_by_index(split_buckets, group_bucket)
            )
            bucket = when(keep_together, group_bucket).otherwise(self._lot("doc_id"))
            sizes = dict(unassigned.groupBy(bucket).sum("size").collect())
            bucket_shards, new_loads = _balance_loads(sizes, loads)
            excess = np.maximum(new_loads - self.capacity, 0)
            if best and excess.sum() >= best[0]:
                break
            best = excess.sum(), _lookup_by_index(bucket_shards, bucket)
            by_size = sorted(sizes, key=lambda b: (-sizes[b], b))
            smallest = {
                bucket_shards[b]: b
                for b in by_size
                if b >= n_buckets and excess[bucket_shards[b]]
            }
            if not smallest:
                break
            split_buckets |= {b: shard for shard, b in smallest.items()}
        return best[1]

    def _lot(self, key: str) -> Column:
        return pmod(xxhash64(key), lit(self.shards * self.classes)).cast("int")

    def _step_out(self, assigned: DataFrame) -> DataFrame:
        """Evict each small component contained in one shard by setting its ``shard`` to null."""
        should_evict = (F.min("shard") == F.max("shard")) & (
            F.sum("size") <= _SMALL_GROUP_FRACTION * self.capacity
        )
        groups = assigned.groupBy("group").agg(
            should_evict.alias("out"), F.count("*").alias("n")
        )
        flagged = split_join(assigned, materialize(groups), ["group"], "n")
        shard = when(~col("out"), col("shard"))
        return materialize(flagged.withColumn("shard", shard).drop("out", "n"))

    def _admit(self, proposals: DataFrame, loads: np.ndarray) -> tuple[list[int], bool]:
        """Return the ids of the accepted move groups and whether any group was rejected.

        All groups start out accepted, so that opposing moves free capacity for each other. A shard
        over capacity then rejects those with the lowest gain per unit of size. This may overfill
        their source shards, so it repeats until the remaining moves all fit.
        """
        sums = proposals.groupBy("convoy").agg(
            *(F.sum(name).alias(name) for name in ("size", "gain"))
        )
        move_groups = sorted(
            sums.collect(), key=lambda row: (row.size / row.gain, row.convoy)
        )
        accepted, free_capacity = move_groups, np.maximum(self.capacity - loads, 0)
        for iteration in count():
            group_ids = [row.convoy for row in accepted]
            outgoing = (
                self.loads(_filter_by_move_groups(proposals, group_ids))
                if iteration < _MAX_REJECTIONS
                else 0
            )
            accepted = self._first_fit(accepted, free_capacity + outgoing)
            if len(accepted) == len(group_ids):
                return group_ids, len(group_ids) < len(move_groups)

    def _first_fit(self, move_groups: Sequence[Row], quotas: np.ndarray) -> list[Row]:
        accepted = []
        for row in move_groups:
            if row.size <= quotas[row.convoy // self.classes]:
                quotas[row.convoy // self.classes] -= row.size
                accepted.append(row)
        return accepted


def _lookup_by_index(values: Mapping[int, int], index: Column) -> Column:
    table = [values.get(i) for i in range(max(values, default=0) + 1)]
    return get(nested_lit(table, "array<int>"), index)


def _filter_by_move_groups(
    proposals: DataFrame, group_ids: Collection[int]
) -> DataFrame:
    return proposals.filter(
        isnotnull(_lookup_by_index(dict.fromkeys(group_ids, 1), col("convoy")))
    )


def _with_components(assigned: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Set ``group`` to the minimum id in each document's connected component."""
    edges = neighbours.selectExpr(
        "bigint(doc_id) AS child", "bigint(other_id) AS parent"
    )
    roots = connected_components(edges.filter("child > parent")).toDF("doc_id", "root")
    grouped = assigned.join(roots, "doc_id", "left").withColumn(
        "group", coalesce("root", "doc_id")
    )
    return materialize(grouped.drop("root"))


def _balance_loads(
    sizes: Mapping[int, int], loads: np.ndarray
) -> tuple[dict[int, int], np.ndarray]:
    """Return a bucket-to-shard mapping and the updated shard loads.

    Buckets are assigned greedily, largest first, to the least loaded shard. Among the shards that
    received buckets, the most and least loaded then swap the pair of buckets that minimizes their
    load difference, repeating while the difference shrinks.
    """
    loads, shard_buckets = loads.astype(float), defaultdict(list)
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for bucket in sorted(sizes, key=lambda b: (-sizes[b], b)):
        shard = load_heap[0][1]
        shard_buckets[shard].append(bucket)
        loads[shard] += sizes[bucket]
        heapq.heapreplace(load_heap, (loads[shard], shard))
    candidates = np.array(sorted(shard_buckets), np.intp)
    for _ in range(_MAX_SWAPS if shard_buckets else 0):
        src, dst = (
            candidates[loads[candidates].argmax()],
            candidates[loads[candidates].argmin()],
        )
        deltas = np.subtract.outer(
            *([sizes[b] for b in shard_buckets[s]] for s in (src, dst))
        )
        imbalances = np.abs(loads[src] - loads[dst] - 2 * deltas)
        if imbalances.min() >= loads[src] - loads[dst]:
            break
        i, j = np.unravel_index(imbalances.argmin(), imbalances.shape)
        shard_buckets[src][i], shard_buckets[dst][j] = (
            shard_buckets[dst][j],
            shard_buckets[src][i],
        )
        loads[[src, dst]] += (-deltas[i, j], deltas[i, j])
    return {
        bucket: shard for shard, buckets in shard_buckets.items() for bucket in buckets
    }, loads


def _propose_moves(
    assigned: DataFrame, neighbours: DataFrame, iteration: int
) -> DataFrame:
    """Return the documents that would ``gain`` neighbours by moving to a ``target`` shard.

    Two neighbours that move simultaneously would just swap shards. To prevent this, ``may_move``
    alternates each pass between allowing moves towards neighbours with smaller and larger ids.
    """
    neighbour_shards = assigned.selectExpr(
        "doc_id AS other_id", "shard AS target", "degree"
    )
    direction_allowed = (col("other_id") < col("doc_id")) == (iteration % 2 == 0)
    neighbour_counts = (
        split_join(neighbours, neighbour_shards, ["other_id"], "degree")
        .groupBy("doc_id", "target")
        .agg(F.count("*").alias("pull"), bool_or(direction_allowed).alias("may_move"))
    )
    is_current_shard = col("target") == col("shard")
    candidate = struct(
        "pull", "may_move", F.hash("doc_id", "target").alias("draw"), "target"
    )
    return (
        neighbour_counts.join(assigned, "doc_id")
        .groupBy("doc_id", "shard", "size")
        .agg(
            F.max(when(~is_current_shard, candidate)).alias("best"),
            F.max(when(is_current_shard, col("pull")).otherwise(0)).alias("held"),
        )
        .selectExpr(
            "doc_id",
            "shard",
            "size",
            "best.target",
            "best.may_move",
            "best.pull - held AS gain",
        )
        .filter("gain > 0")
    )
