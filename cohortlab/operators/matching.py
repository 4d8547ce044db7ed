"""Exact low-dimensional nearest-neighbour matching, without comparing all pairs.

Candidates are indexed in a tree of *cells*: oversized cells are split at their means until each
leaf holds few points. Every cell stores its minimum bounding box and one representative point
(``_envoy``). Each query point traverses the tree twice. A greedy pass visits only the nearest cell
at each level to find an initial search radius (``_reach``). The second pass visits every cell whose
bounding box is within that radius, shrinking it whenever a closer representative is found. A query
therefore visits only a few leaves, whether it lies in a dense region or far from all candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    concat,
    count,
    forall,
    greatest,
    least,
    lit,
    min_by,
    sqrt,
    struct,
    when,
    xxhash64,
)

from cohortlab.operators.joins import salted_join, split_join
from cohortlab.operators.reshape import union_all
from cohortlab.sources.workspace import ScratchScope, materialize

_ROOT_CELL = ""
_CELL_SUMMARY_COLUMNS = ("_low", "_high", "_envoy")


def nearest_match(
    queries: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    axes: Sequence[str],
    candidate_id: str,
    tolerance: float = 0.0,
    leaf_size: int = 32,
) -> DataFrame:
    """Add to each query row the ``candidate_id`` of its nearest candidate with the same ``keys``.

    The Euclidean ``distance`` is computed over the double columns ``axes``. Candidates within
    ``tolerance`` of the minimum distance are tied, and the lowest id is chosen. Both columns are
    null if there is no candidate. Rows with a null or non-finite coordinate never match. Leaf cells
    hold at most ``leaf_size`` distinct candidates; this does not affect the result.
    """
    point_cols = [*keys, *axes]
    is_finite = forall(array(*axes), lambda value: F.abs(value) < math.inf)
    with ScratchScope() as scratch:
        points = (
            candidates.filter(is_finite)
            .groupBy(point_cols)
            .agg(F.min(candidate_id).alias("_id"))
        )
        tree = CellTree.grow(points, keys, axes, leaf_size)
        neighbours = tree.points_near(
            queries.filter(is_finite).select(point_cols).distinct(), tolerance
        )
        min_distance = F.min("distance").over(Window.partitionBy(point_cols))
        ties = neighbours.withColumn("_reach", min_distance + tolerance).filter(
            "distance <= _reach"
        )
        best_match = F.min(struct(col("_id").alias(candidate_id), "distance")).alias(
            "_winner"
        )
        matches = scratch.keep(
            ties.groupBy(point_cols).agg(best_match).select(*point_cols, "_winner.*")
        )
    hashed = queries.withColumn("_row", xxhash64(*queries.columns))
    joined = salted_join(hashed, matches, point_cols, "_row", "left")
    return joined.select(*queries.columns, candidate_id, "distance")


@dataclass(frozen=True)
class CellTree:
    """A spatial index with one table per level, listing the direct children of each ``_cell``.

    Children are either subcells, identified by ``_child``, or points, which have an ``_id`` and
    serve as their own bounding box and representative.
    """

    levels: Sequence[DataFrame]
    keys: Sequence[str]
    axes: Sequence[str]

    @classmethod
    def grow(
        cls, points: DataFrame, keys: Sequence[str], axes: Sequence[str], leaf_size: int
    ) -> CellTree:
        """Build one tree per value of ``keys`` from distinct points that have an ``_id``."""
        cell_keys = [*keys, "_cell"]
        coords = struct(*axes)
        needs_split = col("_rows") > leaf_size
        pending = materialize(
            points.withColumns({"_parent": lit(_ROOT_CELL), "_cell": lit(_ROOT_CELL)})
        )
        cells = _summarise_cells(pending, keys, axes)
        levels = []
        while True:
            joined = split_join(pending.drop("_parent"), cells, cell_keys, "_rows")
            leaf_points = joined.filter(~needs_split).select(
                *cell_keys, "_id", *map(coords.alias, _CELL_SUMMARY_COLUMNS)
            )
            if cells.filter(needs_split).isEmpty():
                last_level = leaf_points.withColumn("_child", lit(None).cast("string"))
                return cls([*levels, materialize(last_level)], keys, axes)
            sides = (when(col(a) > col("_cut")[a], "+").otherwise("-") for a in axes)
            child_cols = {"_parent": col("_cell"), "_cell": concat("_cell", *sides)}
            pending = materialize(
                joined.filter(needs_split).withColumns(child_cols)[pending.columns]
            )
            cells = _summarise_cells(pending, keys, axes)
            children = cells.selectExpr(
                *keys, "_parent AS _cell", "_cell AS _child", *_CELL_SUMMARY_COLUMNS
            )
            levels.append(materialize(union_all([leaf_points, children])))

    def points_near(self, queries: DataFrame, tolerance: float) -> DataFrame:
        """Return a few points per distinct query, including all within ``tolerance`` of the nearest."""
        point_cols = [*self.keys, *self.axes]
        query_window = Window.partitionBy(point_cols)
        radius = least("_reach", F.min("_to_envoy").over(query_window) + tolerance)
        initial_radius = (col("_to_envoy") + tolerance).alias("_reach")
        frontier = _assign_root_cell(
            self._first_guess(queries).select(*point_cols, initial_radius)
        )
        neighbours = []
        for level in self.levels:
            joined = self.meet(frontier, level).filter("distance <= _reach")
            refined = joined.select(
                *point_cols, "_child", "_id", "distance", radius.alias("_reach")
            )
            in_radius = materialize(refined.filter("distance <= _reach"))
            neighbours.append(
                in_radius.filter("_child IS NULL").select(
                    *point_cols, "_id", "distance"
                )
            )
            frontier = _descend_to_children(in_radius, *point_cols, "_reach")
        return union_all(neighbours)

    def meet(self, queries: DataFrame, level: DataFrame) -> DataFrame:
        """Join each query to its cell's children and add distances. Hot cells are salted."""
        hashed = queries.withColumn("_spot", xxhash64(*self.axes))
        joined = salted_join(hashed, level, [*self.keys, "_cell"], "_spot")
        low, high, representative = map(col, _CELL_SUMMARY_COLUMNS)
        box_deltas = (
            greatest(low[a] - joined[a], joined[a] - high[a], lit(0.0))
            for a in self.axes
        )
        point_deltas = (joined[axis] - representative[axis] for axis in self.axes)
        return joined.withColumns(
            {
                "distance": _euclidean_norm(box_deltas),
                "_to_envoy": _euclidean_norm(point_deltas),
            }
        )

    def _first_guess(self, queries: DataFrame) -> DataFrame:
        """Return the distance to the nearest representative found by greedy descent."""
        point_cols, steps = [*self.keys, *self.axes], []
        nearest_child = min_by("_child", struct("distance", "_to_envoy")).alias(
            "_child"
        )
        min_distance = F.min("_to_envoy").alias("_to_envoy")
        frontier = _assign_root_cell(queries)
        for level in self.levels:
            steps.append(
                materialize(
                    self.meet(frontier, level)
                    .groupBy(point_cols)
                    .agg(nearest_child, min_distance)
                )
            )
            frontier = _descend_to_children(steps[-1], *point_cols)
        return union_all(steps).groupBy(point_cols).agg(min_distance)


def _summarise_cells(
    points: DataFrame, keys: Sequence[str], axes: Sequence[str]
) -> DataFrame:
    """Compute each cell's row count, bounding box, representative point and split values.

    Only axes at least half as wide as the widest are split, which keeps cells compact. A split
    always separates some points, even if rounding puts the mean on the edge of the bounding box.
    """

    def to_axis_struct(values: Iterable[Column]) -> Column:
        return struct(
            *(value.alias(axis) for value, axis in zip(values, axes, strict=True))
        )

    def get_split_value(axis: str) -> Column:
        mean = avg(axis)
        low = F.min(axis)
        high = F.max(axis)
        split_value = when((low <= mean) & (mean < high), mean).otherwise(low)
        return when(2 * (high - low) >= max_width, split_value)

    max_width = array_max(array(*(F.max(axis) - F.min(axis) for axis in axes)))
    return materialize(
        points.groupBy(*keys, "_parent", "_cell").agg(
            count("*").alias("_rows"),
            to_axis_struct(map(F.min, axes)).alias("_low"),
            to_axis_struct(map(F.max, axes)).alias("_high"),
            to_axis_struct(map(get_split_value, axes)).alias("_cut"),
            min_by(struct(*axes), xxhash64(*axes)).alias("_envoy"),
        )
    )


def _assign_root_cell(queries: DataFrame) -> DataFrame:
    return materialize(queries.withColumn("_cell", lit(_ROOT_CELL)))


def _descend_to_children(df: DataFrame, *columns: str) -> DataFrame:
    return df.filter("_child IS NOT NULL").select(
        *columns, col("_child").alias("_cell")
    )


def _euclidean_norm(deltas: Iterable[Column]) -> Column:
    return sqrt(sum(delta * delta for delta in deltas))
