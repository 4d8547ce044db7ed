"""Approximate nearest neighbour search using a kd-tree over a few Gaussian random projections.

Implements Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High Dimensional
Euclidean Space with a Tiny Index" (VLDB 2014). Gaussian projections are 2-stable: the projected
squared distance is the original times a chi-square variable. Leaves are therefore visited in order
of projected distance and their rows verified by exact distance. The search stops once any row as
close as the current k-th neighbour would already have been seen with the requested confidence.

Each vector dimension (``width``) has its own projections and tree. The top levels of a tree
partition the rows into *cells*, which are materialized once and never reshuffled; a task builds the
subtree of each cell it reads. Queries are broadcast in blocks of bounded size. A query searches its
home cell first, then only the cells that the same test cannot prune. Pruning effectiveness depends
on the data, so the number of verified pairs is logged along with the total.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Accumulator, Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exists,
    expr,
    forall,
    isnotnull,
    row_number,
    size,
)

from cohortlab.functions.columns import all_of
from cohortlab.llm.arrays import run_start_mask, concat_ranges
from cohortlab.llm.frames import bounded_sample, broadcasting
from cohortlab.llm.kdtree import KdTree, traverse_nearest_leaves
from cohortlab.operators.ordering import running_total
from cohortlab.operators.reshape import union_all
from cohortlab.sources.workspace import ScratchScope, materialize

logger = logging.getLogger(__name__)

# Error bound for a squared distance from a matrix product, relative to the summed squared norms.
_DOT_PRODUCT_TOLERANCE = 1e-10

# Rounding error allowed between projections of identical vectors, relative to their squared norm.
_ROUNDING_TOLERANCE = 1e-20

# Approximate limit on the total vector components across all pairs verified in one batch.
_VALUES_PER_BATCH = 1 << 22

_SAMPLES_PER_CELL = 16

_RESULT_COLUMNS = ["query_id", "rank", "vec_id", "distance"]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    k: int = 10,
    projections: int = 8,
    confidence: float = 0.99,
    cell_rows: int = 8_192,
    sample_rows: int = 1 << 20,
    block_values: int = 1 << 20,
    seed: int = 0,
) -> DataFrame:
    """Return the ``k`` nearest vectors found per query as ``query_id, rank, vec_id, distance``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Distances are exact
    Euclidean distances in double precision, ties go to the smaller id, and a query never matches
    its own id. Each true neighbour is found with probability at least ``confidence``.

    Every row is indexed; only the top-level tree splits are fitted on a sample, of at most
    ``sample_rows`` projected rows. A query block holds at most ``block_values`` vector components
    and result slots, plus one extra query.

    A query's candidates are the vectors of the same dimension. Rows are dropped if the id is null,
    or if the vector is null, zero or has a null or non-finite component. Rows are deduplicated by
    id, keeping the lexicographically smallest vector. If there are fewer than ``k`` candidates, all
    are returned. Empty input gives an empty result.
    """
    if min(k, projections, cell_rows, block_values) < 1 or not 0 < confidence < 1:
        raise ValueError(
            "counts and sizes must be positive, and confidence within (0, 1)"
        )
    with ScratchScope() as scratch:
        cleaned = materialize(_clean_vectors(vectors))
        counts = dict(cleaned.groupBy("width").count().collect())
        index = _ProjectionIndex(
            projections, seed, chi_square_quantile(confidence, projections), k
        )
        index = index.with_cells(cleaned, counts, cell_rows, sample_rows)
        sort_keys = ["width", "cell", "vec_id"]
        by_cell = cleaned.withColumn("cell", index.home_cell()).repartitionByRange(
            *sort_keys
        )
        cells = materialize(by_cell.sortWithinPartitions(*sort_keys))
        scratch.release(cleaned)

        query_cells = _clean_vectors(queries).withColumn("cell", index.home_cell())
        cumulative = running_total(
            query_cells, [], sort_keys, None, col("width") + 2 * k
        )
        query_blocks = materialize(
            cumulative.withColumn("block", expr(f"running div {block_values}"))
        )
        block_counts = query_blocks.groupBy("block", "width").count().collect()
        verified = vectors.sparkSession.sparkContext.accumulator(0)
        results = [
            _search_query_block(
                index, cells, query_blocks.filter(col("block") == block), verified
            )
            for block in sorted({block for block, *_ in block_counts} or {0})
        ]
        pairs = sum(
            num_queries * counts.get(dim, 0) for _, dim, num_queries in block_counts
        )
        logger.info(
            "verified %d of %d pairs of a query and a vector", verified.value, pairs
        )
        return scratch.keep(union_all(results))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the inverse CDF of the chi-square distribution with ``dof`` degrees of freedom."""

    def cdf(value: float) -> float:
        shapes = (dof / 2 + step for step in range(int(value) + 100))
        log_terms = (
            n * math.log(value / 2) - value / 2 - math.lgamma(n + 1) for n in shapes
        )
        return math.fsum(map(math.exp, log_terms))

    low, high = 0.0, 4.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    by_id = vectors.filter(is_valid).groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding")).withColumn(
        "width", size("embedding")
    )


def _to_matrix(embeddings: pa.ListArray) -> np.ndarray:
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )


def _group_by_dimension(
    embeddings: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and embedding matrix for each distinct vector dimension."""
    dims = embeddings.value_lengths().to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        yield rows, _to_matrix(embeddings.take(rows))


@dataclass(frozen=True)
class _ProjectionIndex:
    """Index metadata sent to each task.

    ``stretch`` bounds, at the requested confidence, the factor by which projection scales a squared
    distance. ``tops`` maps each dimension to its top-level kd-tree; a dimension whose rows fit in
    one cell needs no entry.
    """

    projections: int
    seed: int
    stretch: float
    k: int
    tops: Mapping[int, KdTree] = field(default_factory=dict)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        shape = (vectors.shape[1], self.projections)
        return vectors @ np.random.default_rng(self.seed).standard_normal(shape)

    def with_cells(
        self, df: DataFrame, counts: Mapping[int, int], cell_rows: int, sample_rows: int
    ) -> _ProjectionIndex:
        """Return an index with cells of about ``cell_rows`` rows, larger if undersampled."""
        if max(counts.values(), default=0) <= cell_rows:
            return self

        @arrow_udf("array<double>")
        def project_udf(embeddings: pa.Array) -> pa.Array:
            points = np.empty((len(embeddings), self.projections))
            for rows, vectors in _group_by_dimension(embeddings):
                points[rows] = self.project(vectors)
            return pa.array(list(points), pa.list_(pa.float64()))

        total = sum(counts.values())
        points = df.select("vec_id", "width", project_udf("embedding").alias("point"))
        sample_df = bounded_sample(
            points, "vec_id", min(512 * total // cell_rows, sample_rows), total
        )
        sample, trees = sample_df.toArrow(), {}
        for dim, count in counts.items():
            if len(
                dim_sample := sample["point"].filter(sample["width"].to_numpy() == dim)
            ):
                num_splits = min(
                    (count - 1) // cell_rows, len(dim_sample) // _SAMPLES_PER_CELL
                )
                trees[dim] = KdTree(
                    _to_matrix(dim_sample.combine_chunks()), num_splits.bit_length()
                )
        return replace(self, tops=trees)

    def home_cell(self) -> Column:
        @arrow_udf("int")
        def home_cell(embeddings: pa.Array) -> pa.Array:
            cells = np.zeros(len(embeddings), np.int32)
            for rows, vectors in _group_by_dimension(embeddings):
                if tree := self.tops.get(vectors.shape[1]):
                    cells[rows] = tree.leaf_of(self.project(vectors))
            return pa.array(cells)

        return home_cell("embedding")


def _search_query_block(
    index: _ProjectionIndex, cells: DataFrame, block: DataFrame, verified: Accumulator
) -> DataFrame:
    """Return the nearest neighbours for one block of queries."""
    queries = block.select("vec_id", "embedding", "width", "cell").toArrow()
    home_keys = {name: queries[name].to_pylist() or [0] for name in ("width", "cell")}
    in_home_range = all_of(
        col(name).between(min(values), max(values))
        for name, values in home_keys.items()
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )

    def find_top_k(
        df: DataFrame, radii: Mapping[int, float], *home_results: DataFrame
    ) -> DataFrame:
        query_radii = [
            radii.get(query_id, math.inf) for query_id in queries["vec_id"].to_pylist()
        ]
        with_radii = queries.append_column(
            "radius", pa.array(query_radii, pa.float64())
        )
        with broadcasting(with_radii, df.sparkSession) as broadcast_queries:
            scan = partial(
                _scan, index, broadcast_queries, bool(home_results), verified
            )
            candidates = df.mapInArrow(
                scan, "query_id long, vec_id long, distance double"
            )
            ranked = union_all([candidates, *home_results]).withColumn("rank", rank)
            return materialize(ranked.filter(col("rank") <= index.k)[_RESULT_COLUMNS])

    with ScratchScope() as scratch:
        home_results = find_top_k(cells.filter(in_home_range), {})
        kth_distances = home_results.filter(col("rank") == index.k).select(
            "query_id", "distance"
        )
        return scratch.keep(
            find_top_k(cells, dict(kth_distances.collect()), home_results)
        )


def _scan(
    index: _ProjectionIndex,
    block: Broadcast,
    roaming: bool,
    verified: Accumulator,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's top-k per query, from its home cell or, if ``roaming``, all others."""
    searches = {
        vectors.shape[1]: _TopKSearch(index, block.value.take(rows), vectors)
        for rows, vectors in _group_by_dimension(
            block.value["embedding"].combine_chunks()
        )
    }
    for batch in batches:
        dims = batch["width"].to_numpy()
        cells = batch["cell"].to_numpy()
        starts = np.flatnonzero(run_start_mask(dims) | run_start_mask(cells))
        for start, end in pairwise([*starts, len(batch)]):
            if search := searches.get(dims[start]):
                query_idx = np.flatnonzero((search.homes != cells[start]) == roaming)
                verified.add(search.visit(query_idx, batch[start:end]))
    yield from (search.results() for search in searches.values())


class _TopKSearch:
    """Running top-k results within one task for queries of the same dimension."""

    def __init__(
        self, index: _ProjectionIndex, queries: pa.Table, vectors: np.ndarray
    ) -> None:
        self._index = index
        self._vectors = vectors
        self._points = index.project(vectors)
        self._ids = queries["vec_id"].to_numpy()
        self.homes = queries["cell"].to_numpy()
        self._radii = queries["radius"].to_numpy().copy()
        self._best = np.zeros((len(queries), index.k), np.int64)
        self._distances = np.full(self._best.shape, np.inf)

    def visit(self, query_idx: np.ndarray, cell: pa.RecordBatch) -> int:
        """Search a batch of a cell's rows for the given queries; return the verified pair count."""
        if not len(query_idx):
            return 0
        ids, vectors = self._without_surplus(
            cell["vec_id"].to_numpy(), _to_matrix(cell["embedding"])
        )
        points = self._index.project(vectors)
        bounds = self._reach(query_idx)
        verified = 0
        for active, rows in traverse_nearest_leaves(
            points, self._points[query_idx], bounds
        ):
            num_batches = len(active) * vectors[rows].size // _VALUES_PER_BATCH + 1
            for query_batch in np.array_split(
                query_idx[active], min(num_batches, len(active))
            ):
                verified += self._verify(
                    query_batch, ids[rows], vectors[rows], points[rows]
                )
            bounds[active] = self._reach(query_idx[active])
        return verified

    def results(self) -> pa.RecordBatch:
        found = self._distances < np.inf
        columns = [
            self._ids[found.nonzero()[0]],
            self._best[found],
            self._distances[found],
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "distance"])

    def _reach(self, query_idx: np.ndarray) -> np.ndarray:
        """Return each query's chi-square pruning bound, as a squared projected distance."""
        squared_norms = np.square(self._points[query_idx]).sum(axis=1)
        return (
            self._index.stretch * self._radii[query_idx] ** 2
            + _ROUNDING_TOLERANCE * squared_norms
        )

    def _without_surplus(
        self, ids: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Keep the k + 1 smallest ids among duplicate vectors.

        Only k of them can be neighbours, and one more may be the query itself.
        """
        as_bytes = vectors.view(f"V{vectors.itemsize * vectors.shape[1]}").ravel()
        _, group_ids, counts = np.unique(
            as_bytes, return_inverse=True, return_counts=True
        )
        keep_idx = np.lexsort([ids, group_ids])[
            concat_ranges(np.zeros_like(counts), counts) <= self._index.k
        ]
        return ids[keep_idx], vectors[keep_idx]

    def _verify(
        self,
        query_idx: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
        points: np.ndarray,
    ) -> int:
        """Verify the pairs that pass the chi-square test and return their count.

        Distances are first bounded with a matrix product, then computed exactly only for pairs
        that could enter the top k.
        """
        is_candidate = (
            _squared_distance_bounds(self._points[query_idx], points)[0]
            <= self._reach(query_idx)[:, None]
        )
        is_candidate &= ids != self._ids[query_idx, None]
        low, high = _squared_distance_bounds(self._vectors[query_idx], vectors)
        limits = self._radii[query_idx] ** 2
        k = self._index.k
        if len(ids) >= k and np.isinf(limits).any():
            upper_bounds = np.partition(np.where(is_candidate, high, np.inf), k - 1)
            limits = np.minimum(limits, upper_bounds[:, k - 1])
        query_pos, rows = np.nonzero(is_candidate & (low <= limits[:, None]))
        if len(rows):
            distances = np.sqrt(
                np.square(vectors[rows] - self._vectors[query_idx[query_pos]]).sum(
                    axis=1
                )
            )
            self._rank(query_idx[query_pos], ids[rows], distances)
        return int(np.count_nonzero(is_candidate))

    def _rank(
        self, query_idx: np.ndarray, ids: np.ndarray, distances: np.ndarray
    ) -> None:
        (updated, counts), k = np.unique(query_idx, return_counts=True), self._index.k
        query_idx = np.concatenate([np.repeat(updated, k), query_idx])
        ids = np.concatenate([self._best[updated].ravel(), ids])
        distances = np.concatenate([self._distances[updated].ravel(), distances])
        sort_order = np.lexsort([ids, distances, query_idx])
        top_k = sort_order[
            concat_ranges(np.zeros_like(counts), counts + k) < k
        ].reshape(-1, k)
        self._best[updated], self._distances[updated] = ids[top_k], distances[top_k]
        self._radii[updated] = np.minimum(self._radii[updated], distances[top_k[:, -1]])


def _squared_distance_bounds(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on pairwise squared distances between left and right rows."""
    squared_norms = np.add.outer(
        *(np.einsum("ij,ij->i", side, side) for side in (left, right))
    )
    estimates = squared_norms - 2 * left @ right.T
    errors = _DOT_PRODUCT_TOLERANCE * squared_norms
    return estimates - errors, estimates + errors
