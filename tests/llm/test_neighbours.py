"""Test nearest-neighbour search against a brute-force reference."""

import logging
import math

import numpy as np
import pytest

from cohortlab.llm import queries
from cohortlab.llm.kdtree import traverse_nearest_leaves
from cohortlab.llm.neighbours import chi_square_quantile, nearest_neighbours
from cohortlab.sources import workspace
from tests.checks import collect_sorted
from tests.llm.corpora import read_table_rows, with_conflicting_columns


def make_embeddings(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<float>"
    ).coalesce(2)


def assert_recall(actual: list[tuple], vectors: dict, query_ids: list[int]) -> None:
    assert [row[:2] for row in actual] == [
        (n, rank) for n in query_ids for rank in range(1, 11)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    exact_distances = [
        math.dist(vectors[query_id], vectors[vec_id])
        for query_id, _, vec_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(exact_distances, rel=1e-12)
    true_neighbours = set()
    for query_id in query_ids:
        candidates = sorted(
            (math.dist(vectors[query_id], v), n)
            for n, v in vectors.items()
            if n != query_id
        )
        true_neighbours |= {(query_id, n) for _, n in candidates[:10]}
    assert len(true_neighbours & {(row[0], row[2]) for row in actual}) >= 0.95 * len(
        true_neighbours
    )


def test_chi_square_quantiles_match_reference_values():
    actual = [chi_square_quantile(*case) for case in [(0.95, 1), (0.5, 2), (0.99, 8)]]
    assert actual == pytest.approx([3.841, 1.386, 20.090], abs=1e-3)


def test_traversal_visits_each_leaf_once_in_distance_order_within_radius():
    points = np.random.default_rng(0).integers(0, 6, (900, 3)).astype(float)
    query = np.array([1.2, 9, 3])
    leaves = [[], [], []]
    for query_indices, rows in traverse_nearest_leaves(
        points, np.array([query] * 3), np.array([np.inf, 18, 15]), 8
    ):
        for query_index in query_indices:
            leaves[query_index].append(rows)
    boxes = ((points[rows].min(axis=0), points[rows].max(axis=0)) for rows in leaves[0])
    distances = [math.dist(query, query.clip(*box)) for box in boxes]
    assert (
        sorted(np.concatenate(leaves[0])) == list(range(900))
        and min(np.diff(distances)) > -1e-12
    )
    within_radius = np.flatnonzero(np.square(points - query).sum(axis=1) <= 18)
    assert (
        set(within_radius) <= set(np.concatenate(leaves[1]))
        and len(leaves[1]) < 20
        and not leaves[2]
    )


def test_recall_across_many_cells_with_duplicate_vectors(spark, caplog):
    caplog.set_level(logging.INFO, "cohortlab")
    rng = np.random.default_rng(1)
    centres = 3 * rng.normal(size=(9, 24)).repeat(100, axis=0)
    matrix = (centres + rng.normal(size=centres.shape)).astype(np.float32)
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    embeddings = make_embeddings(spark, vectors.items())
    actual = collect_sorted(
        nearest_neighbours(
            embeddings, embeddings.filter("vec_id % 10 = 0"), cell_rows=32
        )
    )
    assert_recall(actual, vectors, list(range(0, 900, 10)))
    assert [row[2:] for row in actual if row[0] == 30] == [
        (n, 0.0) for n in range(0, 30, 3)
    ]
    verified_pairs, total_pairs = caplog.records[-1].args
    assert total_pairs == 90 * 900 and 0 < verified_pairs < total_pairs / 3


def test_mixed_dimension_queries_run_in_blocks_without_replicating_rows(
    spark, monkeypatch
):
    row_counts, save_table = [], workspace.save_table

    def save_table_spy(*args):
        df = save_table(*args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(workspace, "save_table", save_table_spy)
    rng = np.random.default_rng(2)
    dims = [12] * 600 + [3] * 100 + [40] * 12
    vectors = {
        n: rng.normal(size=dim).astype("f4").tolist() for n, dim in enumerate(dims)
    }
    embeddings = make_embeddings(spark, vectors.items())
    options = {"cell_rows": 16, "block_values": 1_000}
    actual = collect_sorted(
        nearest_neighbours(embeddings, embeddings.filter("vec_id % 10 = 0"), **options)
    )
    for dim in set(dims):
        subset = {n: vector for n, vector in vectors.items() if len(vector) == dim}
        assert_recall(
            [row for row in actual if row[0] in subset],
            subset,
            [n for n in subset if n % 10 == 0],
        )
    assert max(row_counts) <= max(len(vectors), len(actual))


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 2.0]),
        (2, [1.0, 2.0]),
        (3, [1.0, -2.0]),
        (4, [4.0, 4.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        (None, [1.0, 1.0]),
        (5, [1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings = with_conflicting_columns(
        make_embeddings(spark, rows), "cell part radius rank distance query_id"
    )
    result = nearest_neighbours(
        embeddings, embeddings.filter("vec_id IS NULL OR vec_id NOT IN (2, 3, 4)")
    )
    assert collect_sorted(result) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, 5.0)]


def test_nearest_embeddings_job_meets_recall_target(spark, large_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(large_dir, "embeddings")
    }
    actual = collect_sorted(queries.nearest_embeddings(spark, large_dir))
    assert_recall(actual, vectors, sorted(n for n in vectors if n % 100 == 0))
