"""Tests that compare joins, tagging and connected components with brute-force results."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, randn, when

from cohortlab.operators import bloom, joins, ordering
from cohortlab.operators.asof import asof_join
from cohortlab.operators.components import connected_components, shared_value_edges
from cohortlab.operators.matching import CellTree, nearest_match
from cohortlab.operators.tagging import tag_by_terms
from tests.checks import collect_sorted


@pytest.fixture(scope="module")
def facts(spark):
    return spark.createDataFrame(
        [([1, 1, 2, 3, None][i % 5], i) for i in range(60)], ["key", "id"]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, settings, facts, how):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, None), (4, "d"), (None, "e")]
    )
    lookup = lookup.toDF("key", "value")
    salted_df = joins.salted_join(facts, lookup, ["key"], "id", how)
    assert collect_sorted(salted_df) == collect_sorted(facts.join(lookup, "key", how))


def test_fits_broadcast_respects_size_threshold(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    assert joins.fits_broadcast(spark.range(100))
    assert not joins.fits_broadcast(spark.range(1000))
    assert not joins.fits_broadcast(spark.range(10**18).join(spark.range(10**18), "id"))


def test_group_aggregates_treat_null_keys_as_one_group(facts):
    with_size_df = joins.with_group_size(facts, ["key"], "id", "size")
    window = Window.partitionBy("key")
    expected = facts.select("*", count("*").over(window), F.min("id").over(window))
    assert collect_sorted(
        joins.with_group_min(with_size_df, ["key"], "id", "least")
    ) == collect_sorted(expected)


def test_flag_membership_does_not_drop_or_duplicate_rows(spark, facts):
    lookup = spark.createDataFrame([(1,), (1,), (None,)], "key long")
    flagged_rows = collect_sorted(
        joins.flag_membership(facts, lookup, ["key"], "found")
    )
    assert flagged_rows == [
        (key, row_id, key == 1) for key, row_id in collect_sorted(facts)
    ]


def test_interval_join_bounds_are_inclusive_across_time_buckets(spark):
    bounds = [
        (1, -12, 0),
        (1, 0, 10),
        (1, 10, 31),
        (1, 5, 5),
        (1, 9, 3),
        (2, 0, 20),
        (1, 2, None),
    ]
    times = [(key, t) for key in (1, 2, 3) for t in range(-15, 35)]
    intervals = spark.createDataFrame(bounds, ["key", "a", "b"])
    events = spark.createDataFrame([*times, (1, None)], ["key", "t"])
    joined_df = joins.interval_join(intervals, events, "key", "a", "b", "t", slot_ms=10)
    expected = [
        (k, a, b, t)
        for k, a, b in bounds[:-1]
        for j, t in times
        if j == k and a <= t <= b
    ]
    assert collect_sorted(joined_df, "key", "a", "b", "t") == sorted(expected)


@pytest.mark.parametrize("max_inline", [0, 100])
def test_tag_by_terms_returns_same_tags_with_and_without_inlining(spark, max_inline):
    terms = [
        ("two", "ab"),
        ("two", "b.c"),
        ("long", "abcd"),
        ("none", ""),
        ("none", None),
    ]
    cases = {
        "xabcd": ["long", "two"],
        "bxc": [],
        "b.c": ["two"],
        "a": [],
        "": [],
        None: [],
    }
    df = spark.createDataFrame(list(enumerate(cases)), ["id", "text"])
    vocabulary = spark.createDataFrame(terms, ["label", "term"])
    tagged_df = tag_by_terms(df, "id", "text", vocabulary, max_inline)
    assert collect_sorted(tagged_df) == list(enumerate(cases.values()))


def test_shared_value_edges_links_only_within_same_column(spark):
    rows = [(1, "x", ""), (2, "x", None), (3, "", "x"), (4, None, ""), (5, "x", None)]
    edges = shared_value_edges(
        spark.createDataFrame(rows, ["id", "a", "b"]), "id", ["a", "b"]
    )
    assert collect_sorted(edges) == [(2, 1), (5, 1)]


def test_connected_components_converges_with_small_edge_blocks(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    rng = random.Random(2)
    chain = rng.sample(range(-30, 30), 60)
    star = list(range(100, 150))
    ring = [201, 202, 200, 201]
    pairs = [
        *zip(chain, chain[1:]),
        *zip(ring, ring[1:]),
        *((149, n) for n in star[:-1]),
    ]
    edges = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in pairs], ["child", "parent"]
    )
    expected = {
        (n, min(nodes))
        for nodes in (chain, star, ring)
        for n in nodes
        if n != min(nodes)
    }
    assert collect_sorted(connected_components(edges, block_edges=7)) == sorted(
        expected
    )


def test_nearest_match_with_cell_tree_equals_brute_force(spark):
    rng = random.Random(3)
    points = [("c", 0.0, 0.0), ("b", -99.0, 7.0)]
    for _ in range(400):
        points.append(
            (rng.choice("aab"), rng.randint(0, 30) / 8, rng.paretovariate(1) // 1)
        )
    rows = [(row_id, *point) for row_id, point in enumerate(points)]
    df = spark.createDataFrame(rows, ["id", "city", "x", "y"])
    candidates = df.where("id >= 150").withColumnRenamed("id", "match")
    matches = nearest_match(
        df.where("id < 150"), candidates, ["city"], "xy", "match", 0.01, 16
    )

    def find_nearest_id(query_row):
        same_city_rows = [row for row in rows[150:] if row[1] == query_row[1]]
        dists = {row[0]: math.dist(query_row[2:], row[2:]) for row in same_city_rows}
        return min(
            (n for n in dists if dists[n] <= min(dists.values()) + 0.01), default=None
        )

    assert collect_sorted(matches, "id", "match") == [
        (row[0], find_nearest_id(row)) for row in rows[:150]
    ]


def test_nearest_match_prunes_candidates_in_large_city_with_outliers(
    spark, monkeypatch
):
    axes = list("abcd")
    size = 100_000
    pair_counts = []
    original_meet = CellTree.meet

    def record_pair_counts(*args):
        pairs = original_meet(*args)
        pair_counts.extend(pairs.groupBy(axes).count().collect())
        return pairs

    monkeypatch.setattr(CellTree, "meet", record_pair_counts)
    outlier_scale = when(col("id") < 60, F.pow(10, col("id") % 4)).otherwise(1)
    coords = (
        (randn(seed) * outlier_scale).alias(axis) for seed, axis in enumerate(axes)
    )
    df = spark.range(size, numPartitions=1).select(
        "id", lit("one").alias("city"), *coords
    )
    query_filter = "id < 200 AND id % 5 > 0"
    candidates = df.where(f"NOT ({query_filter})").withColumnRenamed("id", "match")
    matches = nearest_match(
        df.where(query_filter), candidates, ["city"], axes, "match"
    ).collect()

    candidates_pdf = candidates.toPandas()
    for row in matches:
        dists = np.linalg.norm(
            candidates_pdf[axes].to_numpy() - [row[axis] for axis in axes], axis=1
        )
        assert row.match == candidates_pdf["match"][dists.argmin()]
        assert (
            sum(entry["count"] for entry in pair_counts if entry.a == row.a) < size / 40
        )
    assert len(matches) == 160


@pytest.mark.parametrize("one_chunk_bytes", [0, 1 << 30])
def test_asof_join_finds_latest_change_across_chunks(
    spark, settings, monkeypatch, one_chunk_bytes
):
    monkeypatch.setattr(ordering, "ONE_CHUNK_BYTES", one_chunk_bytes)
    settings({"spark.sql.adaptive.enabled": "false"})
    rng = random.Random(3)
    keys = ["hot"] * 6 + ["a", None]
    times = [*range(30), None]
    rows = [(rng.choice(keys), rng.choice(times), row_id) for row_id in range(412)]
    changes = rows[:12] * 2
    events = rows[12:] + rows[-3:]

    def get_change_id_asof(key, time):
        history = (
            row[1:] for row in changes if None not in (*row, time) and row[0] == key
        )
        return max(
            (change for change in history if change[0] <= time), default=(None, None)
        )[1]

    input_dfs = (
        spark.createDataFrame(data, ["key", "time", "id"]) for data in (events, changes)
    )
    joined_df = asof_join(*input_dfs, ["key"], ["time", "id"], "change")
    expected = [(row_id, get_change_id_asof(key, time)) for key, time, row_id in events]
    assert collect_sorted(joined_df, "id", "change.id") == sorted(
        expected, key=lambda row: row[0]
    )


@pytest.mark.parametrize(
    ("threshold", "room"), [("10m", "0"), ("-1", "9600"), ("-1", "0")]
)
def test_sparse_join_matches_left_join_for_any_prefilter(
    spark, settings, facts, threshold, room
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": threshold,
            bloom.MAX_BYTES_SETTING: room,
        }
    )
    lookup = spark.range(2, 6).selectExpr("int(id div 2) * 3 - 2 AS key", "id AS value")
    assert collect_sorted(joins.sparse_join(facts, lookup, ["key"])) == collect_sorted(
        facts.join(lookup, "key", "left")
    )
