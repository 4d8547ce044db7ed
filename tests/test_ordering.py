"""Test the chunked ordering operators against the equivalent Spark window functions."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, floor, lead, row_number

from cohortlab.operators import ordering
from cohortlab.sources import workspace
from tests.checks import collect_sorted


def plain(window_function):
    return window_function.over(Window.partitionBy("key").orderBy("time", "id"))


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(1)
    keys = ["hot", "hot", "a", None]
    values = ["x", "y", None]
    rows = [
        (rng.choice(keys), rng.randint(-40, 40), i, rng.choice(values))
        for i in range(300)
    ]
    return spark.createDataFrame(
        [*rows, ("lone", 0, 300, "z")], ["key", "time", "id", "value"]
    )


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_with_next_matches_lead_across_chunks(events, width):
    chunk = floor(col("time") / width)
    with_next_df = ordering.with_next(
        events, ["key"], ["time", "id"], chunk, ["id", "value"]
    )
    expected = events.select("id", plain(lead("id")), plain(lead("value")))
    assert collect_sorted(
        with_next_df, "id", "next.id", "next.value"
    ) == collect_sorted(expected)


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_number_rows_matches_row_number_across_chunks(events, width):
    chunk = floor(col("time") / width)
    numbered = ordering.number_rows(events, ["key"], ["time", "id"], chunk, "n")
    assert collect_sorted(numbered, "id", "n") == collect_sorted(
        events.select("id", plain(row_number()))
    )


def test_ordered_concat_preserves_order_across_chunks(events):
    string_columns = {"path": col("id").cast("string")}
    chunk = floor(col("time") / 7)
    concatenated = ordering.ordered_concat(
        events, ["key"], ["time", "id"], chunk, string_columns, ">"
    )
    paths = {}
    for _, event_id, key in collect_sorted(events, "time", "id", "key"):
        paths.setdefault(key, []).append(str(event_id))
    assert set(collect_sorted(concatenated)) == {
        (key, len(ids), ">".join(ids)) for key, ids in paths.items()
    }


def test_first_and_latest_per_key_preserve_nulls(spark):
    df = spark.createDataFrame(
        [(1, 1, None), (1, 2, "middle"), (1, 3, None)], ["k", "t", "v"]
    )
    assert collect_sorted(ordering.latest_per_key(df, ["k"], ["t"])) == [(1, 3, None)]
    assert collect_sorted(ordering.first_per_key(df, ["k"], ["t"])) == [(1, 1, None)]


def test_ranking_breaks_ties_by_code_point_with_nulls_last(spark):
    ranked = [
        ("z", 5),
        ("", 2),
        ("Z", 2),
        ("ab", 2),
        ("abc", 2),
        ("ö", 2),
        (None, 2),
        ("a", 1),
    ]
    df = spark.createDataFrame(ranked[::-1], ["label", "n"])
    result = ordering.rank_by_count(df, "n", ["label"], "rank")
    assert collect_sorted(result, "rank", "label", "n") == [
        (i, *row) for i, row in enumerate(ranked, 1)
    ]


@pytest.mark.parametrize("one_chunk_bytes", [0, ordering.ONE_CHUNK_BYTES])
def test_chunk_boundaries_can_be_inferred_from_data(
    events, settings, monkeypatch, one_chunk_bytes
):
    monkeypatch.setattr(ordering, "ONE_CHUNK_BYTES", one_chunk_bytes)
    settings({"spark.sql.adaptive.enabled": "false"})
    with_next_df = ordering.with_next(events, ["key"], ["time", "id"], None, ["id"])
    numbered = ordering.number_rows(with_next_df, ["key"], ["time", "id"], None, "n")
    expected = events.select("id", plain(lead("id")), plain(row_number()))
    assert collect_sorted(numbered, "id", "next.id", "n") == collect_sorted(expected)


@pytest.mark.parametrize(
    "value",
    [
        "id % 700 * 13000000000000001",
        "if(id % 99 = 0, double('nan'), id / 7)",
        "concat(char(id % 300), '\"', id % 5)",
        "unhex(md5(string(id)))",
        "date_add(date'2025-01-01', int(id % 400))",
        "timestamp_micros(id * 999999937)",
        "cast(id / 8 AS decimal(12, 2))",
        "named_struct('a', id % 3, 'b', string(id))",
    ],
)
def test_ranges_are_balanced_and_follow_sort_order_for_each_type(
    spark, monkeypatch, value
):
    monkeypatch.setattr(ordering, "ONE_CHUNK_BYTES", 0)
    monkeypatch.setattr(ordering, "MAX_HALVINGS", 4)
    columns = (
        "if(id % 5 = 0, NULL, 'hot') AS key",
        f"if(id % 50 = 1, NULL, {value}) AS value",
    )
    with_range_df = ordering.with_range_id(
        spark.range(4_000).selectExpr(*columns), ["key"], ["value"]
    )
    range_ids = [
        row[0]
        for row in with_range_df.orderBy("key", "value").select("_range").collect()
    ]
    assert range_ids == sorted(range_ids)
    assert max(Counter(range_ids).values()) < 2 * 4_000 / 16


def test_ranges_by_column_name_are_materialised_once_without_shuffle(
    events, monkeypatch, capsys
):
    save_calls = []
    original_save = workspace.save_table
    monkeypatch.setattr(ordering, "ONE_CHUNK_BYTES", 0)
    monkeypatch.setattr(
        workspace,
        "save_table",
        lambda *args: save_calls.append(args) or original_save(*args),
    )
    ordering.with_range_id(events, ["key"], ["time", "id"]).explain()
    assert len(save_calls) == 1
    assert "Exchange" not in capsys.readouterr().out


def test_thousands_of_chunks_keep_plan_small_and_row_numbers_correct(
    spark, monkeypatch
):
    search_depth = 12
    monkeypatch.setattr(ordering, "ONE_CHUNK_BYTES", 0)
    monkeypatch.setattr(ordering, "salt_count", lambda _: 1 << search_depth)
    df = spark.range(20_000).selectExpr("id % 3 AS key", "id * 7 % 1000 AS time", "id")
    numbered = ordering.number_rows(df, ["key"], ["time", "id"], None, "n")
    # Each binary search step references the previous one twice, so inlining would double the plan per step.
    plan = numbered._jdf.queryExecution().optimizedPlan().toString()
    assert search_depth <= plan.count("CASE WHEN") <= 2 * search_depth
    assert collect_sorted(numbered, "id", "n") == collect_sorted(
        df.select("id", plain(row_number()))
    )


def test_number_rows_handles_empty_input(events, monkeypatch):
    monkeypatch.setattr(ordering, "ONE_CHUNK_BYTES", 0)
    assert ordering.number_rows(events.limit(0), [], ["id"], None, "n").isEmpty()
