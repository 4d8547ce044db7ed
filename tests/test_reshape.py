"""Tests for the reshape operators on small DataFrames."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cohortlab.operators import reshape
from tests.checks import collect_sorted


def test_merge_by_key_keeps_keys_missing_from_first_table(spark):
    first_df = spark.createDataFrame([(1, 10)], ["key", "a"])
    second_df = spark.createDataFrame([(2, 20), (2, 1), (None, 5)], ["key", "b"])
    merged = reshape.merge_by_key([first_df, second_df], ["key"])
    assert collect_sorted(merged) == [(None, None, 5), (1, 10, None), (2, None, 21)]


def test_total_row_is_distinguished_from_null_group(spark):
    df = spark.createDataFrame([("a", 1), (None, 2)], ["city", "n"])
    totals = reshape.aggregate_with_totals(
        df, ["city"], ["city"], "all", [F.sum("n").alias("n")]
    )
    assert collect_sorted(totals) == [
        (False, None, 2),
        (False, "a", 1),
        (True, None, 3),
    ]


def test_pivot_measures_returns_null_for_missing_periods(spark):
    df = spark.createDataFrame([("a", "pre", 1, 2)], ["city", "period", "x", "y"])
    pivoted = reshape.pivot_measures(
        df, ["city"], "period", ["pre", "post"], ["x", "y"]
    )
    assert pivoted.first().asDict() == dict(
        city="a", x_pre=1, x_post=None, y_pre=2, y_post=None
    )


def test_crosstab_includes_all_combinations(spark, settings):
    settings({"spark.sql.pivotMaxValues": "1"})
    counts = spark.createDataFrame([(1, 1, 5), (2, 3, 7)], ["r", "c", "n"])
    table = reshape.crosstab(counts, "r", "c", "n")
    assert collect_sorted(table) == [(1, 1, 5), (1, 3, 0), (2, 1, 0), (2, 3, 7)]


def test_shares_are_null_when_total_is_zero(spark):
    df = spark.createDataFrame([(1, 0), (3, 0)], ["a", "b"])
    shares = reshape.with_shares(df, {"of_a": "a", "of_b": "b"})
    assert collect_sorted(shares, "of_a", "of_b") == [(0.25, None), (0.75, None)]


def test_summary_is_transposed_per_group(spark, settings):
    settings({"spark.sql.pivotMaxValues": "1"})
    rows = [("St. Ann", True, 1, 2), ("st. ann", True, 3, 4), ("st. ann", False, 5, 6)]
    df = spark.createDataFrame(rows, ["city", "flag", "y", "x"])
    column_conditions = {"on": col("flag"), "off": ~col("flag")}
    transposed = reshape.transpose_summary(df, ["city"], column_conditions, ["y", "x"])
    assert transposed.columns == ["city", "measure", "on", "off"]
    assert transposed.collect() == [
        ("St. Ann", "y", 1, None),
        ("St. Ann", "x", 2, None),
        ("st. ann", "y", 3, 5),
        ("st. ann", "x", 4, 6),
    ]
