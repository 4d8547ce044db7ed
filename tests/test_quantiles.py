"""Test exact quantiles against NumPy and bucket assignments against hand-computed results."""

import random
from decimal import Decimal

import numpy as np
import pytest

from cohortlab.operators.quantiles import describe, fit_buckets
from tests.checks import collect_sorted


def test_summary_statistics_match_numpy(spark):
    rng = random.Random(3)
    samples = {
        "wide": [rng.choice([-1, 1]) * rng.lognormvariate(0, 5) for _ in range(501)],
        "tied": [float(rng.randint(0, 3)) for _ in range(100)],
        "close": [1e6 + rng.random() for _ in range(50)],
        None: [2.0, 1.0],
    }
    rows = [
        (key, value) for key, values in samples.items() for value in [*values, None]
    ]
    percentiles = [0, 5, 33, 50, 99, 100]
    summary_df = describe(
        spark.createDataFrame(rows, ["key", "x"]), "x", percentiles, ["key"]
    )
    results = {key: stats for key, *stats in summary_df.collect()}
    assert results.keys() == samples.keys()
    for key, x in samples.items():
        expected_stats = [len(x), np.mean(x), np.std(x, ddof=1), min(x), max(x)]
        assert results[key] == pytest.approx(
            [*expected_stats, *np.percentile(x, percentiles)]
        )


@pytest.mark.parametrize(
    ("values", "count", "merge_edges", "buckets"),
    [
        ([1, 2, 3, 4, 5, 6, 7], 3, True, [0, 0, 0, 1, 1, 2, 2]),
        ([1, 2, 3, 4, 5, 6, 7, 8, 9], 4, True, [0, 0, 0, 1, 1, 2, 2, 3, 3]),
        ([0, 0, 0, 0, 0, 0, 9], 3, True, [0, 0, 0, 0, 0, 0, 0]),
        ([0, 0, 0, 0, 0, 0, 9], 3, False, [0, 0, 0, 0, 0, 0, 2]),
        ([1, 5, 5, 5, 5, 5, 9], 3, True, [0, 0, 0, 0, 0, 0, 1]),
        (["-0.01", "0.00"], 3, True, [0, 2]),
    ],
)
def test_buckets_use_exact_quantile_edges(spark, values, count, merge_edges, buckets):
    df = spark.createDataFrame(
        [(Decimal(value),) for value in values], "x decimal(22,2)"
    )
    (fit,) = fit_buckets(df, ["x"], [count])
    assert not fit.is_constant
    bucketed = df.select("x", fit.bucket(count, merge_edges))
    assert [bucket for _, bucket in collect_sorted(bucketed)] == buckets


def test_constant_and_all_null_columns_are_detected(spark):
    df = spark.createDataFrame(
        [(4, None), (4, None), (None, None)], "same long, unknown long"
    )
    constant_fit, null_fit = fit_buckets(df, df.columns, [3])
    assert constant_fit.is_constant and null_fit.is_constant
    buckets = df.select(constant_fit.bucket(3), null_fit.bucket(3))
    assert collect_sorted(buckets) == [(None, None), (0, None), (0, None)]
