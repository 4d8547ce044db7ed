"""Tests that compare bitmap-based distinct day counts with Python sets."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest

from cohortlab.operators.daysets import count_distinct_days
from cohortlab.periods import PERIODS, Periods
from tests.checks import collect_sorted

LAUNCH = date(2025, 4, 21)


def day(offset: int | None) -> date | None:
    return None if offset is None else LAUNCH + timedelta(offset)


@pytest.mark.parametrize(
    "bounds", [(-7, -1, 0, 6), (-64, -1, 0, 63), (-65, -1, 0, 63), (None, -9, 4, None)]
)
def test_count_distinct_days_handles_any_period_length(spark, bounds):
    rng = random.Random(0)
    rows = [(rng.choice([None, 1, 2]), day(rng.randint(-200, 200))) for _ in range(900)]
    rows += [(3, day(offset)) for offset in (-65, -64, -1, -1, 0, 63, 64, None)]
    boundary_dates = list(map(day, bounds))
    periods = Periods(boundary_dates[:2], boundary_dates[2:])
    expected = Counter(
        (key, period)
        for key, event_date in set(rows)
        for period in PERIODS
        if event_date and event_date in getattr(periods, period)
    )
    df = spark.createDataFrame(rows, "key long, day date")
    counts_df = count_distinct_days(df, ["key"], periods, "days")
    assert {
        (key, period): days for key, period, days in collect_sorted(counts_df)
    } == expected
