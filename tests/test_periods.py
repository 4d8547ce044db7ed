"""Tests for date parsing, day ranges and pre/post periods."""

from datetime import date, datetime

import pytest

from cohortlab.periods import ALL_DAYS, DayRange, Periods, parse_day


@pytest.mark.parametrize(
    "day", ["2025-02-03", "20250203", 20250203, datetime(2025, 2, 3, 9)]
)
def test_parse_day_accepts_supported_formats(day):
    assert parse_day(day) == date(2025, 2, 3)


@pytest.mark.parametrize(
    "day", ["2025023", "2025-2-3", "2025-0203", "2025-02-30", "", "today"]
)
def test_malformed_days_are_rejected(day):
    with pytest.raises(ValueError, match="malformed day"):
        DayRange(day)


def test_reversed_ranges_and_overlapping_periods_are_rejected():
    with pytest.raises(ValueError, match="after its end"):
        DayRange("2025-02-02", "2025-02-01")
    with pytest.raises(ValueError, match="must end before"):
        Periods(("2025-01-01", "2025-01-10"), ("2025-01-10", "2025-01-20"))


def test_open_ended_ranges_remain_unbounded():
    open_range = DayRange("2025-01-10")
    assert open_range.widen(9, 5) == DayRange("2025-01-01")
    assert open_range.cover(DayRange("2025-01-05", "2025-01-06")) == DayRange(
        "2025-01-05"
    )
    assert open_range.cover(DayRange(end="2025-01-01")) == ALL_DAYS
    assert date(2030, 1, 1) in open_range
    assert date(2025, 1, 9) not in open_range


def test_widen_clamps_to_min_and_max_dates():
    assert DayRange("0001-01-02", "9999-12-30").widen(29, 29) == DayRange(
        date.min, date.max
    )


def test_periods_have_inclusive_bounds_and_leave_gaps_unlabelled(spark):
    days = spark.range(1, 8, numPartitions=1).selectExpr(
        "make_date(2025, 1, id) AS day"
    )
    periods = Periods(("2025-01-02", "2025-01-03"), ("2025-01-05", "2025-01-06"))
    labels = [row[0] for row in days.select(periods.label()).collect()]
    assert labels == [None, "pre", "pre", None, "post", "post", None]
