"""Operators for daily time series with weekly seasonality.

The input has one row per key and ``day``, so the number of days bounds every window partition.
"""

from __future__ import annotations

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    min_by,
    posexplode,
    row_number,
    sequence,
    struct,
    weekday,
    when,
)

from cohortlab.functions.numeric import zero_if_null, safe_divide
from cohortlab.operators.reshape import merge_by_key
from cohortlab.periods import ALL_DAYS, DayRange

DAYS_PER_WEEK = 7

# Candidate lookback windows for the forecast, and the backtest length used to score them.
LEVEL_WEEKS = (1, 2, 4)
PATTERN_WEEKS = (1, 4, 12)
BACKTEST_WEEKS = 8


def fill_missing_days(
    df: DataFrame, key: str, value_col: str, extend_to: DayRange = ALL_DAYS
) -> DataFrame:
    """Zero-fill missing days between each key's first and last day.

    Every series is also extended to whichever bounds of ``extend_to`` are set.
    """
    first_day = least(F.min("day"), lit(extend_to.start).cast("date"))
    last_day = greatest(F.max("day"), lit(extend_to.end).cast("date"))
    days_by_key = df.groupBy(key).agg(sequence(first_day, last_day).alias("days"))
    date_spine = days_by_key.select(
        key, explode("days").alias("day"), lit(0).alias(value_col)
    )
    return merge_by_key([df.select(key, "day", value_col), date_spine], [key, "day"])


def decompose_weekly(series: DataFrame, key: str, value_col: str) -> DataFrame:
    """Add ``trend``, ``seasonal`` and ``remainder`` using classical additive decomposition.

    The series must have no gaps. The trend is a centred seven-day moving average. Weekday effects
    are centred to sum to 0, and are null if the series is too short to estimate all seven.
    """
    key_window = Window.partitionBy(key)
    trend_window = key_window.orderBy("day").rowsBetween(
        -(DAYS_PER_WEEK // 2), DAYS_PER_WEEK // 2
    )
    trend = when(
        count("*").over(trend_window) == DAYS_PER_WEEK,
        avg(value_col).over(trend_window),
    )
    detrended = col(value_col) - col("trend")
    weekday_effect = avg(detrended).over(Window.partitionBy(key, weekday("day")))
    first_week_effect = when(col("_place") <= DAYS_PER_WEEK, col("_effect"))
    mean_effect = when(
        count(first_week_effect).over(key_window) == DAYS_PER_WEEK,
        avg(first_week_effect).over(key_window),
    )
    return (
        series.withColumns(
            {"trend": trend, "_place": row_number().over(key_window.orderBy("day"))}
        )
        .withColumn("_effect", weekday_effect)
        .withColumn("seasonal", col("_effect") - mean_effect)
        .withColumn("remainder", detrended - col("seasonal"))
        .drop("_place", "_effect")
    )


def forecast_next_week(
    series: DataFrame, key: str, value_col: str, last_day: date
) -> DataFrame:
    """Return the ``forecast`` for the seven days after ``last_day``, with ``last_week`` actuals.

    Each series must have no gaps and include at least the week ending on ``last_day``.

    The forecast is a trailing mean (the level) times a weekday index. Their lookback windows are
    selected per key to minimize one-week-ahead absolute error in a backtest. The shortest candidate
    repeats last week, so the model is never worse than a seasonal naive forecast in the backtest.
    """
    key_window = Window.partitionBy(key).orderBy("day")
    weekday_window = Window.partitionBy(key, weekday("day")).orderBy("day")

    def trailing_mean(weeks: int) -> Column:
        return avg(value_col).over(key_window.rowsBetween(1 - DAYS_PER_WEEK * weeks, 0))

    def weekday_index(weeks: int) -> Column:
        weekday_mean = avg(value_col).over(weekday_window.rowsBetween(1 - weeks, 0))
        return zero_if_null(safe_divide(weekday_mean, trailing_mean(weeks)))

    candidates = (
        trailing_mean(a) * weekday_index(b)
        for a, b in product(LEVEL_WEEKS, PATTERN_WEEKS)
    )
    age_days = datediff(lit(last_day), "day")
    backtest = (
        series.withColumn("_choices", array(*candidates))
        .withColumn("_outcome", lead(value_col).over(weekday_window))
        .filter(age_days < DAYS_PER_WEEK * (BACKTEST_WEEKS + 1))
        .select("*", posexplode("_choices").alias("_choice", "forecast"))
    )
    abs_error = F.abs(col("forecast") - col("_outcome")).cast("decimal(24,6)")
    total_error = F.sum(abs_error).over(Window.partitionBy(key, "_choice"))
    return (
        backtest.withColumn("_error", total_error)
        .filter(age_days < DAYS_PER_WEEK)
        .groupBy(
            key,
            date_add("day", DAYS_PER_WEEK).alias("day"),
            col(value_col).alias("last_week"),
        )
        .agg(min_by("forecast", struct("_error", "_choice")).alias("forecast"))
    )
