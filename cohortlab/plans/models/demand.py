"""City-level demand models that provide counterfactual baselines for experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortlab.functions.columns import all_not_null
from cohortlab.functions.numeric import zero_if_null
from cohortlab.operators.timeseries import (
    DAYS_PER_WEEK,
    decompose_weekly,
    fill_missing_days,
    forecast_next_week,
)
from cohortlab.periods import Day, DayRange, parse_day
from cohortlab.plans import cohorts, facts
from cohortlab.sources.warehouse import Warehouse
from cohortlab.sources.workspace import materialize


def _count_daily_city_orders(warehouse: Warehouse, days: DayRange) -> DataFrame:
    orders = facts.read_orders(warehouse, days).filter(all_not_null("city"))
    return materialize(facts.count_orders(orders, ["city", "day"], "orders"))


def city_order_seasonality(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Decompose each city's daily completed orders into trend, weekly seasonality and residual."""
    counts = _count_daily_city_orders(Warehouse(spark, data_dir), DayRange(start, end))
    return decompose_weekly(
        fill_missing_days(counts, "city", "orders"), "city", "orders"
    )


def city_order_forecast(
    spark: SparkSession, data_dir: str, *, learn_until: Day = cohorts.LOW_PRICE_PRE.end
) -> DataFrame:
    """Return forecast and actual orders per city for the week after ``learn_until``."""
    train_end = parse_day(learn_until)
    counts = _count_daily_city_orders(
        Warehouse(spark, data_dir), DayRange(end=train_end).widen(after=DAYS_PER_WEEK)
    )
    last_week = DayRange(train_end, train_end).widen(before=DAYS_PER_WEEK - 1)
    history = fill_missing_days(
        counts.filter(col("day") <= train_end), "city", "orders", last_week
    )
    return (
        forecast_next_week(history, "city", "orders", train_end)
        .join(counts, ["city", "day"], "left")
        .select(
            "city",
            "day",
            zero_if_null("orders").alias("actual"),
            "last_week",
            "forecast",
        )
    )
