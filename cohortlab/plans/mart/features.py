"""Standalone jobs for the mart's feature blocks.

Each returns one row per entity and day from ``start`` to ``end``. Both bounds are optional.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.periods import Day, DayRange
from cohortlab.plans.mart import blocks
from cohortlab.sources.warehouse import Warehouse


def app_daypart_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Count each entity's daily app open, online and offline events by daypart."""
    return blocks.build_app_block(Warehouse(spark, data_dir), DayRange(start, end))


def dispatch_features(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Compute offer counts and outcomes per entity and day.

    ``offers`` and ``accepts`` count events, including auto-accepts. ``offered_orders`` and
    ``accepted_orders`` count distinct orders, excluding auto-accepts.
    """
    return blocks.dispatch_block(Warehouse(spark, data_dir), DayRange(start, end))


def order_features(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Compute order category, rating, fraud, ride mode and distance features per entity and day.

    A ride is a completed, non-fraud passenger order. Orders are deduplicated before aggregation.
    """
    return blocks.build_order_block(Warehouse(spark, data_dir), DayRange(start, end))


def cancellation_features(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Aggregate cancellations per entity and day: cancelling party, order progress and reason."""
    return blocks.build_cancellation_block(
        Warehouse(spark, data_dir), DayRange(start, end)
    )


def suspension_features(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Compute suspension duration, source and reason features per entity and day."""
    return blocks.suspension_block(Warehouse(spark, data_dir), DayRange(start, end))


def wallet_features(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Compute low-balance and recharge features for each entity's main wallet on app-open days."""
    warehouse = Warehouse(spark, data_dir)
    days = DayRange(start, end)
    return blocks.filter_days_with_event(
        "app_open", blocks.wallet_block(warehouse, days), warehouse, days
    )


def earnings_features(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Compute each entity's daily earnings in total, per kilometre and per busy hour.

    Hourly net earnings deduct the full plan fee on the purchase date. The other net metrics
    amortize the fee over the orders that the plan covers.
    """
    return blocks.earnings_block(Warehouse(spark, data_dir), DayRange(start, end))


def login_hour_features(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Compute idle and on-ride hours, with daypart breakdowns, for days an entity went online."""
    warehouse = Warehouse(spark, data_dir)
    days = DayRange(start, end)
    return blocks.filter_days_with_event(
        "online", blocks.login_block(warehouse, days), warehouse, days
    )
