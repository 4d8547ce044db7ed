"""Multi-measure metric tables for activity by service category and plan selection."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count_if, lit, lower, sort_array

from cohortlab.functions.columns import all_not_null
from cohortlab.functions.dayparts import agg_by_daypart, daypart
from cohortlab.functions.labels import isin_ignore_case
from cohortlab.operators.reshape import union_with_label
from cohortlab.periods import Day, DayRange
from cohortlab.plans import facts
from cohortlab.plans.facts import ENTITY_DAY
from cohortlab.plans.mart.metrics import (
    CITY_KEY,
    merge_metrics,
    scan_metric,
    store_daily_metrics,
)
from cohortlab.sources.output import Output
from cohortlab.sources.tables import overwrite_day_partitions
from cohortlab.sources.warehouse import Warehouse

PLANS = ("per_km", "commission", "subscription")


def _category_measures(prefix: str, condition: Column, dayparts: bool) -> list[Column]:
    measures = []
    for category in facts.SERVICE_GROUPS:
        predicate = condition & (col("category") == category)
        daily_count, *daypart_counts = agg_by_daypart(
            f"{prefix}_{category}", count_if, predicate
        )
        measures += [daily_count, *daypart_counts] if dayparts else [daily_count]
    return measures


def _aggregate_dispatch_metrics(
    warehouse: Warehouse, days: DayRange, dayparts: bool
) -> DataFrame:
    is_offer = col("event_type") == "offered"
    is_accept = col("event_type").isin(*facts.ACCEPT_TYPES)
    return (
        facts.read_dispatches(warehouse, days)
        .filter((is_offer | is_accept) & all_not_null("entity_id", "order_id"))
        .withColumn("daypart", daypart("hour"))
        .join(facts.read_services(warehouse).filter("active"), ["service_id", "city"])
        .groupBy(CITY_KEY)
        .agg(
            *_category_measures("offers", is_offer, dayparts),
            *_category_measures("accepts", is_accept, dayparts),
        )
    )


def _aggregate_order_metrics(
    warehouse: Warehouse, days: DayRange, dayparts: bool
) -> DataFrame:
    service_levels = sort_array(collect_set("service_level")).alias("service_levels")
    return (
        facts.read_orders(warehouse, days)
        .filter(all_not_null("entity_id", "city"))
        .select("order_id", "service_id", *CITY_KEY, daypart("hour").alias("daypart"))
        .distinct()
        .join(
            facts.read_services(warehouse).filter("active").drop("city"), "service_id"
        )
        .groupBy(CITY_KEY)
        .agg(*_category_measures("orders", lit(True), dayparts), service_levels)
    )


def service_work(
    warehouse: Warehouse,
    days: DayRange,
    services: Sequence[str] | None = None,
    cities: Sequence[str] | None = None,
) -> DataFrame:
    """Count rides and accepts per entity, city, day and service category, in total and by daypart.

    Rows are deduplicated before counting. Inactive services and null cities are included.
    """
    categories = facts.read_services(warehouse).select(
        "service_id", col("category").alias("service")
    )
    service_lookup = categories.filter(
        all_not_null("service") & isin_ignore_case("service", services)
    )
    accepts = facts.read_dispatches(warehouse, days).filter(
        col("event_type") == "accepted"
    )

    def filter_and_deduplicate(df: DataFrame, id_col: str) -> DataFrame:
        filtered = df.filter(
            all_not_null("entity_id") & isin_ignore_case("city", cities)
        )
        columns = (id_col, *CITY_KEY, "service", daypart("hour").alias("daypart"))
        return (
            filtered.join(service_lookup, "service_id")
            .select(*columns)
            .distinct()
            .drop(id_col)
        )

    sources = {
        "rides": filter_and_deduplicate(facts.read_orders(warehouse, days), "order_id"),
        "accepts": filter_and_deduplicate(accepts, "event_id"),
    }
    counts = (
        agg_by_daypart(name, count_if, col("measure") == name) for name in sources
    )
    return (
        union_with_label(sources, "measure")
        .groupBy(*CITY_KEY, "service")
        .agg(*chain(*counts))
    )


def _aggregate_plan_metrics(warehouse: Warehouse, days: DayRange) -> DataFrame:
    is_confirmed = col("kind") == "plan_confirmed"
    plan = lower("plan")
    return (
        facts.read_events(
            warehouse, "plan_viewed", "plan_confirmed", days=days, props=["plan"]
        )
        .filter(all_not_null("city"))
        .groupBy(CITY_KEY)
        .agg(
            count_if(~is_confirmed).alias("plan_views"),
            count_if(is_confirmed).alias("confirmations"),
            *(
                count_if(is_confirmed & (plan == name)).alias(f"confirmed_{name}")
                for name in PLANS
            ),
        )
    )


def _build_visit_metrics(warehouse: Warehouse, days: DayRange) -> DataFrame:
    visit_days = (
        facts.read_events(warehouse, "screen_visit", days=days)
        .select(ENTITY_DAY)
        .distinct()
    )
    return visit_days.withColumn("screen_visited", lit(True))


def service_plan_metric_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
    dayparts: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Count offers, accepts and orders per service category, and confirmations per plan.

    Four metric tables are written under ``metrics`` and merged by entity, city and day into
    ``merged``. Only active services are counted. A measure is null if its table has no matching
    row. ``dayparts`` adds a time-of-day breakdown for each category, e.g. ``offers_cab_morning``.
    """
    warehouse = Warehouse(spark, data_dir)
    days = DayRange(start, end)
    output = Output(spark, "service_plan_metric_tables", out_dir)
    metrics = {
        "dispatch": _aggregate_dispatch_metrics(warehouse, days, dayparts),
        "orders": _aggregate_order_metrics(warehouse, days, dayparts),
        "plans": _aggregate_plan_metrics(warehouse, days),
        "visits": _build_visit_metrics(warehouse, days),
    }
    tables = {
        name: scan_metric(
            store_daily_metrics(df, output.path(f"metrics/{name}"), days), days
        )
        for name, df in metrics.items()
    }
    return overwrite_day_partitions(merge_metrics(tables), output.path("merged"), days)
