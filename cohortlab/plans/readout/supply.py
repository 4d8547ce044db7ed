"""Weekly marketplace supply: activity per service, and entity inflows and outflows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    expr,
    lit,
    nullif,
    rank,
    row_number,
    when,
)

from cohortlab.functions.columns import all_not_null
from cohortlab.functions.dates import iso_weekday, period_start
from cohortlab.functions.labels import NOT_AVAILABLE, isin_ignore_case
from cohortlab.functions.numeric import zero_if_null, safe_divide, total
from cohortlab.operators.reshape import aggregate_with_totals
from cohortlab.periods import Day, DayRange
from cohortlab.plans import facts
from cohortlab.plans.cohorts import SEGMENT_SCALES
from cohortlab.plans.facts import ENTITY, ENTITY_DAY
from cohortlab.plans.mart.metrics import scan_metric, store_daily_metrics
from cohortlab.plans.mart.service_metrics import service_work
from cohortlab.sources.output import Output
from cohortlab.sources.warehouse import Warehouse

# Maps each reported time-of-day bucket to the dayparts it includes.
TREND_HOURS = {
    "morning": ("morning",),
    "afternoon": ("afternoon",),
    "evening": ("evening",),
    "rest": ("night", "overnight"),
}

_SERVICE_WEEK = ["entity_id", "service", "week_start"]


def _get_week_end_segments(warehouse: Warehouse, days: DayRange) -> DataFrame:
    """Return ranked segment labels per entity and service from each week's Sunday snapshot."""
    snapshots = warehouse.table("segment_snapshots", days.widen(after=6))
    labels = (nullif(name, lit("unranked")).alias(name) for name in SEGMENT_SCALES)
    # Duplicates share a rank, so row_number == rank deduplicates. Unlike ``distinct``, this window
    # shares its shuffle and sort with a downstream join on entity, service and week.
    dedup_window = Window.partitionBy(_SERVICE_WEEK).orderBy(*SEGMENT_SCALES)
    return (
        snapshots.filter(
            (col("service_mode") == "all") & (iso_weekday("run_date") == 7)
        )
        .withColumn("week_start", period_start("run_date", "week"))
        .select(*_SERVICE_WEEK, *labels)
        .withColumn(
            "first_copy", row_number().over(dedup_window) == rank().over(dedup_window)
        )
        .filter("first_copy")
        .drop("first_copy")
    )


def service_work_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
    services: Sequence[str] | None = None,
    cities: Sequence[str] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute weekly rides, accepts and earnings per active entity by service, city and segment.

    Each service includes only its own activity, on days when the entity had a ride for it in that
    city. Earnings have no city, so they are counted in every such city. Daily counts are written to
    the ``service_work`` metric table, with the service as its hierarchy. The ``report`` also
    includes totals across all cities.
    """
    warehouse = Warehouse(spark, data_dir)
    days = DayRange(start, end)
    output = Output(spark, "service_work_trend", out_dir)
    activity = service_work(warehouse, days, services, cities).withColumnRenamed(
        "service", "hierarchy"
    )
    path = output.path("service_work", services=services, cities=cities)
    daily_metrics = scan_metric(
        store_daily_metrics(activity, path, days), days, hierarchy=None
    )

    service_filter = isin_ignore_case("service", services)
    service_day_keys = [*ENTITY_DAY, "service"]
    payments = facts.read_order_payments(warehouse, days).filter(service_filter)
    daily_earnings = payments.groupBy(service_day_keys).agg(
        F.sum("amount").alias("earned")
    )
    mean_measures = {
        "active_days": count("*"),
        "rides_per_day": avg("rides"),
        "earnings_per_day": safe_divide(total("earned"), count("*")),
        "rides_per_accept": zero_if_null(safe_divide(F.sum("rides"), F.sum("accepts"))),
    }
    sum_measures = {
        f"{measure}_{bucket}": sum(
            F.sum(f"{measure}_{daypart}") for daypart in dayparts
        )
        for measure in ("rides", "accepts")
        for bucket, dayparts in TREND_HOURS.items()
    }
    entity_metrics = (
        daily_metrics.withColumnRenamed("hierarchy", "service")
        .filter("rides > 0")
        .join(daily_earnings, service_day_keys, "left")
        .withColumn("week_start", period_start("day", "week"))
        .groupBy(*_SERVICE_WEEK, "city")
        .agg(
            *(
                measure.alias(name)
                for name, measure in (mean_measures | sum_measures).items()
            )
        )
        .join(
            _get_week_end_segments(warehouse, days).filter(service_filter),
            _SERVICE_WEEK,
            "left",
        )
        .fillna(NOT_AVAILABLE, list(SEGMENT_SCALES))
    )
    keys = ["service", "city", "week_start", *SEGMENT_SCALES]
    measures = [
        count_distinct("entity_id").alias("entities"),
        *(avg(name).alias(name) for name in mean_measures),
        *(F.sum(name).alias(name) for name in sum_measures),
    ]
    trend = aggregate_with_totals(
        entity_metrics, keys, ["city"], "all_cities", measures
    )
    return (
        output.publish(trend, ["all_cities", *keys])
        .filter("NOT all_cities")
        .drop("all_cities")
    )


def weekly_supply_flows(
    spark: SparkSession, data_dir: str, *, end: Day | None = None
) -> DataFrame:
    """Count active entities per city and week, with week-over-week inflows and outflows.

    ``active`` equals ``retained + moved_in + returned + first_seen``; the previous week's equals
    ``retained + moved_out + lapsed``. A null city is treated as a separate city. Orders are
    pre-aggregated to one row per entity, city and week before the per-entity windows are applied.
    """
    warehouse = Warehouse(spark, data_dir)
    days = DayRange(end=end)
    last_day = warehouse.table("order_facts", days).agg(F.max("day")).scalar()
    week_start = date_add(period_start("day", "week"), col("later")).alias("week_start")
    weekly_activity = (
        facts.read_orders(warehouse, days)
        .filter(all_not_null("entity_id"))
        .withColumn("later", explode(lit([0, 7])))
        .groupBy("entity_id", "city", week_start)
        .agg(
            expr("bool_or(later = 0) AS is_here"),
            expr("bool_or(later > 0) AS was_here"),
        )
    )
    entity_window = Window.partitionBy(ENTITY).orderBy("week_start")
    same_week_window = entity_window.rangeBetween(Window.currentRow, Window.currentRow)
    is_active = col("is_here")
    flow_conditions = {
        "retained": is_active & col("was_here"),
        "moved_in": is_active & bool_or("was_here").over(same_week_window),
        "returned": is_active
        & (F.min("week_start").over(entity_window) < col("week_start")),
        "first_seen": is_active,
        "moved_out": bool_or("is_here").over(same_week_window),
        "lapsed": lit(True),
    }
    first_matching_flow = coalesce(
        *(when(cond, name) for name, cond in flow_conditions.items())
    )
    counts = (count_if(col("flow") == name).alias(name) for name in flow_conditions)
    return (
        weekly_activity.withColumn("flow", first_matching_flow)
        .groupBy("city", "week_start")
        .agg(count_if(is_active).alias("active"), *counts)
        .filter(col("week_start") <= last_day)
    )
