"""Daily mart jobs: the lifecycle spine, the narrow activity panel and the wide feature mart.

All three take a date range, plus ``city`` and ``service`` filters that are matched
case-insensitively against the entity's profile. A run overwrites entire day partitions, so each
filter combination is written to a separate table, such as ``panel-city-north``, to avoid
overwriting another combination's rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, trunc, when

from cohortlab.functions.columns import all_not_null
from cohortlab.functions.dates import MS_PER_HOUR
from cohortlab.functions.labels import contains_ignore_case, equals_ignore_case
from cohortlab.functions.numeric import zero_if_null
from cohortlab.operators.joins import enrich, semi_join
from cohortlab.operators.reshape import merge_by_key
from cohortlab.periods import Day, DayRange
from cohortlab.plans import facts
from cohortlab.plans.cohorts import CohortWarehouse
from cohortlab.plans.facts import ENTITY, ENTITY_DAY
from cohortlab.plans.mart import blocks
from cohortlab.sources.output import Output
from cohortlab.sources.tables import VersionedTable, overwrite_day_partitions
from cohortlab.sources.warehouse import Warehouse
from cohortlab.sources.workspace import frees_scratch, materialize

# Placeholder date for a milestone that an entity has not reached yet.
FUTURE_DATE_SENTINEL = date(2029, 12, 31)

# Blocks joined to the mart's app counts, each with a column prefix to avoid name collisions.
MART_BLOCKS = {
    "dispatch": (blocks.dispatch_block, ""),
    "orders": (blocks.order_and_cancellation_block, ""),
    "login": (blocks.login_block, ""),
    "finance": (blocks.earnings_block, "finance_"),
    "wallet": (blocks.wallet_block, "wallet_"),
    "suspension": (blocks.suspension_block, "suspension_"),
}

# Maps each daily funnel flag to the count column it is derived from.
FUNNEL_FLAGS = {
    "opened": "opens",
    "online": "onlines",
    "offered": "offers",
    "accepted": "accepted_orders",
    "completed": "rides",
}


def _read_activated_profiles(
    warehouse: Warehouse, city: str | None, service: str | None
) -> DataFrame:
    condition = equals_ignore_case("city", city) & contains_ignore_case(
        "service_text", service
    )
    return (
        warehouse.table("entity_profile")
        .filter(all_not_null("activated") & condition)
        .drop("city")
    )


def _filter_warehouse(
    warehouse: Warehouse, city: str | None, service: str | None
) -> Warehouse:
    """Return a warehouse that filters each log to the matching entities before aggregation."""
    if city is None and service is None:
        return warehouse
    entity_ids = _read_activated_profiles(warehouse, city, service).select(ENTITY)
    return CohortWarehouse(warehouse, materialize(entity_ids))


def _build_app_open_spine(warehouse: Warehouse, days: DayRange) -> DataFrame:
    """Build the app block for entity-days with an app open, using the city with the most opens."""
    per_city = blocks.build_app_block(warehouse, days, by=["city"])
    sort_key = when(
        all_not_null("city") & (col("opens") > 0), struct(-col("opens"), "city")
    )
    counts = (
        F.sum(name).alias(name) for name in per_city.drop(*ENTITY_DAY, "city").columns
    )
    daily = per_city.groupBy(ENTITY_DAY).agg(
        F.min(sort_key)["city"].alias("city"), *counts
    )
    return daily.filter("opens > 0")


def _with_lifecycle(spine: DataFrame, profiles: DataFrame) -> DataFrame:
    """Inner join profiles to the spine, adding identifiers and the lifecycle stage on each day."""

    def fill_with_sentinel(milestone_col: str) -> Column:
        return coalesce(milestone_col, lit(FUTURE_DATE_SENTINEL)).alias(milestone_col)

    is_onboarding = isnull("milestone_ride") | (col("milestone_ride") > col("day"))
    is_first_time = isnull("first_ride") | (col("first_ride") >= trunc("day", "month"))
    return spine.join(profiles, ENTITY).select(
        *ENTITY_DAY,
        "city",
        "vehicle",
        "device",
        "licence",
        fill_with_sentinel("first_ride"),
        fill_with_sentinel("milestone_ride"),
        is_onboarding.alias("onboarding"),
        is_first_time.alias("first_time"),
        *spine.drop(*ENTITY_DAY, "city").columns,
    )


def build_panel(
    warehouse: Warehouse,
    days: DayRange,
    city: str | None = None,
    service: str | None = None,
) -> DataFrame:
    """Compute funnel flags, rides, hours and earnings for each entity-day in the mart."""
    profiles = _read_activated_profiles(warehouse, city, service)
    warehouse = _filter_warehouse(warehouse, city, service)
    is_passenger = col("service_group") == "passenger"
    is_online = col("onlines") > 0
    stages = ("offered", "accepted")
    offers = (
        blocks.read_active_service_dispatches(warehouse, days)
        .filter(
            is_passenger & col("event_type").isin(*stages) & all_not_null("order_id")
        )
        .select(
            *ENTITY_DAY, *(when(col("event_type") == s, 1).alias(s) for s in stages)
        )
    )
    passenger_services = facts.read_services(warehouse).filter(
        is_passenger & col("active")
    )
    rides = semi_join(
        facts.read_valid_orders(warehouse, days), passenger_services, ["service_id"]
    )
    earnings = facts.read_finance_lines(warehouse, days).select(
        *ENTITY_DAY, facts.net_earnings().alias("earnings"), "special_incentives"
    )
    sources = [
        offers,
        facts.count_orders(rides, ENTITY_DAY, "rides"),
        facts.read_working_time(warehouse, days),
        earnings,
    ]
    joined = enrich(
        _build_app_open_spine(warehouse, days),
        [merge_by_key(sources, ENTITY_DAY)],
        ENTITY_DAY,
    )
    return joined.join(profiles.select(ENTITY), ENTITY).select(
        *ENTITY_DAY,
        "city",
        col("opens").alias("app_opens"),
        is_online.alias("online"),
        *(all_not_null(stage).alias(stage) for stage in stages),
        all_not_null("rides").alias("completed"),
        zero_if_null("rides").alias("rides"),
        zero_if_null(when(is_online, col("working_ms") / MS_PER_HOUR)).alias("hours"),
        zero_if_null("earnings").cast("double").alias("earnings"),
        zero_if_null("special_incentives").cast("double").alias("incentives"),
    )


def build_mart(
    warehouse: Warehouse,
    days: DayRange,
    city: str | None = None,
    service: str | None = None,
) -> DataFrame:
    """Join all feature blocks to the spine and add the funnel flags.

    Null features are filled with 0, except for timestamps. Login hours count only on days with an
    online event. Each block is packed into a struct, which the joins copy as a single value, and
    is flattened into columns only at the end.
    """
    profiles = _read_activated_profiles(warehouse, city, service)
    warehouse = _filter_warehouse(warehouse, city, service)
    struct_blocks, feature_exprs = [], []
    for name, (build_block, prefix) in MART_BLOCKS.items():
        block = build_block(warehouse, days)
        measures = [column for column in block.columns if column not in ENTITY_DAY]
        struct_blocks.append(
            block.selectExpr(*ENTITY_DAY, f"struct({', '.join(measures)}) AS {name}")
        )
        feature_exprs += [
            f"coalesce({name}.{m}, {'NULL' if m.endswith('_ms') else 0}) AS {prefix}{m}"
            for m in measures
        ]
    spine = _with_lifecycle(_build_app_open_spine(warehouse, days), profiles)
    mart = (
        enrich(spine, struct_blocks, ENTITY_DAY)
        .withColumn("login", when(col("onlines") > 0, col("login")))
        .selectExpr(*spine.columns, *feature_exprs)
    )
    return mart.withColumns(
        {flag: col(count_col) > 0 for flag, count_col in FUNNEL_FLAGS.items()}
    )


def lifecycle_spine(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
    city: str | None = None,
    service: str | None = None,
) -> DataFrame:
    """Return one row per activated entity and app-open day, with lifecycle flags as of that day.

    ``onboarding`` is true before the day of the milestone ride. ``first_time`` is true through the
    end of the month of the first ride.
    """
    warehouse = Warehouse(spark, data_dir)
    spine = _build_app_open_spine(
        _filter_warehouse(warehouse, city, service), DayRange(start, end)
    )
    profiles = _read_activated_profiles(warehouse, city, service)
    return _with_lifecycle(spine.select(*ENTITY_DAY, "city"), profiles)


@frees_scratch
def daily_activity_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
    city: str | None = None,
    service: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the narrow entity-day table for impact studies from the raw logs.

    The output is written to ``panel``, partitioned by day. Each run overwrites the partitions in
    its date range and returns their rows.
    """
    warehouse = Warehouse(spark, data_dir)
    days = DayRange(start, end)
    coverage = facts.clip_to_log_range(warehouse, days)
    panel = build_panel(warehouse, days, city, service)
    output = Output(spark, "daily_activity_panel", out_dir)
    path = output.path("panel", city=city, service=service)
    return overwrite_day_partitions(
        panel, path, days, f"{coverage.start} {coverage.end}" if coverage else ""
    )


def read_panel(warehouse: Warehouse, path: str, days: DayRange) -> DataFrame:
    """Read a stored panel for ``days``, clipped to the app event log's date range.

    Raises ValueError if any of those days was never built. A day with no rows could be either
    inactive or unprocessed, so the check uses the date range recorded by each run.
    """
    panel = VersionedTable.open(warehouse.spark, path)
    run_ranges = [DayRange(*load.split()) for load in panel.loads()]
    required_days = list(facts.clip_to_log_range(warehouse, days) or ())
    if missing := [
        day
        for day in required_days
        if not any(day in run_range for run_range in run_ranges)
    ]:
        raise ValueError(
            f"{path} lacks {len(missing)} days from {missing[0]} to {missing[-1]}"
        )
    return panel.read(required_days)


@frees_scratch
def daily_feature_mart(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
    city: str | None = None,
    service: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the wide table of all entity-day features, for modelling and ad hoc analysis.

    The output is written to ``mart``, partitioned by day. Each run overwrites the partitions in
    its date range and returns their rows.
    """
    days = DayRange(start, end)
    mart = build_mart(Warehouse(spark, data_dir), days, city, service)
    output = Output(spark, "daily_feature_mart", out_dir)
    path = output.path("mart", city=city, service=service)
    return overwrite_day_partitions(mart, path, days)
