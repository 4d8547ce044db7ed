"""Stand-alone reports on orders, offers, fees and wallets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, sum_distinct

from cohortlab.functions.dates import validate_grain
from cohortlab.functions.numeric import safe_divide
from cohortlab.functions.payloads import json_number
from cohortlab.operators.quantiles import approximate_percentiles
from cohortlab.operators.reshape import union_with_label
from cohortlab.periods import Day, DayRange
from cohortlab.plans import facts
from cohortlab.plans.facts import ENTITY, ENTITY_DAY
from cohortlab.plans.mart.blocks import filter_days_with_event, aggregate_daily_wallet
from cohortlab.sources.warehouse import Warehouse

# Default parameter sets for the order report. The last demonstrates that SQL injection fails.
ORDER_REPORT_RUNS = (
    {
        "start": "2025-02-01",
        "end": "2025-02-28",
        "city": "Marrowgate",
        "category": "bike",
    },
    {"end": "2025-02-28", "city": "ÖLVENNA", "grain": "week"},
    {"grain": "month"},
    {"city": "x' or 'a'='a", "grain": "month"},
)


def run_order_report(
    warehouse: Warehouse,
    start: Day | None = None,
    end: Day | None = None,
    city: str | None = None,
    category: str | None = None,
    grain: str = "day",
) -> DataFrame:
    """Run the order report query. Arguments are bound as parameters, never interpolated."""
    days = DayRange(start, end)
    params = {
        "first_day": days.start,
        "last_day": days.end,
        "city": city,
        "category": category,
        "grain": validate_grain(grain),
    }
    return warehouse.spark.sql(
        files(__package__)
        .joinpath("order_report.spark.sql")
        .read_text(encoding="utf-8"),
        args=params,
        orders=warehouse.table("order_facts"),
        services=warehouse.table("service_dim"),
    )


def parameterised_order_report(
    spark: SparkSession, data_dir: str, *, runs: Sequence[Mapping] = ORDER_REPORT_RUNS
) -> DataFrame:
    """Report orders and active entities per period for each parameter set.

    Each item in ``runs`` holds arguments for ``run_order_report``; ``run`` is its 1-based index.
    """
    warehouse = Warehouse(spark, data_dir)
    return union_with_label(
        {i: run_order_report(warehouse, **params) for i, params in enumerate(runs, 1)},
        "run",
    )


def plan_fee_report(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Sum the plan fees that finance allocated to each entity's orders, net of corrections."""
    finance_lines = facts.read_finance_lines(
        Warehouse(spark, data_dir), DayRange(start, end)
    )
    return finance_lines.groupBy(ENTITY).agg(
        F.sum("spread_plan_fee").alias("spread_plan_fee")
    )


def wallet_report(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Report each entity's minimum balance and recharges across the days it opened the app.

    Unlike ``wallet_features``, this includes every ledger row for the ID, regardless of owner.
    """
    warehouse = Warehouse(spark, data_dir)
    days = DayRange(start, end)
    daily = aggregate_daily_wallet(warehouse.table("ledger_txns", days))
    return (
        filter_days_with_event("app_open", daily, warehouse, days)
        .groupBy(ENTITY)
        .agg(
            F.min("min_balance").alias("min_balance"),
            F.sum("recharges").alias("recharges"),
            safe_divide(F.sum("recharged"), F.sum("recharges")).alias("mean_recharge"),
        )
    )


def distinct_distance_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Compare daily distance totals over deduplicated orders with the legacy ``SUM(DISTINCT)``.

    The legacy total drops a ride whenever two rides on the same day have equal distances. The
    difference shows how much the reports built on it undercount.
    """
    distance_cols = ("trip_km", "pickup_km")
    rides = facts.read_valid_orders(Warehouse(spark, data_dir), DayRange(start, end))
    sum_exprs = (
        expr
        for name in distance_cols
        for expr in (
            F.sum(name).alias(name),
            sum_distinct(name).alias(f"distinct_{name}"),
        )
    )
    distinct_rides = rides.select("order_id", *ENTITY_DAY, *distance_cols).distinct()
    return distinct_rides.groupBy(ENTITY_DAY).agg(count("*").alias("rides"), *sum_exprs)


def approx_offer_distance_percentiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (5, 25, 50, 75, 95, 99),
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Estimate offers' pickup and trip distance percentiles per city using mergeable sketches."""
    legs = ["pickup", "trip"]
    offers = (
        facts.read_dispatches(Warehouse(spark, data_dir), DayRange(start, end))
        .filter("event_type = 'offered'")
        .select(
            "city", *(json_number(f"{leg}_json", "value").alias(leg) for leg in legs)
        )
    )
    return approximate_percentiles(offers, ["city"], legs, percents, "metres")
