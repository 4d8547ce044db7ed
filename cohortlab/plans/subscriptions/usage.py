"""Subscription plan sales, usage and revenue reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_distinct, explode

from cohortlab.functions.columns import all_not_null
from cohortlab.functions.numeric import total
from cohortlab.functions.payloads import json_length, json_records
from cohortlab.operators.joins import prefilter, salted_join
from cohortlab.periods import Day, DayRange, Days, Periods
from cohortlab.plans import cohorts, facts
from cohortlab.plans.cohorts import (
    LOW_PRICE,
    LOW_PRICE_POST,
    LOW_PRICE_PRE,
    filter_to_periods,
)
from cohortlab.plans.facts import ENTITY, ENTITY_DAY
from cohortlab.plans.subscriptions.purchases import (
    read_paid_purchases,
    read_purchases,
    with_plan_rules,
)
from cohortlab.sources.output import Output
from cohortlab.sources.warehouse import Warehouse
from cohortlab.sources.workspace import materialize

DAY_ECONOMICS = (
    "gross",
    "order_earnings",
    "margin",
    "take",
    "plan_gross",
    "plan_margin",
    "plan_payout",
    "plan_incentives",
    "plan_orders",
)

_PLAN = ["amount", "list_price", "plan_type", "plan_limit"]


def plan_usage(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Return each paid subscription with its plan rule and per-order savings and earnings.

    Also writes the ``orders_by_price`` report, which totals orders by price paid.
    """
    warehouse = Warehouse(spark, data_dir)
    metrics = ("commission_saved", "earnings")
    entries = json_records(
        "orders_json", ", ".join(f"{name}: double" for name in metrics)
    )
    purchases = read_paid_purchases(
        warehouse, DayRange(start, end), "rule_id", "orders_json"
    )
    usage = materialize(
        with_plan_rules(warehouse, purchases)
        .withColumn("entries", entries)
        .select(
            "subscription_id",
            *ENTITY_DAY,
            *_PLAN,
            array_size("entries").alias("order_count"),
            *(col("entries")[name].alias(name) for name in metrics),
        )
    )
    by_price = usage.groupBy("amount").agg(
        count("*").alias("subscriptions"), total("order_count").alias("orders")
    )
    Output(spark, "plan_usage", out_dir).report(by_price, "orders_by_price", ["amount"])
    return usage


def plan_mix_by_arm(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: str = LOW_PRICE,
    pre: Days = LOW_PRICE_PRE,
    post: Days = LOW_PRICE_POST,
    out_dir: str | None = None,
) -> DataFrame:
    """Count paying buyers per arm and period, separately by price paid, list price and plan type.

    Writes ``report``, plus ``plans_sold`` with the plans that members bought in the post period.
    """
    warehouse = Warehouse(spark, data_dir)
    periods = Periods(pre, post)
    purchases = filter_to_periods(
        read_paid_purchases(warehouse, periods.span, "rule_id"), periods
    )
    purchases = purchases.select("entity_id", "period", "amount", "rule_id").distinct()
    members = cohorts.get_members(warehouse, experiment)
    member_plans = materialize(
        with_plan_rules(warehouse, purchases.join(members, ENTITY))
    )

    dimensions = ["amount", "list_price", "plan_type"]
    keys = ["arm", "period", "cut", "label"]
    plan_mix = (
        member_plans.withColumns(
            {name: col(name).cast("string") for name in dimensions}
        )
        .unpivot(["arm", "period", "entity_id"], dimensions, "cut", "label")
        .groupBy(keys)
        .agg(count_distinct("entity_id").alias("buyers"))
    )
    output = Output(spark, "plan_mix_by_arm", out_dir)
    output.report(
        member_plans.filter("period = 'post'")[_PLAN].distinct(), "plans_sold", _PLAN
    )
    return output.publish(plan_mix, keys)


def plan_type_days_by_arm(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: str = LOW_PRICE,
    pre: Days = LOW_PRICE_PRE,
    post: Days = LOW_PRICE_POST,
) -> DataFrame:
    """Count distinct buyers and entity-days with a purchase per arm, period and plan type."""
    warehouse = Warehouse(spark, data_dir)
    periods = Periods(pre, post)
    purchases = filter_to_periods(
        read_paid_purchases(warehouse, periods.span, "rule_id"), periods
    )
    return (
        with_plan_rules(
            warehouse, purchases.select(*ENTITY_DAY, "period", "rule_id").distinct()
        )
        .join(cohorts.get_members(warehouse, experiment), ENTITY)
        .groupBy("arm", "period", "plan_type")
        .agg(
            count_distinct("entity_id").alias("buyers"),
            count_distinct(*ENTITY_DAY).alias("purchase_days"),
        )
    )


def _count_plan_orders(
    warehouse: Warehouse,
    experiment: str,
    periods: Periods,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    warehouse.open("cohort_lists", "subscriptions", "order_facts")
    members = cohorts.get_members(warehouse, experiment)
    purchases = filter_to_periods(
        read_paid_purchases(warehouse, periods.span, "orders_json"), periods
    )
    order_ids = json_records("orders_json", "order_id: string")["order_id"]
    plan_orders = materialize(
        salted_join(purchases, members, ENTITY, "subscription_id")
        .select(
            "entity_id",
            "arm",
            "period",
            *group_cols,
            explode(order_ids).alias("order_id"),
        )
        .filter(all_not_null("order_id"))
    )
    completed = prefilter(
        facts.read_orders(warehouse).select("order_id", "day"),
        plan_orders,
        ["order_id"],
    )
    return (
        salted_join(
            plan_orders, completed.distinct(), ["order_id"], "entity_id", "left"
        )
        .groupBy("arm", "period", *group_cols)
        .agg(
            count_distinct("order_id").alias("orders"),
            count_distinct("entity_id").alias("entities"),
            count_distinct("order_id", "day").alias("completed_orders"),
            count_distinct(*ENTITY_DAY).alias("entity_days"),
        )
    )


def subscription_orders_by_arm(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: str = LOW_PRICE,
    pre: Days = LOW_PRICE_PRE,
    post: Days = LOW_PRICE_POST,
) -> DataFrame:
    """Count orders under members' paid plans, and their active entity-days, per arm and period.

    The purchase date determines the period. Completed orders are matched regardless of their date.
    """
    return _count_plan_orders(
        Warehouse(spark, data_dir), experiment, Periods(pre, post)
    )


def subscription_orders_by_price(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: str = LOW_PRICE,
    pre: Days = LOW_PRICE_PRE,
    post: Days = LOW_PRICE_POST,
) -> DataFrame:
    """Break down ``subscription_orders_by_arm`` by price paid to compare usage across plans."""
    warehouse = Warehouse(spark, data_dir)
    return _count_plan_orders(warehouse, experiment, Periods(pre, post), ["amount"])


def post_purchase_economics(
    spark: SparkSession,
    data_dir: str,
    *,
    audiences: Sequence[str] = tuple(cohorts.LOW_PRICE_AUDIENCES),
    deployed_on: Day = cohorts.LOW_PRICE_DEPLOYED,
    start: Day | None = "2025-04-19",
    end: Day | None = None,
) -> DataFrame:
    """Join each purchase by a deployed audience to the buyer's finance totals for that day.

    Totals are at entity-day grain, so they repeat across same-day purchases and must not be summed.
    """
    warehouse = Warehouse(spark, data_dir)
    days = DayRange(start, end)
    purchases = materialize(
        read_purchases(warehouse, days, "rule_id", "orders_json")
        .withColumn("order_count", json_length("orders_json"))
        .drop("orders_json")
    )
    deployed = cohorts.read_deployed_entries(warehouse, audiences, deployed_on)
    sum_exprs = (F.sum(name).alias(name) for name in DAY_ECONOMICS)
    daily_totals = (
        facts.read_finance_lines(warehouse, days).groupBy(ENTITY_DAY).agg(*sum_exprs)
    )
    buyer_days = (
        purchases.select(ENTITY_DAY)
        .distinct()
        .join(deployed.select("entity_id", col("list_name").alias("cohort")), ENTITY)
        .join(daily_totals, ENTITY_DAY, "left")
    )
    joined = salted_join(purchases, buyer_days, ENTITY_DAY, "subscription_id")
    columns = [
        "subscription_id",
        "cohort",
        *ENTITY_DAY,
        "rule_name",
        "list_price",
        "order_count",
    ]
    return with_plan_rules(warehouse, joined).select(*columns, *DAY_ECONOMICS)
