"""Support volume reports. Rows are counted as delivered, without deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from cohortlab.functions.columns import all_not_null
from cohortlab.functions.labels import equals_ignore_case
from cohortlab.functions.numeric import percentage, total
from cohortlab.operators.joins import semi_join
from cohortlab.operators.reshape import merge_by_key, union_all
from cohortlab.periods import Day, DayRange, Days, Periods
from cohortlab.plans import facts
from cohortlab.plans.support.satisfaction import PLANS_CONTEXT
from cohortlab.sources.output import Output
from cohortlab.sources.warehouse import Warehouse
from cohortlab.sources.workspace import materialize

BOT_STAGES = {
    "starts": "bot_start",
    "ratings": "bot_rating",
    "escalations": "bot_escalation",
}


def support_stage_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
    context: str = PLANS_CONTEXT,
    out_dir: str | None = None,
) -> DataFrame:
    """Count daily bot starts, ratings and escalations. Funnel stages with no events are null."""
    warehouse = Warehouse(spark, data_dir)
    days = DayRange(start, end)
    kinds = BOT_STAGES.values()
    counts = (
        F.sum(when(col("kind") == k, 1)).alias(name) for name, k in BOT_STAGES.items()
    )
    daily = (
        facts.read_events(
            warehouse, *kinds, days=days, props=["context"], logged_out=True
        )
        .filter(col("context") == context)
        .groupBy("day")
        .agg(*counts)
        .filter(all_not_null("starts"))
    )
    return Output(spark, "support_stage_counts", out_dir).publish(daily, ["day"])


def contact_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
    service: str = "bike",
    out_dir: str | None = None,
) -> DataFrame:
    """Compute a service's inbound calls per 100 completed orders for each day with a call.

    A final total row, with a null day, covers the whole range, including days without calls.
    """
    warehouse = Warehouse(spark, data_dir)
    days = DayRange(start, end)
    props = ["direction", "service"]
    calls = (
        facts.read_events(
            warehouse, "support_call", days=days, props=props, logged_out=True
        )
        .filter((col("direction") == "in") & equals_ignore_case("service", service))
        .select("day", lit(1).alias("calls"))
    )
    services = facts.read_services(warehouse).filter(
        equals_ignore_case("category", service)
    )
    service_orders = semi_join(
        facts.read_orders(warehouse, days), services, ["service_id"]
    )
    order_counts = facts.count_orders(service_orders, ["day"], "orders")
    daily = materialize(merge_by_key([calls, order_counts], ["day"]))
    overall = daily.agg(total("calls").alias("calls"), total("orders").alias("orders"))
    rates = union_all([daily.filter(all_not_null("calls")), overall]).withColumn(
        "calls_per_100_orders", percentage("calls", "orders")
    )
    Output(spark, "contact_rate", out_dir).report(rates, "report", ["day"])
    return rates


def help_clicks_pre_post(
    spark: SparkSession,
    data_dir: str,
    *,
    pre: Days = ("2025-01-18", "2025-02-05"),
    post: Days = ("2025-02-06", "2025-02-24"),
    service: str | None = "bike",
    source: str | None = "faq",
) -> DataFrame:
    """Count help-page clicks before and after the bot launch, in one row, to measure its impact."""
    warehouse = Warehouse(spark, data_dir)
    periods = Periods(pre, post)
    clicks = facts.read_events(
        warehouse, "help_click", days=periods.span, props=["service", "source"]
    )
    predicate = equals_ignore_case("service", service) & equals_ignore_case(
        "source", source
    )
    return clicks.filter(predicate).agg(
        count_if(periods.pre.contains()).alias("pre_clicks"),
        count_if(periods.post.contains()).alias("post_clicks"),
    )
