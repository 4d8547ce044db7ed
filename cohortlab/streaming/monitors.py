"""Streaming aggregates and purchase attribution that account for late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from cohortlab.functions.columns import all_not_null
from cohortlab.functions.dates import (
    MS_PER_HOUR,
    period_start,
    time_bucket_start,
    utc_day,
)
from cohortlab.operators.joins import KeyFilter, prefilter, salted_join
from cohortlab.operators.reshape import union_with_label, union_all, value_counts
from cohortlab.plans import cohorts, facts
from cohortlab.plans.facts import ENTITY, ENTITY_DAY
from cohortlab.plans.readout.attribution import (
    get_last_touch_visits,
    select_payment_visits,
)
from cohortlab.sources.output import Output
from cohortlab.sources.tables import MergeRule
from cohortlab.sources.warehouse import FILES_PER_BATCH, Warehouse
from cohortlab.sources.workspace import materialize
from cohortlab.streaming.sinks import BatchTable, IndexedLog, run_stream, with_batch_id

# Dispatch event types included in each hourly count.
HOURLY_COUNTS = {
    "offers": ("offered",),
    "accepts": facts.ACCEPT_TYPES,
    "failures": ("offer_failed", "accept_failed"),
}

_HOURLY_MERGE_RULE = MergeRule(
    ["city", "hour_start_ms"],
    sums=list(HOURLY_COUNTS),
    columns=(
        "city",
        "hour_start_ms",
        *HOURLY_COUNTS,
        "try_divide(accepts, offers) AS accept_rate",
    ),
)
_DAILY_MERGE_RULE = MergeRule(
    ["arm", "day"],
    ["batch_id"],
    sums=["orders", "active_entities"],
    columns=(
        "arm",
        "day",
        "orders",
        "active_entities",
        "orders / members AS orders_per_member",
    ),
)
_ATTRIBUTION_MERGE_RULE = MergeRule(
    ["txn_id"],
    ["batch_id"],
    columns=("txn_id", *ENTITY_DAY, "visit_event_id", "source"),
)


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", period_start("day", "month"))


def stream_dispatch_hourly(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain offer, accept and failure counts per city and clock hour in ``hourly``.

    Events are partitioned by UTC day rather than business day, so that no hour spans two days.
    """
    output = Output(spark, "stream_dispatch_hourly", out_dir)
    source_df = Warehouse(spark, data_dir).stream("dispatch_events", files_per_batch)
    events = facts.normalize_city(source_df).select(
        "event_id",
        "event_type",
        "city",
        time_bucket_start("epoch_ms", MS_PER_HOUR).alias("hour_start_ms"),
        utc_day("epoch_ms").alias("day"),
    )
    log = IndexedLog(output, "log", events.schema, "event_id")

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        event_type = col("event_type")
        counts = (
            count_if(event_type.isin(*types)).alias(name)
            for name, types in HOURLY_COUNTS.items()
        )
        return _with_month(df).groupBy(*_HOURLY_MERGE_RULE.key, "month").agg(*counts)

    hourly = BatchTable(
        output,
        "hourly",
        aggregate_hourly(events).schema,
        "month",
        rule=_HOURLY_MERGE_RULE,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = log.unseen(batch_df, ["event_id"])
        hourly.add(aggregate_hourly(new_events), batch_id)
        log.add(new_events, batch_id)

    run_stream(events, process_batch, output, every)
    return hourly.read()


def stream_arm_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: str = cohorts.LOW_PRICE,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain completed order and active member counts per arm and day in ``daily``.

    Membership is read when the stream starts. Each day's order count is divided by the arm size
    at the time that day's last order arrived.
    """
    warehouse = Warehouse(spark, data_dir)
    output = Output(spark, "stream_arm_activity", out_dir)
    members = materialize(cohorts.get_members(warehouse, experiment))
    arm_sizes = materialize(value_counts(members, ["arm"], "members"))
    member_filter = KeyFilter(members.select(ENTITY))
    completed_orders = (
        warehouse.stream("order_facts", files_per_batch)
        .filter((col("status") == "completed") & all_not_null("entity_id"))
        .select("order_id", *ENTITY_DAY, "epoch_ms")
    )
    order_log = IndexedLog(output, "log", completed_orders.schema, "epoch_ms")
    activity_log = IndexedLog(
        output, "active_days", completed_orders[ENTITY_DAY].schema, "entity_id"
    )

    def aggregate_daily(
        new_orders: DataFrame, newly_active: DataFrame, batch_id: int
    ) -> DataFrame:
        increments = {"orders": new_orders, "active_entities": newly_active}
        counts = union_all(
            value_counts(df, ENTITY_DAY, name) for name, df in increments.items()
        )
        by_arm = counts.fillna(0).join(members, ENTITY).groupBy(*_DAILY_MERGE_RULE.key)
        totals = by_arm.agg(*(F.sum(name).alias(name) for name in increments))
        return with_batch_id(_with_month(totals.join(arm_sizes, "arm")), batch_id)

    daily = BatchTable(
        output,
        "daily",
        aggregate_daily(completed_orders, completed_orders, 0).schema,
        "month",
        rule=_DAILY_MERGE_RULE,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = member_filter.apply(batch_df)
        new_orders = order_log.unseen(batch_df, ["order_id"])
        newly_active = activity_log.unseen(batch_df[ENTITY_DAY], ENTITY_DAY)
        daily.add(aggregate_daily(new_orders, newly_active, batch_id), batch_id)
        order_log.add(new_orders, batch_id)
        activity_log.add(newly_active, batch_id)

    run_stream(completed_orders, process_batch, output, every)
    return daily.read()


def _attribute_purchases(steps: DataFrame, batch_id: int) -> DataFrame:
    visits = get_last_touch_visits(steps.filter("step = 'visit'").drop("step"))
    purchases = steps.filter("step = 'purchase'").selectExpr(
        "event_id AS txn_id", *ENTITY_DAY
    )
    attributed_df = salted_join(purchases, visits, ENTITY_DAY, "txn_id", "left")
    return with_batch_id(
        attributed_df.select(*_ATTRIBUTION_MERGE_RULE.columns), batch_id
    )


def stream_purchase_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Attribute each purchase to the source of that day's last payment visit, in ``credits``.

    Purchases and visits may arrive in either order; a later visit overrides the attribution.
    """
    warehouse = Warehouse(spark, data_dir)
    output = Output(spark, "stream_purchase_attribution", out_dir)
    payments = facts.filter_purchase_payments(
        warehouse.stream("ledger_txns", files_per_batch)
    )
    streams_by_step = {
        "visit": select_payment_visits(warehouse.stream("app_events", files_per_batch)),
        "purchase": payments.selectExpr("txn_id AS event_id", *ENTITY_DAY),
    }
    steps = union_with_label(streams_by_step, "step")
    log = IndexedLog(output, "log", steps.schema, "entity_id")
    schema = _attribute_purchases(log.table.read([]), 0).schema
    attributions = BatchTable(
        output, "credits", schema, "day", rule=_ATTRIBUTION_MERGE_RULE
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_steps = log.unseen(batch_df, ["step", "event_id"])
        logged_steps = prefilter(log.near(new_steps), new_steps, ENTITY_DAY)
        attributions.add(
            _attribute_purchases(
                materialize(logged_steps.unionByName(new_steps)), batch_id
            ),
            batch_id,
        )
        log.add(new_steps, batch_id)

    run_stream(steps, process_batch, output, every)
    return attributions.read().drop("batch_id")
