"""Audience selection for experiments, with overlap and contamination checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, when

from cohortlab.functions.columns import all_not_null
from cohortlab.functions.labels import recode
from cohortlab.operators.joins import flag_membership, with_group_size
from cohortlab.operators.ordering import latest_per_key
from cohortlab.operators.reshape import value_counts
from cohortlab.operators.splits import ARMS, TEST
from cohortlab.periods import Day, DayRange, Days
from cohortlab.plans import cohorts, facts
from cohortlab.plans.facts import ENTITY
from cohortlab.sources.output import Output
from cohortlab.sources.warehouse import Warehouse
from cohortlab.sources.workspace import materialize

SUBSCRIPTION_AUDIENCES = ("%subs%",)
NO_ARM = "none"


def audience_export(
    spark: SparkSession,
    data_dir: str,
    *,
    names: Sequence[str] = ("low_price_test",),
    patterns: Sequence[str] = ("%subs_offer%",),
    since: Day | None = "2025-01-18",
    kind: str | None = "custom",
    active: bool | None = True,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the entities in saved audiences matching a name or ``LIKE`` pattern as ``members``.

    One matching entry is enough: a later inactive entry does not remove the entity.
    """
    entries = cohorts.read_audience_entries(
        Warehouse(spark, data_dir),
        names=names,
        patterns=patterns,
        days=DayRange(since),
        kind=kind,
        active=active,
    )
    audience = materialize(entries.select("entity_id").distinct())
    Output(spark, "audience_export", out_dir).export(audience, "members")
    return audience


def eligible_by_latest_pay_model(
    spark: SparkSession,
    data_dir: str,
    *,
    pay_model: str = "per_km",
    service: str = "bike",
    active: Days = ("2025-02-01", "2025-02-16"),
    paid: Days = ("2025-01-05", "2025-02-03"),
    min_order_days: int = 1,
    audience_patterns: Sequence[str] = SUBSCRIPTION_AUDIENCES,
    audience_since: Day | None = "2025-01-18",
    out_dir: str | None = None,
) -> DataFrame:
    """Find active entities still on a pay model, by city, and export them as ``eligible``.

    An entity qualifies in each city where it completed app orders during ``active``, if its latest
    order paid during ``paid`` was on ``pay_model``. ``in_audience`` flags entities that another
    campaign already targets.
    """
    warehouse = Warehouse(spark, data_dir)
    candidates = (
        facts.read_orders(warehouse, DayRange.of(active))
        .filter(all_not_null("entity_id") & (col("order_type") == "app"))
        .groupBy("entity_id", "city")
        .agg(count_distinct("day").alias("order_days"))
        .filter(col("order_days") >= min_order_days)
    )
    order_by = ["day", "epoch_ms", "txn_id"]
    payments = (
        warehouse.table("ledger_txns", DayRange.of(paid))
        .filter("txn_type = 'order' AND status = 'success'")
        .filter(col("service") == service)
        .select("entity_id", *order_by, "pay_model")
    )
    pay_model_entities = (
        latest_per_key(payments, ENTITY, order_by)
        .filter(col("pay_model") == pay_model)
        .select("entity_id", col("day").alias("last_txn_day"))
    )
    matched = materialize(candidates.join(pay_model_entities, ENTITY))
    targeted = cohorts.read_audience_entries(
        warehouse, patterns=audience_patterns, days=DayRange(audience_since)
    )
    with_city_counts = with_group_size(matched, ["city"], "entity_id", "city_entities")
    eligible = materialize(
        flag_membership(with_city_counts, targeted, ENTITY, "in_audience")
    )
    Output(spark, "eligible_by_latest_pay_model", out_dir).export(eligible, "eligible")
    return eligible


def experiment_audience_overlap(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: str = cohorts.PLAN_CHOICE,
    arm: str = TEST,
    patterns: Sequence[str] = SUBSCRIPTION_AUDIENCES,
    since: Day | None = "2025-01-10",
    out_dir: str | None = None,
) -> DataFrame:
    """List the other campaigns that target each member of an arm and may confound its results.

    A member in no audience gets one row with null audience columns. The rows are exported as
    ``overlap``, and the ``summary`` report counts the members in any audience.
    """
    warehouse = Warehouse(spark, data_dir)
    entries = cohorts.read_audience_entries(
        warehouse, patterns=patterns, days=DayRange(since)
    )
    entries = entries.withColumnsRenamed(
        {"list_name": "audience", "day": "audience_day"}
    )
    arm_members = cohorts.get_member_cities(warehouse, experiment, arm)
    overlap = materialize(arm_members.join(entries, ENTITY, "left"))
    summary = overlap.agg(
        count_distinct("entity_id").alias("members"),
        count_distinct(when(all_not_null("audience"), col("entity_id"))).alias(
            "in_any_audience"
        ),
    )
    output = Output(spark, "experiment_audience_overlap", out_dir)
    output.export(overlap, "overlap")
    output.report(summary, "summary")
    return overlap


def arm_contamination(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: str = cohorts.LOW_PRICE,
    audiences: Mapping[str, str] = cohorts.LOW_PRICE_AUDIENCES,
    deployed_on: Day = cohorts.LOW_PRICE_DEPLOYED,
    out_dir: str | None = None,
) -> DataFrame:
    """Count entities by planned and deployed arm to detect contamination and undeployed members.

    ``audiences`` maps each deployed list to its arm. Entities deployed to the wrong arm, or
    deployed without a planned arm, are exported as ``misdeployed``.
    """
    warehouse = Warehouse(spark, data_dir)
    planned = cohorts.get_members(warehouse, experiment).filter(col("arm").isin(*ARMS))
    deployed = cohorts.read_deployed_entries(
        warehouse, list(audiences), deployed_on
    ).select("entity_id", recode("list_name", audiences).alias("deployed"))
    joined = planned.withColumnRenamed("arm", "planned").join(
        deployed.distinct(), ENTITY, "full"
    )
    arm_pairs = materialize(joined.fillna(NO_ARM))
    is_misdeployed = (col("deployed") != NO_ARM) & (col("deployed") != col("planned"))
    Output(spark, "arm_contamination", out_dir).export(
        arm_pairs.filter(is_misdeployed), "misdeployed"
    )
    return value_counts(arm_pairs, ["planned", "deployed"], "entities")
