"""Lift: the post-minus-pre change in orders, days, hours and earnings per entity around an anchor.

Only days with a completed order are counted. Entities with no such day during ``active`` are
excluded from the denominator, unless ``include_inactive`` is set.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, datediff, desc, lit, when

from cohortlab.functions.columns import all_not_null
from cohortlab.functions.labels import recode
from cohortlab.functions.numeric import safe_divide, total
from cohortlab.operators.joins import prefilter
from cohortlab.operators.ordering import latest_per_key
from cohortlab.operators.reshape import merge_by_key, aggregate_with_totals
from cohortlab.periods import Day, DayRange, Days, parse_day
from cohortlab.plans import cohorts, facts
from cohortlab.plans.cohorts import SEGMENTS
from cohortlab.plans.facts import BY_DAY_AND_TIME, ENTITY, ENTITY_DAY
from cohortlab.plans.readout.anchors import get_anchor_range, get_first_event
from cohortlab.plans.readout.mandates import select_mandate_changes
from cohortlab.sources.output import Output
from cohortlab.sources.warehouse import Warehouse
from cohortlab.sources.workspace import materialize

MEASURES = ("orders", "days", "hours", "earnings")
EARNING_TYPES = ("order", "incentive")

ADOPTION_READOUT_DAY = "2025-02-24"
ADOPTER_ACTIVE_DAYS = DayRange("2024-12-23", ADOPTION_READOUT_DAY)


def aggregate_order_days(
    warehouse: Warehouse, days: DayRange, service: str | None
) -> DataFrame:
    """Sum ``MEASURES`` per entity-day with a completed order. ``service`` filters earnings only."""
    earning_txns = warehouse.table("ledger_txns", days).filter(
        col("txn_type").isin(*EARNING_TYPES)
    )
    if service is not None:
        earning_txns = earning_txns.filter(col("service") == service)
    sources = [
        facts.count_orders(facts.read_orders(warehouse, days), ENTITY_DAY, "orders"),
        facts.read_finance_lines(warehouse, days).selectExpr(
            *ENTITY_DAY, "login_hours AS hours"
        ),
        earning_txns.selectExpr(*ENTITY_DAY, "amount AS earnings"),
    ]
    return (
        merge_by_key(sources, ENTITY_DAY)
        .filter(all_not_null("orders"))
        .withColumn("days", lit(1))
    )


def compute_entity_lift(
    anchors: DataFrame,
    daily_activity: DataFrame,
    active: DayRange,
    include_inactive: bool = False,
) -> DataFrame:
    """Sum measures per anchor over ``period_days`` before and starting on its ``anchor_day``."""
    offset = datediff("day", "anchor_day")
    period_days = col("period_days")
    period_filters = {
        "pre": offset.between(-period_days, -1),
        "post": offset.between(0, period_days - 1),
    }
    sums = (
        F.sum(when(in_period, col(measure))).alias(f"{measure}_{period}")
        for measure in MEASURES
        for period, in_period in period_filters.items()
    )
    totals = (
        anchors.join(prefilter(daily_activity, anchors, ENTITY), ENTITY, "left")
        .groupBy(*anchors.columns)
        .agg(
            bool_or(all_not_null("day") & active.contains()).alias("was_active"), *sums
        )
    )
    return totals if include_inactive else totals.filter("was_active")


def lift_measures() -> list[Column]:
    """Return the entity count and per-entity mean expressions for ``compute_entity_lift`` rows."""
    entity_count = count("*")
    agg_exprs = [entity_count.alias("entities")]
    for measure in MEASURES:
        pre = total(f"{measure}_pre")
        post = total(f"{measure}_post")
        for suffix, amount in (("pre", pre), ("post", post), ("change", post - pre)):
            agg_exprs.append(
                safe_divide(amount, entity_count).alias(f"{measure}_{suffix}")
            )
    return agg_exprs


def _compute_adopter_lift(
    warehouse: Warehouse,
    adopted: Days,
    end: Day,
    active: Days,
    service: str | None,
    include_inactive: bool,
) -> DataFrame:
    """Compute entity lift from first confirmation to ``end`` against an equal-length pre period."""
    adopted = DayRange.of(adopted)
    end = parse_day(end)
    active = DayRange.of(active)
    adopted = DayRange(adopted.start, min(adopted.end or end, end))
    first_confirmations = get_first_event(
        facts.read_plan_confirmations(warehouse, adopted)
    )
    anchors = materialize(
        first_confirmations.withColumn(
            "period_days", datediff(lit(end), "anchor_day") + 1
        )
    )
    max_period_days = (end - adopted.start).days + 1 if adopted.start else 0
    scan_range = (
        DayRange(adopted.start, end).widen(before=max_period_days).cover(active)
    )
    return compute_entity_lift(
        anchors,
        aggregate_order_days(warehouse, scan_range, service),
        active,
        include_inactive,
    )


def mirrored_lift_by_city(
    spark: SparkSession,
    data_dir: str,
    *,
    adopted: Days = (cohorts.PLAN_CHOICE_LAUNCH, "2025-02-23"),
    end: Day = ADOPTION_READOUT_DAY,
    active: Days = ADOPTER_ACTIVE_DAYS,
    service: str | None = "bike",
    include_inactive: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute lift from plan adoption to ``end``, by adoption day and city.

    The baseline is an equal-length period before adoption. The ``report`` lists the longest periods
    first because they are the most informative.
    """
    warehouse = Warehouse(spark, data_dir)
    adopters = _compute_adopter_lift(
        warehouse, adopted, end, active, service, include_inactive
    )
    lift = adopters.groupBy("anchor_day", "city", "period_days").agg(*lift_measures())
    output = Output(spark, "mirrored_lift_by_city", out_dir)
    return output.publish(lift, [desc("period_days"), "city"])


def mirrored_lift_by_adoption_day(
    spark: SparkSession,
    data_dir: str,
    *,
    adopted: Days = (cohorts.PLAN_CHOICE_LAUNCH, "2025-02-14"),
    end: Day = ADOPTION_READOUT_DAY,
    active: Days = ADOPTER_ACTIVE_DAYS,
    service: str | None = "bike",
    min_entities: int = 11,
    include_inactive: bool = False,
) -> DataFrame:
    """Compute lift from adoption to ``end`` for adoption days with at least ``min_entities``."""
    warehouse = Warehouse(spark, data_dir)
    adopters = _compute_adopter_lift(
        warehouse, adopted, end, active, service, include_inactive
    )
    lift = adopters.groupBy("anchor_day").agg(*lift_measures())
    return lift.filter(col("entities") >= min_entities)


def mandate_lift_by_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    changed: Days = ("2024-10-01", "2025-01-26"),
    period_days: int = 29,
    active: Days = ("2024-09-01", "2025-02-24"),
    segment_run: Day = "2025-02-25",
    relabel: Mapping[str, Mapping[str, str]] | None = None,
    include_inactive: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute lift around the creation of mandates that are still active, by segment and overall.

    A mandate's status comes from its latest event during ``changed``. ``relabel`` maps a segment
    column to new labels for its values, as in ``{"consistency": {"daily": "regular"}}``.
    """
    warehouse = Warehouse(spark, data_dir)
    active = DayRange.of(active)
    changes = select_mandate_changes(
        warehouse.table("app_events", DayRange.of(changed))
    )
    anchors = materialize(
        latest_per_key(changes, ENTITY, BY_DAY_AND_TIME)
        .filter((col("status") == "active") & all_not_null("created"))
        .select("entity_id", col("created").alias("anchor_day"))
        .withColumn("period_days", lit(period_days))
    )
    scan_range = get_anchor_range(anchors).widen(period_days, period_days).cover(active)
    entity_totals = compute_entity_lift(
        anchors,
        aggregate_order_days(warehouse, scan_range, None),
        active,
        include_inactive,
    )

    segments = cohorts.get_latest_segments(
        warehouse, DayRange(segment_run, segment_run)
    )
    recoded_cols = {
        name: recode(name, labels, col(name))
        for name, labels in (relabel or {}).items()
    }
    segmented = entity_totals.join(segments.withColumns(recoded_cols), ENTITY, "left")
    lift = aggregate_with_totals(
        segmented, SEGMENTS, SEGMENTS, "overall", lift_measures()
    )
    return Output(spark, "mandate_lift_by_segment", out_dir).publish(
        lift, ["overall", *SEGMENTS]
    )
