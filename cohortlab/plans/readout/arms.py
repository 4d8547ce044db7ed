"""Compare the test and control arms over two fixed calendar periods.

Activity is pre-aggregated to a few rows per entity before it is joined to the members, so highly
active entities do not skew the join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lit,
    sqrt,
    struct,
    var_samp,
    when,
)

from cohortlab.functions.numeric import (
    half_even_ratio,
    zero_if_null,
    safe_divide,
    total,
)
from cohortlab.operators.daysets import count_distinct_days
from cohortlab.operators.joins import flag_membership, semi_join
from cohortlab.operators.reshape import aggregate_to_rows
from cohortlab.operators.splits import ARMS
from cohortlab.periods import PERIODS, Days, Periods
from cohortlab.plans import cohorts, facts
from cohortlab.plans.cohorts import (
    LOW_PRICE,
    LOW_PRICE_POST,
    LOW_PRICE_PRE,
    filter_to_periods,
)
from cohortlab.plans.facts import ENTITY, ENTITY_DAY
from cohortlab.plans.subscriptions.purchases import read_paid_purchases
from cohortlab.sources.output import Output
from cohortlab.sources.warehouse import Warehouse

SCORECARD_MEASURES = (
    "rides",
    "login_hours",
    "gross",
    "order_earnings",
    "margin",
    "plan_orders",
)

_ARM_PERIOD = ["arm", "period"]
_ENTITY_PERIOD = ["entity_id", "period"]


def reach_by_arm(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: str = LOW_PRICE,
    arm_files: Mapping[str, str] | None = None,
    pre: Days = LOW_PRICE_PRE,
    post: Days = LOW_PRICE_POST,
    out_dir: str | None = None,
) -> DataFrame:
    """Count members, subscription screen visitors and buyers by arm and period.

    With ``arm_files``, members are read from one external ID file per arm instead of the warehouse.
    """
    warehouse = Warehouse(spark, data_dir)
    periods = Periods(pre, post)
    if arm_files:
        members = cohorts.read_members(spark, arm_files)
    else:
        members = cohorts.get_members(warehouse, experiment)
    flag_sources = {
        "visitors": facts.read_events(warehouse, "screen_visit", days=periods.span),
        "buyers": warehouse.table("subscriptions", periods.span),
    }
    flagged = members.withColumn("period", explode(lit(list(PERIODS))))
    for name, df in flag_sources.items():
        flagged = flag_membership(
            flagged, filter_to_periods(df, periods), _ENTITY_PERIOD, name
        )
    reach = flagged.groupBy(_ARM_PERIOD).agg(
        count("*").alias("members"),
        *(count_if(name).alias(name) for name in flag_sources),
    )
    return Output(spark, "reach_by_arm", out_dir).publish(
        reach, ["arm", desc("period")]
    )


def visit_sources_by_arm(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: str = LOW_PRICE,
    pre: Days = LOW_PRICE_PRE,
    post: Days = LOW_PRICE_POST,
) -> DataFrame:
    """Count pre- and post-period visitors by arm and entry source; null if a period has none."""
    warehouse = Warehouse(spark, data_dir)
    periods = Periods(pre, post)
    visits = facts.read_events(
        warehouse, "screen_visit", days=periods.span, props=["source"]
    )
    entity_sources = (
        filter_to_periods(visits, periods).select(*_ENTITY_PERIOD, "source").distinct()
    )
    visitor_counts = (
        F.sum(when(col("period") == period, 1)).alias(f"{period}_visitors")
        for period in PERIODS
    )
    members = cohorts.get_members(warehouse, experiment)
    return (
        entity_sources.join(members, ENTITY)
        .groupBy("arm", "source")
        .agg(*visitor_counts)
    )


def _compute_order_intensity(
    warehouse: Warehouse, members: DataFrame, periods: Periods, status: str
) -> DataFrame:
    daily_orders = facts.count_orders(
        facts.read_orders(warehouse, periods.span, status), ENTITY_DAY, "orders"
    )
    return (
        filter_to_periods(daily_orders, periods)
        .join(members, ENTITY)
        .groupBy(_ARM_PERIOD)
        .agg(
            count_distinct("entity_id").alias("entities"),
            count("*").alias("active_days"),
            F.sum("orders").alias("orders"),
        )
        .withColumn("days_per_entity", half_even_ratio("active_days", "entities"))
        .withColumn("orders_per_entity", half_even_ratio("orders", "entities"))
    )


def order_intensity_by_arm(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: str = LOW_PRICE,
    pre: Days = LOW_PRICE_PRE,
    post: Days = LOW_PRICE_POST,
    status: str = "completed",
    out_dir: str | None = None,
) -> DataFrame:
    """Compute active days and orders per member with at least one order, by arm and period."""
    warehouse = Warehouse(spark, data_dir)
    periods = Periods(pre, post)
    intensity = _compute_order_intensity(
        warehouse, cohorts.get_members(warehouse, experiment), periods, status
    )
    output = Output(spark, "order_intensity_by_arm", out_dir)
    return output.publish(intensity, ["arm", desc("period")])


def buyer_order_intensity_by_arm(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: str = LOW_PRICE,
    pre: Days = LOW_PRICE_PRE,
    post: Days = LOW_PRICE_POST,
    status: str = "completed",
) -> DataFrame:
    """Compute ``order_intensity_by_arm`` for members who paid for a plan in the post period.

    Their pre-period activity shows whether one arm's price attracts more or less active workers
    than the other's.
    """
    warehouse = Warehouse(spark, data_dir)
    periods = Periods(pre, post)
    purchases = read_paid_purchases(warehouse, periods.post)
    buyers = semi_join(cohorts.get_members(warehouse, experiment), purchases, ENTITY)
    return _compute_order_intensity(warehouse, buyers, periods, status)


def activity_funnel_by_arm(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: str = LOW_PRICE,
    pre: Days = LOW_PRICE_PRE,
    post: Days = LOW_PRICE_POST,
) -> DataFrame:
    """Count entities and entity-days by arm, period and stage, from app open to completed order.

    Both periods are reported for two populations: ``all`` members and post-period ``buyers``.
    Non-members are filtered out at scan time, and the logs are shuffled once, as day bitmaps.
    """
    warehouse = Warehouse(spark, data_dir)
    periods = Periods(pre, post)
    warehouse.open(
        "cohort_lists", "subscriptions", "app_events", "dispatch_events", "order_facts"
    )
    purchases = read_paid_purchases(warehouse, periods.post)
    members = flag_membership(
        cohorts.get_members(warehouse, experiment), purchases, ENTITY, "buyer"
    )
    populations = array_compact(array(lit("all"), when(col("buyer"), "buyers")))

    cohort_warehouse = cohorts.CohortWarehouse(
        warehouse, cohorts.read_experiment_rows(warehouse, experiment)
    )
    stage_events = facts.read_stage_events(
        cohort_warehouse, periods.span, require_order=True
    )
    return (
        count_distinct_days(stage_events, ["entity_id", "stage"], periods, "days")
        .join(members.withColumn("population", explode(populations)), ENTITY)
        .groupBy("population", *_ARM_PERIOD, "stage")
        .agg(count("*").alias("entities"), F.sum("days").alias("entity_days"))
    )


def _aggregate_member_totals(
    warehouse: Warehouse, experiment: str, periods: Periods, measures: Sequence[str]
) -> DataFrame:
    """Return each member's finance totals as ``pre`` and ``post`` structs; null if it has none."""
    entity_totals = (
        filter_to_periods(facts.read_finance_lines(warehouse, periods.span), periods)
        .groupBy(ENTITY)
        .pivot("period", PERIODS)
        .agg(struct(*(F.sum(measure).alias(measure) for measure in measures)))
    )
    return cohorts.get_members(warehouse, experiment).join(
        entity_totals, ENTITY, "left"
    )


def arm_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: str = LOW_PRICE,
    pre: Days = LOW_PRICE_PRE,
    post: Days = LOW_PRICE_POST,
    measures: Sequence[str] = SCORECARD_MEASURES,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute per-member finance measures by arm and period, and the difference in differences.

    Inactive members stay in the denominator, so the effect reflects churn caused by the treatment.
    """

    def mean_per_member(measure: str, arm: str, period: str) -> Column:
        in_arm = col("arm") == arm
        amount = total(when(in_arm, col(period)[measure]))
        return safe_divide(amount, count_if(in_arm)).alias(f"{arm}_{period}")

    totals = _aggregate_member_totals(
        Warehouse(spark, data_dir), experiment, Periods(pre, post), measures
    )
    row_exprs = (
        [
            lit(m).alias("measure"),
            *(mean_per_member(m, arm, period) for arm in ARMS for period in PERIODS),
        ]
        for m in measures
    )
    effect = expr("(test_post - test_pre) - (control_post - control_pre)")
    scorecard = aggregate_to_rows(totals, row_exprs).withColumn("effect", effect)
    return Output(spark, "arm_scorecard", out_dir).publish(scorecard)


def arm_effect_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: str = LOW_PRICE,
    pre: Days = LOW_PRICE_PRE,
    post: Days = LOW_PRICE_POST,
    measures: Sequence[str] = SCORECARD_MEASURES,
    confidence: float = 0.95,
) -> DataFrame:
    """Estimate the ``arm_scorecard`` effects with standard errors and confidence intervals.

    Each member contributes one observation, post minus pre. The interval uses the large-sample
    normal approximation and allows unequal variances between arms. It is null unless both arms
    have at least two members.
    """

    def estimate_effect(measure: str) -> list[Column]:
        change = zero_if_null(col("post")[measure]) - zero_if_null(col("pre")[measure])
        test, control = (when(col("arm") == arm, change.cast("double")) for arm in ARMS)
        variance = sum(
            safe_divide(var_samp(arm), count(arm)) for arm in (test, control)
        )
        return [
            lit(measure).alias("measure"),
            (avg(test) - avg(control)).alias("effect"),
            sqrt(variance).alias("std_error"),
        ]

    totals = _aggregate_member_totals(
        Warehouse(spark, data_dir), experiment, Periods(pre, post), measures
    )
    margin = col("std_error") * NormalDist().inv_cdf((1 + confidence) / 2)
    return aggregate_to_rows(totals, map(estimate_effect, measures)).withColumns(
        {"effect_low": col("effect") - margin, "effect_high": col("effect") + margin}
    )
