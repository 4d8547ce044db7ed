"""Experiment adoption funnel: visits, purchases and plan confirmations.

A member is an entity in one arm and city. All jobs take the ``experiment``, optional ``cities``,
the ``service`` and the ``pre`` and ``post`` ranges, and apply the same logic to every arm in a
single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from cohortlab.functions.columns import any_of, all_not_null
from cohortlab.functions.labels import isin_ignore_case
from cohortlab.functions.numeric import percentage
from cohortlab.operators.joins import enrich, flag_membership, semi_join
from cohortlab.operators.reshape import transpose_summary, value_counts
from cohortlab.periods import DayRange, Days, Periods
from cohortlab.plans import cohorts, facts
from cohortlab.plans.facts import BY_DAY_AND_TIME, ENTITY, ENTITY_DAY
from cohortlab.sources.output import Output
from cohortlab.sources.warehouse import Warehouse
from cohortlab.sources.workspace import materialize

PRE = DayRange("2025-01-05", "2025-02-05")
POST = DayRange("2025-02-06", "2025-03-24")

# Exclude visits that do not indicate user intent: the receipt screen and these app modes.
IGNORED_SCREEN = "confirmation"
IGNORED_MODES = ("fleet", "demo")

_MEMBER = ["entity_id", "arm", "city"]
_GROUP = ["arm", "city", "bought_before"]
_UPLOADED_SEGMENTS = ["performance", "consistency"]


class Funnel:
    """Computes the adoption funnel steps for one experiment."""

    def __init__(
        self,
        warehouse: Warehouse,
        experiment: str,
        cities: Sequence[str] | None,
        service: str | None,
        periods: Periods,
    ) -> None:
        self.warehouse = warehouse
        self.service = service
        self.periods = periods
        uploads = cohorts.read_experiment_rows(warehouse, experiment).filter(
            all_not_null(*_MEMBER)
        )
        self.uploads = uploads.filter(isin_ignore_case("city", cities))

    def visits(self) -> DataFrame:
        """Return post-period visits, deduplicated by entity, day, source and screen.

        Only entities in a segment model run for the service during that period are eligible.
        """
        days = self.periods.post
        props = ["screen", "source", "mode"]
        visits = (
            facts.read_events(self.warehouse, "screen_visit", days=days, props=props)
            .filter(
                (col("screen") != IGNORED_SCREEN) & ~col("mode").isin(*IGNORED_MODES)
            )
            .groupBy(*ENTITY_DAY, "source", "screen")
            .agg(F.max(struct(*BY_DAY_AND_TIME)).alias("at"))
        )
        return semi_join(
            visits,
            cohorts.read_segment_runs(self.warehouse, days, self.service),
            ENTITY,
        )

    def outcomes(
        self, visits: DataFrame | None = None, segments: Sequence[str] = ()
    ) -> DataFrame:
        """Return each member's funnel flags, ``purchase_source`` and latest confirmed ``plan``.

        ``purchased`` requires a payment screen visit on the day of a purchase. With ``segments``,
        a member has one row per distinct combination of its uploaded segment values.
        """
        payments = facts.filter_purchase_payments(self.warehouse.table("ledger_txns"))
        pre_payments = payments.filter(self.periods.pre.contains())
        post_payments = payments.filter(self.periods.post.contains())

        paid_at = when(
            col("paid") & col("screen").isin(*facts.PAYMENT_SCREENS), col("at")
        )
        visitors = (
            flag_membership(
                self.visits() if visits is None else visits,
                post_payments,
                ENTITY_DAY,
                "paid",
            )
            .groupBy(ENTITY)
            .agg(
                lit(True).alias("visited"),
                (count(paid_at) > 0).alias("purchased"),
                max_by("source", paid_at).alias("purchase_source"),
            )
        )
        latest_confirmations = (
            facts.read_plan_confirmations(self.warehouse, self.periods.post)
            .groupBy(ENTITY)
            .agg(
                lit(True).alias("confirmed"),
                max_by("plan", struct(*BY_DAY_AND_TIME)).alias("plan"),
            )
        )
        members = self.uploads.select(*_MEMBER, *segments).distinct()
        members = flag_membership(members, pre_payments, ENTITY, "bought_before")
        return enrich(members, [visitors, latest_confirmations], ENTITY).fillna(False)


def adoption_funnel(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: str = cohorts.PLAN_CHOICE,
    cities: Sequence[str] | None = None,
    service: str | None = "bike",
    pre: Days = PRE,
    post: Days = POST,
) -> DataFrame:
    """Join each member's outcomes to its distinct visits. Members with no visits keep one row."""
    funnel = Funnel(
        Warehouse(spark, data_dir), experiment, cities, service, Periods(pre, post)
    )
    visits = materialize(funnel.visits())
    return (
        funnel.outcomes(visits)
        .join(visits, ENTITY, "left")
        .select(
            *_MEMBER,
            col("day").alias("visit_day"),
            "source",
            "screen",
            "bought_before",
            "purchased",
            "purchase_source",
            "confirmed",
            "plan",
        )
    )


def adoption_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: str = cohorts.PLAN_CHOICE,
    cities: Sequence[str] | None = None,
    service: str | None = "bike",
    pre: Days = PRE,
    post: Days = POST,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute funnel counts and conversion rates by arm, city and prior purchase status.

    For each city and arm, the ``report`` has one row per measure, with separate columns for new
    and prior buyers.
    """
    funnel = Funnel(
        Warehouse(spark, data_dir), experiment, cities, service, Periods(pre, post)
    )
    step_counts = (
        count_if(step).alias(step) for step in ("visited", "purchased", "confirmed")
    )
    counts = (
        funnel.outcomes().groupBy(_GROUP).agg(count("*").alias("base"), *step_counts)
    )
    rates = {
        "purchased_pct": percentage("purchased", "base"),
        "confirmed_pct": percentage("confirmed", "base"),
        "confirmed_of_visited_pct": percentage("confirmed", "visited"),
    }
    summary = materialize(counts.withColumns(rates))
    column_filters = {
        "new": ~col("bought_before"),
        "bought_before": col("bought_before"),
    }
    transposed = transpose_summary(
        summary, ["city", "arm"], column_filters, summary.drop(*_GROUP).columns
    )
    Output(spark, "adoption_summary", out_dir).report(transposed, "report")
    return summary


def adoption_breakdown(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: str = cohorts.PLAN_CHOICE,
    cities: Sequence[str] | None = None,
    service: str | None = "bike",
    pre: Days = PRE,
    post: Days = POST,
    ignored_sources: Sequence[str] = ("plan_page",),
    out_dir: str | None = None,
) -> DataFrame:
    """Write a ``report`` of buyers by entry source and by segment, and confirming members by plan.

    Purchases through the plan page are already counted as confirmations, so by default they are
    excluded from purchases to avoid double counting.
    """
    funnel = Funnel(
        Warehouse(spark, data_dir), experiment, cities, service, Periods(pre, post)
    )
    is_ignored = any_of(
        col("purchase_source").eqNullSafe(source) for source in ignored_sources
    )
    is_buyer = col("purchased") & ~is_ignored
    dimensions = {
        "source": (is_buyer, "purchase_source"),
        "performance": (is_buyer, "performance"),
        "consistency": (is_buyer, "consistency"),
        "plan": (col("confirmed"), "plan"),
    }
    labels = (
        when(
            condition,
            struct(lit(dimension).alias("cut"), col(label_col).alias("label")),
        )
        for dimension, (condition, label_col) in dimensions.items()
    )
    labelled = funnel.outcomes(segments=_UPLOADED_SEGMENTS).select(
        "entity_id", *_GROUP, inline(array_compact(array(*labels)))
    )
    group_cols = [*_GROUP, "cut", "label"]
    breakdown = value_counts(labelled.distinct(), group_cols, "entities")
    return Output(spark, "adoption_breakdown", out_dir).publish(breakdown, group_cols)


def adopters_export(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: str = cohorts.PLAN_CHOICE,
    cities: Sequence[str] | None = None,
    service: str | None = "bike",
    pre: Days = PRE,
    post: Days = POST,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the members who confirmed a plan or purchased, for follow-up.

    ``adopters`` lists them with their segments, and ``summary`` counts the distinct entities.
    """
    funnel = Funnel(
        Warehouse(spark, data_dir), experiment, cities, service, Periods(pre, post)
    )
    columns = [*_MEMBER, "bought_before", "purchased", "confirmed"]
    outcomes = funnel.outcomes(segments=_UPLOADED_SEGMENTS).filter(
        "purchased OR confirmed"
    )
    adopters = materialize(outcomes.select(*columns, *_UPLOADED_SEGMENTS))
    output = Output(spark, "adopters_export", out_dir)
    output.report(adopters, "adopters")
    output.report(
        adopters.agg(count_distinct("entity_id").alias("adopters")), "summary"
    )
    return adopters.select(*columns).distinct()


def adopters_by_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: str = cohorts.PLAN_CHOICE,
    cities: Sequence[str] | None = None,
    service: str | None = "bike",
    pre: Days = PRE,
    post: Days = POST,
) -> DataFrame:
    """Compute the adoption rate (confirmed or purchased) by performance and consistency segment."""
    funnel = Funnel(
        Warehouse(spark, data_dir), experiment, cities, service, Periods(pre, post)
    )
    return (
        funnel.outcomes(segments=_UPLOADED_SEGMENTS)
        .groupBy(*_GROUP, *_UPLOADED_SEGMENTS)
        .agg(
            count("*").alias("base"),
            count_if(col("purchased") | col("confirmed")).alias("adopters"),
        )
        .withColumn("adopted_pct", percentage("adopters", "base"))
    )
