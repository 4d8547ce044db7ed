"""Compare adopters with matched controls to separate adoption lift from selection bias."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, isnull, struct, when

from cohortlab.functions.columns import all_not_null
from cohortlab.functions.numeric import zero_if_null, total
from cohortlab.operators.joins import band_join, enrich, salted_join
from cohortlab.operators.learning import standardise
from cohortlab.operators.matching import nearest_match
from cohortlab.operators.splits import CONTROL, TEST
from cohortlab.periods import Day, DayRange
from cohortlab.plans import cohorts, facts
from cohortlab.plans.design.covariates import aggregate_rider_totals
from cohortlab.plans.facts import ENTITY, ENTITY_DAY
from cohortlab.plans.readout.event_study import (
    ANCHOR_CUTOFF,
    PERIOD_DAYS,
    get_study_range,
)
from cohortlab.sources.output import Output
from cohortlab.sources.warehouse import Warehouse
from cohortlab.sources.workspace import ScratchScope, materialize

COVARIATES = ("active_days", "rides", "hours", "earnings")


def _match_adopters_to_controls(
    warehouse: Warehouse, experiment: str, adoption_range: DayRange
) -> DataFrame:
    """Match each test-arm adopter to the most similar non-adopting control in the same city."""
    members = materialize(cohorts.get_members(warehouse, experiment, ["arm", "city"]))
    finance_lines = facts.read_finance_lines(
        warehouse, DayRange(end=adoption_range.start - timedelta(days=1))
    )
    baseline_totals = aggregate_rider_totals(
        finance_lines.filter("rides > 0"), col("order_earnings")
    )
    confirmations = facts.read_events(warehouse, "plan_confirmed").groupBy(ENTITY)
    lookups = [baseline_totals, confirmations.agg(F.min("day").alias("anchor_day"))]
    covariates = [zero_if_null(name).cast("double") for name in COVARIATES]
    entities = materialize(enrich(members.select(ENTITY).distinct(), lookups, ENTITY))
    scaled_covariates = dict(
        zip(COVARIATES, standardise(entities, covariates), strict=True)
    )

    candidates = members.join(entities.withColumns(scaled_covariates), ENTITY)
    adopters = candidates.filter(
        (col("arm") == TEST) & adoption_range.contains("anchor_day")
    )
    controls = candidates.filter((col("arm") == CONTROL) & isnull("anchor_day"))
    controls = controls.withColumnRenamed("entity_id", "control_id")
    pairs = nearest_match(
        adopters, controls, ["city"], COVARIATES, "control_id", tolerance=1e-9
    )
    return materialize(
        pairs.select("entity_id", "city", "anchor_day", "control_id", "distance")
    )


def _with_pre_post_deltas(
    warehouse: Warehouse, pairs: DataFrame, period_days: int
) -> DataFrame:
    """Add adopter and control post-minus-pre rides and earnings, anchored on the adoption day."""
    anchors = pairs.selectExpr(
        "explode(array(entity_id, control_id)) AS entity_id", "anchor_day"
    )
    daily_totals = (
        facts.read_finance_lines(warehouse, get_study_range(pairs, period_days))
        .groupBy(ENTITY_DAY)
        .agg(F.sum("rides").alias("rides"), F.sum("order_earnings").alias("earnings"))
    )
    sign = when(col("day") < col("anchor_day"), -1).otherwise(1)
    signed_totals = (
        total(sign * col(name)).alias(name) for name in ("rides", "earnings")
    )
    deltas = materialize(
        band_join(
            anchors.dropna().distinct(),
            daily_totals,
            "entity_id",
            period_days,
            period_days - 1,
        )
        .groupBy("entity_id", "anchor_day")
        .agg(struct(*signed_totals).alias("own"))
    )
    control_deltas = deltas.toDF("control_id", "anchor_day", "control")
    enriched_pairs = salted_join(
        pairs, control_deltas, ["control_id", "anchor_day"], "entity_id", "left"
    )
    is_matched = all_not_null("control_id")
    return enriched_pairs.join(deltas, ["entity_id", "anchor_day"], "left").select(
        *pairs.columns,
        zero_if_null("own.rides").alias("rides_change"),
        when(is_matched, zero_if_null("control.rides")).alias("control_rides_change"),
        facts.cast_money(zero_if_null("own.earnings")).alias("earnings_change"),
        facts.cast_money(when(is_matched, zero_if_null("control.earnings"))).alias(
            "control_earnings_change"
        ),
    )


def matched_control_lift(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: str = cohorts.PLAN_CHOICE,
    launch: Day = cohorts.PLAN_CHOICE_LAUNCH,
    cutoff: Day | None = ANCHOR_CUTOFF,
    period_days: int = PERIOD_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Compare each adopter's change in rides and earnings with that of its matched control.

    Nearest-neighbour matching uses standardised activity before ``launch``. Controls are matched
    with replacement and measured over each adopter's own date range. The ``report`` gives matched
    and unmatched adopter counts and mean paired differences per city.
    """
    warehouse = Warehouse(spark, data_dir)
    with ScratchScope() as scratch:
        pairs = _match_adopters_to_controls(
            warehouse, experiment, DayRange(launch, cutoff)
        )
        lift = scratch.keep(_with_pre_post_deltas(warehouse, pairs, period_days))
    mean_differences = (
        avg(expr(f"double({name}_change - control_{name}_change)")).alias(
            f"{name}_difference"
        )
        for name in ("rides", "earnings")
    )
    city_summary = lift.groupBy("city").agg(
        count("control_id").alias("matched"),
        count_if(isnull("control_id")).alias("unmatched"),
        *mean_differences,
    )
    Output(spark, "matched_control_lift", out_dir).report(
        city_summary, "report", ["city"]
    )
    return lift
