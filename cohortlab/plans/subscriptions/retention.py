"""Retention curves for pay plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, expr, lit, product

from cohortlab.functions.columns import all_not_null
from cohortlab.operators.ordering import first_per_key, with_next
from cohortlab.periods import Day, DayRange
from cohortlab.plans import facts
from cohortlab.plans.facts import BY_DAY_AND_TIME, ENTITY
from cohortlab.sources.warehouse import Warehouse
from cohortlab.sources.workspace import ScratchScope, materialize

_CHOICE = ["plan", *BY_DAY_AND_TIME]


def _get_plan_changes(confirmations: DataFrame) -> DataFrame:
    """Return each entity's first confirmation and later plan changes, ignoring null plans."""
    plan_choices = materialize(
        confirmations.filter(all_not_null("plan"))[[*ENTITY, *_CHOICE]].distinct()
    )
    choices_with_next = with_next(plan_choices, ENTITY, BY_DAY_AND_TIME, None, _CHOICE)
    changes = choices_with_next.filter("plan != next.plan").select(*ENTITY, "next.*")
    return first_per_key(plan_choices, ENTITY, BY_DAY_AND_TIME).unionByName(changes)


def plan_retention_curves(
    spark: SparkSession, data_dir: str, *, end: Day | None = None
) -> DataFrame:
    """Estimate each plan's retention rate by number of days since adoption.

    Uses the Kaplan-Meier estimator. An enrolment still open on the log's last day, or on ``end``,
    is ``censored``: it remains at risk for its observed duration. Reconfirming the same plan
    continues the existing enrolment.
    """
    warehouse = Warehouse(spark, data_dir)
    days = DayRange(end=end)
    observed_range = facts.clip_to_log_range(warehouse, days) or days
    duration = datediff(coalesce("next.day", lit(observed_range.end)), "day").alias(
        "stay_days"
    )
    plan_window = Window.partitionBy("plan").orderBy("stay_days")
    at_risk = F.sum("stays").over(plan_window.rowsBetween(0, Window.unboundedFollowing))
    with ScratchScope() as scratch:
        plan_starts = _get_plan_changes(facts.read_plan_confirmations(warehouse, days))
        return scratch.keep(
            with_next(plan_starts, ENTITY, BY_DAY_AND_TIME, None, ["day"])
            .groupBy("plan", duration)
            .agg(count("*").alias("stays"), count("next").alias("switched"))
            .withColumns(
                {"at_risk": at_risk, "censored": col("stays") - col("switched")}
            )
            .select("plan", "stay_days", "at_risk", "switched", "censored")
            .withColumn(
                "retained", product(expr("1 - switched / at_risk")).over(plan_window)
            )
        )
