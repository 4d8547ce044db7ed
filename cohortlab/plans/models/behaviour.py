"""Entity behaviour models, trained on finance lines with at least one ride."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, log1p

from cohortlab.operators.joins import flag_membership
from cohortlab.operators.learning import (
    kmeans_cluster,
    logistic_score,
    roc_auc_scores,
    standardise,
)
from cohortlab.operators.splits import ARMS, TEST
from cohortlab.periods import Day, DayRange, parse_day
from cohortlab.plans import cohorts, facts
from cohortlab.plans.design.covariates import aggregate_rider_totals
from cohortlab.plans.facts import ENTITY
from cohortlab.sources.warehouse import Warehouse
from cohortlab.sources.workspace import materialize

MEASURES = ("rides", "hours", "earnings", "active_days")


def _aggregate_activity(warehouse: Warehouse, days: DayRange) -> DataFrame:
    finance_lines = facts.read_finance_lines(warehouse, days).filter("rides > 0")
    return aggregate_rider_totals(finance_lines, col("order_earnings")).select(
        "entity_id", *MEASURES
    )


def _log_scaled_measures() -> list[Column]:
    """Log-transform the measures so that outliers such as fleet accounts do not dominate."""
    return [log1p(greatest(col(name).cast("double"), lit(0.0))) for name in MEASURES]


def behaviour_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = 4,
    seed: int = 100,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Cluster entities by activity using k-means. Cluster 0 is the least active."""
    totals = materialize(
        _aggregate_activity(Warehouse(spark, data_dir), DayRange(start, end))
    )
    features = standardise(totals, _log_scaled_measures())
    return totals.withColumn(
        "cluster", kmeans_cluster(totals, "entity_id", features, clusters, seed)
    )


def adoption_propensity(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: str = cohorts.PLAN_CHOICE,
    launch: Day = cohorts.PLAN_CHOICE_LAUNCH,
) -> DataFrame:
    """Estimate each member's propensity to confirm a plan from its activity before ``launch``.

    The model is trained on the test arm, since only that arm could adopt. Controls with similar
    scores form the comparison group for adopters. If the full model has a lower ROC AUC on the
    test arm than active days alone, fall back to a model with only that feature.
    """
    warehouse = Warehouse(spark, data_dir)
    pre_period = DayRange(end=parse_day(launch) - timedelta(days=1))
    members = cohorts.get_members(warehouse, experiment).filter(col("arm").isin(*ARMS))
    features = members.join(
        _aggregate_activity(warehouse, pre_period), ENTITY, "left"
    ).fillna(0, MEASURES)
    confirmations = facts.read_events(warehouse, "plan_confirmed")
    labelled = materialize(flag_membership(features, confirmations, ENTITY, "adopted"))

    test_arm = labelled.filter(col("arm") == TEST)
    active_days = col("active_days").cast("double")
    score = logistic_score(
        test_arm, "entity_id", [active_days, *_log_scaled_measures()], "adopted"
    )
    model_auc, baseline_auc = roc_auc_scores(
        test_arm, [score, active_days / (active_days + 1)], "adopted"
    )
    if model_auc < baseline_auc:
        score = logistic_score(test_arm, "entity_id", [active_days], "adopted")
    return labelled.withColumn("score", score)
