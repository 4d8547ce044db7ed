"""Validation and balance checks for arm assignments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit

from cohortlab.functions.columns import all_not_null
from cohortlab.functions.numeric import half_even_ratio
from cohortlab.operators.quantiles import exact_percentiles
from cohortlab.operators.reshape import merge_by_key, with_shares
from cohortlab.operators.splits import ARMS
from cohortlab.plans import cohorts
from cohortlab.plans.facts import ENTITY
from cohortlab.sources.output import Output
from cohortlab.sources.warehouse import Warehouse
from cohortlab.sources.workspace import materialize

RATIO_PERCENTS = (5, 25, 50, 75, 95)


class SplitError(RuntimeError):
    """Raised when a split's arms overlap or do not exactly cover the population."""


def check_arms(population: DataFrame, assignments: DataFrame) -> None:
    """Raise ``SplitError`` if an entity is unassigned, duplicated or outside the population."""
    arm_entries = assignments.filter(col("arm").isin(*ARMS)).select(
        "entity_id", lit(1).alias("places")
    )
    entity_counts = merge_by_key(
        [population.select("entity_id", lit(1).alias("due")), arm_entries], ENTITY
    )
    violations = entity_counts.agg(
        count_if(isnull("places")).alias("in no arm"),
        count_if(col("places") > 1).alias("assigned more than once"),
        count_if(isnull("due")).alias("outside the population"),
    ).first()
    if any(violations):
        raise SplitError(
            ", ".join(f"{n} {reason}" for reason, n in violations.asDict().items() if n)
        )


def stratum_balance(assignments: DataFrame, strata: Sequence[str]) -> DataFrame:
    """Compute each stratum's count per arm, share of each arm and ``test_ratio``."""
    count_exprs = (count_if(col("arm") == arm).alias(f"{arm}_n") for arm in ARMS)
    counts = materialize(assignments.groupBy(*strata).agg(*count_exprs))
    test_ratio = half_even_ratio("test_n", col("test_n") + col("control_n"))
    shares = with_shares(counts, {f"{arm}_share": f"{arm}_n" for arm in ARMS})
    return shares.withColumn("test_ratio", test_ratio)


def split_balance(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: str = cohorts.PLAN_CHOICE,
    strata: Sequence[str] = ("city", "performance", "consistency"),
    out_dir: str | None = None,
) -> DataFrame:
    """Compute the test/control balance in each stratum of an uploaded experiment.

    The ``ratio_quantiles`` report shows how far the strata deviate from the target ratio.
    """
    assignments = (
        cohorts.read_experiment_rows(Warehouse(spark, data_dir), experiment)
        .filter(all_not_null("entity_id") & col("arm").isin(*ARMS))
        .select("entity_id", "arm", *strata)
        .distinct()
    )
    balance = stratum_balance(assignments, strata)
    quantiles = exact_percentiles(balance, "test_ratio", RATIO_PERCENTS)
    Output(spark, "split_balance", out_dir).report(quantiles, "ratio_quantiles")
    return balance
