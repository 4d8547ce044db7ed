"""Pre-experiment covariates for each entity, and their quantile buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, inline, lit, struct, when

from cohortlab.functions.numeric import total
from cohortlab.operators.joins import enrich
from cohortlab.operators.quantiles import approximate_percentiles, fit_buckets
from cohortlab.periods import Day, DayRange
from cohortlab.plans import cohorts, facts
from cohortlab.plans.facts import ENTITY
from cohortlab.sources.output import Output
from cohortlab.sources.warehouse import Warehouse
from cohortlab.sources.workspace import materialize


def aggregate_rider_totals(
    lines: DataFrame, earnings: Column, activity_col: str = "rides"
) -> DataFrame:
    """Aggregate finance lines per entity, keeping entities with a positive ride total.

    ``earnings`` is evaluated per line. A day is active if any line has a positive ``activity_col``.
    """
    totals = lines.groupBy(ENTITY).agg(
        total("rides").alias("rides"),
        facts.cast_money(total("login_hours")).alias("hours"),
        facts.cast_money(total(earnings)).alias("earnings"),
        facts.cast_money(total("total_incentives")).alias("incentives"),
        count_distinct(when(col(activity_col) > 0, col("day"))).alias("active_days"),
    )
    return totals.filter("rides > 0")


def covariate_base(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
    cohort: DataFrame | str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Save each rider's totals, latest segments and contact as ``base`` for experiment design.

    ``cohort`` limits the result to the ``entity_id`` values in a DataFrame or id file.
    """
    warehouse = Warehouse(spark, data_dir)
    lines = facts.read_finance_lines(warehouse, DayRange(start, end))
    totals = cohorts.limit_to_cohort(
        aggregate_rider_totals(lines, facts.net_earnings()), cohort
    )
    base = enrich(
        totals,
        [cohorts.get_latest_segments(warehouse), cohorts.read_contacts(warehouse)],
        ENTITY,
    )
    return Output(spark, "covariate_base", out_dir).save(base, "base")


def quantile_buckets(
    spark: SparkSession,
    data_dir: str,
    *,
    measures: Sequence[str] = (
        "rides",
        "login_hours",
        "order_earnings",
        "total_incentives",
    ),
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Compute the exact tertile and quartile of each entity's total for each finance measure.

    Ties share a bucket. A measure that is constant across entities gets null buckets.
    """
    lines = facts.read_finance_lines(Warehouse(spark, data_dir), DayRange(start, end))
    sum_exprs = (facts.cast_money(total(name)).alias(name) for name in measures)
    totals = materialize(lines.groupBy(ENTITY).agg(*sum_exprs))
    bucket_counts = {"tertile": 3, "quartile": 4}
    measure_structs = (
        struct(
            lit(fit.column).alias("measure"),
            col(fit.column).alias("total"),
            *(
                when(lit(not fit.is_constant), fit.bucket(n)).alias(c)
                for c, n in bucket_counts.items()
            ),
        )
        for fit in fit_buckets(totals, measures, bucket_counts.values())
    )
    return totals.select("entity_id", inline(array(*measure_structs)))


def approx_covariate_edges(
    spark: SparkSession,
    data_dir: str,
    *,
    measures: Sequence[str] = ("rides", "login_hours", "order_earnings"),
    percents: Sequence[int] = (25, 33, 50, 67, 75),
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Estimate bucket edges for rider totals in each city using mergeable quantile sketches."""
    totals = (
        facts.read_finance_lines(Warehouse(spark, data_dir), DayRange(start, end))
        .groupBy("entity_id", "city")
        .agg(
            (F.sum("rides") > 0).alias("rode"),
            *(total(name).cast("double").alias(name) for name in measures),
        )
    )
    return approximate_percentiles(
        totals.filter("rode"), ["city"], measures, percents, "edge"
    )
