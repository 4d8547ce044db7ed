"""Purchase paths: the sequences in which entities buy plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace

from cohortlab.functions.dates import MS_PER_DAY, time_bucket_start
from cohortlab.functions.numeric import format_decimal
from cohortlab.operators.joins import prefilter
from cohortlab.operators.ordering import ordered_concat, rank_by_count
from cohortlab.operators.reshape import value_counts
from cohortlab.periods import Day, DayRange
from cohortlab.plans import cohorts
from cohortlab.plans.facts import ENTITY
from cohortlab.plans.subscriptions.purchases import read_purchases
from cohortlab.sources.output import Output
from cohortlab.sources.warehouse import Warehouse
from cohortlab.sources.workspace import materialize

PATH_SEPARATOR = "->"


def _read_charged_purchases(warehouse: Warehouse, days: DayRange) -> DataFrame:
    return read_purchases(warehouse, days, "epoch_ms").filter(col("amount") != 0)


def _build_entity_paths(purchases: DataFrame, **extra_path_exprs: Column) -> DataFrame:
    path_exprs = {"price_path": format_decimal("amount"), **extra_path_exprs}
    order_by = ["epoch_ms", "subscription_id"]
    day_bucket = time_bucket_start("epoch_ms", MS_PER_DAY)
    paths = ordered_concat(
        purchases, ENTITY, order_by, day_bucket, path_exprs, PATH_SEPARATOR
    )
    return paths.withColumnRenamed("parts", "purchases")


def purchase_paths(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Return each entity's prices and purchase dates in chronological order, e.g. ``3->12.5->20``.

    Free and refunded purchases are excluded. Paths are never truncated.
    """
    purchases = _read_charged_purchases(
        Warehouse(spark, data_dir), DayRange(start, end)
    )
    return _build_entity_paths(
        purchases, day_path=replace(col("day").cast("string"), lit("-"))
    )


def purchase_path_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: str = cohorts.LOW_PRICE,
    start: Day | None = cohorts.LOW_PRICE_POST.start,
    end: Day | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Rank each arm's price paths by frequency, to show whether cheap plans lead to upgrades."""
    warehouse = Warehouse(spark, data_dir)
    members = materialize(cohorts.get_members(warehouse, experiment))
    paths = _build_entity_paths(
        prefilter(
            _read_charged_purchases(warehouse, DayRange(start, end)), members, ENTITY
        )
    )
    counts = value_counts(
        paths.join(members, ENTITY), ["arm", "price_path"], "entities"
    )
    ranking = rank_by_count(counts, "entities", ["price_path"], "path_rank", ["arm"])
    return Output(spark, "purchase_path_counts", out_dir).publish(
        ranking, ["arm", "path_rank"]
    )
