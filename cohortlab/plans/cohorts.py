"""Entity cohorts: saved audiences, experiment arms and segments.

A cohort is always a DataFrame, joined like any other table, so it has no size limit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortlab.functions.columns import all_of, all_not_null
from cohortlab.functions.labels import like_any
from cohortlab.operators.joins import KeyFilter, semi_join
from cohortlab.operators.ordering import latest_per_key
from cohortlab.operators.reshape import union_with_label
from cohortlab.periods import ALL_DAYS, Day, DayRange, Periods
from cohortlab.plans.facts import ENTITY, normalize_city
from cohortlab.sources.delimited import read_delimited
from cohortlab.sources.warehouse import Warehouse

SEGMENTS = ["performance", "consistency", "gig_segment"]

# Ordinal segment labels, in ascending order.
SEGMENT_SCALES = {
    "performance": ("low", "mid", "high", "top"),
    "consistency": ("sporadic", "occasional", "regular", "daily"),
}

# The experiment that let entities choose their pay plan. It launched city by city.
PLAN_CHOICE = "exp_plan_choice"
PLAN_CHOICE_LAUNCH = "2025-01-24"

# The experiment that cut subscription prices: its pre/post periods, and the saved audiences
# used to deploy its arms.
LOW_PRICE = "exp_low_price"
LOW_PRICE_PRE = DayRange("2025-04-14", "2025-04-20")
LOW_PRICE_POST = DayRange("2025-04-21", "2025-04-27")
LOW_PRICE_AUDIENCES = {"low_price_test": "test", "low_price_control": "control"}
LOW_PRICE_DEPLOYED = "2025-04-18"


class CohortWarehouse(Warehouse):
    """A warehouse that pre-filters its tables to a cohort's entities at scan time.

    A job on one city then aggregates and shuffles only that city. As with any ``KeyFilter``, false
    positives are possible, so the job must still join its result to the cohort.
    """

    def __init__(self, warehouse: Warehouse, cohort: DataFrame) -> None:
        vars(self).update(vars(warehouse))
        self._cohort = KeyFilter(cohort.select(col("entity_id").cast("long")))

    def table(self, name: str, days: DayRange = ALL_DAYS) -> DataFrame:
        """Read a table, applying the cohort filter if it has an ``entity_id`` column."""
        df = super().table(name, days)
        return self._cohort.apply(df) if "entity_id" in df.columns else df


def read_audience_entries(
    warehouse: Warehouse,
    *,
    names: Sequence[str] = (),
    patterns: Sequence[str] = (),
    days: DayRange = ALL_DAYS,
    kind: str | None = "custom",
    user_type: str | None = "driver",
    active: bool | None = True,
) -> DataFrame:
    """Read the distinct entries of lists matching any of ``names`` or the ``LIKE`` ``patterns``.

    Set ``kind``, ``user_type`` or ``active`` to ``None`` to accept any value.
    """
    if isinstance(names, str) or isinstance(patterns, str):
        raise TypeError("names and patterns must be lists of strings")
    filters = {"kind": kind, "user_type": user_type, "active": active}
    return (
        warehouse.table("cohort_lists", days)
        .filter(all_not_null("entity_id"))
        .filter(
            all_of(
                col(name) == value
                for name, value in filters.items()
                if value is not None
            )
        )
        .filter(col("list_name").isin(*names) | like_any("list_name", patterns))
        .select("entity_id", "list_name", "day")
        .distinct()
    )


def read_deployed_entries(
    warehouse: Warehouse, names: Sequence[str], day: Day
) -> DataFrame:
    """Read all entries of the named lists on ``day``; deployment ignores their other columns."""
    return read_audience_entries(
        warehouse,
        names=names,
        days=DayRange(day, day),
        kind=None,
        user_type=None,
        active=None,
    )


def read_experiment_rows(warehouse: Warehouse, experiment: str) -> DataFrame:
    """Read an experiment's planned arm assignments as uploaded, normalizing only the city."""
    return normalize_city(
        warehouse.table("cohort_lists").filter(col("list_name") == experiment)
    )


def get_members(
    warehouse: Warehouse, experiment: str, by: Sequence[str] = ("arm",)
) -> DataFrame:
    """Return an experiment's distinct entities and their ``by`` values, dropping rows with nulls.

    An entity that was uploaded to two arms is a member of both.
    """
    columns = ["entity_id", *by]
    return (
        read_experiment_rows(warehouse, experiment)
        .filter(all_not_null(*columns))[columns]
        .distinct()
    )


def get_member_cities(warehouse: Warehouse, experiment: str, arm: str) -> DataFrame:
    """Return the distinct entity and city pairs uploaded for one arm, including null cities."""
    arm_rows = read_experiment_rows(warehouse, experiment).filter(col("arm") == arm)
    return (
        arm_rows.filter(all_not_null("entity_id"))
        .select("entity_id", "city")
        .distinct()
    )


def read_cohort(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read distinct, non-null ids from delimited files with a single ``entity_id`` column."""
    ids = read_delimited(spark, path, "entity_id bigint", sep)
    return ids.filter(all_not_null("entity_id")).distinct()


def limit_to_cohort(df: DataFrame, cohort: DataFrame | str | None) -> DataFrame:
    """Filter ``df`` to the entities in a DataFrame or id file; ``None`` keeps all rows."""
    if cohort is None:
        return df
    ids = (
        cohort
        if isinstance(cohort, DataFrame)
        else read_cohort(df.sparkSession, cohort)
    )
    return semi_join(df, ids, ENTITY)


def read_members(
    spark: SparkSession, arm_files: Mapping[str, str], sep: str = ","
) -> DataFrame:
    """Read members from one external id file per arm, with the columns of ``get_members``."""
    return union_with_label(
        {arm: read_cohort(spark, path, sep) for arm, path in arm_files.items()}, "arm"
    )


def filter_to_periods(df: DataFrame, periods: Periods) -> DataFrame:
    """Keep rows in the pre or post period and label them in a ``period`` column."""
    return df.withColumn("period", periods.label()).filter(all_not_null("period"))


def read_segment_runs(
    warehouse: Warehouse, run_dates: DayRange, service: str | None = "bike"
) -> DataFrame:
    """Read all-day segment snapshots of model runs on ``run_dates``, optionally for one service."""
    snapshots = warehouse.table("segment_snapshots", run_dates).filter(
        col("service_mode") == "all"
    )
    if service is not None:
        snapshots = snapshots.filter(col("service") == service)
    return snapshots.select("entity_id", "run_date", *SEGMENTS)


def get_latest_segments(
    warehouse: Warehouse, run_dates: DayRange = ALL_DAYS, service: str = "bike"
) -> DataFrame:
    """Return each entity's segments from its latest run. Nulls are not filled from older runs."""
    snapshots = read_segment_runs(warehouse, run_dates, service)
    return latest_per_key(snapshots, ENTITY, ["run_date"]).drop("run_date")


def read_contacts(warehouse: Warehouse) -> DataFrame:
    """Read each entity's phone number from its profile."""
    return warehouse.table("entity_profile").select("entity_id", "contact")
