"""Entity segment history as a type 2 slowly changing dimension (SCD)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    get,
    inline,
    isnull,
    lit,
)
from pyspark.sql.types import StructType

from cohortlab.functions.columns import nested_lit
from cohortlab.functions.dates import iso_weekday, period_start
from cohortlab.periods import ALL_DAYS, Day, DayRange, Days
from cohortlab.plans.cohorts import SEGMENTS
from cohortlab.plans.mart.loads import build_load_ranges
from cohortlab.sources.output import Output
from cohortlab.sources.schemas import check_schema
from cohortlab.sources.tables import PlainTable, get_partition_values
from cohortlab.sources.warehouse import Warehouse

_VERSION = ["entity_id", "service", "service_mode", *SEGMENTS]

# Sentinel partition value for open-ended versions.
_OPEN_END_DATE = date(9999, 12, 1)


class SegmentHistory:
    """SCD type 2 table where each version spans consecutive model runs with the same labels.

    The table is partitioned by the month a version ended, so a load does not rewrite the months
    before its earliest run. All run dates loaded so far are committed together with the rows.
    """

    SCHEMA = """entity_id bigint, service string, service_mode string, valid_from date,
        valid_to date, performance string, consistency string, gig_segment string, runs bigint,
        ended date"""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = PlainTable(
            spark, path, StructType.fromDDL(self.SCHEMA), by="ended"
        )

    def apply(self, snapshots: DataFrame) -> None:
        """Merge snapshots into the history. Runs may be new, backdated, partial or redelivered."""
        check_schema(snapshots, "segment_snapshots")
        if not (
            incoming_runs := sorted(
                map(str, get_partition_values(snapshots, "run_date"))
            )
        ):
            return
        existing_runs = self.table.loads()
        all_runs = sorted({*existing_runs, *incoming_runs})
        affected_partitions = [
            month
            for month in self.table.partitions()
            if month[:7] >= incoming_runs[0][:7]
        ]
        run_index = _run_index("run_date", all_runs)
        incoming = snapshots.select(
            *_VERSION, run_index.alias("first"), run_index.alias("last")
        )
        intervals = incoming.unionByName(
            _split_at_new_runs(
                self.table.read(affected_partitions), existing_runs, all_runs
            )
        )
        versions = _merge_intervals(intervals, all_runs).select(
            *self.table.schema.names
        )
        self.table.commit(versions, affected_partitions, all_runs)

    def read(self, on: Day | None = None) -> DataFrame:
        """Return all versions, or only those valid as of ``on``."""
        versions = self.table.read().drop("ended")
        if on is None:
            return versions
        as_of_range = DayRange(end=on)
        not_expired = isnull("valid_to") | ~as_of_range.contains("valid_to")
        return versions.filter(as_of_range.contains("valid_from") & not_expired)


def _run_index(date_col: str, runs: Sequence[str]) -> Column:
    return (array_position(nested_lit(runs, "array<date>"), col(date_col)) - 1).cast(
        "int"
    )


def _split_at_new_runs(
    versions: DataFrame, existing_runs: Sequence[str], all_runs: Sequence[str]
) -> DataFrame:
    """Split versions around new runs into ``[first, last]`` intervals of ``all_runs`` indices."""
    index_ranges = []
    for shift, group in groupby(
        range(len(existing_runs)), lambda i: all_runs.index(existing_runs[i]) - i
    ):
        indices = list(group)
        index_ranges.append({"low": indices[0], "high": indices[-1], "shift": shift})
    range_cols = inline(
        nested_lit(index_ranges, "array<struct<low: int, high: int, shift: int>>")
    )
    indexed = versions.select(
        "*", _run_index("valid_from", existing_runs).alias("place"), range_cols
    )
    intervals = indexed.selectExpr(
        *_VERSION,
        "greatest(place, low) + shift AS first",
        "int(least(place + runs - 1, high)) + shift AS last",
    )
    return intervals.filter("first <= last")


def _merge_intervals(intervals: DataFrame, runs: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent intervals with equal labels.

    The number of intervals per key is bounded by the number of runs.
    """
    window_spec = Window.partitionBy(*_VERSION).orderBy("first", "last")
    prev_max_end = F.max("last").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_dates = nested_lit(runs, "array<date>")
    return (
        intervals.withColumn("after_gap", col("first") > prev_max_end + 1)
        .withColumn("version", count_if("after_gap").over(window_spec))
        .groupBy(*_VERSION, "version")
        .agg(
            get(run_dates, F.min("first")).alias("valid_from"),
            get(run_dates, F.max("last") + 1).alias("valid_to"),
            (F.max("last") - F.min("first") + 1).cast("long").alias("runs"),
        )
        .withColumn(
            "ended", coalesce(period_start("valid_to", "month"), lit(_OPEN_END_DATE))
        )
    )


def segment_history(
    spark: SparkSession,
    data_dir: str,
    *,
    cuts: Sequence[Day] = ("2025-03-01",),
    runs: Days = ALL_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Build each entity's segment history with ``[valid_from, valid_to)`` validity intervals.

    Snapshots are loaded into the ``history`` table in batches: first the Sunday runs, split at
    ``cuts``, then the remaining runs. An incremental load only needs the recent ``runs``.
    """
    snapshots = Warehouse(spark, data_dir).table("segment_snapshots", DayRange.of(runs))
    history = SegmentHistory(
        spark, Output(spark, "segment_history", out_dir).path("history")
    )
    is_sunday = iso_weekday("run_date") == 7
    for load_range in build_load_ranges(cuts):
        history.apply(snapshots.filter(is_sunday & load_range.contains("run_date")))
    history.apply(snapshots.filter(~is_sunday))
    return history.read()
