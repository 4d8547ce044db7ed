"""Point-in-time trailing activity features per entity and day, with no look-ahead bias.

Trailing totals change only when a day's activity enters or leaves a window, so they are computed
as running sums over these sparse deltas and forward-filled to daily rows in the final step. The
number of deltas per entity is bounded by the number of calendar days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    isnull,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from cohortlab.functions.numeric import total
from cohortlab.operators.partitioning import estimate_shuffle_partitions
from cohortlab.operators.reshape import union_all
from cohortlab.periods import Day, DayRange
from cohortlab.plans import cohorts, facts
from cohortlab.plans.cohorts import SEGMENT_SCALES
from cohortlab.plans.facts import ENTITY, ENTITY_DAY
from cohortlab.sources.output import Output
from cohortlab.sources.tables import overwrite_day_partitions
from cohortlab.sources.warehouse import Warehouse

WINDOWS = (7, 28)

_COUNTS = ("active_days", "rides")
_MEASURES = (*_COUNTS, "hours", "earnings")


def _aggregate_daily_activity(
    warehouse: Warehouse, days: DayRange, windows: Sequence[int]
) -> DataFrame:
    """Aggregate daily totals per entity, effective from the next day (``since``)."""
    daily = (
        facts.read_finance_lines(warehouse, days.widen(before=max(windows)))
        .groupBy(ENTITY_DAY)
        .agg(
            F.max(when(col("rides") > 0, 1).otherwise(0)).alias("active_days"),
            total("rides").alias("rides"),
            total("login_hours").alias("hours"),
            total("order_earnings").alias("earnings"),
        )
    )
    return daily.select("entity_id", date_add("day", 1).alias("since"), *_MEASURES)


def _build_window_deltas(df: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Emit deltas that add a day's activity to all windows, then subtract it as it leaves each.

    Rows with ``segments`` are already change records and are emitted once.
    """
    day_offsets = when(isnull("segments"), lit([0, *windows])).otherwise(lit([0]))
    age = col("age")
    deltas = (
        when(age == 0, col(name))
        .when(age == window, -col(name))
        .alias(f"{name}_{window}")
        for window in windows
        for name in _MEASURES
    )
    active_day = when(col("active_days") > 0, date_sub("since", 1)).alias("last_active")
    return df.withColumn("age", explode(day_offsets)).select(
        "entity_id",
        date_add("since", age).alias("since"),
        *deltas,
        active_day,
        "segments",
    )


def _get_segment_changes(
    warehouse: Warehouse, days: DayRange, service: str
) -> DataFrame:
    """Return each run's segment labels, effective from the next day (``since``).

    Of the runs before ``days``, only the latest per entity is kept.
    """
    effective_date = greatest(
        date_add("run_date", 1), lit(days.start).cast("date")
    ).alias("since")
    runs = cohorts.read_segment_runs(warehouse, DayRange(end=days.end), service)
    latest_labels = F.max(struct("run_date", *SEGMENT_SCALES)).alias("segments")
    return runs.groupBy("entity_id", effective_date).agg(latest_labels)


def trailing_features(
    warehouse: Warehouse,
    days: DayRange,
    windows: Sequence[int] = WINDOWS,
    service: str = "bike",
) -> DataFrame:
    """Compute the ``trailing_feature_history`` rows for ``days`` without writing them."""
    if not windows or min(windows) < 1 or len(set(windows)) < len(windows):
        raise ValueError(
            f"windows must be distinct positive numbers of days, not {windows}"
        )
    feature_measures = {
        f"{measure}_{window}": measure for window in windows for measure in _MEASURES
    }
    sources = [
        _aggregate_daily_activity(warehouse, days, windows),
        _get_segment_changes(warehouse, days, service),
    ]
    num_partitions = estimate_shuffle_partitions(
        warehouse.table("earnings_daily"), warehouse.table("segment_snapshots")
    )
    # Repartition before exploding to shuffle one narrow row per day instead of several wide ones.
    deltas = _build_window_deltas(
        union_all(sources).repartition(num_partitions, *ENTITY), windows
    )
    last_booked_day = warehouse.table("earnings_daily").agg(F.max("day")).scalar()
    last_day = least("last_day", last_booked_day, lit(days.end).cast("date"))
    window_spec = Window.partitionBy(ENTITY).orderBy("since")
    cumulative_window = window_spec.rowsBetween(Window.unboundedPreceding, 0)
    intervals = deltas.select(
        "entity_id",
        greatest("since", lit(days.start).cast("date")).alias("first_day"),
        date_sub(lead("since").over(window_spec), 1).alias("last_day"),
        *(F.sum(name).over(cumulative_window).alias(name) for name in feature_measures),
        *(
            F.max(name).over(cumulative_window).alias(name)
            for name in ("last_active", "segments")
        ),
    )
    return (
        intervals.withColumn("last_day", last_day)
        .filter(f"active_days_{max(windows)} > 0 AND first_day <= last_day")
        .withColumn("day", explode(sequence("first_day", "last_day")))
        .select(
            *ENTITY_DAY,
            *(
                n if m in _COUNTS else facts.cast_money(col(n)).alias(n)
                for n, m in feature_measures.items()
            ),
            datediff("day", "last_active").alias("days_since_active"),
            *(f"segments.{label}" for label in SEGMENT_SCALES),
        )
    )


def trailing_feature_history(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Build point-in-time 7- and 28-day activity, recency and segment features per entity and day.

    An entity has a row for each of the 28 days after any active day, up to the last day booked by
    finance. Each row uses only data from before its day. The table is written to
    ``trailing_features``, partitioned by day. A run overwrites and returns only its date range.
    """
    days = DayRange(start, end)
    path = Output(spark, "trailing_feature_history", out_dir).path("trailing_features")
    return overwrite_day_partitions(
        trailing_features(Warehouse(spark, data_dir), days), path, days
    )
