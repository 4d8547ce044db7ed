"""Segment and reach trends that provide a baseline for interpreting experiments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
)

from cohortlab.functions.columns import all_not_null
from cohortlab.functions.dates import (
    validate_grain,
    iso_weekday,
    period_label,
    period_start,
)
from cohortlab.functions.labels import NOT_AVAILABLE, isin_ignore_case, highest_label
from cohortlab.functions.numeric import zero_if_null, safe_divide, total
from cohortlab.operators.reshape import with_shares, aggregate_with_totals
from cohortlab.periods import Day, DayRange
from cohortlab.plans import cohorts, facts
from cohortlab.plans.cohorts import SEGMENT_SCALES
from cohortlab.plans.facts import ENTITY
from cohortlab.sources.output import Output
from cohortlab.sources.warehouse import Warehouse
from cohortlab.sources.workspace import materialize

# HyperLogLog sketches with 2^14 registers use up to 16 KB and have a standard error of about 0.8%.
_SKETCH_BITS = 14


def _get_period_segments(
    warehouse: Warehouse,
    days: DayRange,
    grain: str,
    cuts: Sequence[str],
    service: str | None,
) -> DataFrame:
    """Return each entity's highest Sunday-run labels per week or month, for one or all services."""
    runs = cohorts.read_segment_runs(warehouse, days.widen(31, 31), service)
    return (
        runs.filter(iso_weekday("run_date") == 7)
        .groupBy("entity_id", period_start("run_date", grain).alias("segment_period"))
        .agg(*(highest_label(cut, SEGMENT_SCALES[cut]).alias(cut) for cut in cuts))
    )


def segment_trend_weekly(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
    grain: str = "week",
    cuts: Sequence[str] = tuple(SEGMENT_SCALES),
    cities: Sequence[str] | None = None,
    service: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute mean activity and earnings for entities with rides, by city, period and segment.

    The period column is named after ``grain``; daily rows use their week's segments. Omit a segment
    from ``cuts`` to exclude it from the grouping. Rows flagged ``all_cities`` aggregate over all
    cities, or over ``cities`` if given. ``service`` filters only the segments, as finance lines
    have no service column; see ``service_work_trend`` for per-service activity.
    """
    if unknown_cuts := set(cuts) - set(SEGMENT_SCALES):
        raise ValueError(f"unknown segment cuts: {sorted(unknown_cuts)}")
    warehouse = Warehouse(spark, data_dir)
    days = DayRange(start, end)
    active_days = count_distinct("day")
    measures = {
        "active_days": active_days,
        "rides_per_day": safe_divide(F.sum("rides"), active_days),
        "earnings_per_day": safe_divide(total("order_earnings"), active_days),
        "rides_per_accept": zero_if_null(
            safe_divide(F.sum("rides"), F.sum("accepted_offers"))
        ),
    }
    entity_metrics = (
        facts.read_finance_lines(warehouse, days)
        .filter((col("rides") > 0) & isin_ignore_case("city", cities))
        .groupBy(
            "entity_id",
            "city",
            period_start("day", validate_grain(grain)).alias("first_day"),
        )
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .withColumn(grain, period_label("first_day", grain))
    )
    if cuts:
        segment_grain = "week" if grain == "day" else grain
        segments = _get_period_segments(warehouse, days, segment_grain, cuts, service)
        entity_metrics = (
            entity_metrics.withColumn(
                "segment_period", period_start("first_day", segment_grain)
            )
            .join(segments, ["entity_id", "segment_period"], "left")
            .fillna(NOT_AVAILABLE, list(cuts))
        )
    keys = ["city", grain, *cuts]
    entity_count = count_distinct("entity_id").alias("entities")
    means = (avg(name).alias(name) for name in measures)
    trend = aggregate_with_totals(
        entity_metrics, keys, ["city"], "all_cities", [entity_count, *means]
    )
    return Output(spark, "segment_trend_weekly", out_dir).publish(
        trend, ["all_cities", *keys]
    )


def segment_migration(
    spark: SparkSession,
    data_dir: str,
    *,
    before: Day = "2025-01-07",
    after: Day = "2025-02-25",
    segment: str = "performance",
    service: str = "bike",
) -> DataFrame:
    """Build a transition matrix of entity segments between two model runs.

    Labels outside the scale become ``other``; missing rows become ``absent`` (entries and exits).
    """
    run_range = DayRange(before, after)
    scale = SEGMENT_SCALES[segment]
    label = when(col(segment).isin(*scale), col(segment)).otherwise("other")
    run_dates = {"from_segment": run_range.start, "to_segment": run_range.end}
    transitions = (
        cohorts.read_segment_runs(Warehouse(spark, data_dir), run_range, service)
        .filter(col("run_date").isin(*run_dates.values()))
        .groupBy(ENTITY)
        .agg(
            *(
                F.max(when(col("run_date") == day, label)).alias(name)
                for name, day in run_dates.items()
            )
        )
        .fillna("absent")
    )
    target_counts = (
        count_if(col("to_segment") == name).alias(f"to_{name}")
        for name in (*scale, "other", "absent")
    )
    matrix = transitions.groupBy("from_segment").agg(
        *target_counts, count("*").alias("entities")
    )
    return with_shares(materialize(matrix), {"share": "entities"})


def approx_stage_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Estimate distinct entities per activity stage, city and week. Null keys mark total rows.

    The logs are scanned once to build a small HyperLogLog sketch per group. Totals merge these
    sketches, so entity IDs are never shuffled.
    """
    stage_events = facts.read_stage_events(
        Warehouse(spark, data_dir), DayRange(start, end)
    )
    sketches = (
        stage_events.filter(all_not_null("city"))
        .groupBy("stage", "city", period_start("day", "week").alias("week_start"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("entity_id", _SKETCH_BITS).alias("seen"),
        )
    )
    keys = ["stage", "city", "week_start"]
    return sketches.groupingSets([keys, keys[:2], keys[::2], keys[:1]], *keys).agg(
        F.sum("rows").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("seen")).alias("entities"),
    )
