"""Event studies: compare activity in equal-length periods around each entity's anchor day.

Only days on which an entity opened the app are counted. Means cover the entities with at least one
such day in the period; ``include_inactive`` adds the remaining entities with zero activity. The
summary jobs also write a ``report`` pivoted by period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    when,
)

from cohortlab.functions.columns import all_not_null
from cohortlab.functions.dates import MS_PER_HOUR
from cohortlab.functions.numeric import zero_if_null, safe_divide, total
from cohortlab.operators.joins import band_join
from cohortlab.operators.reshape import (
    merge_by_key,
    pivot_measures,
    union_all,
    value_counts,
)
from cohortlab.periods import ALL_DAYS, PERIODS, Day, DayRange
from cohortlab.plans import cohorts, facts
from cohortlab.plans.cohorts import CohortWarehouse
from cohortlab.plans.facts import ENTITY, ENTITY_DAY
from cohortlab.plans.mart.daily import build_panel, read_panel
from cohortlab.plans.readout.anchors import Anchors, get_anchor_range
from cohortlab.sources.output import Output
from cohortlab.sources.warehouse import Warehouse
from cohortlab.sources.workspace import materialize

PERIOD_DAYS = 14
ANCHOR_CUTOFF = "2025-03-17"
OBSERVATION_END = "2025-04-06"


def _filter_with_indicators(df: DataFrame, column: str, **values: str) -> DataFrame:
    """Filter ``column`` to ``values`` and emit an indicator column (1 or null) per keyword."""
    indicators = (
        when(col(column) == value, 1).alias(name) for name, value in values.items()
    )
    return df.filter(col(column).isin(*values.values())).select(
        *ENTITY_DAY, *indicators
    )


def build_open_day_activity(warehouse: Warehouse, days: DayRange) -> DataFrame:
    """Build funnel flags, rides and hours per app-open day, for all entities and services."""
    app_events = facts.read_events(warehouse, "app_open", "online", days=days)
    dispatches = facts.read_dispatches(warehouse, days)
    sources = [
        _filter_with_indicators(app_events, "kind", opened="app_open", online="online"),
        _filter_with_indicators(
            dispatches, "event_type", offered="offered", accepted="accepted"
        ),
        facts.count_orders(
            facts.read_valid_orders(warehouse, days), ENTITY_DAY, "rides"
        ),
        facts.read_working_time(warehouse, days),
    ]
    open_days = merge_by_key(sources, ENTITY_DAY).filter(all_not_null("opened"))
    return open_days.select(
        *ENTITY_DAY,
        *(
            all_not_null(stage).alias(stage)
            for stage in ("online", "offered", "accepted")
        ),
        zero_if_null("rides").alias("rides"),
        zero_if_null(
            when(all_not_null("online"), col("working_ms") / MS_PER_HOUR)
        ).alias("hours"),
    )


def _join_around_anchors(
    anchors: DataFrame, daily_activity: DataFrame, period_days: int
) -> DataFrame:
    return band_join(anchors, daily_activity, "entity_id", period_days, period_days - 1)


def aggregate_by_period(
    anchors: DataFrame,
    daily_activity: DataFrame,
    period_days: int,
    measures: Sequence[Column],
    include_inactive: bool = False,
) -> DataFrame:
    """Aggregate entity-days by anchor and ``period``. The post period starts on the anchor day."""
    period = when(col("day") < col("anchor_day"), "pre").otherwise("post")
    joined = _join_around_anchors(anchors, daily_activity, period_days).withColumn(
        "period", period
    )
    if include_inactive:
        joined = union_all(
            [joined, anchors.withColumn("period", explode(lit(list(PERIODS))))]
        )
    return joined.groupBy(*anchors.columns, "period").agg(*measures)


def summarise_study(
    anchors: DataFrame,
    panel: DataFrame,
    group_cols: Sequence[str],
    period_days: int = PERIOD_DAYS,
    include_inactive: bool = False,
    sum_cols: Sequence[str] = ("rides", "hours"),
) -> DataFrame:
    """Count entities and average their stage days and ``sum_cols`` totals, by group and period.

    Each total is also reported per ride day, using a divisor of 1 for entities with no ride days.
    """
    measures = [
        count("day").alias("opened_days"),
        *(
            count_if(stage).alias(f"{stage}_days")
            for stage in ("online", "offered", "accepted")
        ),
        count_if(col("rides") > 0).alias("ride_days"),
        *(total(name).alias(name) for name in sum_cols),
    ]
    totals = aggregate_by_period(
        anchors, panel, period_days, measures, include_inactive
    )
    divisor = greatest("ride_days", lit(1))
    totals = totals.withColumns(
        {f"{name}_per_day": col(name) / divisor for name in sum_cols}
    )
    means = (
        avg(name).alias(name)
        for name in totals.drop(*anchors.columns, "period").columns
    )
    return totals.groupBy(*group_cols, "period").agg(
        count("*").alias("entities"), *means
    )


def get_study_range(anchors: DataFrame, period_days: int) -> DayRange:
    """Return the date range covering the pre and post periods of all anchors."""
    if period_days < 1:
        raise ValueError(f"a period needs at least one day, not {period_days}")
    return get_anchor_range(anchors).widen(period_days, period_days - 1)


def _get_activity_around_anchors(
    warehouse: Warehouse, anchors: DataFrame, period_days: int
) -> DataFrame:
    return build_open_day_activity(
        CohortWarehouse(warehouse, anchors), get_study_range(anchors, period_days)
    )


def _cuts(anchors: DataFrame) -> list[str]:
    return [name for name in ("arm", "city") if name in anchors.columns]


def _publish(
    output: Output, summary: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    summary = materialize(summary)
    measures = summary.drop(*group_cols, "period").columns
    output.report(
        pivot_measures(summary, group_cols, "period", PERIODS, measures),
        "report",
        group_cols,
    )
    return summary


def _run_study(
    warehouse: Warehouse,
    anchors: DataFrame,
    period_days: int,
    include_inactive: bool,
    output: Output,
) -> DataFrame:
    """Run an event study on the raw logs, grouped by ``arm`` and ``city`` if in ``anchors``."""
    anchors = materialize(anchors)
    group_cols = _cuts(anchors)
    panel = _get_activity_around_anchors(warehouse, anchors, period_days)
    return _publish(
        output,
        summarise_study(anchors, panel, group_cols, period_days, include_inactive),
        group_cols,
    )


def event_study_first_confirmation(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: Day | None = ANCHOR_CUTOFF,
    period_days: int = PERIOD_DAYS,
    include_inactive: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Compare activity around each entity's first plan confirmation, by confirmation city."""
    warehouse = Warehouse(spark, data_dir)
    anchors = Anchors(warehouse, cutoff).first_confirmation()
    output = Output(spark, "event_study_first_confirmation", out_dir)
    return _run_study(warehouse, anchors, period_days, include_inactive, output)


def event_study_first_purchase(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: str = cohorts.PLAN_CHOICE,
    cutoff: Day | None = ANCHOR_CUTOFF,
    period_days: int = PERIOD_DAYS,
    include_inactive: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Compare each arm's activity around members' first subscription purchase since city launch.

    A city launches on the first day that anyone, logged in or not, uses the plan page there.
    """
    warehouse = Warehouse(spark, data_dir)
    anchors = Anchors(warehouse, cutoff, experiment).first_purchase()
    output = Output(spark, "event_study_first_purchase", out_dir)
    return _run_study(warehouse, anchors, period_days, include_inactive, output)


def event_study_city_launch(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: str = cohorts.PLAN_CHOICE,
    period_days: int = PERIOD_DAYS,
    include_inactive: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Compare all members' activity around their city's first test arm upload, by arm and city."""
    warehouse = Warehouse(spark, data_dir)
    anchors = Anchors(warehouse, experiment=experiment).city_launch()
    output = Output(spark, "event_study_city_launch", out_dir)
    return _run_study(warehouse, anchors, period_days, include_inactive, output)


def event_study_latest_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    plan: str = "per_km",
    experiment: str = cohorts.PLAN_CHOICE,
    cutoff: Day | None = ANCHOR_CUTOFF,
    period_days: int = PERIOD_DAYS,
    include_inactive: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Compare activity around the latest confirmation of entities on ``plan`` as of ``cutoff``.

    Cities come from the experiment's test arm; entities outside it have a null city.
    """
    warehouse = Warehouse(spark, data_dir)
    anchors = Anchors(warehouse, cutoff, experiment, plan).latest_plan()
    output = Output(spark, "event_study_latest_plan", out_dir)
    return _run_study(warehouse, anchors, period_days, include_inactive, output)


def event_study_never_switched(
    spark: SparkSession,
    data_dir: str,
    *,
    plan: str = "per_km",
    experiment: str = cohorts.PLAN_CHOICE,
    cutoff: Day | None = ANCHOR_CUTOFF,
    watched_until: Day | None = OBSERVATION_END,
    period_days: int = PERIOD_DAYS,
    include_inactive: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Compare pre/post activity of entities that confirmed only ``plan`` up to ``watched_until``.

    Cities come from the experiment's test arm; entities outside it have a null city.
    """
    warehouse = Warehouse(spark, data_dir)
    anchors = Anchors(
        warehouse, cutoff, experiment, plan, watched_until
    ).never_switched()
    output = Output(spark, "event_study_never_switched", out_dir)
    return _run_study(warehouse, anchors, period_days, include_inactive, output)


def event_study_per_entity(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: Day | None = None,
    period_days: int = PERIOD_DAYS,
) -> DataFrame:
    """Total each adopter's pre/post days, rides and net earnings around its first confirmation."""
    warehouse = Warehouse(spark, data_dir)
    confirmations = facts.read_events(
        warehouse, "plan_confirmed", days=DayRange(end=cutoff)
    )
    anchors = materialize(
        confirmations.groupBy(ENTITY).agg(F.min("day").alias("anchor_day"))
    )
    warehouse = CohortWarehouse(warehouse, anchors)
    days = get_study_range(anchors, period_days)
    finance_lines = facts.read_finance_lines(warehouse, days)
    sources = [
        _filter_with_indicators(
            facts.read_events(warehouse, "app_open", days=days),
            "kind",
            opened="app_open",
        ),
        facts.count_orders(
            facts.read_valid_orders(warehouse, days), ENTITY_DAY, "rides"
        ),
        finance_lines.select(*ENTITY_DAY, facts.net_earnings().alias("earnings")),
    ]
    open_days = merge_by_key(sources, ENTITY_DAY).filter(all_not_null("opened"))
    measures = [
        count("*").alias("opened_days"),
        count("rides").alias("ride_days"),
        total("rides").alias("rides"),
        facts.cast_money(total("earnings")).alias("earnings"),
    ]
    totals = aggregate_by_period(anchors, open_days, period_days, measures)
    return totals.select(
        "entity_id", "period", *totals.drop("entity_id", "period").columns
    )


def event_study_from_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    anchor: str = "first_confirmation",
    panel_path: str | None = None,
    plan: str = "per_km",
    experiment: str = cohorts.PLAN_CHOICE,
    cutoff: Day | None = ANCHOR_CUTOFF,
    watched_until: Day | None = OBSERVATION_END,
    period_days: int = PERIOD_DAYS,
    include_inactive: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Run any of the five studies with the mart's definitions: passenger work only, with earnings.

    ``anchor`` is the suffix of the study's name, such as ``city_launch``. ``panel_path`` points to
    a table written by ``daily_activity_panel``, which avoids scanning the logs and must cover the
    study's date range. If omitted, the panel is built for only the study's days and entities.
    """
    warehouse = Warehouse(spark, data_dir)
    anchors = materialize(
        Anchors(warehouse, cutoff, experiment, plan, watched_until).named(anchor)
    )
    days = get_study_range(anchors, period_days)
    group_cols = _cuts(anchors)
    if panel_path and not anchors.isEmpty():
        panel = read_panel(warehouse, panel_path, days)
    else:
        panel = build_panel(CohortWarehouse(warehouse, anchors), days)
    activity = panel.drop("city")
    sum_cols = ("rides", "hours", "earnings")
    summary = summarise_study(
        anchors, activity, group_cols, period_days, include_inactive, sum_cols
    )
    return _publish(
        Output(spark, "event_study_from_panel", out_dir), summary, group_cols
    )


def event_study_daily_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: Day | None = ANCHOR_CUTOFF,
    period_days: int = PERIOD_DAYS,
) -> DataFrame:
    """Compute mean activity by day offset from first confirmation, including inactive adopters.

    An upward trend before the anchor day suggests that pre/post totals overstate the plan's effect.
    Every offset has a row. Measures are averaged over ``observed`` adopters, whose day at that
    offset is within the log's date range: 0 if all were inactive, and null if none were observed.
    """
    warehouse = Warehouse(spark, data_dir)
    anchors = materialize(Anchors(warehouse, cutoff).first_confirmation())
    activity = _join_around_anchors(
        anchors,
        _get_activity_around_anchors(warehouse, anchors, period_days),
        period_days,
    )
    offset = explode(sequence(lit(-period_days), lit(period_days - 1))).alias(
        "day_offset"
    )
    observed_counts = (
        value_counts(anchors, ["anchor_day"], "observed")
        .select("*", offset)
        .withColumn("day", date_add("anchor_day", "day_offset"))
        .filter((facts.clip_to_log_range(warehouse) or ALL_DAYS).contains())
    )
    measures = {
        "opened_share": lit(1),
        "riding_share": (col("rides") > 0).cast("int"),
        "rides": col("rides"),
        "hours": col("hours"),
    }
    activity = activity.withColumns(
        {"day_offset": datediff("day", "anchor_day"), **measures}
    )
    sources = [
        spark.range(1).select(offset),
        observed_counts.select("day_offset", "observed"),
        activity.select("day_offset", *measures),
    ]
    return merge_by_key(sources, ["day_offset"], total).select(
        "day_offset",
        *(safe_divide(name, "observed").alias(name) for name in measures),
        "observed",
    )
