"""Publish, read and merge metric tables.

A metric table is keyed by ``entity_id``, optionally ``city``, ``time_value`` (the period start as
``yyyy-MM-dd-HH-mm``), ``time_level`` and ``hierarchy``. All other columns are measures. Stored
tables are partitioned by level and period, and a run overwrites only the periods it covers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    format_string,
    inline,
    isnull,
    lit,
    struct,
    substring,
    to_json,
    when,
)

from cohortlab.functions.columns import any_of, all_not_null
from cohortlab.functions.dates import period_start
from cohortlab.functions.labels import NOT_AVAILABLE
from cohortlab.functions.numeric import total
from cohortlab.operators.partitioning import estimate_shuffle_partitions
from cohortlab.operators.reshape import union_with_label, union_all, value_counts
from cohortlab.periods import ALL_DAYS, Day, DayRange, parse_day
from cohortlab.plans import facts
from cohortlab.plans.facts import ENTITY, ENTITY_DAY
from cohortlab.plans.mart.tags import tag_entities
from cohortlab.sources.output import Output
from cohortlab.sources.tables import (
    read_stored,
    overwrite_day_partitions,
    overwrite_partitions,
)
from cohortlab.sources.warehouse import Warehouse

TIME_LEVELS = {"daily": "day", "weekly": "week", "monthly": "month"}
OVERALL = NOT_AVAILABLE

# Event types to count. Each produces a metric table of the same name.
APP_METRICS = ("app_open", "online", "offline", "plan_viewed", "plan_confirmed")
DISPATCH_METRICS = ("offered", "accepted", "busy")

CITY_KEY = ["entity_id", "city", "day"]

_PERIOD = ["time_level", "time_value"]
_TABLE = "_table"
_LONGEST_PERIOD_DAYS = 31


def _format_time_value(start_date: Column) -> Column:
    return concat(start_date.cast("string"), lit("-00-00"))


def scan_metric(
    df: DataFrame,
    days: DayRange = ALL_DAYS,
    level: str = "daily",
    hierarchy: str | None = OVERALL,
) -> DataFrame:
    """Read one grain of a metric table for periods starting in ``days``, keyed by start ``day``.

    The date filter compares the stored strings to allow predicate pushdown. If ``hierarchy`` is
    ``None``, all hierarchies are read and the column is retained.
    """
    if hierarchy is not None:
        df = df.filter(col("hierarchy") == hierarchy).drop("hierarchy")
    predicate = col("time_level") == level
    if days.start:
        predicate &= col("time_value") >= f"{days.start}-00-00"
    if days.end:
        predicate &= col("time_value") <= f"{days.end}-23-59"
    day = substring("time_value", 1, 10).cast("date")
    return df.filter(predicate).withColumn("day", day).drop(*_PERIOD)


def _merge_on(tables: Mapping[str, DataFrame], keys: list[str]) -> DataFrame:
    """Merge tables on ``keys`` into a wide table, validating key uniqueness in the same pass."""
    unioned = union_all(
        table if _TABLE in table.columns else table.withColumn(_TABLE, lit(name))
        for name, table in tables.items()
    )
    measures = [name for name in unioned.columns if name not in (_TABLE, *keys)]
    labelled_tables = (table for table in tables.values() if _TABLE in table.columns)
    table_labels = (
        name for table in labelled_tables for name in _get_measure_names(table)
    )
    table_with_duplicates = coalesce(
        *(
            when(count_if(col(_TABLE) == name) > 1, name)
            for name in (*tables, *table_labels)
        )
    )
    merged = unioned.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in measures),
        table_with_duplicates.alias("_repeating"),
    )
    error_msg = format_string(
        "metric table %s repeats the key %s", "_repeating", to_json(struct(*keys))
    )
    return merged.filter(assert_true(isnull("_repeating"), error_msg).isNull())[
        keys + measures
    ]


def _get_measure_names(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in (_TABLE, *CITY_KEY)]


def merge_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Merge ``scan_metric`` results into one row per entity, city and day.

    Measures from a table without ``city`` are repeated on every city row for that entity and day,
    or get a null city if there is no such row. Duplicate keys fail the query at execution time.
    """
    measures = [name for table in tables.values() for name in _get_measure_names(table)]
    if not measures or len(set(measures)) < len(measures):
        raise ValueError(
            f"metric tables need measures with distinct names, not {measures}"
        )
    with_city = {
        name: table for name, table in tables.items() if "city" in table.columns
    }
    without_city = {
        name: table for name, table in tables.items() if name not in with_city
    }
    if not with_city:
        merged = _merge_on(without_city, ENTITY_DAY).withColumn(
            "city", lit(None).cast("string")
        )
    elif not without_city:
        merged = _merge_on(with_city, CITY_KEY)
    else:
        entity_metrics = _merge_on(without_city, ENTITY_DAY)
        merged = _merge_on(with_city, CITY_KEY).join(entity_metrics, ENTITY_DAY, "full")
    return merged.select(*CITY_KEY, *measures)


def _aggregate_city_metrics(warehouse: Warehouse, days: DayRange) -> DataFrame:
    """Return daily counts per entity and city in long format, scanning each log once."""
    app_events = facts.read_events(warehouse, *APP_METRICS, days=days)
    dispatches = facts.read_dispatches(warehouse, days).filter(
        col("event_type").isin(*DISPATCH_METRICS)
    )
    orders = (
        facts.read_orders(warehouse, days)
        .select("order_id", *CITY_KEY, "status")
        .distinct()
    )
    events = union_all(
        source.select(*CITY_KEY, col(name).alias("metric"))
        for source, name in (
            (app_events, "kind"),
            (dispatches, "event_type"),
            (orders, "status"),
        )
    )
    return value_counts(
        events.filter(all_not_null("entity_id", "city")), ["metric", *CITY_KEY], "value"
    )


def _aggregate_cityless_metrics(warehouse: Warehouse, days: DayRange) -> DataFrame:
    visits = value_counts(
        facts.read_events(warehouse, "screen_visit", days=days), ENTITY_DAY, "value"
    )
    grouped_slices = warehouse.table("login_slices", days).groupBy(ENTITY_DAY)
    logins = grouped_slices.agg(total("duration_ms").alias("value"))
    return union_with_label({"screen_visit": visits, "login_ms": logins}, "metric")


def _period_overlaps(days: DayRange, level: str, time_value: str) -> bool:
    """Return whether a stored partition's period overlaps ``days``."""
    return level in TIME_LEVELS and parse_day(
        time_value[:10]
    ) in _get_period_start_range(days, level)


def _get_period_start_range(days: DayRange, level: str) -> DayRange:
    """Return the range of start dates for periods that overlap ``days``."""
    if not days.start:
        return days
    day_offsets = {
        "daily": 0,
        "weekly": days.start.weekday(),
        "monthly": days.start.day - 1,
    }
    return days.widen(before=day_offsets[level])


def store_daily_metrics(df: DataFrame, path: str, days: DayRange) -> DataFrame:
    """Overwrite a metric table's partitions for ``days`` with ``df`` and read them back.

    ``df`` must be keyed by ``day``. A missing ``hierarchy`` column defaults to ``OVERALL``.
    """
    metrics = df.withColumns(
        {
            "time_value": _format_time_value(col("day")),
            "time_level": lit("daily"),
            "hierarchy": (
                col("hierarchy") if "hierarchy" in df.columns else lit(OVERALL)
            ),
        }
    )
    return overwrite_partitions(
        metrics.drop("day"), path, _PERIOD, partial(_period_overlaps, days)
    )


def _select_metric_tables(df: DataFrame, metric_names: Sequence[str]) -> DataFrame:
    """Select several single-measure tables in one scan, labelling each row with its table name."""
    metric = col("metric")
    measures = {name: when(metric == name, col("value")) for name in metric_names}
    selected = df.filter(metric.isin(*metric_names)).withColumns(
        {_TABLE: metric, **measures}
    )
    return selected.drop("metric", "value")


def metric_tables_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
    more_tables: Mapping[str, str] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge eleven daily metric tables by entity, city and day, and add the service tag.

    The tables are built from the logs for the date range and written to ``metrics``, identified by
    the ``metric`` column. ``more_tables`` maps names to paths of additional tables to merge, such
    as a published order table. The result is written to ``merged``, partitioned by day.
    """
    warehouse = Warehouse(spark, data_dir)
    days = DayRange(start, end)
    output = Output(spark, "metric_tables_merge", out_dir)
    metrics = union_all(
        [
            _aggregate_city_metrics(warehouse, days),
            _aggregate_cityless_metrics(warehouse, days),
        ]
    )
    stored = store_daily_metrics(metrics, output.path("metrics"), days)
    tables = {
        "by_city": _select_metric_tables(
            stored, (*APP_METRICS, *DISPATCH_METRICS, "completed")
        ),
        "by_entity": _select_metric_tables(stored, ("screen_visit", "login_ms")).drop(
            "city"
        ),
        **{
            name: read_stored(spark, path) for name, path in (more_tables or {}).items()
        },
    }
    merged = merge_metrics(
        {name: scan_metric(table, days) for name, table in tables.items()}
    )
    tagged = merged.join(tag_entities(warehouse), ENTITY, "left").select(
        *CITY_KEY, "service_tag", *merged.columns[len(CITY_KEY) :]
    )
    return overwrite_day_partitions(tagged, output.path("merged"), days)


def metric_table_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish daily, weekly and monthly completed-order metrics, by category and overall.

    The table is written to ``order_metrics``, partitioned by level and period. Every period that
    overlaps the date range is fully rebuilt, so a short range never leaves a partial week or month.
    """
    warehouse = Warehouse(spark, data_dir)
    days = DayRange(start, end)
    scan_range = days.widen(_LONGEST_PERIOD_DAYS, _LONGEST_PERIOD_DAYS)
    distinct_orders = (
        facts.read_orders(warehouse, scan_range)
        .filter(all_not_null("entity_id"))
        .select("order_id", *CITY_KEY, "service_id", "trip_km", "completed_ms")
        .distinct()
        .join(
            facts.read_services(warehouse).select("service_id", "category"),
            "service_id",
            "left",
        )
    )
    daily = distinct_orders.groupBy(*CITY_KEY, "category").agg(
        count("*").alias("orders"),
        F.sum("trip_km").alias("trip_km"),
        F.min("completed_ms").alias("first_completed_ms"),
        F.max("completed_ms").alias("last_completed_ms"),
    )
    periods = (
        struct(
            lit(level).alias("time_level"),
            period_start("day", grain).alias("first_day"),
        )
        for level, grain in TIME_LEVELS.items()
    )
    overlaps_range = any_of(
        (col("time_level") == level)
        & _get_period_start_range(days, level).contains("first_day")
        for level in TIME_LEVELS
    )
    hierarchies = array(coalesce("category", lit("unknown")), lit(OVERALL))
    # Repartition before exploding, as each daily row fans out to six. Skew is limited because the
    # rows per entity and city are bounded by the number of days and categories.
    metrics = (
        daily.repartition(
            estimate_shuffle_partitions(warehouse.table("order_facts")),
            "entity_id",
            "city",
        )
        .select("*", inline(array(*periods)))
        .filter(overlaps_range)
        .withColumn("time_value", _format_time_value(col("first_day")))
        .withColumn("hierarchy", explode(hierarchies))
        .groupBy("entity_id", "city", "time_level", "time_value", "hierarchy")
        .agg(
            F.sum("orders").alias("orders"),
            total("trip_km").alias("trip_km"),
            F.min("first_completed_ms").alias("first_completed_ms"),
            F.max("last_completed_ms").alias("last_completed_ms"),
        )
    )
    path = Output(spark, "metric_table_publish", out_dir).path("order_metrics")
    return overwrite_partitions(metrics, path, _PERIOD, partial(_period_overlaps, days))
