"""Visits to the subscription screens."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, when

from cohortlab.functions.labels import equals_ignore_case
from cohortlab.operators.ordering import number_rows
from cohortlab.periods import DayRange, Days
from cohortlab.plans import facts
from cohortlab.plans.facts import BY_TIME, ENTITY_DAY
from cohortlab.sources.warehouse import Warehouse

# Date range overrides for cities that launched early.
EARLY_CITIES = {"marrowgate": ("2025-02-22", "2025-03-31")}


def in_city_window(by_city: Mapping[str, DayRange], default: DayRange) -> Column:
    """Check whether a row's day is in its city's date range, or ``default`` for unlisted cities.

    The predicate also checks the overall date range, as only that condition can prune the scan.
    """
    in_range = default.contains()
    for city, days in by_city.items():
        in_range = when(equals_ignore_case("city", city), days.contains()).otherwise(
            in_range
        )
    return reduce(DayRange.cover, by_city.values(), default).contains() & in_range


def city_window_visits(
    spark: SparkSession,
    data_dir: str,
    *,
    by_city: Mapping[str, Days] = EARLY_CITIES,
    default: Days = ("2025-02-26", "2025-03-31"),
) -> DataFrame:
    """Return screen visits since each city's launch date in a staggered rollout.

    ``visit_rank`` numbers the visits per entity, day and city, latest first.
    """
    city_ranges = {city: DayRange.of(days) for city, days in by_city.items()}
    visits = (
        facts.read_events(
            Warehouse(spark, data_dir), "screen_visit", props=["screen", "source"]
        )
        .filter(in_city_window(city_ranges, DayRange.of(default)))
        .select("event_id", *ENTITY_DAY, "city", "screen", "source", "epoch_ms")
        .distinct()
    )
    latest_first = [desc(name) for name in BY_TIME]
    ranked = number_rows(
        visits, [*ENTITY_DAY, "city"], latest_first, None, "visit_rank"
    )
    return ranked.drop("epoch_ms")
