"""The five dayparts of a business day, and helpers for breaking metrics down by daypart."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    substring,
    when,
)

from cohortlab.functions.columns import ColumnOrName, as_column

# Hours of the day in each daypart. Night spans midnight.
DAYPARTS = {
    "morning": (6, 7, 8, 9, 10),
    "afternoon": (11, 12, 13, 14, 15),
    "evening": (16, 17, 18, 19, 20),
    "night": (21, 22, 23, 0, 1),
    "overnight": (2, 3, 4, 5),
}


def daypart(hour_col: str) -> Column:
    """Map an hour to its daypart's index in ``DAYPARTS``, or null if it is outside 0-23."""
    cases = (
        f"WHEN `{hour_col}` IN {hours} THEN {i}"
        for i, hours in enumerate(DAYPARTS.values())
    )
    return expr(f"CASE {' '.join(cases)} END")


def parse_hour(hhmm: ColumnOrName) -> Column:
    """Extract the hour from a four-digit time string, returning null for any other input."""
    return when(
        as_column(hhmm).rlike(r"\A\d{4}\z"), substring(hhmm, 1, 2).try_cast("int")
    )


def agg_by_daypart(
    name: str, agg_func: Callable[[Column], Column], value: Column
) -> list[Column]:
    """Aggregate ``value`` overall as ``name`` and per daypart as ``name_<daypart>``.

    Requires a ``daypart`` column. The total and its breakdowns use the same expression, so the
    breakdowns add up to the total as long as every hour is valid.
    """
    daypart_index = col("daypart")
    daypart_aggs = (
        agg_func(when(daypart_index == i, value)).alias(f"{name}_{suffix}")
        for i, suffix in enumerate(DAYPARTS)
    )
    return [agg_func(value).alias(name), *daypart_aggs]


def daypart_bitmask(condition: Column) -> Column:
    """Aggregate the dayparts of rows matching ``condition`` into a bitmask; null if none match."""
    bit = call_function("shiftleft", lit(1), col("daypart"))
    return bit_or(when(condition, coalesce(bit, lit(0))))


def count_daypart_bitmasks(name: str) -> list[Column]:
    """Count the ``daypart_bitmask`` values in column ``name``, overall and per daypart.

    This two-stage aggregation computes distinct counts per daypart with one shuffled row per
    entity, whereas ``count_distinct`` would shuffle a copy for each breakdown.
    """
    bitmask = col(name)
    daypart_counts = (
        count_if(bitmask.bitwiseAND(1 << i) != 0).alias(f"{name}_{suffix}")
        for i, suffix in enumerate(DAYPARTS)
    )
    return [count(bitmask).alias(name), *daypart_counts]
