"""Calendar periods and lenient date string parsing, all independent of time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    extract,
    floor,
    lit,
    lpad,
    pmod,
    substring,
    trunc,
    try_to_date,
    weekday,
    weekofyear,
    when,
)

from cohortlab.functions.columns import ColumnOrName, as_column

MS_PER_SECOND = 1_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

GRAINS = ("day", "week", "month")


def validate_grain(grain: str) -> str:
    """Return ``grain`` if it is one of ``GRAINS``; raise ``ValueError`` otherwise."""
    if grain not in GRAINS:
        raise ValueError(
            f"unknown grain {grain!r}: expected one of {', '.join(GRAINS)}"
        )
    return grain


def period_start(day: ColumnOrName, grain: str) -> Column:
    """Truncate ``day`` to the start of its period. Weeks start on Monday."""
    return as_column(day) if validate_grain(grain) == "day" else trunc(day, grain)


def period_label(day: ColumnOrName, grain: str) -> Column:
    """Format ``day`` as ``yyyy-MM-dd``, ``yyyy-MM`` or ISO year and week, depending on ``grain``.

    The ISO year can differ from the calendar year: 2024-12-30 is in week ``2025-01``.
    """
    if validate_grain(grain) == "week":
        iso_year = extract(lit("YEAROFWEEK"), as_column(day)).cast("string")
        return concat(iso_year, lit("-"), lpad(weekofyear(day).cast("string"), 2, "0"))
    return substring(as_column(day).cast("string"), 1, 10 if grain == "day" else 7)


def iso_weekday(day: ColumnOrName) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def parse_compact_date(col: ColumnOrName) -> Column:
    """Parse an eight-digit ``yyyyMMdd`` date, returning null for any other input."""
    return when(as_column(col).rlike(r"\A\d{8}\z"), try_to_date(col, "yyyyMMdd"))


def parse_timestamp(col: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null for any other input."""
    col = as_column(col)
    return when(
        col.rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"), col.try_cast("timestamp_ntz")
    )


def seconds_between(start_ms: ColumnOrName, end_ms: ColumnOrName) -> Column:
    """Return the time between two epoch-millisecond timestamps in fractional seconds."""
    return (as_column(end_ms) - as_column(start_ms)) / MS_PER_SECOND


def time_bucket_start(epoch_ms: ColumnOrName, width_ms: int) -> Column:
    """Floor a timestamp to a multiple of ``width_ms``, including timestamps before 1970."""
    return as_column(epoch_ms) - pmod(as_column(epoch_ms), lit(width_ms))


def utc_day(epoch_ms: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp. Unlike the business date, it is monotonic in time."""
    return date_from_unix_date(floor(as_column(epoch_ms) / MS_PER_DAY).cast("int"))
