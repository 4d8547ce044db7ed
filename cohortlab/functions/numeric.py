"""Arithmetic with explicit handling of nulls, division by zero and rounding ties."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    lit,
    regexp_replace,
    try_divide,
    when,
)

from cohortlab.functions.columns import ColumnOrName, as_column

_NUMBER_PATTERN = r"\A\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*\z"


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: ColumnOrName) -> Column:
    """Sum ``value`` over a group, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(value))


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide as doubles, returning null on division by zero.

    Both operands are cast first because decimal division can reduce the scale to six digits.
    """
    return try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def percentage(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``whole``, or null if ``whole`` is 0."""
    return safe_divide(as_column(part) * 100, whole)


def half_even_ratio(
    dividend: ColumnOrName, divisor: ColumnOrName, scale: int = 2
) -> Column:
    """Divide two counts and round half to even at ``scale`` decimal places.

    Uses decimal arithmetic: as a double, 203 / 200 is just under 1.015 and would round down.
    """
    decimal_ratio = try_divide(
        as_column(dividend).cast("decimal(19,0)"),
        as_column(divisor).cast("decimal(19,0)"),
    )
    return bround(decimal_ratio, scale).cast("double")


def to_number(col: ColumnOrName) -> Column:
    """Parse a numeric string as a double; null if invalid, including ``NaN`` and ``12d``."""
    col = as_column(col)
    return when(col.rlike(_NUMBER_PATTERN), col.try_cast("double"))


def format_decimal(value: ColumnOrName) -> Column:
    """Format a decimal without trailing fractional zeros, e.g. ``3``, ``12.5``, ``20``."""
    return regexp_replace(
        as_column(value).cast("string"), r"\.0*\z|(\.\d*[1-9])0+\z", "$1"
    )
