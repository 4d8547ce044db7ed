"""Helpers for matching and recoding string labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat_ws,
    get,
    lit,
    lower,
    when,
)

from cohortlab.functions.columns import ColumnOrName, any_of, as_column

NOT_AVAILABLE = "NA"


def equals_ignore_case(col: ColumnOrName, value: str | None) -> Column:
    """Check whether ``col`` equals ``value``, ignoring case. ``None`` matches all rows."""
    return lit(True) if value is None else lower(col) == lower(lit(value))


def isin_ignore_case(col: ColumnOrName, values: Sequence[str] | None) -> Column:
    """Check whether ``col`` is in ``values``, ignoring case. ``None`` matches all rows."""
    if isinstance(values, str):
        raise TypeError("expected a list of strings")
    return (
        lit(True)
        if values is None
        else any_of(equals_ignore_case(col, v) for v in values)
    )


def contains_ignore_case(col: ColumnOrName, substring: str | None) -> Column:
    """Check whether ``col`` contains ``substring``, ignoring case. ``None`` matches all rows."""
    return (
        lit(True) if substring is None else lower(col).contains(lower(lit(substring)))
    )


def like_any(col: ColumnOrName, patterns: Iterable[str]) -> Column:
    """Check whether any SQL ``LIKE`` pattern matches. ``_`` is a single-character wildcard."""
    return any_of(as_column(col).like(pattern) for pattern in patterns)


def recode(
    label: ColumnOrName, mapping: Mapping, default: Column | None = None
) -> Column:
    """Map labels to new values in a single pass, so two labels can be swapped.

    Unmapped labels become ``default``, or null if no default is given.
    """
    recoded = lit(None) if default is None else default
    for old, new in mapping.items():
        recoded = when(as_column(label) == old, new).otherwise(recoded)
    return recoded


def highest_label(label: ColumnOrName, ordered_labels: Sequence[str]) -> Column:
    """Aggregate to the label that comes last in ``ordered_labels``, ignoring unlisted labels."""
    levels = lit(list(ordered_labels))
    return get(levels, F.max(array_position(levels, as_column(label))).cast("int") - 1)


def or_not_available(label: ColumnOrName) -> Column:
    """Cast ``label`` to a string, replacing null with ``NA``."""
    return coalesce(as_column(label).cast("string"), lit(NOT_AVAILABLE))


def stratum_key(columns: Iterable[ColumnOrName]) -> Column:
    """Concatenate ``columns`` with ``-``, replacing nulls with ``NA`` to preserve positions."""
    return concat_ws("-", *map(or_not_available, columns))
