"""Helpers for building column expressions."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, lit

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(col) if isinstance(col, str) else col


def nested_lit(value: object, data_type: str) -> Column:
    """Build a nested literal from one JSON string, avoiding ``lit``'s per-element JVM calls."""
    return from_json(lit(json.dumps(value)), data_type)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(*columns: ColumnOrName) -> Column:
    """Check that no column is null. Unlike ``dropna``, this supports predicate pushdown."""
    return all_of(as_column(column).isNotNull() for column in columns)


def is_true(flag: ColumnOrName) -> Column:
    """Convert a nullable flag to a non-null boolean, treating null as false."""
    return as_column(flag).eqNullSafe(True)
