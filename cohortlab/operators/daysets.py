"""Sets of days represented as bitmaps.

A regular distinct count takes two shuffles: one to deduplicate (key, day) pairs and one to sum the
counts. Bitmaps merge with bitwise OR, which is idempotent, so each task pre-aggregates its rows to
one word per key and a single shuffle of those words gives the exact count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    datediff,
    floor,
    greatest,
    isnotnull,
    lit,
)

from cohortlab.periods import Periods

WORD_BITS = 64


def bit_mask(position: Column) -> Column:
    """Return the mask for a zero-based bit position within the word given by ``word_index``."""
    return call_function("shiftleft", lit(1).cast("long"), position)


def word_index(position: Column) -> Column:
    """Return the index of the word containing a bit position."""
    return floor(position / WORD_BITS)


def count_distinct_days(
    df: DataFrame, keys: Sequence[str], periods: Periods, output_col: str
) -> DataFrame:
    """Count distinct days per key and ``period``, returning the count as ``output_col``.

    Day offsets count outwards from the boundary between the periods, so either may be unbounded at
    its far end. Periods longer than 64 days use several words per key, whose bit counts are summed.
    """
    days_before = datediff(lit(periods.pre.end), "day")
    days_after = datediff("day", lit(periods.post.start))
    day_offset = greatest(days_before, days_after)
    day_count = bit_count(bit_or(bit_mask(day_offset))).cast("long").alias(output_col)
    labelled = df.withColumn("period", periods.label()).filter(isnotnull("period"))
    if max(periods.pre.length, periods.post.length) <= WORD_BITS:
        return labelled.groupBy(*keys, "period").agg(day_count)
    partial_counts = labelled.groupBy(*keys, "period", word_index(day_offset)).agg(
        day_count
    )
    return partial_counts.groupBy(*keys, "period").agg(
        F.sum(output_col).alias(output_col)
    )
