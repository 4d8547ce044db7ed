"""A skew-resistant backward as-of join.

An equi-join on the key would pair each fact with every change for that key. Instead, facts and
changes are unioned and split into evenly sized, time-ordered ranges. Each range is seeded with the
last change before it, and the latest change is then forward-filled within the range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from cohortlab.functions.columns import all_not_null
from cohortlab.operators.ordering import with_range_id
from cohortlab.operators.reshape import union_all


def asof_join(
    facts: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the struct ``output_col`` with the key's latest change at or before each fact.

    The lookback is unbounded. ``order_cols`` starts with the time column, present on both sides;
    the rest break ties between changes. Each fact is returned exactly once. The struct holds the
    change's non-key columns, and is null if no change matches or the fact's key or time is null.
    """
    time_col = order_cols[0]
    fields = dict.fromkeys([*order_cols, *changes.drop(*keys).columns])
    # Changes have a null `_draw` tiebreaker, so they sort before facts with the same timestamp.
    sides = [
        changes.filter(all_not_null(*keys, time_col)).select(
            *keys, time_col, struct(*fields).alias(output_col)
        ),
        facts.select(
            *keys, time_col, struct("*").alias("_fact"), F.hash("*").alias("_draw")
        ),
    ]
    combined = with_range_id(union_all(sides), keys, [time_col, "_draw"])

    preceding_ranges = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        combined.groupBy(*keys, "_range")
        .agg(F.max(output_col).alias(output_col))
        .withColumn(output_col, F.max(output_col).over(preceding_ranges))
        .filter(all_not_null(output_col))
    )
    range_window = Window.partitionBy(*keys, "_range").orderBy(time_col, "_draw")
    latest_change = F.max(output_col).over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = union_all([combined, seed_rows]).withColumn(
        output_col, latest_change
    )
    return forward_filled.filter(all_not_null("_draw")).select("_fact.*", output_col)
