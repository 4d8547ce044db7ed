"""Union, merge, pivot and aggregation helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    explode,
    grouping,
    inline,
    lit,
    struct,
    when,
)

from cohortlab.functions.numeric import safe_divide


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_with_label(frames: Mapping[object, DataFrame], label: str) -> DataFrame:
    """Apply ``union_all``, with each DataFrame's name in the leading column ``label``."""
    return union_all(
        df.select(lit(name).alias(label), "*") for name, df in frames.items()
    )


def merge_by_key(
    frames: Iterable[DataFrame],
    keys: Sequence[str],
    agg_fn: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Return one row per key found in any DataFrame, aggregating all non-key columns.

    This replaces a chain of full outer joins with one shuffle of pre-aggregated rows.
    Without keys, it combines the columns of single-row DataFrames.
    """
    combined = union_all(frames)
    measures = (
        agg_fn(name).alias(name) for name in combined.columns if name not in keys
    )
    return combined.groupBy(*keys).agg(*measures)


def value_counts(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Count the rows for each observed combination of ``keys``, as column ``name``."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def aggregate_to_rows(
    df: DataFrame, row_exprs: Iterable[Sequence[Column]], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute several rows of aggregates per key in one pass, all with the same column names.

    Without keys, every row is returned even if ``df`` is empty.
    """
    row_array = array(*(struct(*row) for row in row_exprs)).alias("_rows")
    return df.groupBy(*keys).agg(row_array).select(*keys, inline("_rows"))


def pivot_measures(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    values: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Pivot one row per key and value into ``<measure>_<value>`` columns, null where missing."""
    pivot_exprs = (
        F.max(when(col(column) == value, col(measure))).alias(f"{measure}_{value}")
        for measure in measures
        for value in values
    )
    return df.groupBy(*keys).agg(*pivot_exprs)


def transpose_summary(
    df: DataFrame,
    keys: Sequence[str],
    conditions: Mapping[str, Column],
    measures: Sequence[str],
) -> DataFrame:
    """Transpose a summary into one row per key and measure, preserving the order of ``measures``.

    Each entry in ``conditions`` becomes a column, filled from the key's row that satisfies it.
    Additional groups therefore add rows, never columns.
    """
    as_doubles = df.withColumns(
        {measure: col(measure).cast("double") for measure in measures}
    )
    row_exprs = (
        [lit(measure).alias("measure")]
        + [
            F.max(when(cond, col(measure))).alias(name)
            for name, cond in conditions.items()
        ]
        for measure in measures
    )
    measure_order = array_position(lit(list(measures)), col("measure"))
    return aggregate_to_rows(as_doubles, row_exprs, keys).orderBy(*keys, measure_order)


def aggregate_with_totals(
    df: DataFrame,
    keys: Sequence[str],
    rollup_keys: Sequence[str],
    flag: str,
    measures: Sequence[Column],
) -> DataFrame:
    """Aggregate by ``keys`` and compute totals across ``rollup_keys`` in the same pass.

    The leading column ``flag`` distinguishes total rows from groups with a null key.
    """
    subtotal_keys = [key for key in keys if key not in rollup_keys]
    totals = df.groupingSets([list(keys), subtotal_keys], *keys).agg(
        *measures, (grouping(rollup_keys[0]) == 1).alias(flag)
    )
    return totals.select(flag, *totals.columns[:-1])


def with_shares(df: DataFrame, shares: Mapping[str, str]) -> DataFrame:
    """For each ``name: column``, add the row's share of the column total (null if the total is 0)."""
    return df.withColumns(
        {
            name: safe_divide(column, df.agg(F.sum(column)).scalar())
            for name, column in shares.items()
        }
    )


def crosstab(counts: DataFrame, row_key: str, col_key: str, count: str) -> DataFrame:
    """Complete a two-way frequency table by filling missing combinations with zero.

    Each value of ``row_key`` is exploded over all values of ``col_key``, so ``col_key`` should have
    the lower cardinality.
    """
    col_values = counts.agg(collect_set(col_key)).scalar()
    grid = counts.select(row_key).distinct().withColumn("_axis", col_values)
    zeros = grid.select(row_key, explode("_axis").alias(col_key), lit(0).alias(count))
    return merge_by_key(
        [zeros, counts.select(row_key, col_key, count)], [row_key, col_key]
    )
