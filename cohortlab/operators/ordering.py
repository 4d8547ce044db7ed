"""Order-dependent operators that never sort a whole group in one task.

A standard window shuffles all rows of a key to one task. These operators split each group into
*chunks*, contiguous ranges of the sort order. Rows are sorted within their chunks, and only one row
per chunk is shuffled together to combine them. Results match those of a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    desc,
    from_json,
    get,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from cohortlab.functions.columns import ColumnOrName
from cohortlab.operators.joins import estimated_bytes, salt_count
from cohortlab.sources.workspace import ScratchScope, materialize

# Data up to this size in Parquet is not worth splitting into chunks.
ONE_CHUNK_BYTES = 1 << 18

# Chunk boundaries are embedded in the query plan, so their count is capped at two to this power.
MAX_HALVINGS = 14

# Number of rows sampled per chunk to estimate its boundaries.
_SAMPLES_PER_RANGE = 32


def _pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected = df.groupBy(*keys).agg(
        agg_fn(struct(*value_cols), struct(*order)).alias("_row")
    )
    return selected.select(*keys, "_row.*")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key, preserving nulls. Aggregates map-side before the shuffle."""
    return _pick_per_key(df, keys, order, max_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key, preserving nulls. Aggregates map-side before the shuffle."""
    return _pick_per_key(df, keys, order, min_by)


def with_range_id(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``_range``, a chunk id based on the quantiles of the key and sort columns.

    Chunks are balanced even for skewed data, although tied rows share a chunk. Rows are
    materialized once and assigned to chunks by comparison with sampled boundaries. Sort expressions
    may be descending, so they use range repartitioning instead. That result is also materialized,
    because each evaluation would resample the boundaries.
    """
    with ScratchScope() as scratch:
        staged = materialize(df.withColumn("_range", lit(0)))
        sort_cols = [*keys, *order]
        target_chunks = -(-estimated_bytes(staged) // max(ONE_CHUNK_BYTES, 1))
        if target_chunks <= 1:
            return scratch.keep(staged)
        if all(isinstance(name, str) for name in sort_cols):
            depth = min(
                (min(target_chunks, salt_count(staged)) - 1).bit_length(), MAX_HALVINGS
            )
            return _bisect_range(scratch.keep(staged), sort_cols, depth)
        ranged = staged.repartitionByRange(*sort_cols)
        return scratch.keep(ranged.withColumn("_range", spark_partition_id()))


def _bisect_range(df: DataFrame, by: Sequence[str], depth: int) -> DataFrame:
    """Bisect a single initial ``_range`` ``depth`` times at sampled quantiles.

    Two rows are separated only by a boundary that lies between them. Chunks therefore preserve the
    sort order for any boundaries, and the sample affects only how balanced they are.
    """
    sort_key = struct(*(col(name).alias(f"by{i}") for i, name in enumerate(by)))
    sort_keys = df.select(sort_key.alias("place"))
    fraction = min(1.0, (_SAMPLES_PER_RANGE << depth) / max(df.count(), 1))
    sample = sort_keys.sample(fraction, seed=0).agg(
        sort_array(collect_list("place")).alias("drawn")
    )
    bounds_exprs = (
        f"to_json(transform(sequence(1, {num_ranges - 1}, 2), "
        f"part -> get(drawn, int(size(drawn) / {num_ranges} * part))))"
        for num_ranges in (2 << level for level in range(depth))
    )
    bounds_type = ArrayType(sort_keys.schema["place"].dataType)
    df = df.withColumn("_place", sort_key)
    for bounds in sample.selectExpr(*bounds_exprs).first():
        above_bound = col("_place") > get(from_json(lit(bounds), bounds_type), "_range")
        df = df.withColumn(
            "_range", 2 * col("_range") + when(above_bound, 1).otherwise(0)
        )
    return df.drop("_place")


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column | None,
    values: Sequence[str],
) -> DataFrame:
    """Add the struct ``next`` with the ``values`` of the key's next row, or null for its last row.

    ``order`` must be a total order within each key, and ``chunk`` must be non-decreasing along it.
    If ``chunk`` is None, chunks are assigned by ``with_range_id``. Each chunk's first row is copied
    into the previous chunk so that ``lead`` works across chunk boundaries.
    """
    if chunk is None:
        ranged = with_range_id(df, keys, order)
        return with_next(ranged, keys, order, col("_range"), values).drop("_range")
    chunked = df.withColumns({"_chunk": chunk, "_visiting": lit(False)})
    required_cols = dict.fromkeys([*keys, *order, *values])
    first_rows = first_per_key(
        chunked.select("_chunk", *required_cols), [*keys, "_chunk"], order
    )
    previous_chunk = lag("_chunk").over(Window.partitionBy(*keys).orderBy(*order))
    overlap = first_rows.withColumns({"_chunk": previous_chunk, "_visiting": lit(True)})
    combined = chunked.unionByName(
        overlap.filter(isnotnull("_chunk")), allowMissingColumns=True
    )
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    with_lead = combined.withColumn("next", lead(struct(*values)).over(chunk_window))
    return with_lead.filter("NOT _visiting").drop("_chunk", "_visiting")


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    chunk: Column | None,
    weight: ColumnOrName,
) -> DataFrame:
    """Add ``running``, the inclusive cumulative sum of ``weight``, and ``group_total``.

    ``chunk`` must be non-decreasing along ``order``. If it is None, chunks are assigned by
    ``with_range_id``. Null keys are grouped like any other value.
    """
    if chunk is None:
        ranged = with_range_id(df, keys, order)
        return running_total(ranged, keys, order, col("_range"), weight).drop("_range")
    # Use one struct as both window partition key and join key, so rows are shuffled only once.
    chunked = df.withColumn("_chunk", struct(*keys, chunk.alias("_place")))
    key_window = Window.partitionBy(*keys)
    offsets = (
        chunked.groupBy(*keys, "_chunk")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            "_chunk",
            (
                F.sum("_weight").over(key_window.orderBy("_chunk")) - col("_weight")
            ).alias("_offset"),
            F.sum("_weight").over(key_window).alias("group_total"),
        )
    )
    chunk_window = Window.partitionBy("_chunk").orderBy(*order)
    chunk_cumsum = F.sum(weight).over(
        chunk_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        chunked.withColumn("running", chunk_cumsum)
        .join(offsets, "_chunk")
        .withColumn("running", col("running") + col("_offset"))
        .drop("_chunk", "_offset")
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    chunk: Column | None,
    name: str,
) -> DataFrame:
    """Add a 1-based row number per key, sorted by ``order`` and chunked as in ``running_total``."""
    numbered = running_total(df, keys, order, chunk, lit(1))
    return numbered.withColumnRenamed("running", name).drop("group_total")


def rank_by_count(
    df: DataFrame,
    count: str,
    labels: Sequence[str],
    name: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Rank a frequency table from 1 by descending ``count``, then by labels with nulls last."""
    return number_rows(
        df, keys, [desc(count), *map(asc_nulls_last, labels)], None, name
    )


def ordered_concat(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    text_cols: Mapping[str, Column],
    sep: str,
) -> DataFrame:
    """Concatenate each of ``text_cols`` per key in ``order``, with the row count in ``parts``.

    Each chunk is concatenated separately first, so the final task for a large group receives only
    the text that it has to output.
    """

    def concat_groups(
        rows: DataFrame, by: Sequence[str], sort_cols: Sequence[str]
    ) -> DataFrame:
        sorted_parts = sort_array(collect_list(struct(*sort_cols, *text_cols))).alias(
            "_pieces"
        )
        concatenated = (
            array_join(col("_pieces")[name], sep).alias(name) for name in text_cols
        )
        grouped = rows.groupBy(*by).agg(F.sum("parts").alias("parts"), sorted_parts)
        return grouped.select(*by, "parts", *concatenated)

    chunked = df.withColumns({**text_cols, "_chunk": chunk, "parts": lit(1)})
    return concat_groups(
        concat_groups(chunked, [*keys, "_chunk"], order), keys, ["_chunk"]
    )
