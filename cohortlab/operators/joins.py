"""Skew-resistant joins.

A side is broadcast only when its row count is bounded by construction, or when Spark estimates it
to be under the broadcast threshold. Every join has a shuffle fallback for inputs of any size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    datediff,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from cohortlab.functions.columns import is_true
from cohortlab.functions.dates import MS_PER_DAY, time_bucket_start
from cohortlab.operators.bloom import build_bloom_filter

# Salts are hash-partitioned, so one salt per task would overload some tasks and leave many empty.
_SALTS_PER_TASK = 16


def salt_count(df: DataFrame) -> int:
    """Return the number of salts needed to spread a hot key evenly across shuffle partitions."""
    return _SALTS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``. For a table, this is the size of its files."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the session's auto-broadcast join threshold in bytes (negative if disabled)."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold."""
    return estimated_bytes(df) <= get_broadcast_threshold(df)


def enrich(
    base: DataFrame, lookups: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left join lookups that have one row per key, preserving exactly the rows of ``base``."""
    return reduce(
        lambda joined, lookup: joined.join(lookup, list(keys), "left"), lookups, base
    )


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs at least once in ``other``.

    Apply this after aggregating by the key. Spark pushes it below the aggregate when ``other`` is
    small enough to broadcast; otherwise only the aggregated rows are shuffled.
    """
    return df.join(other.select(*keys).distinct(), list(keys), "left_semi")


class KeyFilter:
    """A reusable, broadcastable key set for filtering tables at scan time.

    Keys within the broadcast threshold are broadcast directly. Larger sets use a Bloom filter,
    which is built once, and filtering is skipped if that exceeds its size limit. False positives
    are therefore possible, so a downstream join on the keys is still required.
    """

    def __init__(self, keys: DataFrame) -> None:
        self._keys = keys
        self._hash = xxhash64(*keys.columns)
        self._listed = fits_broadcast(keys)
        self._bloom = None if self._listed else build_bloom_filter(keys, self._hash)

    def apply(self, df: DataFrame) -> DataFrame:
        """Return all rows that may match. Key column names and types must match the filter's."""
        if self._listed:
            return df.join(self._keys, self._keys.columns, "left_semi")
        return self._bloom.join(df, self._hash, "left_semi") if self._bloom else df

    def rejects(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that ``apply`` drops."""
        if self._listed:
            return df.join(self._keys, self._keys.columns, "left_anti")
        return (
            self._bloom.join(df, self._hash, "left_anti")
            if self._bloom
            else df.limit(0)
        )


def prefilter(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Use a ``KeyFilter`` to drop non-matching rows ahead of a join with ``other``."""
    return KeyFilter(_cast_join_keys(other, keys, df)).apply(df)


def sparse_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join wide rows with a low match rate. Most unmatched rows bypass the shuffle."""
    key_filter = KeyFilter(_cast_join_keys(lookup, keys, df))
    joined = key_filter.apply(df).join(lookup, list(keys), "left")
    return joined.unionByName(key_filter.rejects(df), allowMissingColumns=True)


def _cast_join_keys(
    df: DataFrame, keys: Sequence[str], reference_df: DataFrame
) -> DataFrame:
    return df.select(
        *(col(key).cast(reference_df.schema[key].dataType) for key in keys)
    )


def flag_membership(
    df: DataFrame, other: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column ``name`` indicating whether the row's key occurs in ``other``."""
    flagged_keys = other.select(*keys).distinct().withColumn(name, lit(True))
    return df.join(flagged_keys, list(keys), "left").withColumn(name, is_true(name))


def _with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    """Add a deterministic salt, so that a retried task assigns each row the same value."""
    return df.withColumn("_salt", pmod(xxhash64(spread_by), lit(salt_count(df))))


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left or left-semi join, salting to spread hot keys across all tasks.

    ``spread_by`` is a column that varies within a key, such as the row id. Each lookup row is
    replicated only to the salts that occur for its key, so rare keys are not inflated. Salting is
    skipped if the lookup is small enough to broadcast, because the facts are then not shuffled.
    """
    if fits_broadcast(lookup):
        return facts.join(lookup, list(keys), how)
    salted_facts = _with_salt(facts, spread_by)
    salted_lookup = (
        salted_facts.select(*keys, "_salt").distinct().join(lookup, list(keys))
    )
    return salted_facts.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def split_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, using a broadcast join for hot keys and a shuffle for the rest.

    ``lookup`` is narrow and has one row per key, with the key's fact count in ``count_col``. A key
    is hot if it has more than 1/n of all facts, where n is ``salt_count``, so there are fewer than
    n hot keys. Both sides are read more than once, so they should be materialized.
    """
    if fits_broadcast(lookup):
        return facts.join(lookup, list(keys), how)
    total_count, max_count = lookup.agg(F.sum(count_col), F.max(count_col)).first()
    hot_threshold = (total_count or 0) // salt_count(facts)
    if not max_count or max_count <= hot_threshold:
        return facts.join(lookup, list(keys), how)
    hot_lookup = broadcast(lookup.filter(col(count_col) > hot_threshold))
    cold_joined = facts.join(hot_lookup, list(keys), "left_anti").join(
        lookup, list(keys), how
    )
    return cold_joined.unionByName(facts.join(hot_lookup, list(keys)))


def _with_group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    name: str,
    partial_agg: Column,
    merge_fn: Callable[[str], Column],
) -> DataFrame:
    # Nulls compare equal inside a struct, which makes the join on the group key null-safe.
    salted = _with_salt(df, spread_by).withColumn("_group", struct(*keys))
    partials = salted.groupBy("_group", "_salt").agg(partial_agg.alias(name))
    merged = partials.withColumn(
        name, merge_fn(name).over(Window.partitionBy("_group"))
    )
    return salted.join(merged, ["_group", "_salt"]).drop("_group", "_salt")


def with_group_size(
    df: DataFrame, keys: Sequence[str], spread_by: str, name: str
) -> DataFrame:
    """Add each group's row count, without shuffling a whole group to one task."""
    return _with_group_aggregate(df, keys, spread_by, name, count("*"), F.sum)


def with_group_min(
    df: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add each group's minimum ``value``, without shuffling a whole group to one task."""
    return _with_group_aggregate(df, keys, value, name, F.min(value), F.min)


def band_join(
    anchors: DataFrame, daily: DataFrame, key: str, before: int, after: int
) -> DataFrame:
    """Join each anchor to its key's rows whose ``day`` falls in a range around ``anchor_day``.

    ``daily`` has one row per key and day, so the number of days bounds the rows per key.
    """
    joined = anchors.join(prefilter(daily, anchors, [key]), key)
    return joined.filter(datediff("day", "anchor_day").between(-before, after))


def interval_join(
    intervals: DataFrame,
    events: DataFrame,
    key: str,
    start_ms: str,
    end_ms: str,
    event_ms: str,
    slot_ms: int = MS_PER_DAY,
) -> DataFrame:
    """Join each interval to its key's events between start and end, inclusive.

    The join is on the key and a time bucket, so each event is compared only with intervals that
    overlap its bucket. Joining on the key alone would compare every pair for a hot key in one task.
    Adaptive query execution splits skewed buckets further, which requires a sort-merge join. That
    is also the safe strategy, as Spark's size estimate ignores the exploded interval rows.
    """
    buckets = sequence(
        time_bucket_start(start_ms, slot_ms), col(end_ms), lit(slot_ms).cast("long")
    )
    valid_intervals = intervals.filter(col(start_ms) <= col(end_ms))
    return (
        valid_intervals.withColumn("_slot", explode(buckets))
        .hint("merge")
        .join(
            events.withColumn("_slot", time_bucket_start(event_ms, slot_ms)),
            [key, "_slot"],
        )
        .filter(col(event_ms).between(col(start_ms), col(end_ms)))
        .drop("_slot")
    )


def forward_asof_join(
    df: DataFrame, events: DataFrame, key: str, start_col: str, name: str
) -> DataFrame:
    """Run a forward as-of join, adding the key's first event ``day`` on or after ``start_col``.

    The rows of ``df`` must be distinct. Rows without a matching event are dropped.
    """
    event_days = events.select(key, col("day").alias(name)).distinct()
    candidates = df.join(event_days, key).filter(col(name) >= col(start_col))
    return candidates.groupBy(*df.columns).agg(F.min(name).alias(name))
