"""Exact quantiles and equal-frequency buckets for any number of values.

Spark's ``percentile`` collects all distinct values of a group in one task. Here values are counted
first, and cumulative counts are computed in narrow log-scale bins, spreading a group across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    expr,
    inline,
    lit,
    log1p,
    percentile_approx,
    signum,
    stddev_samp,
    when,
)

from cohortlab.operators.ordering import running_total
from cohortlab.operators.reshape import aggregate_to_rows, merge_by_key, value_counts
from cohortlab.sources.workspace import materialize

Number = int | float | Decimal

# Values in the same log-scale bin differ by less than one part in this many.
_BAND_RESOLUTION = 1024


def _find_bracketing_values(
    df: DataFrame, keys: Sequence[str], value: str, quantiles: Sequence[Fraction]
) -> DataFrame:
    """Return ``n`` and the values ``low_<i>`` and ``high_<i>`` bracketing each quantile, per key.

    Quantile q is at 0-based position q * (n - 1) in sorted order. Positions are compared using
    integer arithmetic to avoid floating-point error.
    """
    counts = value_counts(df.filter(col(value).isNotNull()), [*keys, value], "_count")
    log_bin = F.floor(
        signum(value) * log1p(F.abs(col(value).cast("double"))) * _BAND_RESOLUTION
    )
    rank_ranges = running_total(counts, keys, [value], log_bin, "_count").selectExpr(
        *keys,
        f"`{value}` AS _value",
        "running - _count AS _first",
        "running - 1 AS _last",
        "group_total AS _n",
    )
    agg_exprs = ["max(_n) AS n"]
    for i, q in enumerate(quantiles):
        position = f"{q.numerator} * (_n - 1)"
        agg_exprs += [
            f"max(_value) FILTER (WHERE _first * {q.denominator} <= {position}) AS low_{i}",
            f"min(_value) FILTER (WHERE _last * {q.denominator} >= {position}) AS high_{i}",
        ]
    return rank_ranges.groupBy(*keys).agg(*map(expr, agg_exprs))


def exact_percentiles(
    df: DataFrame, value: str, percents: Sequence[int], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute linearly interpolated percentiles per key, as columns ``p05``, ``p50`` and so on."""
    percentile_exprs = (
        f"double(low_{i}) + double(high_{i} - low_{i}) * ({percent} * (n - 1) % 100 / 100)"
        f" AS p{percent:02d}"
        for i, percent in enumerate(percents)
    )
    quantiles = [Fraction(percent, 100) for percent in percents]
    return _find_bracketing_values(df, keys, value, quantiles).selectExpr(
        *keys, *percentile_exprs
    )


def describe(
    df: DataFrame,
    value: str,
    percents: Sequence[int],
    keys: Sequence[str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``count``, ``mean``, sample ``stddev``, ``min``, ``max`` and exact percentiles per key.

    ``extra`` adds further aggregates of ``value``. Without keys there is always exactly one row.
    """
    values = materialize(df.select(*keys, value))
    stats = values.groupBy(*keys).agg(
        F.count(value).alias("count"),
        *extra,
        avg(value).alias("mean"),
        stddev_samp(value).alias("stddev"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    return merge_by_key(
        [stats, exact_percentiles(values, value, percents, keys)], keys, F.max
    )


@dataclass(frozen=True)
class QuantileEdge:
    """A quantile's exact value (``position``) and the largest observed value at or below it."""

    position: Fraction
    floor: Number


@dataclass(frozen=True)
class Bucketing:
    """The exact quantile edges of one column, for bucketing the rows they were fitted on."""

    column: str
    edges: Mapping[Fraction, QuantileEdge]

    @property
    def is_constant(self) -> bool:
        """Whether the column has fewer than two distinct values."""
        return not self.edges or self.edges[Fraction(0)] == self.edges[Fraction(1)]

    def bucket(self, num_buckets: int, merge_edges: bool = True) -> Column:
        """Return the row's 0-based bucket: the number of inner edges strictly below its value.

        Equal values share a bucket, and a value on an edge falls in the lower one. ``merge_edges``
        deduplicates edges and drops those at the minimum, so that heavily tied data produces fewer
        buckets rather than empty ones.
        """
        if not self.edges:
            return lit(None).cast("int")
        inner_edges = [
            self.edges[Fraction(i, num_buckets)] for i in range(1, num_buckets)
        ]
        if merge_edges:
            inner_edges = [
                edge
                for edge in dict.fromkeys(inner_edges)
                if edge != self.edges[Fraction(0)]
            ]
        value = col(self.column)
        # No value lies between an edge and its floor, so comparing with the floor is equivalent.
        above_edge_flags = ((value > edge.floor).cast("int") for edge in inner_edges)
        return sum(above_edge_flags, when(value.isNotNull(), 0))


def fit_buckets(
    df: DataFrame, columns: Sequence[str], bucket_counts: Iterable[int]
) -> list[Bucketing]:
    """Compute each column's quantile edges for all ``bucket_counts`` in a single job."""
    quantiles = sorted(
        {Fraction(i, count) for count in bucket_counts for i in range(count + 1)}
    )
    values = df.unpivot([], list(columns), "name", "value")
    edges: dict[str, dict[Fraction, QuantileEdge]] = {name: {} for name in columns}
    for row in _find_bracketing_values(values, ["name"], "value", quantiles).collect():
        for i, q in enumerate(quantiles):
            low, high = row[f"low_{i}"], row[f"high_{i}"]
            weight = q * (row["n"] - 1) % 1
            position = (1 - weight) * Fraction(low) + weight * Fraction(high)
            edges[row["name"]][q] = QuantileEdge(position, low)
    return [Bucketing(name, edges[name]) for name in columns]


def approximate_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    percents: Sequence[int],
    name: str,
    accuracy: int = 5_000,
) -> DataFrame:
    """Return the exact count ``n`` and an estimate per key, non-empty ``measure`` and ``pct``.

    Runs in a single pass, with a small mergeable sketch per key and measure. The relative rank
    error is at most about 1 / ``accuracy``.
    """
    quantiles = [percent / 100 for percent in percents]
    sketches = (
        [
            lit(measure).alias("measure"),
            F.count(measure).alias("n"),
            percentile_approx(measure, quantiles, accuracy).alias(name),
        ]
        for measure in measures
    )
    pairs = inline(arrays_zip(lit(list(percents)).alias("pct"), name))
    estimates = aggregate_to_rows(df, sketches, keys).select(
        *keys, "measure", "n", pairs
    )
    return estimates.select(*keys, "measure", "pct", "n", name)
