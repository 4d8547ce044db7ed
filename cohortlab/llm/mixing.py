"""Resample sources to target weights by entropy balancing, using only built-in Spark functions.

Among all sampling rates that meet each source's target word count, entropy balancing (Hainmueller,
2012) picks those closest, in relative entropy, to sampling every document once. The rates have the
form ``exp(tilt * size)``, capped at ``max_copies``, with one exponential tilt per source. Longer
documents deviate more from rate 1 because they contribute more words. The tilts minimise a convex
dual with a diagonal Hessian, so a single aggregation performs a Newton step for all sources.

Sources are never collected to the driver, so there can be any number of them. The solver works on
*cells*, one row per source and document size, which limits skew from a dominant source. Rates are
also rounded to copy counts per cell: a document is rounded up if its hash (``draw``) is at most the
cell's threshold (``cut``). Applying a mixture therefore needs no per-document lookup table.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cohortlab.functions.columns import nested_lit, is_true
from cohortlab.llm.texts import WORD_PATTERN
from cohortlab.operators.joins import split_join
from cohortlab.operators.ordering import number_rows, running_total
from cohortlab.sources.workspace import ScratchScope, materialize

WeightFunction = Callable[[DataFrame], DataFrame]

_CELL_KEYS = ["key", "size"]

# Fixed-point scale for rounding rates. Integer sums do not depend on summation order.
_RATE_SCALE = 1 << 24

# A source has converged once its expected word count is within this relative error or half a word.
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 100


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` to sources round-robin, in code point order with nulls last."""
    weight_array = nested_lit(list(weights), "array<double>")

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, [], [asc_nulls_last("source")], None, "place")
        weight_index = ((col("place") - 1) % len(weights)).cast("int")
        return numbered.withColumn("weight", weight_array[weight_index]).drop("place")

    return assign_weights


@dataclass(frozen=True)
class Mix:
    """Per-source tilts, per-cell hash thresholds (``cuts``) and the fitted rows (``sized``)."""

    tilts: DataFrame
    cuts: DataFrame
    sized: DataFrame
    max_copies: int

    def decisions(self) -> DataFrame:
        """Return ``doc_id, source, size, source_size, target, rate, copies`` for each row."""
        return self._with_copies(self.sized).select(
            "doc_id", "key.source", "size", "source_size", "target", "rate", "copies"
        )

    def take(self, docs: DataFrame) -> DataFrame:
        """Repeat each document, with all its columns, by its copy count in ``decisions``.

        Copy counts are computed per row, so text is not shuffled unless ``tilts`` or ``cuts`` is
        too large to broadcast. Rows from sources not in the mixture are dropped.
        """
        rows = self._with_copies(
            docs.select(struct("*").alias("row"), *_sampling_columns())
        )
        explode_copies = explode(array_repeat(lit(0), col("copies")))
        return rows.select("row", explode_copies).select("row.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        with_tilts = split_join(df, self.tilts, ["key"], "documents").drop("documents")
        with_thresholds = split_join(
            with_tilts, self.cuts, _CELL_KEYS, "documents", "left"
        )
        copies = floor("rate").cast("int") + is_true(col("draw") <= col("cut")).cast(
            "int"
        )
        return with_thresholds.withColumn(
            "rate", _sampling_rate(self.max_copies)
        ).withColumn("copies", copies)


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    *,
    budget: float = 1.0,
    max_copies: int = 2,
) -> Mix:
    """Compute how many copies of each document to include in the mixture.

    ``weight_fn`` adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``. A total
    of ``budget`` times the corpus word count is allocated to sources by weight. Each source is
    capped at ``max_copies`` times its own word count, and the excess is redistributed. A source
    misses its target by at most about half the length of its longest document.

    Every row gets a copy count, even with a null or duplicate id; rows with the same id and text
    are rounded together as one document. Null is treated as a regular source. A document gets no
    copies if its text is null or has no words, or if its source has no positive weight. Ties are
    broken by a hash of id and text, so results are deterministic. Text is never truncated, other
    columns are ignored, and empty input gives an empty mixture.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "budget must not be negative, and max_copies must be at least 1"
        )
    doc_sizes = materialize(docs.select("doc_id", *_sampling_columns()))
    with ScratchScope() as scratch:
        cells = materialize(
            doc_sizes.groupBy(_CELL_KEYS).agg(count("*").alias("documents"))
        )
        sources = cells.groupBy("key").agg(
            F.sum(col("size") * col("documents")).alias("source_size"),
            F.sum("documents").alias("documents"),
        )
        weighted = weight_fn(sources.withColumn("source", col("key.source")))
        targets = _with_targets(materialize(weighted), budget, max_copies)
        with_tilts = targets.join(_solve_tilts(cells, targets, max_copies), "key")
        tilts = scratch.keep(
            with_tilts.select("key", "documents", "source_size", "target", "tilt")
        )
        cell_rates = cells.join(tilts.drop("documents"), "key").withColumn(
            "rate", _sampling_rate(max_copies)
        )
        thresholds = scratch.keep(
            _cuts(doc_sizes, materialize(_allocate_quotas(cell_rates)))
        )
    return Mix(tilts, thresholds, doc_sizes, max_copies)


def _sampling_columns() -> list[Column]:
    """Return a document's source join ``key``, word count (``size``) and hash (``draw``)."""
    return [
        # Wrapping the source in a struct makes the join key null-safe.
        struct(col("source").cast("string").alias("source")).alias("key"),
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size"),
        xxhash64("doc_id", "text").alias("draw"),
    ]


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add ``target`` word counts by water-filling: uncapped sources share the remaining budget."""
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * max_copies
    level = 0.0
    while True:
        is_capped = (weight > 0) & (weight * level >= cap)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            _deterministic_sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn(
                "target", least(weight * level, cap.cast("double"))
            )
        level = next_level


def _sampling_rate(max_copies: int) -> Column:
    rate = least(exp(col("tilt") * col("size")), lit(float(max_copies)))
    return when((col("size") > 0) & (col("target") > 0), rate).otherwise(0.0)


def _deterministic_sum(values: Column) -> Column:
    """Sum as decimals so that the result does not depend on task completion order."""
    return F.sum(values.cast("decimal(38, 12)")).cast("double")


def _solve_tilts(cells: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Solve for each source's ``tilt`` using Newton's method on the dual.

    The gradient is a source's expected word count minus its target. The rate cap makes it
    non-smooth, so each root is also bracketed, with a fallback to bisection when a Newton step
    would leave the bracket.
    """
    log_ratio = coalesce(log(try_divide("target", "source_size")), lit(0.0))
    is_capped = col("target") >= col("source_size") * max_copies
    initial_state = targets.select(
        "key",
        "target",
        when(is_capped, math.inf).otherwise(0.0).alias("tilt"),
        (least(log_ratio, lit(0.0)) - 1).alias("low"),
        lit(math.log(max_copies) + 1).alias("high"),
    )
    tilt = col("tilt")
    gradient = col("words") - col("target")
    words = col("documents") * col("size") * _sampling_rate(max_copies)
    within_cap = tilt * col("size") <= math.log(max_copies)
    converged = F.abs(gradient) <= greatest(col("target") * _TOLERANCE, lit(0.5))
    low = when(gradient < 0, tilt).otherwise(col("low"))
    high = when(gradient > 0, tilt).otherwise(col("high"))
    newton = tilt - try_divide(gradient, "hessian")
    next_tilt = when((newton > low) & (newton < high), newton).otherwise(
        (low + high) / 2
    )

    with ScratchScope() as scratch:
        state = initial_state
        for _ in range(_MAX_ITERATIONS):
            by_source = cells.join(state, "key").groupBy(*initial_state.columns)
            state = materialize(
                by_source.agg(
                    _deterministic_sum(words).alias("words"),
                    _deterministic_sum(when(within_cap, words * col("size"))).alias(
                        "hessian"
                    ),
                ).select(
                    "key",
                    "target",
                    when(converged, tilt).otherwise(next_tilt).alias("tilt"),
                    low.alias("low"),
                    high.alias("high"),
                    converged.alias("balanced"),
                )
            )
            if state.filter("NOT balanced").isEmpty():
                return scratch.keep(state.select("key", "tilt"))
    raise ArithmeticError(
        f"the sources are not balanced after {_MAX_ITERATIONS} Newton steps"
    )


def _allocate_quotas(cells: DataFrame) -> DataFrame:
    """Return the cells with a positive ``quota``, the number of documents to round up.

    Uses systematic rounding: a cell's quota is the number of whole copies that its fractional rates
    add to a running total. Cells are sorted by descending size, so each rounding error is offset by
    documents of similar size.
    """
    fraction = F.round(col("rate") % 1 * _RATE_SCALE).cast("long")
    shares = cells.withColumn("share", fraction * col("documents")).filter("share > 0")
    size_bucket = floor(log2("size"))
    cumulative = running_total(shares, ["key"], [desc("size")], -size_bucket, "share")
    inclusive, exclusive = (
        expr(f"({total} + {_RATE_SCALE // 2}) div {_RATE_SCALE}")
        for total in ("running", "running - share")
    )
    return cumulative.select(
        *_CELL_KEYS, "documents", (inclusive - exclusive).alias("quota")
    ).filter("quota > 0")


def _cuts(doc_sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find each cell's ``cut``: the hash threshold whose document count best matches the quota."""
    hash_counts = (
        split_join(doc_sizes, quotas, _CELL_KEYS, "documents")
        .groupBy(*quotas.columns, "draw")
        .count()
    )
    cumulative = running_total(hash_counts, _CELL_KEYS, ["draw"], None, "count")
    selected = cumulative.filter("running - count / 2 <= quota")
    return selected.groupBy(*_CELL_KEYS, "documents").agg(F.max("draw").alias("cut"))
