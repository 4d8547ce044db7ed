"""Per-filter removal counts for every filter order, using path counting on the subset lattice.

A *state* is the set of filters applied so far and an *edge* applies one more, so a filter order is
a path from the empty state to the full state. The rows an edge removes are path-independent.
A forward pass counts the paths into each state and a backward pass counts the paths out of it;
their product is the number of orders through an edge. Removals weighted by that product sum to a
filter's Shapley value, and the counts for any step of any order come from the matching edge.

The corpus is aggregated once, to counts per group (``part``) and set of failed filters. All later
steps run on those counts in Spark, so high-cardinality and heavily skewed groups are supported.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, concat_ws, explode, inline, lit, when

from cohortlab.functions.columns import ColumnOrName, as_column, nested_lit
from cohortlab.functions.numeric import total

# With n filters, each group has n * 2 ** (n - 1) edges and n * n! steps.
MAX_FILTERS = 8


def count_paths(num_filters: int) -> tuple[list[int], list[int]]:
    """Count the paths into and out of each state, indexed by the state's bitmask."""
    states = range(1 << num_filters)
    bits = [1 << index for index in range(num_filters)]
    paths_in = [1] * len(states)
    paths_out = [1] * len(states)
    for state in states[1:]:
        paths_in[state] = sum(paths_in[state ^ bit] for bit in bits if state & bit)
    for state in reversed(states[:-1]):
        paths_out[state] = sum(
            paths_out[state | bit] for bit in bits if not state & bit
        )
    return paths_in, paths_out


@dataclass(frozen=True)
class FilterAudit:
    """Audit result: the lattice ``edges`` with their counts per group, and the filter ``names``."""

    edges: DataFrame
    names: Sequence[str]

    def shapley_values(self) -> DataFrame:
        """Return ``mean_removed``, the mean removals over all orders, per ``part`` and ``filter``.

        Within a group, these values sum to the total removed by all filters.
        """
        num_orders = count_paths(len(self.names))[0][-1]
        mean_removed = (col("shapley") / num_orders).alias("mean_removed")
        return self.edges.filter("state = 0").select(
            "part", "filter", mean_removed, "unique_fails"
        )

    def steps(self, sep: str = "") -> DataFrame:
        """Return counts per ``part``, ``filter_order`` and ``step`` (1-based), including zeros.

        Each order is formatted as its filter names joined by ``sep``.
        """
        full_mask = (1 << len(self.names)) - 1
        subsets = (
            [name for index, name in enumerate(self.names) if state >> index & 1]
            for state in range(full_mask + 1)
        )
        order_labels = [
            [sep.join(order) or None for order in permutations(subset)]
            for subset in subsets
        ]
        orders_by_state = nested_lit(order_labels, "array<array<string>>")
        remaining_mask = full_mask - col("state") - col("bit")
        return (
            self.edges.withColumn("_head", explode(orders_by_state[col("state")]))
            .withColumn("_tail", explode(orders_by_state[remaining_mask]))
            .select(
                "part",
                concat_ws(sep, "_head", "filter", "_tail").alias("filter_order"),
                (bit_count("state") + 1).alias("step"),
                *self.edges.drop("part", "state", "bit", "filter").columns,
            )
        )


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Column],
    *,
    part: ColumnOrName = "source",
    losses: Mapping[str, Column] | None = None,
    weight: ColumnOrName | None = None,
) -> FilterAudit:
    """Measure each filter's effect per ``part``. ``filters`` maps names to failure predicates.

    Each step reports ``kept`` (rows remaining), ``removed`` (rows it drops), ``redundant`` (rows
    failing its filter but dropped earlier), ``unique_fails`` (rows failing only its filter), the
    removed rows matching each predicate in ``losses``, and ``shapley`` (its filter's removals
    summed over all orders).

    Null predicates are treated as false, and a null ``part`` forms its own group. Every row,
    including duplicates, counts once or by its ``weight``. Unreferenced columns are ignored
    regardless of name, and empty input produces no groups. Document text is never shuffled.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"an audit takes from 1 to {MAX_FILTERS} filters, not {len(filters)}"
        )
    losses, row_weight = losses or {}, lit(1) if weight is None else as_column(weight)
    bits = {name: 1 << index for index, name in enumerate(filters)}
    failure_mask = sum(
        when(filters[name], bit).otherwise(0) for name, bit in bits.items()
    )
    counts = docs.groupBy(
        as_column(part).alias("part"), failure_mask.alias("failed")
    ).agg(
        total(row_weight).alias("rows"),
        *(
            total(when(predicate, row_weight)).alias(name)
            for name, predicate in losses.items()
        ),
    )

    paths_in, paths_out = count_paths(len(filters))
    lattice = [
        {
            "state": state,
            "bit": bit,
            "filter": name,
            "orders": num_paths * paths_out[state | bit],
        }
        for state, num_paths in enumerate(paths_in)
        for name, bit in bits.items()
        if not state & bit
    ]
    edge_array = nested_lit(
        lattice, "array<struct<state: int, bit: int, filter: string, orders: long>>"
    )
    failed = col("failed")
    passes_prior = failed.bitwiseAND(col("state")) == 0
    fails_current = failed.bitwiseAND(col("bit")) != 0
    outcomes = {
        "kept": passes_prior & ~fails_current,
        "removed": passes_prior & fails_current,
        "redundant": ~passes_prior & fails_current,
        "unique_fails": failed == col("bit"),
    }
    shapley = F.sum(col("orders") * col("removed")).over(
        Window.partitionBy("part", "filter")
    )
    edges = (
        counts.select("*", inline(edge_array))
        .groupBy("part", *lattice[0])
        .agg(
            *(
                total(when(predicate, col("rows"))).alias(name)
                for name, predicate in outcomes.items()
            ),
            *(
                total(when(outcomes["removed"], col(name))).alias(name)
                for name in losses
            ),
        )
    )
    return FilterAudit(
        edges.withColumn("shapley", shapley).drop("orders"), list(filters)
    )
