"""Bin-pack token pieces into training sequences, heuristically minimising the sequence count.

Spark computes a histogram of piece lengths over the whole corpus. An island-model grouping genetic
algorithm, with one island per task, evolves packings of this histogram. After each epoch, a shuffle
migrates every island's elite to the next island. The best packing defines slots for each length,
and the n-th piece of a length is assigned to its n-th slot. The corpus is therefore packed
globally, although each task sees only its own pieces.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from itertools import groupby
from random import Random

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cohortlab.functions.columns import nested_lit
from cohortlab.llm.evolution import Packing, BinPackingProblem, cost
from cohortlab.operators.joins import salt_count
from cohortlab.operators.ordering import number_rows
from cohortlab.sources.workspace import materialize

_PLACEMENT_FIELDS = (
    "length",
    "first_rank",
    "end_rank",
    "each",
    "first_sequence",
    "first_offset",
)


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int = 1_024,
    identity: Sequence[str] = (),
    islands: int = 4,
    epochs: int = 3,
    population: int = 6,
    generations: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and a contiguous ``offset`` in that sequence.

    Raises ``ValueError`` if any ``length`` is null or outside 1 to ``capacity``. Every row is
    packed, including duplicates, and results are deterministic. Other columns pass through and are
    shuffled once; existing columns with the two output names are replaced. The result never uses
    more sequences than best-fit decreasing over all pieces, and empty input gives none. Pieces of
    equal length are ordered by a hash of their ``identity`` columns (all columns by default).
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    length = when(col("length").between(1, capacity), col("length").cast("long"))
    counts = dict(pieces.groupBy(length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    spark = pieces.sparkSession
    problem = BinPackingProblem(counts, capacity)
    plan = run_island_model(
        spark, problem, islands, epochs, population, generations, seed
    )

    rows = pieces.select(length.alias("length"), struct("*").alias("piece"))
    row_hash = xxhash64(
        *(col("piece")[name] for name in identity or pieces.columns), lit(seed)
    )
    rows = rows.withColumns(
        {
            "draw": row_hash,
            "lot": pmod(row_hash, _bucket_count(problem, salt_count(rows))),
        }
    )
    ranked = number_rows(rows, ["length"], ["lot", "draw"], col("lot"), "rank")
    return (
        ranked.join(broadcast(_build_placements(spark, plan)), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .select(
            "piece.*",
            expr("first_sequence + (rank - first_rank) div each").alias("sequence_id"),
            expr("first_offset + (rank - first_rank) % each * length").alias("offset"),
        )
    )


def assemble_sequences(
    packed: DataFrame, capacity: int | None = None, **array_columns: str
) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids``, ``doc_ids`` and ``offsets``.

    ``array_columns`` maps extra output names to piece columns to collect into arrays. If
    ``capacity`` is given, pieces that fill a whole sequence skip the shuffle, at the cost of
    reading ``packed`` twice.
    """
    array_columns = {"doc_ids": "doc_id", "offsets": "offset", **array_columns}
    piece = struct(*dict.fromkeys(["offset", *array_columns.values(), "ids"]))
    is_full = col("length") == capacity if capacity else lit(False)
    grouped = (
        packed.filter(~is_full)
        .groupBy("sequence_id")
        .agg(sort_array(collect_list(piece)))
    )
    full_pieces = packed.filter(is_full).select(
        "sequence_id", array(piece).alias("pieces")
    )
    return full_pieces.union(grouped).select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        *(col("pieces")[column].alias(name) for name, column in array_columns.items()),
    )


def run_island_model(
    spark: SparkSession,
    problem: BinPackingProblem,
    islands: int,
    epochs: int,
    population: int,
    generations: int,
    seed: int,
) -> Packing:
    """Evolve a ring of islands for ``epochs`` of ``generations`` each; return the best packing."""
    if min(islands, epochs, population) < 1:
        raise ValueError("islands, epochs and population must be at least 1")

    def evolve_island(rows: pa.Table) -> pa.Table:
        island = rows["island"][0].as_py()
        epoch = rows["epoch"][0].as_py()
        rng = Random(f"{seed} {island} {epoch}")
        individuals = [_read(text) for text in rows["packing"].drop_null().to_pylist()]
        individuals = individuals or problem.founders(population, rng)
        elite, *others = problem.evolve(individuals, population, generations, rng)
        destinations, packings = [island], [elite]
        if epoch < epochs - 1:
            destinations += [(island + 1) % islands] + [island] * len(others)
            packings += [elite, *others]
        serialized = [json.dumps(list(packing.items())) for packing in packings]
        return pa.table(
            {"island": pa.array(destinations, pa.int32()), "packing": serialized}
        )

    state = spark.range(islands, numPartitions=1).selectExpr(
        "int(id) AS island", "string(NULL) AS packing"
    )
    for epoch in range(epochs):
        partitioned = state.withColumn("epoch", lit(epoch)).repartitionById(
            islands, "island"
        )
        state = partitioned.groupBy("island").applyInArrow(
            evolve_island, "island int, packing string"
        )
    return min((_read(row["packing"]) for row in sorted(state.collect())), key=cost)


def _bucket_count(problem: BinPackingProblem, total_buckets: int) -> Column:
    """Return the salt bucket count for a row's length, proportional to that length's frequency."""
    total_pieces = sum(problem.pieces.values()) or 1
    buckets = [
        problem.pieces.get(n, 0) * total_buckets // total_pieces + 1
        for n in range(problem.capacity + 1)
    ]
    return nested_lit(buckets, "array<int>")[col("length").cast("int")]


def _read(text: str) -> Packing:
    return {tuple(lengths): count for lengths, count in json.loads(text)}


def _build_placements(spark: SparkSession, plan: Packing) -> DataFrame:
    """Build a lookup table of the rank range assigned to each length in each bin pattern.

    Best fit splits only a few bin patterns per length, so the table size is bounded by the capacity
    and the number of generations, regardless of corpus size.
    """
    placements = []
    assigned = Counter()
    sequence_id = 0
    for lengths, count in sorted(plan.items()):
        offset = 0
        for length, run in groupby(lengths):
            per_bin = len(list(run))
            first_rank = assigned[length] + 1
            placement = (
                length,
                first_rank,
                first_rank + per_bin * count,
                per_bin,
                sequence_id,
                offset,
            )
            placements.append(dict(zip(_PLACEMENT_FIELDS, placement, strict=True)))
            assigned[length] += per_bin * count
            offset += per_bin * length
        sequence_id += count
    fields = ", ".join(f"{field}: long" for field in _PLACEMENT_FIELDS)
    rows = inline(nested_lit(placements, f"array<struct<{fields}>>"))
    return spark.range(1, numPartitions=1).select(rows)
