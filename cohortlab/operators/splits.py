"""Random test/control splits with exact sizes.

Units are assigned in the order of a seeded hash of their id. Assignment therefore depends only on
the seed and the population, and is unaffected by row order, partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    desc,
    expr,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from cohortlab.operators.joins import salted_join, split_join, with_group_size
from cohortlab.operators.ordering import number_rows, running_total
from cohortlab.operators.reshape import value_counts
from cohortlab.sources.workspace import materialize

TEST, CONTROL = "test", "control"
ARMS = (TEST, CONTROL)

# The leading bits of the hash split each stratum into 4,096 chunks of roughly equal size.
_CHUNK_BITS = 12


def check_fraction(fraction: float) -> Decimal:
    """Validate that ``fraction`` is in [0, 1] and return it as a Decimal without float error."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a fraction must lie from 0 to 1, not {fraction}")
    return Decimal(str(fraction))


def _assign_arms(
    df: DataFrame, unit: str, strata: Sequence[str], seed: int, test_size: Column
) -> DataFrame:
    """Add ``arm``, assigning each stratum's first ``test_size`` units by seeded hash to test."""
    unit_hash = xxhash64(lit(seed).cast("long"), unit)
    ranked = running_total(
        df, strata, [unit_hash, unit], shiftright(unit_hash, 64 - _CHUNK_BITS), lit(1)
    )
    arm = when(col("running") <= test_size, TEST).otherwise(CONTROL)
    return ranked.select(*df.columns, arm.alias("arm"))


def split_each_stratum(
    df: DataFrame, unit: str, strata: Sequence[str], test_fraction: float, seed: int
) -> DataFrame:
    """Add ``arm``, with ``test_fraction`` * n test units per stratum of n, rounded half to even."""
    test_size = bround(col("group_total") * lit(check_fraction(test_fraction)), 0)
    return _assign_arms(df, unit, strata, seed, test_size)


def split_proportionally(
    df: DataFrame, unit: str, strata: Sequence[str], control_fraction: float, seed: int
) -> DataFrame:
    """Add ``arm``, assigning ``control_fraction`` of all units to control, rounded up.

    Test units are allocated by the largest remainder method: each stratum gets the floor of its
    share, and the remaining units go to the largest remainders, with ties broken by a seeded hash.
    """
    test_fraction = 1 - check_fraction(control_fraction)
    stratified = df.withColumn("_stratum", struct(*strata))
    sizes = materialize(value_counts(stratified, ["_stratum"], "_size"))
    num_units = sizes.agg(F.sum("_size")).first()[0] or 1
    test_size = math.floor(test_fraction * num_units)

    numerator = f"CAST(_size AS decimal(18,0)) * {test_size}"
    shares = sizes.withColumns(
        {
            "_whole": expr(f"{numerator} DIV {num_units}"),
            "_rest": expr(f"{numerator} % {num_units}"),
        }
    )
    order = [desc("_rest"), xxhash64(lit(seed), "_stratum"), "_stratum"]
    ranked = number_rows(shares, [], order, -col("_rest"), "_turn")
    unallocated = test_size - shares.agg(F.sum("_whole")).scalar()
    quota = col("_whole") + (col("_turn") <= unallocated).cast("int")
    quotas = materialize(ranked.select("_stratum", quota.alias("_quota")))
    with_quota = salted_join(stratified, quotas, ["_stratum"], spread_by=unit).drop(
        "_stratum"
    )
    return _assign_arms(with_quota, unit, strata, seed, col("_quota")).drop("_quota")


def drop_rare_strata(
    df: DataFrame, unit: str, strata: Sequence[str], min_size: int = 2
) -> DataFrame:
    """Drop strata with fewer than ``min_size`` units, which are too small to split."""
    with_size = with_group_size(df, strata, unit, "_size")
    return with_size.filter(col("_size") >= min_size).drop("_size")


def with_category_code(df: DataFrame, label: str, name: str) -> DataFrame:
    """Ordinal-encode ``label`` as its 0-based index in sorted order, or -1 for null."""
    label_counts = value_counts(df.filter(col(label).isNotNull()), [label], "_holders")
    codes = materialize(number_rows(label_counts, [], [label], None, name))
    encoded = split_join(df, codes, [label], "_holders", "left").drop("_holders")
    return encoded.withColumn(name, coalesce(col(name) - 1, lit(-1)))
