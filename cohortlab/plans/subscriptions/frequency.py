"""Purchase frequency and overlap between plans. Plans are identified by price."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    element_at,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
)

from cohortlab.functions.columns import all_of
from cohortlab.operators.joins import semi_join
from cohortlab.operators.quantiles import describe
from cohortlab.operators.reshape import (
    crosstab,
    merge_by_key,
    union_with_label,
    value_counts,
)
from cohortlab.operators.splits import TEST
from cohortlab.periods import Day, DayRange, Days
from cohortlab.plans import cohorts
from cohortlab.plans.facts import ENTITY, ENTITY_DAY
from cohortlab.plans.subscriptions.purchases import read_paid_purchases
from cohortlab.sources.output import Output
from cohortlab.sources.warehouse import Warehouse
from cohortlab.sources.workspace import materialize

FREQUENCY_GRAINS = {
    "entity": ENTITY,
    "entity_day": ENTITY_DAY,
    "entity_day_price": [*ENTITY_DAY, "amount"],
}

_PAIR = ["amount_a", "amount_b"]


def _has_price(price: float) -> Column:
    return col("amount") == lit(Decimal(str(price)))


def _count_daily_purchases_by_price(warehouse: Warehouse, days: DayRange) -> DataFrame:
    """Count paid purchases per entity, day and price, as column ``n``."""
    return value_counts(
        read_paid_purchases(warehouse, days), [*ENTITY_DAY, "amount"], "n"
    )


def _build_price_baskets(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect the sorted distinct ``prices`` per key, keeping keys with more than one price."""
    baskets = counts.groupBy(*keys).agg(
        sort_array(collect_set("amount")).alias("prices")
    )
    return baskets.filter(size("prices") > 1)


def _generate_price_pairs(baskets: DataFrame, passthrough_col: str) -> DataFrame:
    """Generate all price pairs per basket, salting first to spread large baskets across tasks.

    Each basket is replicated to sqrt(size) salt buckets, so replication costs no more than
    generating one bucket's pairs. Pairs are assigned to buckets round-robin by their lower price.
    """
    basket_size = size("prices")
    num_buckets = sqrt(basket_size).cast("int")
    salted = baskets.select(
        passthrough_col, "prices", explode(sequence(lit(1), num_buckets)).alias("lot")
    )
    repartitioned = salted.repartition("prices", "lot", passthrough_col)
    return repartitioned.withColumn(
        "place", explode(sequence("lot", basket_size, num_buckets))
    ).select(
        element_at("prices", col("place")).alias("amount_a"),
        explode(F.slice("prices", col("place") + 1, basket_size)).alias("amount_b"),
        passthrough_col,
    )


def plan_overlap(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """For each price pair, count the entities that paid both at any time and on the same day.

    To avoid a self-join, purchases are aggregated into sets of distinct prices. No single set
    generates more pairs than there are rows in the result.
    """
    counts = materialize(
        _count_daily_purchases_by_price(
            Warehouse(spark, data_dir), DayRange(start, end)
        )
    )
    basket_counts = value_counts(
        _build_price_baskets(counts, ENTITY), ["prices"], "both_ever"
    )
    daily_baskets = (
        _build_price_baskets(counts, ENTITY_DAY)
        .select("entity_id", "prices")
        .distinct()
    )
    same_day_counts = value_counts(
        _generate_price_pairs(daily_baskets, "entity_id").distinct(),
        _PAIR,
        "both_same_day",
    )
    overlap = merge_by_key(
        [_generate_price_pairs(basket_counts, "both_ever"), same_day_counts], _PAIR
    )
    return overlap.fillna(0, ["both_same_day"])


def purchase_frequency_crosstab(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Cross-tabulate entity-days by purchase and distinct price counts, including zero cells."""
    daily_counts = (
        _count_daily_purchases_by_price(
            Warehouse(spark, data_dir), DayRange(start, end)
        )
        .groupBy(ENTITY_DAY)
        .agg(count("*").alias("distinct_prices"), F.sum("n").alias("purchases"))
    )
    cells = materialize(
        value_counts(daily_counts, ["distinct_prices", "purchases"], "entity_days")
    )
    return crosstab(cells, "purchases", "distinct_prices", "entity_days").select(
        *cells.columns
    )


def purchase_frequency_deciles(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Summarise the purchase count distribution per entity, entity-day and entity-day-price."""
    counts = materialize(
        _count_daily_purchases_by_price(
            Warehouse(spark, data_dir), DayRange(start, end)
        )
    )
    counts_by_grain = {
        grain: counts.groupBy(*keys).agg(F.sum("n").alias("n")).select("n")
        for grain, keys in FREQUENCY_GRAINS.items()
    }
    renames = {
        "count": "units",
        **{stat: f"{stat}_n" for stat in ("mean", "stddev", "min", "max")},
    }
    summary = describe(
        union_with_label(counts_by_grain, "grain"), "n", range(10, 100, 10), ["grain"]
    )
    return summary.withColumnsRenamed(renames)


def prices_tried_by_arm(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: str = cohorts.LOW_PRICE,
    days: Days = cohorts.LOW_PRICE_POST,
) -> DataFrame:
    """Count buyers in each arm by the number of distinct prices they paid."""
    warehouse = Warehouse(spark, data_dir)
    purchases = read_paid_purchases(warehouse, DayRange.of(days))
    price_counts = purchases.groupBy(ENTITY).agg(
        count_distinct("amount").alias("distinct_prices")
    )
    members = cohorts.get_members(warehouse, experiment)
    return value_counts(
        price_counts.join(members, ENTITY), ["arm", "distinct_prices"], "buyers"
    )


def buyers_of_both_plans(
    spark: SparkSession,
    data_dir: str,
    *,
    prices: tuple[float, float] = (3, 11),
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Return the entities that paid both ``prices``, as a drill-down of a ``plan_overlap`` row."""
    purchases = read_paid_purchases(Warehouse(spark, data_dir), DayRange(start, end))
    paid_both = all_of(bool_or(_has_price(price)) for price in prices)
    return (
        purchases.groupBy(ENTITY)
        .agg(paid_both.alias("both"))
        .filter(col("both"))
        .select(ENTITY)
    )


def repeat_buyers_export(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: str = cohorts.LOW_PRICE,
    arm: str = TEST,
    price: float = 3,
    since: Day | None = cohorts.LOW_PRICE_PRE.start,
    segment_runs: Days = ("2025-04-10", "2025-04-27"),
    out_dir: str | None = None,
) -> DataFrame:
    """Export arm members who paid ``price`` more than once as a ``call_list`` for interviews."""
    warehouse = Warehouse(spark, data_dir)
    purchases_at_price = read_paid_purchases(warehouse, DayRange(since)).filter(
        _has_price(price)
    )
    repeat_buyers = value_counts(purchases_at_price, ENTITY, "purchases").filter(
        "purchases > 1"
    )
    arm_members = cohorts.get_members(warehouse, experiment).filter(col("arm") == arm)
    segments = cohorts.get_latest_segments(warehouse, DayRange.of(segment_runs))
    call_list = materialize(
        semi_join(repeat_buyers, arm_members, ENTITY)
        .join(cohorts.read_contacts(warehouse), ENTITY)
        .join(segments.select("entity_id", "gig_segment"), ENTITY, "left")
    )
    Output(spark, "repeat_buyers_export", out_dir).export(call_list, "call_list")
    return call_list
