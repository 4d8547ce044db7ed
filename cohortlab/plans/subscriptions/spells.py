"""Plan spells: the intervals between an entity's consecutive plan confirmations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, datediff, lit

from cohortlab.functions.columns import all_not_null
from cohortlab.functions.dates import MS_PER_DAY
from cohortlab.operators.joins import interval_join
from cohortlab.periods import Day, DayRange, parse_day
from cohortlab.plans import facts
from cohortlab.sources.warehouse import Warehouse
from cohortlab.sources.workspace import materialize

MIN_SPELL_DAYS = 2


def build_spells(
    confirmations: DataFrame, min_days: int, closing_day: Day | None = None
) -> DataFrame:
    """Build spells lasting at least ``min_days``. Reconfirming the same plan starts a new spell.

    An entity's last spell is open-ended: it is closed on ``closing_day`` if given, else dropped.
    """
    end_day = col("next.day")
    end_ms = col("next.epoch_ms")
    if closing_day is not None:
        closing_day = parse_day(closing_day)
        closing_ms = ((closing_day - date(1970, 1, 1)).days + 1) * MS_PER_DAY - 1
        end_day = coalesce(end_day, lit(closing_day))
        end_ms = coalesce(end_ms, lit(closing_ms))
    all_spells = facts.with_next_event(
        confirmations, ["plan", "day", "epoch_ms"]
    ).select(
        col("event_id").alias("start_event_id"),
        "entity_id",
        "city",
        "plan",
        col("next.plan").alias("next_plan"),
        col("day").alias("start_day"),
        end_day.alias("end_day"),
        datediff(end_day, "day").alias("spell_days"),
        col("epoch_ms").alias("start_ms"),
        end_ms.alias("end_ms"),
    )
    return all_spells.filter(col("spell_days") >= min_days)


def plan_spells(
    spark: SparkSession,
    data_dir: str,
    *,
    min_days: int = MIN_SPELL_DAYS,
    closing_day: Day | None = None,
    ended_from: Day | None = None,
) -> DataFrame:
    """Return each entity's plan spells with their duration and the next confirmed plan.

    Spells shorter than ``min_days`` count as trials: they end the previous spell but are excluded.
    """
    spells = build_spells(
        facts.read_plan_confirmations(Warehouse(spark, data_dir)), min_days, closing_day
    )
    return spells.filter(DayRange(ended_from).contains("end_day"))


def orders_per_spell(
    spark: SparkSession,
    data_dir: str,
    *,
    min_days: int = MIN_SPELL_DAYS,
    closing_day: Day | None = None,
) -> DataFrame:
    """Count the orders completed during each plan spell, omitting spells with no orders.

    Bounds are inclusive: an order completed at a confirmation's timestamp counts for both spells.
    """
    warehouse = Warehouse(spark, data_dir)
    spells = materialize(
        build_spells(facts.read_plan_confirmations(warehouse), min_days, closing_day)
    )
    intervals = spells.select("start_event_id", "entity_id", "start_ms", "end_ms")
    completed_orders = (
        facts.read_orders(warehouse)
        .filter(all_not_null("entity_id", "completed_ms"))
        .select("order_id", "entity_id", "completed_ms")
        .distinct()
    )
    spell_orders = interval_join(
        intervals, completed_orders, "entity_id", "start_ms", "end_ms", "completed_ms"
    )
    order_counts = spell_orders.groupBy("start_event_id").agg(
        count("*").alias("orders")
    )
    return spells.join(order_counts, "start_event_id").drop("start_ms", "end_ms")
