"""Shared business definitions and readers for the warehouse tables.

All readers lowercase ``city``. Duplicate rows are retained unless a reader states otherwise,
because some metrics count them and others do not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, lower

from cohortlab.functions.columns import is_true, all_not_null
from cohortlab.functions.labels import equals_ignore_case, recode
from cohortlab.functions.payloads import json_string_fields
from cohortlab.operators.ordering import with_next
from cohortlab.operators.reshape import union_all, value_counts
from cohortlab.periods import ALL_DAYS, DayRange
from cohortlab.sources.warehouse import Warehouse

ENTITY = ["entity_id"]
ENTITY_DAY = ["entity_id", "day"]

# Timestamps are not unique, so the event ID is the sort tiebreaker.
BY_TIME = ["epoch_ms", "event_id"]
BY_DAY_AND_TIME = ["day", *BY_TIME]

# Maps service categories to service groups. Unlisted categories have no group.
SERVICE_GROUPS = {
    "bike": "passenger",
    "auto": "passenger",
    "cab": "passenger",
    "delivery": "delivery",
    "courier": "delivery",
}

# The login status codes that count as working time.
IDLE_STATUSES = ("2", "3")
RIDE_STATUSES = ("6", "7", "8", "10")

PAYMENT_SCREENS = ("pay_a", "pay_b", "pay_c")
ACCEPT_TYPES = ("accepted", "auto_accepted")


def normalize_city(df: DataFrame) -> DataFrame:
    """Normalize ``city`` to lowercase."""
    return df.withColumn("city", lower("city"))


def read_events(
    warehouse: Warehouse,
    *kinds: str,
    days: DayRange = ALL_DAYS,
    props: Sequence[str] = (),
    logged_out: bool = False,
) -> DataFrame:
    """Read the app event log and apply ``select_events``."""
    events = warehouse.table("app_events", days)
    return select_events(events, *kinds, props=props, logged_out=logged_out)


def clip_to_log_range(
    warehouse: Warehouse, days: DayRange = ALL_DAYS
) -> DayRange | None:
    """Intersect ``days`` with the app event log's date range; return None if there is no overlap."""
    min_day, max_day = (
        warehouse.table("app_events").agg(F.min("day"), F.max("day")).first()
    )
    return min_day and days.overlap(DayRange(min_day, max_day))


def select_events(
    events: DataFrame, *kinds: str, props: Sequence[str] = (), logged_out: bool = False
) -> DataFrame:
    """Filter app events by kind and extract each payload key in ``props`` as a string column.

    Events with a null ``entity_id`` are kept only if ``logged_out`` is set. ``events`` may be a
    streaming DataFrame.
    """
    filtered = normalize_city(events.filter(col("kind").isin(*kinds)))
    if not logged_out:
        filtered = filtered.filter(all_not_null("entity_id"))
    if not props:
        return filtered
    # Use a generator: a filter pushed below a plain projection would reparse the JSON for each key.
    return filtered.select(
        "*", inline(array(json_string_fields("props", *props)))
    ).drop("props")


def with_next_event(events: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Deduplicate events and add ``next``, holding ``value_cols`` from the entity's next event."""
    return with_next(events.distinct(), ENTITY, BY_TIME, None, value_cols)


def read_plan_confirmations(
    warehouse: Warehouse, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Read pay plan confirmation events, with ``plan`` lowercased."""
    confirmations = read_events(warehouse, "plan_confirmed", days=days, props=["plan"])
    return confirmations.select(
        "entity_id", *BY_DAY_AND_TIME, "city", lower("plan").alias("plan")
    )


def read_dispatches(warehouse: Warehouse, days: DayRange = ALL_DAYS) -> DataFrame:
    """Read dispatch events, which record the outcome of each order sent to an entity."""
    return normalize_city(warehouse.table("dispatch_events", days))


def read_orders(
    warehouse: Warehouse, days: DayRange = ALL_DAYS, status: str = "completed"
) -> DataFrame:
    """Read orders with the given final ``status``."""
    return normalize_city(
        warehouse.table("order_facts", days).filter(col("status") == status)
    )


def read_valid_orders(warehouse: Warehouse, days: DayRange = ALL_DAYS) -> DataFrame:
    """Read completed, non-fraud orders that have an entity. A null fraud flag counts as false."""
    return read_orders(warehouse, days).filter(
        all_not_null("entity_id") & ~is_true("is_fraud")
    )


def count_orders(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Count distinct orders per key."""
    return value_counts(df.select("order_id", *keys).distinct(), keys, output_col)


def read_services(warehouse: Warehouse) -> DataFrame:
    """Read deduplicated services, with ``category`` lowercased and ``service_group`` added."""
    services = normalize_city(warehouse.table("service_dim")).withColumn(
        "category", lower("category")
    )
    return services.distinct().withColumn(
        "service_group", recode("category", SERVICE_GROUPS)
    )


def read_working_time(warehouse: Warehouse, days: DayRange = ALL_DAYS) -> DataFrame:
    """Read idle and on-ride login slices, with their duration as ``working_ms``."""
    slices = warehouse.table("login_slices", days)
    working_slices = slices.filter(col("status").isin(*IDLE_STATUSES, *RIDE_STATUSES))
    return working_slices.select(*ENTITY_DAY, col("duration_ms").alias("working_ms"))


def read_finance_lines(warehouse: Warehouse, days: DayRange = ALL_DAYS) -> DataFrame:
    """Read finance line items per entity, day and city. Corrections are separate rows."""
    return normalize_city(warehouse.table("earnings_daily", days))


def net_earnings(plan_fee: str = "spread_plan_fee") -> Column:
    """Return the net earnings of a finance line item, or null if any component is null."""
    deductions = col("take") + col("tax") + col(plan_fee)
    return col("gross") + col("total_incentives") - deductions


def cast_money(amount: Column) -> Column:
    """Cast an amount to the standard decimal type used in reports."""
    return amount.cast("decimal(22,2)")


def owned_by_entity() -> Column:
    """Return whether a ledger row belongs to an entity. Customer IDs may collide with entity IDs."""
    return equals_ignore_case("owner_type", "driver")


def read_order_payments(warehouse: Warehouse, days: DayRange = ALL_DAYS) -> DataFrame:
    """Read successful order payments from the ledger, for all owner types."""
    ledger = warehouse.table("ledger_txns", days)
    return ledger.filter((col("txn_type") == "order") & (col("status") == "success"))


def filter_purchase_payments(ledger: DataFrame) -> DataFrame:
    """Filter the ledger to subscription payments made by entities, regardless of status."""
    return ledger.filter(
        (col("txn_type") == "subscription_purchase") & owned_by_entity()
    )


def read_stage_events(
    warehouse: Warehouse, days: DayRange = ALL_DAYS, require_order: bool = False
) -> DataFrame:
    """Read activity events with their funnel ``stage``: opened, online, offered, accepted, ordered.

    ``require_order`` excludes dispatch events with a null ``order_id``.
    """
    app_stages = {"app_open": "opened", "online": "online"}
    offers = read_dispatches(warehouse, days).filter(
        col("event_type").isin("offered", "accepted")
    )
    sources = [
        (read_events(warehouse, *app_stages, days=days), recode("kind", app_stages)),
        (
            offers.filter(all_not_null("order_id")) if require_order else offers,
            col("event_type"),
        ),
        (
            read_orders(warehouse, days).filter(all_not_null("entity_id")),
            lit("ordered"),
        ),
    ]
    return union_all(
        df.select(*ENTITY_DAY, "city", stage.alias("stage")) for df, stage in sources
    )
