"""Feature blocks for the daily mart.

Each block aggregates one source to one row per entity and day, so joining blocks causes no fan-out.
The blocks are also co-partitioned, so the joins need no additional shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lower, when

from cohortlab.functions.columns import is_true, all_not_null
from cohortlab.functions.dates import MS_PER_HOUR
from cohortlab.functions.dayparts import (
    agg_by_daypart,
    parse_hour,
    count_daypart_bitmasks,
    daypart,
    daypart_bitmask,
)
from cohortlab.functions.labels import contains_ignore_case, recode
from cohortlab.functions.numeric import zero_if_null, safe_divide, to_number, total
from cohortlab.functions.payloads import first_json_number, json_number
from cohortlab.operators.joins import semi_join
from cohortlab.periods import DayRange
from cohortlab.plans import facts
from cohortlab.plans.facts import ENTITY_DAY
from cohortlab.sources.warehouse import Warehouse

# Maps each output column to the app event kind it counts.
APP_COUNTS = {"opens": "app_open", "onlines": "online", "offlines": "offline"}

RELIABILITY_RANKS = {"unrated": -1, "low": 1, "mid": 2, "high": 3}

# Suspension reasons: quality campaign codes, and keywords that indicate a severe offence.
QUALITY_REASONS = ("off_app_ride", "abandoned_rides")
SEVERE_WORDS = ("rash", "harass", "abuse", "assault", "drunk")

LOW_BALANCE = -200

_HOUR_S = 3_600
_DAY_S = 86_400


def _conditional_counts(conditions: dict[str, Column]) -> list[Column]:
    return [count_if(condition).alias(name) for name, condition in conditions.items()]


def build_app_block(
    warehouse: Warehouse, days: DayRange, by: Sequence[str] = ()
) -> DataFrame:
    """Count open, online and offline events in total and by daypart. ``by`` adds grouping keys."""
    events = facts.read_events(warehouse, *APP_COUNTS.values(), days=days)
    counts = (
        expr
        for name, kind in APP_COUNTS.items()
        for expr in agg_by_daypart(name, count_if, col("kind") == kind)
    )
    return (
        events.withColumn("daypart", daypart("hour"))
        .groupBy(*ENTITY_DAY, *by)
        .agg(*counts)
    )


def read_active_service_dispatches(warehouse: Warehouse, days: DayRange) -> DataFrame:
    """Read dispatch events for services active in the event's city, adding ``service_group``."""
    services = (
        facts.read_services(warehouse)
        .filter("active")
        .select("service_id", "city", "service_group")
    )
    return facts.read_dispatches(warehouse, days).join(services, ["service_id", "city"])


def dispatch_block(warehouse: Warehouse, days: DayRange) -> DataFrame:
    """Aggregate first offer and accept times per service group, and passenger offer outcomes."""
    dispatches = read_active_service_dispatches(warehouse, days).withColumn(
        "daypart", daypart("hour")
    )
    event_type = col("event_type")
    group = col("service_group")
    is_passenger_order = (group == "passenger") & all_not_null("order_id")
    outcome = col("outcome")

    first_timestamps = (
        F.min(when((group == name) & (event_type == kind), col("epoch_ms"))).alias(
            f"first_{name}_{stage}_ms"
        )
        for name in ("passenger", "delivery")
        for stage, kind in (("offer", "offered"), ("accept", "accepted"))
    )
    is_passenger_offer = (group == "passenger") & (event_type == "offered")
    distances = {
        f"{leg}_m": when(is_passenger_offer, json_number(f"{leg}_json", "value"))
        for leg in ("pickup", "trip")
    }
    failure_types = ("busy", "unreachable", "offer_failed", "accept_failed")
    event_stats = (
        dispatches.withColumns(
            {"outcome": when(is_passenger_order, event_type), **distances}
        )
        .groupBy(ENTITY_DAY)
        .agg(
            *first_timestamps,
            *agg_by_daypart("offers", count_if, outcome == "offered"),
            *agg_by_daypart("accepts", count_if, outcome.isin(*facts.ACCEPT_TYPES)),
            *_conditional_counts({name: outcome == name for name in failure_types}),
            *(avg(name).alias(f"mean_{name}") for name in distances),
        )
    )

    order_counts = _count_distinct_orders(dispatches.filter(is_passenger_order))
    count_cols = order_counts.columns[len(ENTITY_DAY) :]
    insert_at = event_stats.columns.index(failure_types[0])
    joined = event_stats.join(order_counts, ENTITY_DAY, "left").fillna(0, count_cols)
    return joined.select(
        *event_stats.columns[:insert_at], *count_cols, *event_stats.columns[insert_at:]
    )


def _count_distinct_orders(dispatches: DataFrame) -> DataFrame:
    """Count distinct offered and accepted orders. Only these metrics need an order-level shuffle."""
    names = {"offered": "offered_orders", "accepted": "accepted_orders"}
    per_order = (
        dispatches.filter(col("event_type").isin(*names))
        .groupBy(*ENTITY_DAY, "order_id")
        .agg(
            *(
                daypart_bitmask(col("event_type") == kind).alias(n)
                for kind, n in names.items()
            )
        )
    )
    counts = (expr for name in names.values() for expr in count_daypart_bitmasks(name))
    return per_order.groupBy(ENTITY_DAY).agg(*counts)


def _group_deduplicated_orders(
    warehouse: Warehouse, days: DayRange, condition: Column, columns: Sequence[Column]
) -> GroupedData:
    """Filter orders by ``condition``, deduplicate them and group by entity and day.

    The ``active`` flag comes from the order's service.
    """
    services = facts.read_services(warehouse).filter("active")
    return (
        warehouse.table("order_facts", days)
        .join(
            services[["service_id", "active", "category", "service_group"]],
            "service_id",
            "left",
        )
        .filter(all_not_null("entity_id") & condition)
        .select("order_id", *ENTITY_DAY, *columns)
        .distinct()
        .groupBy(ENTITY_DAY)
    )


def build_order_block(warehouse: Warehouse, days: DayRange) -> DataFrame:
    """Aggregate active-service orders: category counts, ratings, fraud, ride modes and distances."""
    orders = _group_deduplicated_orders(
        warehouse, days, col("active"), _order_columns()
    )
    return orders.agg(*_order_measures())


def build_cancellation_block(warehouse: Warehouse, days: DayRange) -> DataFrame:
    """Aggregate classified cancellations: reliability, contact attempts, distance, party, reason."""
    orders = _group_deduplicated_orders(
        warehouse, days, all_not_null("cancellation"), _cancellation_columns()
    )
    return orders.agg(*_cancellation_measures(""))


def order_and_cancellation_block(warehouse: Warehouse, days: DayRange) -> DataFrame:
    """Build the order and cancellation blocks with a shared scan and shuffle.

    Cancellation columns are prefixed with ``cancellation_``.
    """
    condition = col("active") | all_not_null("cancellation")
    orders = _group_deduplicated_orders(
        warehouse, days, condition, _order_columns() + _cancellation_columns()
    )
    return orders.agg(*_order_measures(), *_cancellation_measures("cancellation_"))


def _order_columns() -> list[Column]:
    is_active = col("active")
    is_completed = is_active & (col("status") == "completed")
    is_ride = (
        is_completed & ~is_true("is_fraud") & (col("service_group") == "passenger")
    )
    ride_cols = (
        "pickup_km",
        "trip_km",
        "preferred_route",
        "booked_on_ride",
        "corridor",
    )
    return [
        (is_active & col("is_fraud")).alias("is_fraud"),
        daypart("hour").alias("daypart"),
        is_ride.alias("ride"),
        when(is_completed, col("epoch_ms")).alias("placed_ms"),
        when(is_completed, col("category")).alias("category"),
        when(is_active & col("rating").between(1, 5), col("rating")).alias("rating"),
        *(when(is_ride, col(name)).alias(name) for name in ride_cols),
    ]


def _order_measures() -> list[Column]:
    category = col("category")
    not_fraud = ~is_true("is_fraud")
    return [
        F.min("placed_ms").alias("first_order_ms"),
        *_conditional_counts(
            {f"{name}_orders": category == name for name in facts.SERVICE_GROUPS}
        ),
        count("rating").alias("ratings"),
        avg("rating").alias("mean_rating"),
        *_conditional_counts(
            {
                "low_rated": col("rating") <= 2,
                "frauds": col("is_fraud"),
                "delivery_rides": not_fraud & (category == "delivery"),
                "courier_rides": not_fraud & (category == "courier"),
                "preferred_rides": col("preferred_route"),
                "on_ride_bookings": col("booked_on_ride"),
                "corridor_rides": all_not_null("corridor"),
            }
        ),
        *agg_by_daypart("rides", count_if, col("ride")),
        *agg_by_daypart("pickup_km", total, col("pickup_km")),
        *agg_by_daypart("trip_km", total, col("trip_km")),
    ]


def _cancellation_columns() -> list[Column]:
    is_classified = all_not_null("cancellation")
    legs = (
        when(is_classified, col(leg)).alias(f"lost_{leg}")
        for leg in ("pickup_km", "trip_km")
    )
    return [is_classified.alias("classified"), *legs, col("cancellation.*")]


def _cancellation_measures(prefix: str) -> list[Column]:
    contact_flags = (
        "customer_called",
        "customer_messaged",
        "entity_called",
        "entity_messaged",
    )
    numeric_cols = (
        "lost_pickup_km",
        "lost_trip_km",
        "moved_km",
        "remaining_km",
        "minutes_to_cancel",
    )
    reason = col("reason")
    not_poor_match = ~reason.contains("Poor Match")
    # The classifier can combine labels, so one reason may count towards several metrics.
    reason_conditions = {
        "poor_match": reason.startswith("Poor Match"),
        "instant": reason == "Instant Cancel",
        "unclassified": reason == "Unknown",
        "off_app": reason == "Off App",
        "wrong_way": reason.contains("Wrong Way") & not_poor_match,
        "stationary": reason.contains("Stationary") & not_poor_match,
        "absent": reason.contains("Absent"),
        "low_intent": reason.contains("Low Intent"),
        "lapsed": reason.contains("Lapsed Customer"),
    }
    party_counts = {
        party: count_if(col("cancelled_by") == party)
        for party in ("customer", "driver")
    }
    measures = {
        "reliability_rank": F.max(recode("reliability", RELIABILITY_RANKS)),
        **{
            f"mean_{name.removeprefix('lost_')}": avg(name)
            for name in contact_flags + numeric_cols
        },
        **{
            f"{party}_share": safe_divide(n, count_if("classified"))
            for party, n in party_counts.items()
        },
        **{name: count_if(condition) for name, condition in reason_conditions.items()},
    }
    return [measure.alias(prefix + name) for name, measure in measures.items()]


def suspension_block(warehouse: Warehouse, days: DayRange) -> DataFrame:
    """Sum suspended days and count suspensions by duration, service, source and severity."""
    props = ["duration_s", "services", "source", "reason"]
    suspensions = facts.read_events(warehouse, "suspension", days=days, props=props)
    seconds = col("seconds")
    source = col("source")
    reason = col("reason")
    conditions = {
        "under_1h": seconds < _HOUR_S,
        "under_4h": (seconds >= _HOUR_S) & (seconds < 4 * _HOUR_S),
        "up_to_1d": seconds.between(4 * _HOUR_S, _DAY_S),
        "up_to_30d": (seconds > _DAY_S) & (seconds <= 30 * _DAY_S),
        "over_30d": seconds > 30 * _DAY_S,
        "bike": contains_ignore_case("services", "bike"),
        "quality": (source == "quality") & reason.isin(*QUALITY_REASONS),
        "escalated": source == "escalation",
        "severe": (source == "escalation")
        & lower(reason).rlike("|".join(SEVERE_WORDS)),
        "loyalty": (source == "loyalty") & (reason == "customer_cancels"),
        "billing": (source == "billing") & (reason == ""),
    }
    return (
        suspensions.withColumn("seconds", to_number("duration_s"))
        .groupBy(ENTITY_DAY)
        .agg(
            (F.sum(seconds) / _DAY_S).alias("suspended_days"),
            *_conditional_counts(conditions),
        )
    )


def filter_days_with_event(
    kind: str, daily: DataFrame, warehouse: Warehouse, days: DayRange
) -> DataFrame:
    """Filter ``daily`` to entity-days that have an app event of the given kind."""
    return semi_join(daily, facts.read_events(warehouse, kind, days=days), ENTITY_DAY)


def aggregate_daily_wallet(ledger: DataFrame) -> DataFrame:
    """Aggregate balances and recharges per entity and day into metrics that roll up across days."""
    recharge_amount = when(col("txn_type") == "recharge", col("amount"))
    return (
        ledger.withColumn("balance", first_json_number("balances_json"))
        .groupBy(ENTITY_DAY)
        .agg(
            count_if(col("balance") < LOW_BALANCE).alias("low_balances"),
            F.min("balance").alias("min_balance"),
            count(recharge_amount).alias("recharges"),
            F.sum(recharge_amount).alias("recharged"),
        )
    )


def wallet_block(warehouse: Warehouse, days: DayRange) -> DataFrame:
    """Aggregate low balances and recharges for entity-owned wallets."""
    daily = aggregate_daily_wallet(
        warehouse.table("ledger_txns", days).filter(facts.owned_by_entity())
    )
    return daily.withColumn(
        "mean_recharge", safe_divide("recharged", "recharges")
    ).drop("recharged")


def earnings_block(warehouse: Warehouse, days: DayRange) -> DataFrame:
    """Compute finance totals, plus net and order earnings per kilometre and per busy hour."""
    amount_cols = (
        "gross",
        "take",
        "order_earnings",
        "special_incentives",
        "spread_plan_fee",
    )
    volume_cols = ("pickup_km", "trip_km", "plan_orders")
    net_earnings = F.sum(facts.net_earnings())
    order_earnings = F.sum("order_earnings")
    net_of_purchases = F.sum(facts.net_earnings(plan_fee="plan_purchase_amount"))
    distance = total("pickup_km") + total("trip_km")
    busy_hours = total("login_hours") - total("idle_hours")
    return (
        facts.read_finance_lines(warehouse, days)
        .groupBy(ENTITY_DAY)
        .agg(
            *(F.sum(name).alias(name) for name in amount_cols + volume_cols),
            facts.cast_money(net_earnings).alias("net_earnings"),
            safe_divide(net_earnings, distance).alias("net_per_km"),
            safe_divide(order_earnings, distance).alias("order_per_km"),
            safe_divide(net_of_purchases, busy_hours).alias("net_per_hour"),
            safe_divide(order_earnings, busy_hours).alias("order_per_hour"),
        )
    )


def login_block(warehouse: Warehouse, days: DayRange) -> DataFrame:
    """Sum on-ride, idle and total hours, with idle and total hours broken down by daypart."""

    def sum_hours(milliseconds: Column) -> Column:
        return zero_if_null(F.sum(milliseconds) / MS_PER_HOUR)

    def duration_in(*statuses: str) -> Column:
        return when(col("status").isin(*statuses), col("duration_ms"))

    return (
        warehouse.table("login_slices", days)
        .withColumn("hour", parse_hour("quarter_hour"))
        .withColumn("daypart", daypart("hour"))
        .groupBy(ENTITY_DAY)
        .agg(
            sum_hours(duration_in(*facts.RIDE_STATUSES)).alias("ride_hours"),
            *agg_by_daypart("idle_hours", sum_hours, duration_in(*facts.IDLE_STATUSES)),
            *agg_by_daypart(
                "total_hours",
                sum_hours,
                duration_in(*facts.IDLE_STATUSES, *facts.RIDE_STATUSES),
            ),
        )
    )
