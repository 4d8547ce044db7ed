"""Expected schemas and schema validation for warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SCHEMAS = {
    "app_events": """
        event_id bigint, entity_id bigint, day date, hour int, epoch_ms bigint, loaded_day date,
        kind string, city string, props string""",
    "dispatch_events": """
        event_id bigint, entity_id bigint, day date, hour int, epoch_ms bigint, loaded_day date,
        event_type string, order_id string, service_id bigint, city string, pickup_json string,
        trip_json string""",
    "order_facts": """
        order_id string, entity_id bigint, day date, hour int, epoch_ms bigint,
        completed_ms bigint, service_id bigint, city string, status string, order_type string,
        rating int, is_fraud boolean, preferred_route boolean, booked_on_ride boolean,
        corridor string, pickup_km double, trip_km double,
        cancellation struct<
            cancelled_by: string, reason: string, reliability: string, customer_called: int,
            customer_messaged: int, entity_called: int, entity_messaged: int, moved_km: double,
            remaining_km: double, minutes_to_cancel: double>""",
    "login_slices": """
        entity_id bigint, day date, quarter_hour string, status string, duration_ms bigint""",
    "ledger_txns": """
        txn_id bigint, entity_id bigint, day date, epoch_ms bigint, owner_type string,
        txn_type string, status string, service string, pay_model string, amount decimal(12,2),
        amounts_json string, balances_json string""",
    "earnings_daily": """
        entity_id bigint, day date, city string, rides int, accepted_offers int, plan_orders int,
        gross decimal(12,2), take decimal(12,2), margin decimal(12,2), tax decimal(12,2),
        order_earnings decimal(12,2), special_incentives decimal(12,2),
        total_incentives decimal(12,2), spread_plan_fee decimal(12,2),
        plan_purchase_amount decimal(12,2), plan_gross decimal(12,2), plan_margin decimal(12,2),
        plan_payout decimal(12,2), plan_incentives decimal(12,2), pickup_km decimal(12,2),
        trip_km decimal(12,2), login_hours decimal(12,2), idle_hours decimal(12,2)""",
    "subscriptions": """
        subscription_id bigint, revision int, entity_id bigint, day date, epoch_ms bigint,
        updated_at timestamp_ntz, rule_id bigint, amount decimal(12,2), consumed boolean,
        orders_json string""",
    "subscription_rules": """
        rule_id bigint, rule_name string, list_price decimal(12,2), validity_json string""",
    "service_dim": """
        service_id bigint, city string, category string, service_level string, active boolean""",
    "entity_profile": """
        entity_id bigint, city string, contact string, service_text string, vehicle string,
        device string, licence string, registered date, activated date, first_ride date,
        milestone_ride date""",
    "segment_snapshots": """
        entity_id bigint, run_date date, service string, service_mode string, city string,
        performance string, consistency string, gig_segment string""",
    "cohort_lists": """
        list_name string, kind string, day date, entity_id bigint, user_type string,
        active boolean, arm string, city string, performance string, consistency string,
        contact string""",
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an unexpected type."""


def check_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate ``df`` against the schema of ``table`` and return it. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {expected} but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(SCHEMAS[table])
        if actual_types.get(field.name) != (expected := field.dataType.simpleString())
    ]
    if mismatches:
        raise SchemaError(f"{table}: {'; '.join(mismatches)}")
    return df
