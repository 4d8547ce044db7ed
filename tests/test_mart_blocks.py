"""Test the mart's feature blocks against hand-computed cases. Malformed payloads are synthetic."""

import pytest

from cohortlab.plans import mart
from tests.checks import collect_sorted
from tests.warehouses import midnight_ms


def get_nonzero_measures(df) -> dict:
    """Return the non-zero, non-null measures of a single-row DataFrame."""
    (row,) = df.drop("entity_id", "day").collect()
    return {name: value for name, value in row.asDict().items() if value}


def test_app_events_are_bucketed_into_dayparts_by_hour(spark, warehouse):
    opens = [{"kind": "app_open", "event_id": 1, "hour": 6}] * 2
    opens += [
        {"kind": "app_open", "hour": hour} for hour in (5, 11, 20, 21, 1, 24, None)
    ]
    other_events = [
        {"kind": "offline", "hour": 10},
        {"kind": "online", "entity_id": None},
    ]
    assert get_nonzero_measures(
        mart.app_daypart_counts(spark, warehouse(app_events=opens + other_events))
    ) == {
        "opens": 9,
        "opens_morning": 2,
        "opens_afternoon": 1,
        "opens_evening": 1,
        "opens_night": 2,
        "opens_overnight": 1,
        "offlines": 1,
        "offlines_morning": 1,
    }


def test_dispatch_counts_duplicate_events_but_distinct_orders_per_bucket(
    spark, warehouse
):
    def sent(event_type, order_id, hour, second, **overrides):
        base_fields = {"hour": hour, "second": second, "service_id": 1, "city": "NORTH"}
        return {
            "event_type": event_type,
            "order_id": order_id,
            **base_fields,
            **overrides,
        }

    services = [
        {
            "service_id": service_id,
            "city": "North",
            "category": category,
            "active": service_id < 3,
        }
        for service_id, category in [
            (1, "Cab"),
            (1, "Cab"),
            (2, "courier"),
            (3, "bike"),
        ]
    ]
    events = [
        *[sent("offered", "a", 10, 5, event_id=1, pickup_json={"value": 100})] * 2,
        sent("offered", "a", 11, 6, pickup_json='{"value":'),
        sent("offered", None, 11, 4, pickup_json={"value": 400}),
        sent("auto_accepted", "a", None, 7),
        sent("busy", "b", 3, 8),
        sent("accepted", "c", 3, 9, service_id=2),
        sent("offered", "d", 3, 1, service_id=3),
        sent("offered", "e", 3, 1, city="South"),
    ]
    data_dir = warehouse(service_dim=services, dispatch_events=events)
    features = mart.dispatch_features(spark, data_dir)
    assert get_nonzero_measures(features) == {
        "first_passenger_offer_ms": midnight_ms("2025-02-10") + 4_000,
        "first_delivery_accept_ms": midnight_ms("2025-02-10") + 9_000,
        "offers": 3,
        "offers_morning": 2,
        "offers_afternoon": 1,
        "accepts": 1,
        "offered_orders": 1,
        "offered_orders_morning": 1,
        "offered_orders_afternoon": 1,
        "busy": 1,
        "mean_pickup_m": 200,
    }


def test_cancellation_reason_can_match_multiple_categories(spark, warehouse):
    cancellations = [
        {
            "cancelled_by": "driver",
            "reason": "Poor Match, Wrong Way, Absent",
            "entity_called": 1,
        },
        {"cancelled_by": "customer", "reason": "Stationary", "reliability": "unrated"},
        {"cancelled_by": "customer", "reason": "instant cancel", "entity_called": 0},
        {"moved_km": 1.5},
        None,
    ]
    orders = [
        {"order_id": str(i), "trip_km": float(i), "cancellation": cancellation}
        for i, cancellation in enumerate(cancellations)
    ]
    features = mart.cancellation_features(
        spark, warehouse(order_facts=orders + orders[:1])
    )
    assert get_nonzero_measures(features) == {
        "reliability_rank": -1,
        "mean_entity_called": 0.5,
        "mean_trip_km": 1.5,
        "mean_moved_km": 1.5,
        "customer_share": 0.5,
        "driver_share": 0.25,
        "poor_match": 1,
        "stationary": 1,
        "absent": 1,
    }


def test_wallet_rows_count_once_on_app_open_days(spark, warehouse):
    entries = [
        ("[-200]", 10),
        ("[-200.5,0]", 20),
        ('["-900"]', None),
        ("[-300]}]", None),
    ]
    recharge = {"txn_type": "recharge", "owner_type": "DRIVER"}
    data_dir = warehouse(
        app_events=[{"kind": "app_open"}] * 2,
        ledger_txns=[
            *(
                {**recharge, "balances_json": payload, "amount": amount}
                for payload, amount in entries
            ),
            {
                **recharge,
                "owner_type": "customer",
                "balances_json": "[-250]",
                "amount": 60,
            },
            {**recharge, "day": "2025-02-11", "balances_json": "[-999]", "amount": 1},
        ],
    )
    assert collect_sorted(mart.wallet_features(spark, data_dir).drop("day")) == [
        (1, 1, -200.5, 2, 15)
    ]
    assert collect_sorted(mart.wallet_report(spark, data_dir)) == [(1, -250, 3, 30)]


def test_incomplete_rows_count_toward_distance_but_not_net_earnings(spark, warehouse):
    pay = {
        "gross": 100,
        "take": 10,
        "total_incentives": 5,
        "tax": 5,
        "order_earnings": 40,
    }
    fees = {"spread_plan_fee": 10, "plan_purchase_amount": 30}
    row = {**pay, **fees, "trip_km": 8, "login_hours": 3}
    rows = [
        row,
        row,
        {"gross": 7, "pickup_km": 4, "idle_hours": 2},
        {**pay, "entity_id": 2},
    ]
    features = mart.earnings_features(spark, warehouse(earnings_daily=rows))
    rate_cols = ("net_per_km", "order_per_km", "net_per_hour", "order_per_hour")
    assert collect_sorted(
        features, "entity_id", "gross", "net_earnings", *rate_cols
    ) == [
        (1, 207, 160, 8, 4, 30, 20),
        (2, 100, None, None, None, None, None),
    ]


def test_login_hours_require_online_event_and_working_status(spark, warehouse):
    slices = [("2", "0545")] * 2 + [
        ("10", "0600"),
        ("3", "600"),
        ("1", "0600"),
        ("02", None),
    ]
    rows = [
        {"status": status, "quarter_hour": hhmm, "duration_ms": 900_000}
        for status, hhmm in slices
    ]
    rows += [{"status": "2"}, {**rows[0], "day": "2025-02-11"}]
    data_dir = warehouse(login_slices=rows, app_events=[{"kind": "online"}] * 2)
    assert get_nonzero_measures(
        mart.login_hour_features(spark, data_dir)
    ) == pytest.approx(
        {
            "ride_hours": 0.25,
            "idle_hours": 0.75,
            "idle_hours_overnight": 0.5,
            "total_hours": 1,
            "total_hours_morning": 0.25,
            "total_hours_overnight": 0.5,
        }
    )
