"""Test subscription jobs against hand-computed expected results."""

from datetime import date

import pytest

from cohortlab.plans import subscriptions
from tests.checks import read_text_table, collect_sorted
from tests.warehouses import midnight_ms


@pytest.fixture
def switcher(warehouse):
    """Create an entity with four plan confirmations and an order completed at its first switch."""
    plans_by_day = {
        "2025-02-01": "A",
        "2025-02-05": "b",
        "2025-02-08": "b",
        "2025-02-09": "c",
    }
    return warehouse(
        app_events=[
            {"kind": "plan_confirmed", "day": day, "props": {"plan": plan}}
            for day, plan in plans_by_day.items()
        ],
        order_facts=[
            {"completed_ms": midnight_ms("2025-02-05")},
            {"completed_ms": None},
        ],
    )


def test_short_and_open_spells_are_excluded_by_default(spark, switcher):
    spells_df = subscriptions.plan_spells(spark, switcher)
    assert collect_sorted(spells_df, "plan", "next_plan", "spell_days") == [
        ("a", "b", 4),
        ("b", "b", 3),
    ]


def test_closing_day_ends_open_spell(spark, switcher):
    spells_df = subscriptions.plan_spells(
        spark, switcher, min_days=1, closing_day="2025-02-20", ended_from="2025-02-09"
    )
    assert collect_sorted(spells_df, "plan", "next_plan", "end_day", "end_ms") == [
        ("b", "c", date(2025, 2, 9), midnight_ms("2025-02-09")),
        ("c", None, date(2025, 2, 20), midnight_ms("2025-02-21") - 1),
    ]


def test_order_on_boundary_counts_in_both_spells(spark, switcher):
    order_counts_df = subscriptions.orders_per_spell(spark, switcher)
    assert collect_sorted(order_counts_df, "plan", "orders") == [("a", 1), ("b", 1)]


def test_purchase_paths_are_chronological_and_use_latest_revision(spark, warehouse):
    subscription_rows = [
        {"subscription_id": 9, "amount": 3, "day": "2025-02-01"},
        {"subscription_id": 2, "amount": 20, "day": "2025-02-02"},
        {"subscription_id": 1, "amount": 12.5, "day": "2025-02-02"},
        {"subscription_id": 5, "amount": 7},
        {"subscription_id": 5, "amount": 0, "revision": 2},
    ]
    data_dir = warehouse(subscriptions=subscription_rows)
    assert collect_sorted(subscriptions.purchase_paths(spark, data_dir)) == [
        (1, 3, "3->12.5->20", "20250201->20250202->20250202")
    ]
    assert collect_sorted(subscriptions.plan_overlap(spark, data_dir)) == [
        (3, 12.5, 1, 0),
        (3, 20, 1, 0),
        (12.5, 20, 1, 1),
    ]


def test_plan_usage_distinguishes_empty_from_malformed_order_lists(
    spark, warehouse, out_dir
):
    # The last JSON array is deliberately truncated.
    order_payloads = [
        [{"earnings": 1.25}, {"order_id": "a"}],
        [],
        None,
        '[{"earnings":',
    ]
    subscription_rows = [
        {"amount": 3, "orders_json": orders} for orders in order_payloads
    ]
    usage_df = subscriptions.plan_usage(
        spark, warehouse(subscriptions=subscription_rows), out_dir=out_dir
    )
    assert [
        row[1:]
        for row in collect_sorted(
            usage_df, "subscription_id", "order_count", "earnings"
        )
    ] == [
        (2, [1.25, None]),
        (0, []),
        (None, None),
        (None, None),
    ]
    totals = read_text_table(out_dir / "orders_by_price")
    assert totals == [{"amount": "3.00", "subscriptions": "4", "orders": "2"}]


def test_revision_can_move_purchase_into_or_out_of_date_range(spark, warehouse):
    revision_days = {
        (1, 1): "2025-01-31",
        (1, 2): "2025-02-01",
        (2, 1): "2025-02-01",
        (2, 2): "2025-01-31",
    }
    subscription_rows = [
        {
            "subscription_id": subscription_id,
            "revision": revision,
            "day": day,
            "amount": subscription_id,
        }
        for (subscription_id, revision), day in revision_days.items()
    ]
    paths_df = subscriptions.purchase_paths(
        spark, warehouse(subscriptions=subscription_rows), start="2025-02-01"
    )
    assert collect_sorted(paths_df, "price_path") == [("1",)]


def test_retention_counts_open_spells_at_risk_until_censored(spark, warehouse):
    confirmations = [
        (1, 1, "A"),
        (1, 2, "a"),
        (1, 3, None),
        (1, 4, "b"),
        (1, 4, "a"),
        (2, 7, "a"),
    ]
    events = [
        {"kind": "plan_confirmed", "entity_id": entity_id, "day": f"2025-02-0{day}"}
        | {"event_id": event_id, "props": {"plan": plan}}
        for event_id, (entity_id, day, plan) in enumerate(confirmations)
    ]
    data_dir = warehouse(
        app_events=[*events, *events, {"kind": "app_open", "entity_id": None}]
    )
    assert collect_sorted(subscriptions.plan_retention_curves(spark, data_dir)) == [
        ("a", 3, 3, 1, 1, pytest.approx(2 / 3)),
        ("a", 6, 1, 0, 1, pytest.approx(2 / 3)),
        ("b", 0, 1, 1, 0, 0),
    ]


def test_reconciliation_flags_sources_that_differ_from_subscription_log(
    spark, warehouse, out_dir
):
    ledger_entries = [
        (1, "purchase", -3),
        (1, "purchase", -5),
        (1, "refund", 5),
        (3, "purchase", None),
    ]
    successful_txn = {"owner_type": "Driver", "status": "success"}
    data_dir = warehouse(
        subscriptions=[
            *[{"subscription_id": 1, "amount": 3}] * 2,
            *(
                {"subscription_id": 2, "revision": r, "amount": a}
                for r, a in ((1, 5), (2, 0))
            ),
            *({"entity_id": entity_id, "amount": 4} for entity_id in (2, 4)),
        ],
        ledger_txns=[
            {
                "entity_id": entity_id,
                "txn_type": f"subscription_{kind}",
                "amount": amount,
                **successful_txn,
            }
            for entity_id, kind, amount in ledger_entries
        ]
        + [
            {
                **successful_txn,
                "entity_id": 2,
                "txn_type": "subscription_purchase",
                "status": "failed",
            }
        ],
        earnings_daily=[
            {"entity_id": entity_id, "plan_purchase_amount": amount}
            for entity_id, amount in [
                (1, 1.5),
                (1, 1.5),
                (2, 4),
                (3, 1),
                (5, 0),
                (6, None),
            ]
        ],
    )
    reconciliation_df = subscriptions.purchase_reconciliation(
        spark, data_dir, out_dir=out_dir
    )
    assert collect_sorted(reconciliation_df.drop("day")) == [
        (1, 1, 3, 2, 8, 5, 3, 0, 0, "ok"),
        (2, 1, 4, 0, 0, 0, 4, -4, 0, "wallet"),
        (3, 0, 0, 1, 0, 0, 1, 0, 1, "finance"),
        (4, 1, 4, 0, 0, 0, 0, -4, -4, "both"),
    ]
    exported_rows = read_text_table(out_dir / "disagreements", ",")
    assert sorted(row["entity_id"] for row in exported_rows) == ["2", "3", "4"]


def test_audit_uses_latest_confirmed_plan_as_of_order_time(spark, warehouse, out_dir):
    confirmations = {
        1: (10, "Per_KM"),
        3: (20, "subscription"),
        2: (20, "commission"),
        4: (30, None),
    }
    orders = {1: (9, "per_km"), 2: (10, "PER_km"), 3: (15, None), 4: (20, "commission")}
    payment = {"txn_type": "order", "status": "success"}
    data_dir = warehouse(
        app_events=[
            {
                "event_id": event_id,
                "kind": "plan_confirmed",
                "second": second,
                "props": {"plan": plan},
            }
            for event_id, (second, plan) in [*confirmations.items()] * 2
        ],
        ledger_txns=[
            *(
                payment | {"txn_id": txn_id, "second": second, "pay_model": pay_model}
                for txn_id, (second, pay_model) in orders.items()
            ),
            payment | {"txn_id": 5, "day": "2025-04-01", "pay_model": "subscription"},
            payment | {"status": "failed"},
        ],
    )
    audit_df = subscriptions.pay_model_audit(spark, data_dir, out_dir=out_dir)
    assert collect_sorted(audit_df, "txn_id", "confirmation_id", "verdict") == [
        (1, None, "unconfirmed"),
        (2, 1, "match"),
        (3, 1, "unknown"),
        (4, 3, "mismatch"),
        (5, 3, "match"),
    ]
    assert [row["txn_id"] for row in read_text_table(out_dir / "mismatches", ",")] == [
        "4"
    ]
    filtered_audit_df = subscriptions.pay_model_audit(
        spark, data_dir, start="2025-03-01"
    )
    assert collect_sorted(filtered_audit_df, "txn_id", "verdict") == [(5, "match")]
