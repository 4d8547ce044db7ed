"""Test service trends, supply flows and trailing features against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from cohortlab.plans import mart, readout
from tests.checks import read_text_table, collect_sorted

MONDAY = date(2025, 2, 10)


@pytest.fixture
def two_services(warehouse):
    """Create an entity with cab orders across two days and two cities, plus one bike order."""
    cab = {"service_id": 1, "city": "North"}
    bike = {"service_id": 2, "city": "north"}
    accept_event = {**cab, "event_type": "accepted", "hour": 7}
    payment = {"txn_type": "order", "status": "success", "service": "cab"}
    snapshot = {"service": "cab", "run_date": "2025-02-16", "performance": "unranked"}
    return warehouse(
        service_dim=[
            {**cab, "category": "CAB", "active": False},
            {**bike, "category": "bike"},
        ],
        order_facts=[
            *[{**cab, "order_id": "a", "hour": 10}] * 2,
            {**cab, "hour": 24},
            {**cab, "hour": 5, "day": "2025-02-11"},
            {**cab, "hour": 21, "day": "2025-02-11", "city": None},
            {**bike, "hour": 16, "day": "2025-02-12"},
        ],
        dispatch_events=[
            *[accept_event | {"event_id": 1}] * 2,
            accept_event,
            accept_event | {"day": "2025-02-12"},
        ],
        ledger_txns=[
            payment | {"amount": 30},
            payment | {"amount": 10, "day": "2025-02-11"},
            payment | {"amount": 99, "day": "2025-02-12"},
            payment | {"amount": 99, "status": "failed"},
        ],
        segment_snapshots=[
            snapshot | {"consistency": "daily"},
            snapshot | {"consistency": "sporadic", "run_date": "2025-02-09"},
        ],
    )


def test_service_trend_aggregates_each_service_separately(spark, two_services, out_dir):
    trend_df = readout.service_work_trend(spark, two_services, out_dir=out_dir)
    assert collect_sorted(trend_df) == [
        (
            "bike",
            "north",
            MONDAY,
            "NA",
            "NA",
            1,
            1.0,
            1.0,
            0.0,
            0.0,
            0,
            0,
            1,
            0,
            0,
            0,
            0,
            0,
        ),
        (
            "cab",
            None,
            MONDAY,
            "NA",
            "daily",
            1,
            1.0,
            1.0,
            10.0,
            0.0,
            0,
            0,
            0,
            1,
            0,
            0,
            0,
            0,
        ),
        (
            "cab",
            "north",
            MONDAY,
            "NA",
            "daily",
            1,
            2.0,
            1.5,
            20.0,
            1.5,
            1,
            0,
            0,
            1,
            2,
            0,
            0,
            0,
        ),
    ]
    totals = [
        row
        for row in read_text_table(out_dir / "report")
        if row["all_cities"] == "true"
    ]
    assert [(row["entities"], row["rides_rest"]) for row in totals] == [
        ("1", "0"),
        ("1", "2"),
    ]
    stored_df = spark.read.parquet(str(out_dir / "service_work")).filter(
        "time_value LIKE '%-12-%'"
    )
    counts = collect_sorted(stored_df, "hierarchy", "rides", "accepts_morning")
    assert counts == [("bike", 1, 0), ("cab", 0, 1)]


def test_filtered_service_trend_writes_to_separate_path(spark, two_services, out_dir):
    filters = {"services": ["Cab"], "cities": ["South", "NORTH"], "start": "2025-02-11"}
    trend_df = readout.service_work_trend(
        spark, two_services, **filters, out_dir=out_dir
    )
    assert collect_sorted(trend_df, "service", "consistency", "earnings_per_day") == [
        ("cab", "daily", 10.0)
    ]
    assert (out_dir / "service_work-services-cab-cities-north+south").is_dir()


def test_all_cities_rollup_counts_distinct_entities_with_rides(
    spark, warehouse, out_dir
):
    cities_by_entity = {
        1: ["b", "c", None],
        2: [None],
        3: ["", "C"],
        4: ["c"],
        None: ["c"],
    }
    data_dir = warehouse(
        service_dim=[{"service_id": 1, "category": "bike"}],
        order_facts=[
            {"entity_id": entity_id, "city": city, "service_id": 1, "day": day}
            for entity_id, cities in cities_by_entity.items()
            for city in cities
            for day in ("2025-02-10", "2025-02-16")
        ],
        dispatch_events=[
            {"entity_id": 4, "city": "a", "service_id": 1, "event_type": "accepted"}
        ],
    )
    trend_df = readout.service_work_trend(spark, data_dir, out_dir=out_dir)
    assert collect_sorted(trend_df, "city", "entities") == [
        (None, 2),
        ("", 1),
        ("b", 1),
        ("c", 3),
    ]
    totals = [
        row
        for row in read_text_table(out_dir / "report")
        if row["all_cities"] == "true"
    ]
    assert [(row["entities"], row["active_days"]) for row in totals] == [("4", "2.0")]


def test_service_trend_handles_null_and_duplicate_payments_and_labels(spark, warehouse):
    payment = {"txn_type": "order", "status": "success", "service": "bike"}
    snapshot = {"run_date": "2025-02-16", "consistency": "daily"}
    data_dir = warehouse(
        service_dim=[{"service_id": 1, "category": "bike"}] * 2,
        order_facts=[
            {"entity_id": entity_id, "service_id": 1} for entity_id in (1, 2, 3)
        ],
        ledger_txns=[
            *[payment | {"amount": -4}] * 2,
            payment | {"amount": 99, "service": None},
            payment | {"amount": 99, "service": "Bike"},
            payment | {"amount": 99, "entity_id": None},
            payment | {"amount": 99, "entity_id": 4},
            payment | {"entity_id": 2},
        ],
        segment_snapshots=[
            *[snapshot] * 2,
            snapshot | {"performance": "unranked"},
            snapshot | {"entity_id": 2, "consistency": None},
            snapshot | {"entity_id": 3, "performance": "low"},
            snapshot | {"entity_id": 3, "performance": "top"},
            snapshot | {"entity_id": 4},
            snapshot | {"entity_id": None},
        ],
    )
    trend_df = readout.service_work_trend(spark, data_dir)
    columns = (
        "performance",
        "consistency",
        "entities",
        "active_days",
        "earnings_per_day",
    )
    assert collect_sorted(trend_df, *columns) == [
        ("NA", "NA", 1, 1.0, 0.0),
        ("NA", "daily", 1, 1.0, -8.0),
        ("low", "daily", 1, 1.0, 0.0),
        ("top", "daily", 1, 1.0, 0.0),
    ]


def test_supply_flows_classify_all_inflows_and_outflows(spark, warehouse):
    weekly_cities_by_entity = {1: ["A", "a", None, "", "a"], 2: ["", "a"]}
    orders = [
        {"entity_id": entity_id, "city": city, "day": f"2025-03-{3 + 7 * week:02}"}
        for entity_id, cities in weekly_cities_by_entity.items()
        for week, city in enumerate(cities)
        if city != ""
    ]
    flows_df = readout.weekly_supply_flows(spark, warehouse(order_facts=orders * 2))
    actual = {
        (row.city, row.week_start.day): {
            column: row[column] for column in flows_df.columns[2:] if row[column]
        }
        for row in flows_df.collect()
    }
    assert actual == {
        ("a", 3): {"active": 1, "first_seen": 1},
        ("a", 10): {"active": 2, "retained": 1, "first_seen": 1},
        ("a", 17): {"moved_out": 1, "lapsed": 1},
        (None, 17): {"active": 1, "moved_in": 1},
        (None, 24): {"lapsed": 1},
        ("a", 31): {"active": 1, "returned": 1},
    }


@pytest.fixture
def worker(warehouse):
    """Create an entity with rides on 1 and 5 January, and only login hours on 3 January."""
    first_day_row = {"day": "2025-01-01", "rides": 2, "order_earnings": 10}
    return warehouse(
        earnings_daily=[
            first_day_row,
            first_day_row,
            {"day": "2025-01-03", "rides": 0, "login_hours": 4},
            {"day": "2025-01-05", "rides": 1},
            {"day": "2025-03-01", "entity_id": 2, "rides": 1},
        ],
        segment_snapshots=[
            {"run_date": "2024-06-02", "performance": "low"},
            {"run_date": "2025-01-05", "performance": None},
        ],
    )


def test_trailing_features_exclude_current_day(spark, worker):
    history_df = mart.trailing_feature_history(spark, worker)
    columns = (
        "active_days_7",
        "rides_7",
        "hours_7",
        "rides_28",
        "days_since_active",
        "performance",
    )
    features_by_day = {
        str(day): tuple(values)
        for day, *values in collect_sorted(history_df, "day", *columns)
    }
    assert (min(features_by_day), max(features_by_day), len(features_by_day)) == (
        "2025-01-02",
        "2025-02-02",
        32,
    )
    assert features_by_day["2025-01-05"] == (1, 4, Decimal(4), 4, 4, "low")
    assert features_by_day["2025-01-08"] == (2, 5, Decimal(4), 5, 3, None)
    assert features_by_day["2025-01-09"] == (1, 1, Decimal(4), 5, 4, None)
    assert features_by_day["2025-01-30"] == (0, 0, Decimal(0), 1, 25, None)


def test_trailing_features_date_range_backfill_is_idempotent(spark, worker, out_dir):
    full_df = mart.trailing_feature_history(spark, worker, out_dir=out_dir)
    expected = collect_sorted(full_df)
    for start, end in (("2025-01-04", "2025-01-09"), ("2025-01-29", "2025-01-30")):
        backfill_df = mart.trailing_feature_history(
            spark, worker, start=start, end=end, out_dir=out_dir
        )
        assert collect_sorted(backfill_df) == [
            row for row in expected if start <= str(row[1]) <= end
        ]
    stored_df = spark.read.parquet(str(out_dir / "trailing_features"))
    assert collect_sorted(stored_df, *full_df.columns) == expected


def test_trailing_features_handle_nulls_corrections_and_duplicate_snapshots(
    spark, warehouse
):
    snapshot = {"run_date": "2025-01-01", "performance": "top", "consistency": ""}
    data_dir = warehouse(
        earnings_daily=[
            {"day": "2025-01-01", "rides": 2, "order_earnings": "9999999999.99"},
            {"day": "2025-01-01", "rides": -2, "order_earnings": "0.01"},
            {"day": "2025-01-02", "order_earnings": -5},
            {"day": "2025-01-09", "entity_id": None, "rides": 3},
            {"day": "2025-01-10"},
        ],
        segment_snapshots=[
            snapshot,
            snapshot,
            {"run_date": "2025-01-08"},
            snapshot | {"entity_id": 2},
        ],
    )
    history_df = mart.trailing_feature_history(spark, data_dir).filter(
        "day >= '2025-01-08'"
    )
    columns = (
        "active_days_7",
        "rides_28",
        "earnings_7",
        "hours_28",
        "performance",
        "consistency",
    )
    assert collect_sorted(history_df, "entity_id", "days_since_active", *columns) == [
        (None, 1, 1, 3, 0, 0, None, None),
        (1, 7, 1, 0, 9_999_999_995, 0, "top", ""),
        (1, 8, 0, 0, -5, 0, None, None),
        (1, 9, 0, 0, 0, 0, None, None),
    ]
