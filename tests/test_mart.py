"""Tests for the feature mart, metric tables and incrementally loaded tables."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from cohortlab.catalog import get_expected_sql
from cohortlab.plans import mart
from cohortlab.plans.mart.loads import AppActivity, SubscriptionSnapshot
from cohortlab.plans.mart.metrics import merge_metrics
from cohortlab.plans.mart.segments import SegmentHistory
from cohortlab.sources.schemas import SchemaError
from cohortlab.sources.tables import read_stored
from cohortlab.sources.warehouse import Warehouse
from tests.checks import list_parquet_files, collect_sorted, run_sql
from tests.warehouses import write_tables

BIKE = {"service_id": 1, "city": "North", "category": "Bike", "active": True}


def make_app_open(day: str, **overrides) -> dict:
    return {"kind": "app_open", "day": day, "city": "North", **overrides}


def assert_parquet_matches_current_rows(spark, out_dir) -> None:
    """Assert that each stored table, read directly as Parquet, contains only its current rows."""
    tables = [commits_dir.parent for commits_dir in out_dir.rglob("_commits")]
    rows_by_table = {
        table: rows
        for table in tables
        if (rows := collect_sorted(read_stored(spark, table)))
    }
    assert rows_by_table
    for table, rows in rows_by_table.items():
        assert (
            collect_sorted(
                spark.read.parquet(str(table)), *read_stored(spark, table).columns
            )
            == rows
        )


def test_mart_joins_all_feature_blocks_to_spine(spark, rough_dir):
    mart_df = mart.daily_feature_mart(
        spark, rough_dir, start="2025-02-01", end="2025-02-28"
    )
    rows = {(row.entity_id, row.day): row.asDict() for row in mart_df.collect()}
    prefixes = {
        mart.lifecycle_spine: "",
        mart.app_daypart_counts: "",
        mart.dispatch_features: "",
        mart.order_features: "",
        mart.login_hour_features: "",
        mart.earnings_features: "finance_",
        mart.wallet_features: "wallet_",
        mart.suspension_features: "suspension_",
        mart.cancellation_features: "cancellation_",
    }
    checked_columns = {"entity_id", "day"}
    for job, prefix in prefixes.items():
        columns, block_rows = run_sql(get_expected_sql(job), rough_dir)
        by_key = {row[:2]: row for row in block_rows}
        for index, column in enumerate(columns[2:], 2):
            fill_value = (
                None if job is mart.lifecycle_spine or column.endswith("_ms") else 0
            )
            values = (by_key[key][index] if key in by_key else None for key in rows)
            expected = [fill_value if value is None else value for value in values]
            assert [row[prefix + column] for row in rows.values()] == pytest.approx(
                expected
            )
            checked_columns.add(prefix + column)

    flags = ["opened", "online", "offered", "accepted", "completed"]
    assert [
        column for column in mart_df.columns if column not in checked_columns
    ] == flags
    _, panel = run_sql(get_expected_sql(mart.daily_activity_panel), rough_dir)
    expected_flags = {row[:2]: [True, *row[4:8]] for row in panel if row[1].month == 2}
    assert {
        key: [row[flag] for flag in flags] for key, row in rows.items()
    } == expected_flags
    assert mart_df.count() == len(rows)


def test_panel_rerun_overwrites_only_requested_days(spark, warehouse, out_dir):
    data_dir = warehouse(
        entity_profile=[{"activated": "2025-01-01"}],
        app_events=[make_app_open("2025-02-01"), make_app_open("2025-02-02")],
    )
    mart.daily_activity_panel(spark, data_dir, out_dir=out_dir)
    warehouse(app_events=[make_app_open("2025-02-01"), make_app_open("2025-02-02")])
    rerun = mart.daily_activity_panel(
        spark, data_dir, start="2025-02-02", out_dir=out_dir
    )
    assert collect_sorted(rerun, "day", "app_opens") == [(date(2025, 2, 2), 2)]
    stored = read_stored(spark, out_dir / "panel")
    assert collect_sorted(stored, "day", "app_opens") == [
        (date(2025, 2, 1), 1),
        (date(2025, 2, 2), 2),
    ]


def test_filtered_mart_is_written_to_separate_table(spark, warehouse, out_dir):
    cities = {1: "Öst Bay", 2: "West"}
    data_dir = warehouse(
        entity_profile=[
            {"entity_id": i, "city": city, "activated": "2025-01-01"}
            for i, city in cities.items()
        ],
        app_events=[make_app_open("2025-02-01", entity_id=i) for i in cities],
    )
    filtered = mart.daily_feature_mart(spark, data_dir, city="öst bay", out_dir=out_dir)
    assert collect_sorted(filtered, "entity_id", "opens", "rides") == [(1, 1, 0)]
    assert [table.name for table in out_dir.iterdir()] == ["mart-city-%C3%B6st%20bay"]


def test_spine_filters_profiles_and_keeps_one_row_per_entity_day(spark, warehouse):
    profiles = [
        (1, "NORTH", "Auto, BIKE Saver"),
        (2, "north", "Cab"),
        (3, "South", "bike"),
    ]
    data_dir = warehouse(
        entity_profile=[
            {
                "entity_id": i,
                "city": city,
                "service_text": text,
                "activated": "2025-03-01",
            }
            for i, city, text in profiles
        ],
        app_events=[
            make_app_open("2025-02-01", entity_id=i, city=city)
            for i in (1, 2, 3)
            for city in ("Öst", "West", None, None)
        ],
    )
    spine = mart.lifecycle_spine(spark, data_dir, city="North", service="Bike")
    assert collect_sorted(spine, "entity_id", "city", "first_ride", "onboarding") == [
        (1, "west", date(2029, 12, 31), True)
    ]


def test_order_features_deduplicate_orders_but_keep_equal_distances(spark, warehouse):
    ride = {"service_id": 1, "trip_km": 2.0, "hour": 23}
    orders = [
        {"order_id": "a", **ride},
        {"order_id": "a", **ride},
        {"is_fraud": False, **ride},
    ]
    fraud = {"is_fraud": True, **ride}
    data_dir = warehouse(service_dim=[BIKE, BIKE], order_facts=[*orders, fraud])
    features = mart.order_features(spark, data_dir)
    assert collect_sorted(features, "rides", "trip_km", "trip_km_night", "frauds") == [
        (2, 4.0, 4.0, 1)
    ]
    audit = mart.distinct_distance_audit(spark, data_dir)
    assert collect_sorted(audit, "trip_km", "distinct_trip_km", "pickup_km") == [
        (4.0, 2.0, None)
    ]


def test_suspension_buckets_have_no_gaps_or_overlaps(spark, warehouse):
    durations = [3599, 3600, 14399, 14400, 86400, 86401, 2592000, 2592001, None]
    events = [
        {"kind": "suspension", "props": {"duration_s": seconds}}
        for seconds in durations
    ]
    features = mart.suspension_features(spark, warehouse(app_events=events))
    buckets = ["under_1h", "under_4h", "up_to_1d", "up_to_30d", "over_30d"]
    assert collect_sorted(features, *buckets) == [(1, 2, 2, 2, 1)]


def test_service_tags_are_ordered_and_do_not_match_across_commas(spark, warehouse):
    levels = {"Delivery": "Meal Run", "CAB": "Sedan (AC)", "courier": "--"}
    profiles = [
        ("meal-run, SEDAN ac", "2025-01-01"),
        ("Meal, Run", "2025-01-01"),
        ("", None),
    ]
    data_dir = warehouse(
        service_dim=[
            {"service_id": i, "category": category, "service_level": level}
            for i, (category, level) in enumerate(levels.items())
        ],
        entity_profile=[
            {"entity_id": i, "service_text": text, "registered": registered}
            for i, (text, registered) in enumerate(profiles)
        ],
    )
    tags = mart.service_tags(spark, data_dir, registered_by="2025-01-01")
    assert collect_sorted(tags) == [(0, "cab_delivery"), (1, "")]


def make_metric_table(spark, metric_name: str, *rows):
    key_schema = (
        "entity_id long, city string" if len(rows[0]) == 3 else "entity_id long"
    )
    return spark.createDataFrame(
        list(rows), f"{key_schema}, {metric_name} long"
    ).selectExpr("*", "DATE '2025-01-01' AS day")


def test_metrics_without_city_fan_out_and_keep_unmatched_rows(spark):
    tables = {
        "a": make_metric_table(spark, "a", (1, "x", 1), (1, "y", 2)),
        "b": make_metric_table(spark, "b", (1, "y", 3), (3, "z", 4)),
        "c": make_metric_table(spark, "c", (1, 5), (2, 6)),
    }
    assert collect_sorted(merge_metrics(tables).drop("day")) == [
        (1, "x", 1, None, 5),
        (1, "y", 2, 3, 5),
        (2, None, None, None, 6),
        (3, "z", None, 4, None),
    ]


def test_merge_metrics_rejects_duplicate_names_and_keys(spark):
    valid_df = make_metric_table(spark, "a", (1, "x", 1))
    with pytest.raises(ValueError, match="distinct names"):
        merge_metrics({"first": valid_df, "second": valid_df})
    duplicate_key_df = make_metric_table(spark, "b", (1, "x", 1), (1, "x", None))
    with pytest.raises(PySparkException, match="metric table twice repeats the key"):
        merge_metrics({"once": valid_df, "twice": duplicate_key_df}).count()


def test_partial_publish_rebuilds_full_periods_and_can_be_merged(
    spark, warehouse, out_dir
):
    def make_orders(*days):
        return [{"day": day, "city": "North", "service_id": 1} for day in days]

    data_dir = warehouse(
        service_dim=[BIKE], order_facts=make_orders("2025-01-20", "2025-02-03")
    )
    mart.metric_table_publish(spark, data_dir, out_dir=out_dir)
    warehouse(order_facts=make_orders("2025-01-21", "2025-02-05"))
    one_day = {"start": "2025-02-05", "end": "2025-02-05"}
    mart.metric_table_publish(spark, data_dir, **one_day, out_dir=out_dir)
    stored = read_stored(spark, out_dir / "order_metrics").filter("hierarchy = 'NA'")
    assert collect_sorted(stored, "time_level", "time_value", "orders") == [
        ("daily", "2025-01-20-00-00", 1),
        ("daily", "2025-02-03-00-00", 1),
        ("daily", "2025-02-05-00-00", 1),
        ("monthly", "2025-01-01-00-00", 1),
        ("monthly", "2025-02-01-00-00", 2),
        ("weekly", "2025-01-20-00-00", 1),
        ("weekly", "2025-02-03-00-00", 2),
    ]
    merged = mart.metric_tables_merge(
        spark,
        data_dir,
        start="2025-02-04",
        more_tables={"orders": str(out_dir / "order_metrics")},
    )
    assert collect_sorted(merged, "day", "completed", "orders") == [
        (date(2025, 2, 5), 1, 1)
    ]


@pytest.mark.parametrize(
    "run",
    [
        {"grain": "year"},
        {"start": "2025021"},
        {"start": "2025-02-02", "end": "2025-02-01"},
    ],
)
def test_order_report_rejects_invalid_arguments(spark, warehouse, run):
    with pytest.raises(ValueError, match="grain|malformed|after its end"):
        mart.parameterised_order_report(spark, warehouse(), runs=[run])


@pytest.mark.parametrize(
    "city", ["x' or 'a'='a", "back\\slash'", "{orders} :grain", "${env:HOME}"]
)
def test_order_report_treats_arguments_as_sql_literals(spark, warehouse, city):
    data_dir = warehouse(order_facts=[{"city": city}, {"city": "North"}])
    report = mart.parameterised_order_report(spark, data_dir, runs=[{"city": city}])
    assert collect_sorted(report) == [(1, "2025-02-10", 1, 1)]


def test_late_events_rewrite_only_affected_partitions(spark, warehouse, out_dir):
    data_dir = warehouse(
        app_events=[make_app_open("2025-02-01"), make_app_open("2025-02-02", second=5)]
    )
    mart.app_activity_late_refresh(spark, data_dir, out_dir=out_dir)
    initial_files = list_parquet_files(out_dir)
    warehouse(
        app_events=[make_app_open("2025-02-02", loaded_day="2025-02-09", second=1)]
    )
    for cutoffs in ([], ["2025-02-02"]):
        table = mart.app_activity_late_refresh(
            spark, data_dir, cuts=cutoffs, out_dir=out_dir
        )
        assert collect_sorted(table.selectExpr("opens", "first_open_ms % 10000")) == [
            (1, 0),
            (2, 1000),
        ]
    assert {
        path.parent.name for path in list_parquet_files(out_dir) - initial_files
    } == {"day=2025-02-02"}
    assert_parquet_matches_current_rows(spark, out_dir)


def test_load_is_idempotent_after_failure_before_commit(
    spark, warehouse, out_dir, stop_before_commit
):
    opens = [
        make_app_open("2025-02-01"),
        make_app_open("2025-02-01", loaded_day="2025-02-03"),
    ]
    events = Warehouse(spark, warehouse(app_events=opens)).table("app_events")
    on_time_df = events.filter("loaded_day = day")
    late_df = events.filter("loaded_day > day")
    activity = AppActivity(spark, str(out_dir))
    activity.apply(on_time_df)
    with stop_before_commit():
        activity.apply(late_df)
    assert collect_sorted(activity.read(), "opens") == [(1,)]
    for batch_df in (late_df, on_time_df, late_df):
        activity.apply(batch_df)
    assert collect_sorted(activity.read(), "opens") == [(2,)]


def test_refresh_counts_new_rows_for_already_processed_load_date(
    spark, warehouse, out_dir
):
    data_dir = warehouse(
        app_events=[make_app_open("2025-02-01"), make_app_open("2025-02-02")]
    )
    mart.app_activity_late_refresh(spark, data_dir, out_dir=out_dir)
    warehouse(
        app_events=[
            make_app_open("2025-02-01", loaded_day="2025-02-02"),
            make_app_open("2025-02-01"),
        ]
    )
    table = mart.app_activity_late_refresh(spark, data_dir, out_dir=out_dir)
    assert collect_sorted(table, "opens", "last_loaded_day") == [
        (n, date(2025, 2, 2)) for n in (1, 3)
    ]


def test_snapshot_upserts_only_higher_revisions(
    spark, warehouse, out_dir, stop_before_commit
):
    revisions = [(1, 3, "2025-01-31"), (2, 5, "2025-01-31"), (3, None, "2025-02-01")]
    rows = [
        {"subscription_id": 7, "revision": r, "amount": a, "day": d}
        for r, a, d in revisions
    ]
    changelog = Warehouse(spark, warehouse(subscriptions=rows)).table("subscriptions")
    snapshot = SubscriptionSnapshot(spark, str(out_dir))
    snapshot.apply(changelog.filter("revision = 2"))
    with stop_before_commit():
        snapshot.apply(changelog.filter("revision = 3"))
    assert collect_sorted(snapshot.read(), "revision", "amount") == [(2, Decimal(5))]
    for revision in (3, 1, 3):
        snapshot.apply(changelog.filter(changelog.revision == revision))
    assert collect_sorted(snapshot.read(), "revision", "amount") == [(3, None)]
    assert_parquet_matches_current_rows(spark, out_dir)
    with pytest.raises(SchemaError, match="amount"):
        snapshot.apply(changelog.withColumn("amount", changelog.amount.cast("double")))


def test_incomplete_load_date_can_be_deferred(spark, warehouse, out_dir):
    data_dir = warehouse(
        app_events=[make_app_open("2025-02-01"), make_app_open("2025-02-02")]
    )
    mart.app_activity_late_refresh(
        spark, data_dir, arrived_by="2025-02-01", out_dir=out_dir
    )
    warehouse(app_events=[make_app_open("2025-02-02")])
    table = mart.app_activity_late_refresh(spark, data_dir, out_dir=out_dir)
    assert collect_sorted(table, "day", "opens") == [
        (date(2025, 2, 1), 1),
        (date(2025, 2, 2), 2),
    ]


def test_snapshot_persists_across_runs_with_different_date_ranges(
    spark, warehouse, out_dir
):
    days = ["2025-04-02", "2025-01-02"]
    data_dir = warehouse(subscriptions=[{"day": day} for day in days])
    for expected_count, day in enumerate(days, 1):
        table = mart.subscription_snapshot_merge(
            spark, data_dir, cuts=[], updated=(day, day), out_dir=out_dir
        )
        assert table.count() == expected_count


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (mart.daily_activity_panel, "panel"),
        (mart.daily_feature_mart, "mart"),
        (mart.metric_tables_merge, "merged"),
        (mart.service_plan_metric_tables, "merged"),
    ],
)
def test_rerun_removes_days_deleted_from_source(spark, tmp_path, out_dir, job, table):
    for days in (["2025-02-01", "2025-02-02", "2025-02-03"], ["2025-02-03"]):
        data_dir = write_tables(
            tmp_path / days[0],
            entity_profile=[{"activated": "2025-01-01"}],
            app_events=[
                make_app_open(day, kind=k)
                for day in days
                for k in ("app_open", "plan_viewed")
            ],
        )
        result = job(spark, data_dir, start=min(days[0], "2025-02-02"), out_dir=out_dir)
    assert collect_sorted(result, "day") == [(date(2025, 2, 3),)]
    stored = read_stored(spark, out_dir / table)
    assert collect_sorted(stored, "day") == [(date(2025, 2, 1),), (date(2025, 2, 3),)]
    assert_parquet_matches_current_rows(spark, out_dir)


def test_single_day_merge_preserves_stored_metrics_for_other_days(
    spark, warehouse, out_dir
):
    data_dir = warehouse(
        app_events=[make_app_open("2025-02-01"), make_app_open("2025-02-02")]
    )
    mart.metric_tables_merge(spark, data_dir, out_dir=out_dir)
    warehouse(app_events=[make_app_open("2025-02-01"), make_app_open("2025-02-02")])
    mart.metric_tables_merge(
        spark, data_dir, start="2025-02-02", end="2025-02-02", out_dir=out_dir
    )
    stored = read_stored(spark, out_dir / "metrics")
    assert collect_sorted(stored, "metric", "time_value", "value") == [
        ("app_open", "2025-02-01-00-00", 1),
        ("app_open", "2025-02-02-00-00", 2),
    ]


def test_published_totals_match_across_time_levels_after_order_deletes(
    spark, tmp_path, out_dir
):
    for days in (["2025-01-31", "2025-02-03", "2025-02-04"], ["2025-02-04"]):
        data_dir = write_tables(
            tmp_path / days[0], order_facts=[{"day": day} for day in days]
        )
        published = mart.metric_table_publish(spark, data_dir, out_dir=out_dir)
    totals = published.filter("hierarchy = 'NA'").groupBy("time_level").sum("orders")
    assert collect_sorted(totals) == [("daily", 1), ("monthly", 1), ("weekly", 1)]
    assert_parquet_matches_current_rows(spark, out_dir)


def test_published_metrics_handle_null_keys_and_duplicate_orders(spark, warehouse):
    order = {"order_id": "a", "day": "2025-01-31", "service_id": 1, "trip_km": 2.0}
    data_dir = warehouse(
        service_dim=[
            BIKE,
            BIKE,
            {"service_id": 2, "category": "Unknown"},
            {"service_id": 3},
        ],
        order_facts=[
            *[order] * 2,
            order | {"day": "2025-02-01", "completed_ms": 7},
            *(
                {"day": "2025-02-01", "service_id": service_id}
                for service_id in (2, 3, 4, None)
            ),
            {"day": "2025-02-01", "city": ""},
            {"day": "2025-02-01", "entity_id": None},
        ],
    )
    published = mart.metric_table_publish(spark, data_dir)
    columns = ("city", "hierarchy", "orders", "trip_km", "first_completed_ms")
    assert collect_sorted(published.filter("time_level = 'weekly'"), *columns) == [
        (None, "NA", 6, 4.0, 7),
        (None, "bike", 2, 4.0, 7),
        (None, "unknown", 4, 0.0, None),
        ("", "NA", 1, 0.0, None),
        ("", "unknown", 1, 0.0, None),
    ]
    monthly_df = published.filter(
        "time_level = 'monthly' AND hierarchy = 'NA' AND city IS NULL"
    )
    assert collect_sorted(monthly_df, "time_value", "orders") == [
        ("2025-01-01-00-00", 1),
        ("2025-02-01-00-00", 5),
    ]


def test_service_metrics_are_null_only_for_unmatched_join_keys(spark, warehouse):
    rental = {**BIKE, "service_id": 2, "category": "rental", "service_level": "Hourly"}
    offer = {"event_type": "offered", "order_id": "a", "service_id": 1, "city": "NORTH"}
    ride = {"order_id": "a", "service_id": 1, "city": "north"}
    data_dir = warehouse(
        service_dim=[BIKE, BIKE, rental, {**BIKE, "service_id": 3, "active": False}],
        dispatch_events=[
            *[offer] * 2,
            offer | {"event_type": "auto_accepted"},
            offer | {"order_id": None},
        ],
        order_facts=[ride, ride, *({"service_id": n, "city": "South"} for n in (2, 3))],
        app_events=[
            make_app_open(
                "2025-02-10", kind="plan_confirmed", props={"plan": "Per_KM"}
            ),
            make_app_open("2025-02-10", kind="plan_confirmed"),
            make_app_open("2025-02-10", kind="screen_visit"),
            make_app_open("2025-02-11", kind="screen_visit"),
        ],
    )
    merged = mart.service_plan_metric_tables(spark, data_dir)
    service_columns = (
        "city",
        "offers_bike",
        "accepts_bike",
        "orders_bike",
        "service_levels",
    )
    assert collect_sorted(
        merged, *service_columns, "confirmations", "confirmed_per_km", "screen_visited"
    ) == [
        (None, None, None, None, None, None, None, True),
        ("north", 2, 1, 1, [], 2, 1, True),
        ("south", None, None, 0, ["Hourly"], None, None, True),
    ]


def test_backdated_snapshot_corrects_history_versions(
    spark, warehouse, out_dir, stop_before_commit
):
    labels_by_day = {
        5: (None, "a", "a"),
        7: (None, "b"),
        12: (None, "a", "a"),
        19: (None, "a"),
    }
    rows = [
        {"entity_id": entity_id, "run_date": f"2025-01-{day:02}", "performance": label}
        for day, labels in labels_by_day.items()
        for entity_id, label in enumerate(labels, 1)
    ]
    snapshots = Warehouse(spark, warehouse(segment_snapshots=rows * 2)).table(
        "segment_snapshots"
    )
    history = SegmentHistory(spark, str(out_dir))
    is_backdated = snapshots.run_date == "2025-01-07"
    history.apply(snapshots.filter(~is_backdated))
    with stop_before_commit():
        history.apply(snapshots)
    for entity_id in (2, 1, 2):
        history.apply(
            snapshots.filter(is_backdated & (snapshots.entity_id == entity_id))
        )
    versions = history.read().selectExpr(
        "entity_id", "day(valid_from)", "day(valid_to)", "runs"
    )
    assert collect_sorted(versions) == [
        (1, 5, None, 4),
        (2, 5, 7, 1),
        (2, 7, 12, 1),
        (2, 12, None, 2),
        (3, 5, 7, 1),
        (3, 12, 19, 1),
    ]
    as_of_df = history.read(on="2025-01-07")
    assert collect_sorted(as_of_df, "entity_id", "performance") == [(1, None), (2, "b")]


def test_segment_history_loads_sunday_snapshots_then_backfills_midweek(
    spark, warehouse, out_dir
):
    labels = {
        "02-16": "low",
        "02-23": "low",
        "02-25": "top",
        "03-02": "low",
        "03-09": "low",
    }
    snapshots = [
        {"run_date": f"2025-{day}", "performance": label}
        for day, label in labels.items()
    ]
    data_dir = warehouse(segment_snapshots=snapshots)
    for _ in range(2):
        history = mart.segment_history(spark, data_dir, out_dir=out_dir)
    assert collect_sorted(history, "valid_from", "valid_to", "performance", "runs") == [
        (date(2025, 2, 16), date(2025, 2, 25), "low", 2),
        (date(2025, 2, 25), date(2025, 3, 2), "top", 1),
        (date(2025, 3, 2), None, "low", 2),
    ]
    assert_parquet_matches_current_rows(spark, out_dir)


def test_service_metrics_can_be_split_by_daypart(spark, warehouse):
    bike_order = {"order_id": "a", "service_id": 1, "city": "North"}
    data_dir = warehouse(
        service_dim=[BIKE],
        dispatch_events=[
            bike_order | {"event_type": "offered", "hour": h} for h in (6, 10, 1, None)
        ],
        order_facts=[bike_order | {"hour": 16}] * 2,
    )
    merged = mart.service_plan_metric_tables(spark, data_dir, dayparts=True)
    offer_columns = (
        f"offers_bike{suffix}" for suffix in ("", "_morning", "_evening", "_night")
    )
    assert collect_sorted(merged, *offer_columns, "orders_bike_evening") == [
        (4, 2, 0, 1, 1)
    ]
