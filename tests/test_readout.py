"""Tests for experiment readouts against hand-calculated results."""

from datetime import date, timedelta

import pytest

from cohortlab.plans import mart, readout
from tests.checks import read_text_table, collect_sorted

ANCHOR = date(2025, 2, 20)


def day_at_offset(offset: int) -> str:
    return str(ANCHOR + timedelta(offset))


def make_event(
    kind: str, offset: int = 0, entity_id: int = 1, second: int = 0, **props
) -> dict:
    time_fields = {"day": day_at_offset(offset), "second": second}
    return {
        "kind": kind,
        "entity_id": entity_id,
        "city": "North",
        "props": props,
        **time_fields,
    }


def test_pre_and_post_periods_span_fourteen_days(spark, warehouse, out_dir):
    offsets = [-15, -14, -1, 0, 5, 13, 14]
    data_dir = warehouse(
        app_events=[
            make_event("plan_confirmed"),
            make_event("online", -1),
            *(make_event("app_open", offset) for offset in offsets),
        ],
        login_slices=[
            {"day": day_at_offset(o), "status": "2", "duration_ms": 10_800_000}
            for o in (-1, 0)
        ],
        order_facts=[{"day": day_at_offset(offset)} for offset in (0, 0, 0, 1, 5)],
    )
    study = readout.event_study_first_confirmation(spark, data_dir, out_dir=out_dir)
    assert collect_sorted(
        study, "period", "opened_days", "rides_per_day", "hours_per_day"
    ) == [
        ("post", 3.0, 2.0, 0.0),
        ("pre", 2.0, 0.0, 3.0),
    ]
    (report,) = read_text_table(out_dir / "report")
    assert (report["city"], report["rides_pre"], report["rides_post"]) == (
        "north",
        "0.0",
        "4.0",
    )


@pytest.mark.parametrize(
    ("include_inactive", "expected"),
    [(False, [("post", 1, 1.0)]), (True, [("post", 2, 0.5), ("pre", 2, 0.0)])],
)
def test_inactive_entities_are_included_only_when_requested(
    spark, warehouse, include_inactive, expected
):
    confirmations = [
        make_event("plan_confirmed", entity_id=entity) for entity in (1, 2)
    ]
    data_dir = warehouse(
        app_events=[
            *confirmations,
            make_event("app_open", 2),
            make_event("app_open", 3),
        ]
    )
    study = readout.event_study_first_confirmation(
        spark, data_dir, period_days=3, include_inactive=include_inactive
    )
    assert collect_sorted(study, "period", "entities", "opened_days") == expected


def test_event_study_reads_stored_panel_instead_of_logs(spark, warehouse, out_dir):
    data_dir = warehouse(
        entity_profile=[{"activated": day_at_offset(-90)}],
        app_events=[make_event("plan_confirmed"), make_event("app_open", 1)],
    )
    mart.daily_activity_panel(spark, data_dir, out_dir=out_dir)
    warehouse(app_events=[make_event("app_open", 0)])
    study = readout.event_study_from_panel(
        spark, data_dir, panel_path=str(out_dir / "panel")
    )
    assert collect_sorted(study, "period", "opened_days") == [("post", 1.0)]

    warehouse(app_events=[make_event("app_open", 2), make_event("app_open", 30)])
    with pytest.raises(
        ValueError,
        match=f"lacks 12 days from {day_at_offset(2)} to {day_at_offset(13)}",
    ):
        readout.event_study_from_panel(
            spark, data_dir, panel_path=str(out_dir / "panel")
        )


def test_pre_period_length_matches_time_since_adoption(spark, warehouse, out_dir):
    data_dir = warehouse(
        app_events=[
            make_event("plan_confirmed"),
            make_event("plan_confirmed", -10, entity_id=2),
        ],
        order_facts=[{"day": day_at_offset(offset)} for offset in (-6, -5, 0, 4, 4, 5)],
        earnings_daily=[
            {"day": day_at_offset(offset), "login_hours": 2} for offset in (0, 1)
        ],
    )
    columns = ("period_days", "orders_pre", "orders_post", "days_change", "hours_post")
    assert collect_sorted(readout.mirrored_lift_by_city(spark, data_dir), *columns) == [
        (5, 1, 3, 1, 2)
    ]
    readout.mirrored_lift_by_city(
        spark, data_dir, include_inactive=True, out_dir=out_dir
    )
    assert [row["period_days"] for row in read_text_table(out_dir / "report")] == [
        "15",
        "5",
    ]


def test_mandate_lift_includes_only_active_mandates(spark, warehouse):
    active_props = {"status": "Active", "created": "20250110"}
    data_dir = warehouse(
        app_events=[
            make_event("mandate", -40, **active_props),
            make_event("mandate", -40, entity_id=2, **active_props),
            make_event(
                "mandate", -39, entity_id=2, status="revoked", created="20250110"
            ),
            make_event("mandate", -40, entity_id=3, status="active", created="2025011"),
        ],
        order_facts=[
            {"entity_id": entity, "day": "2025-01-10"} for entity in (1, 2, 3)
        ],
        segment_snapshots=[{"run_date": "2025-02-25", "consistency": "daily"}],
    )
    relabel = {"consistency": {"daily": "regular", "regular": "daily"}}
    lift = readout.mandate_lift_by_segment(spark, data_dir, relabel=relabel)
    assert collect_sorted(
        lift, "overall", "consistency", "entities", "orders_post"
    ) == [
        (False, "regular", 1, 1.0),
        (True, None, 1, 1.0),
    ]


def test_mandate_flow_edges_follow_event_order(spark, warehouse):
    histories = {
        1: ["revoked", "initiated", "active"],
        2: ["active", "revoked", "initiated", "active", "revoked"],
        3: ["active", "initiated", "revoked"],
    }
    events = [
        make_event("mandate", entity_id=entity, second=second, status=status)
        for entity, history in histories.items()
        for second, status in enumerate(history)
    ]
    edges = readout.mandate_flow_edges(spark, warehouse(app_events=events))
    assert collect_sorted(edges.filter("entities > 0")) == [
        ("activated", "now_active", 1),
        ("activated", "revoked", 2),
        ("initiated", "activated", 3),
        ("recreated", "now_revoked", 1),
        ("revoked", "now_revoked", 1),
        ("revoked", "recreated", 1),
    ]


@pytest.fixture
def one_buyer(warehouse):
    """Entity 1 purchases on two days but visits only on the first. Entity 2 has no activity."""
    visit = {"screen": "pay_a", "mode": "solo"}
    purchase = {"txn_type": "subscription_purchase", "owner_type": "Driver"}
    member = {"list_name": "exp_plan_choice", "arm": "test", "performance": "top"}
    return warehouse(
        app_events=[
            make_event("screen_visit", second=1, source="menu", **visit),
            make_event("screen_visit", second=2, source="banner", **visit),
        ],
        ledger_txns=[
            {"day": day_at_offset(0), **purchase},
            {"day": day_at_offset(1), **purchase},
        ],
        segment_snapshots=[{"run_date": day_at_offset(3)}],
        cohort_lists=[
            {"city": "North", **member},
            {"entity_id": 2, "city": "South", **member},
        ],
    )


def test_latest_attributable_purchase_uses_same_day_last_touch_source(spark, one_buyer):
    attribution = readout.purchase_attribution(spark, one_buyer)
    assert collect_sorted(attribution, "purchase_day", "source") == [(ANCHOR, "banner")]


def test_adoption_funnel_filters_cities_and_validates_date_ranges(spark, one_buyer):
    funnel = readout.adoption_funnel(spark, one_buyer, cities=["SOUTH"])
    assert collect_sorted(funnel, "entity_id", "visit_day", "purchased") == [
        (2, None, False)
    ]
    with pytest.raises(ValueError, match="after its end"):
        readout.adoption_funnel(spark, one_buyer, post=("2025-03-24", "2025-02-06"))


def test_adoption_summary_report_is_transposed(spark, one_buyer, out_dir):
    readout.adoption_summary(spark, one_buyer, out_dir=out_dir)
    report = read_text_table(out_dir / "report")
    assert [row["measure"] for row in report[:3]] == ["base", "visited", "purchased"]
    purchased = {(row["arm"], row["city"]): row["new"] for row in report[2::7]}
    assert (purchased["test", "north"], purchased["test", "south"]) == ("1.0", "0.0")


def test_adopters_export_includes_segments(spark, one_buyer, out_dir):
    readout.adopters_export(spark, one_buyer, out_dir=out_dir)
    (adopter,) = read_text_table(out_dir / "adopters")
    assert (adopter["entity_id"], adopter["performance"]) == ("1", "top")
    assert read_text_table(out_dir / "summary") == [{"adopters": "1"}]


def test_reach_by_arm_reads_assignments_from_external_files(spark, one_buyer, tmp_path):
    for arm, ids in {"a": "1\n1\n5", "b": "2"}.items():
        (tmp_path / arm).write_text(f"entity_id\n{ids}\n")
    files = {arm: str(tmp_path / arm) for arm in "ab"}
    reach = readout.reach_by_arm(
        spark,
        one_buyer,
        arm_files=files,
        pre=(None, day_at_offset(-1)),
        post=(day_at_offset(0), None),
    )
    assert collect_sorted(reach, "arm", "period", "members", "visitors") == [
        ("a", "post", 2, 1),
        ("a", "pre", 2, 0),
        ("b", "post", 1, 0),
        ("b", "pre", 1, 0),
    ]


def test_city_date_range_overrides_default(spark, warehouse):
    visits = [
        {**make_event("screen_visit", offset), "city": city}
        for offset in (0, 1)
        for city in ("North", None)
    ]
    data_dir = warehouse(app_events=visits)
    filtered_visits = readout.city_window_visits(
        spark,
        data_dir,
        by_city={"NORTH": (day_at_offset(0), day_at_offset(0))},
        default=(day_at_offset(1), None),
    )
    assert collect_sorted(filtered_visits, "city", "day") == [
        (None, ANCHOR + timedelta(1)),
        ("north", ANCHOR),
    ]


@pytest.mark.parametrize(
    ("grain", "cuts", "expected"),
    [
        ("month", ["performance"], [("2025-02", "top", 2.0)]),
        (
            "day",
            ["performance"],
            [("2025-02-03", "top", 1.0), ("2025-02-10", "low", 1.0)],
        ),
        ("week", [], [("2025-06", 1.0), ("2025-07", 1.0)]),
    ],
)
def test_segment_trend_groups_by_grain_and_dimensions(
    spark, warehouse, grain, cuts, expected
):
    labels_by_date = {"2025-02-09": "top", "2025-02-11": "high", "2025-02-16": "low"}
    data_dir = warehouse(
        earnings_daily=[
            {"day": f"2025-02-{day}", "rides": 1} for day in ("03", "10", "11")
        ],
        segment_snapshots=[
            {"run_date": run_date, "performance": label}
            for run_date, label in labels_by_date.items()
        ],
    )
    trend = readout.segment_trend_weekly(
        spark, data_dir, end="2025-02-10", grain=grain, cuts=cuts
    )
    assert "consistency" not in trend.columns
    assert (
        collect_sorted(trend.filter("all_cities"), grain, *cuts, "active_days")
        == expected
    )


def test_order_intensity_filters_by_period_and_status(spark, warehouse):
    data_dir = warehouse(
        cohort_lists=[
            {"list_name": "exp_low_price", "arm": arm} for arm in ("test", "control")
        ],
        order_facts=[
            {"day": day_at_offset(0), "status": "cancelled"},
            {"day": day_at_offset(-1)},
        ],
    )
    intensity = readout.order_intensity_by_arm(
        spark,
        data_dir,
        pre=(day_at_offset(-1), day_at_offset(-1)),
        post=(day_at_offset(0), day_at_offset(0)),
        status="cancelled",
    )
    assert collect_sorted(intensity, "arm", "period") == [
        ("control", "post"),
        ("test", "post"),
    ]


def make_member(
    entity_id: int, arm: str = "test", offset: int = -5, **overrides
) -> dict:
    defaults = {
        "list_name": "exp_plan_choice",
        "day": day_at_offset(offset),
        "city": "NORTH",
    }
    return {**defaults, "entity_id": entity_id, "arm": arm, **overrides}


def make_payment(entity_id: int, offset: int) -> dict:
    purchase_fields = {"txn_type": "subscription_purchase", "owner_type": "Driver"}
    return {"entity_id": entity_id, "day": day_at_offset(offset), **purchase_fields}


@pytest.mark.parametrize(
    ("anchor", "expected"),
    [
        (
            "first_purchase",
            [("test", "north", "post", 1, 6), ("test", "north", "pre", 1, 9)],
        ),
        ("latest_plan", [("north", "post", 1, 3), ("north", "pre", 1, 12)]),
        ("never_switched", [(None, "post", 1, 5), (None, "pre", 1, 10)]),
        (
            "city_launch",
            [
                (arm, "north", *period)
                for arm in ("control", "test")
                for period in [("post", 1, 13), ("pre", 1, 2)]
            ],
        ),
    ],
)
def test_log_and_panel_event_studies_match_for_each_anchor(
    spark, warehouse, anchor, expected
):
    plan_choices = [
        (1, 0, "commission"),
        (1, 5, "Per_KM"),
        (3, 3, None),
        (3, 4, "per_km"),
        (3, 6, None),
    ]
    data_dir = warehouse(
        app_events=[
            *(
                make_event("plan_confirmed", day, entity, plan=plan)
                for entity, day, plan in plan_choices
            ),
            *(
                make_event("app_open", day, entity)
                for day in range(-7, 8)
                for entity in (1, 2, 3, 3)
            ),
        ],
        cohort_lists=[
            make_member(1),
            make_member(1, offset=2),
            make_member(2, "control", -7),
            make_member(3, None),
        ],
        ledger_txns=[
            make_payment(1, -1),
            make_payment(1, 2),
            make_payment(1, 4),
            make_payment(2, 26),
        ],
        entity_profile=[
            {"entity_id": entity, "activated": day_at_offset(-90)}
            for entity in (1, 2, 3)
        ],
    )
    from_logs = getattr(readout, f"event_study_{anchor}")(spark, data_dir)
    from_panel = readout.event_study_from_panel(spark, data_dir, anchor=anchor)
    columns = from_logs.columns[: from_logs.columns.index("opened_days") + 1]
    assert (
        collect_sorted(from_logs, *columns)
        == collect_sorted(from_panel, *columns)
        == expected
    )
    assert "earnings" in from_panel.columns


def test_daily_profile_covers_all_offsets_and_averages_over_observed_entities(
    spark, warehouse
):
    events = [
        make_event("plan_confirmed"),
        make_event("plan_confirmed", 2, 2),
        *[make_event("app_open", 1)] * 2,
    ]
    data_dir = warehouse(app_events=events, order_facts=[{"day": day_at_offset(1)}] * 3)
    profile = collect_sorted(readout.event_study_daily_profile(spark, data_dir))
    assert [row[0] for row in profile] == list(range(-14, 14))
    assert profile[11:17] == [
        (-3, None, None, None, None, 0),
        (-2, 0, 0, 0, 0, 1),
        (-1, 0, 0, 0, 0, 1),
        (0, 0, 0, 0, 0, 2),
        (1, 1, 1, 3, 0, 1),
        (2, 0, 0, 0, 0, 1),
    ]


def test_per_entity_totals_count_only_app_open_days(spark, warehouse):
    earnings_row = {
        "gross": 10,
        "take": 2,
        "total_incentives": 1,
        "tax": 1,
        "spread_plan_fee": 1,
    }
    data_dir = warehouse(
        app_events=[
            make_event("plan_confirmed"),
            *(make_event("app_open", offset) for offset in (-15, -14, 0, 13, 14)),
        ],
        order_facts=[
            *[{"order_id": "a", "day": day_at_offset(13)}] * 2,
            {"day": day_at_offset(0), "is_fraud": True},
        ],
        earnings_daily=[{**earnings_row, "day": day_at_offset(n)} for n in (0, 0, 1)]
        + [{"day": day_at_offset(-14), "gross": 9}],
    )
    totals = readout.event_study_per_entity(spark, data_dir)
    assert collect_sorted(totals) == [
        (1, "post", ANCHOR, 2, 1, 1, 14),
        (1, "pre", ANCHOR, 1, 0, 0, 0),
    ]


def test_lift_by_adoption_day_requires_more_than_ten_active_entities(spark, warehouse):
    adoption_offsets = {entity: -6 if entity < 12 else -7 for entity in range(22)}
    orders = [{"entity_id": entity, "day": day_at_offset(4)} for entity in range(1, 22)]
    order_txn = {"day": day_at_offset(-17), "txn_type": "order", "service": "bike"}
    data_dir = warehouse(
        app_events=[
            make_event("plan_confirmed", offset, entity)
            for entity, offset in adoption_offsets.items()
        ],
        order_facts=[
            *orders,
            *[{"order_id": "a", "day": day_at_offset(-17)}] * 2,
            {"day": day_at_offset(-18)},
        ],
        ledger_txns=[order_txn | {"amount": 22}, order_txn],
    )
    lift = readout.mirrored_lift_by_adoption_day(spark, data_dir)
    columns = ("anchor_day", "entities", "orders_pre", "orders_post", "earnings_change")
    assert collect_sorted(lift, *columns) == [(date(2025, 2, 14), 11, 1 / 11, 1, -2)]


def test_adoption_by_source_segment_and_plan_for_cabs(
    spark, warehouse, out_dir, settings
):
    settings({"spark.sql.pivotMaxValues": "1"})
    visit_sources = [
        (1, 0, "banner"),
        (1, 1, None),
        (2, 0, "plan_page"),
        (3, 0, "menu"),
    ]
    data_dir = warehouse(
        cohort_lists=[
            *(make_member(n, performance="low") for n in (1, 1, 2, 3)),
            make_member(1),
            make_member(4),
        ],
        segment_snapshots=[
            {"entity_id": n, "run_date": day_at_offset(0), "service": "cab"}
            for n in (1, 2)
        ],
        ledger_txns=[
            *(make_payment(entity, 0) for entity in (1, 2, 3)),
            make_payment(4, -15),
        ],
        app_events=[
            *(
                make_event(
                    "screen_visit",
                    0,
                    entity,
                    second,
                    screen="pay_a",
                    mode="solo",
                    source=source,
                )
                for entity, second, source in visit_sources
            ),
            make_event("plan_confirmed", 32, 4, plan="Per_KM"),
            make_event("plan_confirmed", 33, 4, plan="late"),
        ],
    )
    breakdown = readout.adoption_breakdown(spark, data_dir, service="cab")
    assert collect_sorted(breakdown.drop("arm", "city")) == [
        (False, "consistency", None, 1),
        (False, "performance", None, 1),
        (False, "performance", "low", 1),
        (False, "source", None, 1),
        (True, "plan", "per_km", 1),
    ]
    segment_counts = readout.adopters_by_segment(spark, data_dir, service="cab")
    assert collect_sorted(
        segment_counts, "bought_before", "performance", "base", "adopters"
    ) == [
        (False, None, 1, 1),
        (False, "low", 3, 2),
        (True, None, 1, 1),
    ]
    readout.adoption_summary(spark, data_dir, out_dir=out_dir)
    assert [list(row.values()) for row in read_text_table(out_dir / "report")][:2] == [
        ["north", "test", "base", "3.0", "1.0"],
        ["north", "test", "visited", "0.0", "0.0"],
    ]


def test_segment_migration_includes_entries_exits_and_unknown_labels(spark, warehouse):
    before, after = "2025-01-07", "2025-02-25"
    labels = [
        (1, before, "low"),
        (1, before, "low"),
        (1, after, "top"),
        (2, before, "low"),
    ]
    labels += [
        (3, after, None),
        (4, before, "Low"),
        (4, after, "mid"),
        (5, "2025-02-02", "mid"),
    ]
    rows = [dict(zip(("entity_id", "run_date", "performance"), row)) for row in labels]
    assert collect_sorted(
        readout.segment_migration(spark, warehouse(segment_snapshots=rows))
    ) == [
        ("absent", 0, 0, 0, 0, 1, 0, 1, 0.25),
        ("low", 0, 0, 0, 1, 0, 1, 2, 0.5),
        ("other", 0, 1, 0, 0, 0, 0, 1, 0.25),
    ]


def test_segment_trend_filters_by_city_and_service(spark, warehouse):
    earnings_rows = [
        {"city": "North", "rides": 2},
        {"city": "South", "rides": 9},
        {"rides": 5},
    ]
    labels = {"bike": "top", "cab": "low"}
    snapshots = [
        {"run_date": "2025-02-16", "service": s, "performance": p}
        for s, p in labels.items()
    ]
    data_dir = warehouse(earnings_daily=earnings_rows, segment_snapshots=snapshots)
    trend = readout.segment_trend_weekly(
        spark, data_dir, cities=["NORTH"], service="cab"
    )
    actual = collect_sorted(trend, "city", "performance", "rides_per_day")
    assert actual == [(None, "low", 2), ("north", "low", 2)]


def test_adopter_is_matched_to_nearest_control_that_never_adopted(
    spark, warehouse, out_dir
):
    baseline_rides = {1: 4, 2: 2, 3: 6, 4: 4, 5: 4}
    rides_near_anchor = [(1, -15, 50), (1, -14, 1), (1, 13, 3), (1, 13, 3)]
    rides_near_anchor += [(2, -1, 2), (2, 0, None), (2, 14, 9)]
    data_dir = warehouse(
        cohort_lists=[
            make_member(1),
            *(make_member(n, "control") for n in (2, 3, 4)),
            make_member(5, city="Far"),
        ],
        app_events=[
            make_event("plan_confirmed", day, n)
            for n, day in [(1, 0), (4, 60), (5, 25)]
        ],
        earnings_daily=[
            *(
                {"entity_id": n, "day": "2025-01-23", "rides": r}
                for n, r in baseline_rides.items()
            ),
            *(
                {"entity_id": n, "day": day_at_offset(day), "rides": rides}
                for n, day, rides in rides_near_anchor
            ),
        ],
    )
    lift = readout.matched_control_lift(spark, data_dir, out_dir=out_dir)
    assert collect_sorted(lift.drop("anchor_day")) == [
        (1, "north", 2, pytest.approx(2 / 1.6**0.5), 5, -2, 0, 0),
        (5, "far", None, None, 0, None, 0, None),
    ]
    assert [list(row.values()) for row in read_text_table(out_dir / "report")] == [
        ["far", "0", "1", "", ""],
        ["north", "1", "0", "7.0", "0.0"],
    ]
