"""Test support jobs against hand-computed expected results."""

from cohortlab.plans import support
from tests.checks import read_text_table, collect_sorted


def make_bot_event(stage: str, second: float = 0) -> dict:
    return {"kind": f"bot_{stage}", "second": second, "props": {"context": "plans"}}


def make_call_event(second: float = 0, **props) -> dict:
    default_props = {"direction": "in", "wrap_s": "600", "service": "Bike"}
    return {"kind": "support_call", "second": second, "props": default_props | props}


def test_rating_pairs_only_with_immediately_preceding_start(spark, warehouse):
    events = [
        make_bot_event("start", 0),
        make_bot_event("start", 10),
        make_bot_event("rating", 25.5),
        make_bot_event("rating", 30),
    ]
    summary_df = support.time_to_rating(spark, warehouse(app_events=events))
    assert collect_sorted(summary_df, "pairs", "under_119", "stddev_s", "p99") == [
        (1, 1, None, 15.5)
    ]


def test_call_during_bot_session_has_negative_time_to_call(spark, warehouse, out_dir):
    call_times = {"start": "2025-03-09 01:59:00", "end": "2025-03-09 03:01:00"}
    events = [
        make_bot_event("start", 0),
        make_call_event(5, **call_times),
        make_bot_event("rating", 20),
        make_bot_event("escalation", 99),
    ]
    sequence_df = support.bot_rating_call_sequence(
        spark, warehouse(app_events=events), out_dir=out_dir
    )
    assert collect_sorted(sequence_df, "to_rate_s", "to_call_s", "talk_s") == [
        (20.0, -15.0, 3720.0)
    ]
    (report_row,) = read_text_table(out_dir / "time_to_rate")
    assert (report_row["under_119"], report_row["p50"]) == ("1", "20.0")


def test_escalation_reasons_writes_full_and_top_n_rankings(spark, warehouse, out_dir):
    calls = [make_call_event(outcome=outcome) for outcome in "cbca"]
    excluded_calls = [
        make_call_event(outcome="a", wrap_s="600.4"),
        make_call_event(outcome="a", direction="out"),
    ]
    data_dir = warehouse(
        app_events=[
            *calls,
            *excluded_calls,
            make_bot_event("escalation"),
            make_bot_event("escalation"),
        ]
    )
    support.escalation_reasons(spark, data_dir, top=2, out_dir=out_dir)
    ranking = read_text_table(out_dir / "report")
    assert [row["outcome"] + row["calls"] for row in ranking] == ["c2", "a1", "b1"]
    assert read_text_table(out_dir / "top_reasons") == ranking[:2]


def test_only_empty_string_csat_counts_as_blank(spark, warehouse):
    ratings = [
        {"kind": "bot_escalation", "props": {"csat": csat}} for csat in ("", None)
    ]
    data_dir = warehouse(
        app_events=[make_bot_event("start"), {"kind": "call_request"}, *ratings]
    )
    daily_df = support.support_satisfaction_daily(spark, data_dir)
    assert collect_sorted(daily_df, "channel", "ratings", "satisfied", "blank") == [
        ("bot", None, None, None),
        ("call", 2, 0, 1),
    ]


def test_overall_contact_rate_includes_days_without_calls(spark, warehouse, out_dir):
    days = ["2025-02-01", "2025-02-09", "2025-02-10"]
    data_dir = warehouse(
        app_events=[make_call_event(service="CAB"), make_call_event()],
        service_dim=[{"service_id": 1, "category": "Cab"}],
        order_facts=[{"service_id": 1, "day": day} for day in days],
    )
    support.contact_rate(
        spark, data_dir, start="2025-02-02", service="cab", out_dir=out_dir
    )
    assert [list(row.values()) for row in read_text_table(out_dir / "report")] == [
        ["2025-02-10", "1", "1", "100.0"],
        ["", "1", "2", "50.0"],
    ]


def step(
    kind: str,
    entity_id: int | None = 1,
    city: str | None = "North",
    day: int = 10,
    **props,
):
    dimensions = {"city": city, "day": f"2025-02-{day:02}"}
    return {"kind": kind, "entity_id": entity_id, "props": props, **dimensions}


def test_help_clicks_include_repeat_clicks_and_period_boundaries(spark, warehouse):
    faq_props = {"service": "BIKE", "source": "Faq"}
    included_clicks = [
        step("help_click", day=day, **faq_props) for day in (5, 5, 6, 24, 24)
    ]
    excluded_clicks = [
        step("help_click", day=25, **faq_props),
        step("help_click", None, **faq_props),
    ]
    data_dir = warehouse(
        app_events=[*included_clicks, *excluded_clicks, step("help_click")]
    )
    assert collect_sorted(support.help_clicks_pre_post(spark, data_dir)) == [(2, 3)]


def test_stage_counts_require_start_event_and_leave_empty_stages_null(spark, warehouse):
    start_event = step("bot_start", context="plans")
    anonymous_start = step("bot_start", None, context="plans")
    ratings = [step("bot_rating", day=day, context="plans") for day in (10, 11)]
    events = [
        start_event,
        start_event,
        anonymous_start,
        *ratings,
        step("bot_escalation", context="Plans"),
    ]
    counts_df = support.support_stage_counts(spark, warehouse(app_events=events))
    assert collect_sorted(counts_df, "starts", "ratings", "escalations") == [
        (3, 1, None)
    ]


def test_ratings_count_only_for_entities_with_start_in_same_group(spark, warehouse):
    group_props = {"service": "Bike", "context": "plans"}
    events = [
        *[step("bot_start", **group_props)] * 2,
        *(
            step("bot_rating", day=11, csat=csat, **group_props)
            for csat in ("satisfied", "", None)
        ),
        step("bot_rating", 2, csat="satisfied", **group_props),
        *(step(kind, city=None, **group_props) for kind in ("bot_start", "bot_rating")),
        step("bot_start", service="bike", context=""),
    ]
    assert collect_sorted(
        support.satisfaction_by_city_service(spark, warehouse(app_events=events))
    ) == [
        (None, "bike", "plans", 1, 1, None, None, None, None),
        ("north", "bike", "plans", 1, 2, 3, 1, 0, 1),
    ]


def test_city_channel_metrics_are_null_for_missing_event_kinds(spark, warehouse):
    events = [
        *(step("bot_start", city=city) for city in ("North", "NORTH", None)),
        *(step("call_request", city=city) for city in ("North", "South")),
        *[step("bot_escalation", csat="not_satisfied")] * 2,
        step("bot_escalation", 2, csat=""),
        step("bot_escalation", 2),
        step("bot_rating", None, csat="satisfied"),
    ]
    channels_df = support.support_channels_by_city(spark, warehouse(app_events=events))
    assert collect_sorted(channels_df) == [
        ("north", 2, None, None, None, None, 1, 4, 2, 0, 2, 1)
    ]
