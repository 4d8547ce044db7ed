"""Test each job against its reference SQL, where available, on heavily corrupted data."""

import pytest

from cohortlab.catalog import JOBS, get_expected_sql
from cohortlab.cli import get_job_options
from tests.checks import assert_matches_sql, read_text_table


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_expected_sql(job)]
)
def test_job_matches_reference_sql(spark, rough_dir, out_dir, name):
    job = JOBS[name]
    writes_output = "out_dir" in get_job_options(job)
    result = (
        job(spark, rough_dir, out_dir=out_dir)
        if writes_output
        else job(spark, rough_dir)
    )
    row_count = assert_matches_sql(result, get_expected_sql(job), rough_dir)
    assert row_count > 0
    assert any(out_dir.rglob("part-*")) == writes_output
    if (out_dir / "report").exists():
        report = read_text_table(out_dir / "report")
        assert len(report) == row_count or list(report[0]) != result.columns


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("arm_scorecard", 6),
        ("mandate_flow_edges", 10),
        ("contact_rate", 1),
        ("time_to_rating", 1),
        ("help_clicks_pre_post", 1),
        ("mandate_lift_by_segment", 0),
        ("purchase_frequency_crosstab", 0),
        ("quantile_buckets", 0),
        ("linked_accounts", 0),
        ("metric_tables_merge", 0),
        ("stream_event_ingest", 0),
        ("stream_bot_rating_pairs", 0),
        ("event_study_daily_profile", 28),
        ("matched_control_lift", 0),
        ("plan_retention_curves", 0),
        ("purchase_reconciliation", 0),
        ("segment_history", 0),
        ("service_plan_metric_tables", 0),
        ("service_work_trend", 0),
        ("trailing_feature_history", 0),
        ("pay_model_audit", 0),
        ("weekly_supply_flows", 0),
    ],
)
def test_job_handles_empty_tables(spark, warehouse, name, rows):
    job, empty_dir = JOBS[name], warehouse()
    assert (
        assert_matches_sql(job(spark, empty_dir), get_expected_sql(job), empty_dir)
        == rows
    )
