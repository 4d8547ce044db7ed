"""Tests that sketch-based estimates match exact results within their error bounds."""

import numpy as np

from cohortlab.catalog import read_sql
from cohortlab.plans import design, mart, readout
from tests.checks import run_sql


def assert_ranks_within(estimates, sql_path: str, data_dir: str, points: float) -> None:
    _, exact_rows = run_sql(read_sql(sql_path), data_dir)
    values_by_group = {
        (city, measure): np.array(values) for city, measure, values in exact_rows
    }
    rows = estimates.collect()
    assert {(row.city, row.measure) for row in rows} == values_by_group.keys()
    for city, measure, percentile, n, estimate in rows:
        values = values_by_group[city, measure]
        assert n == len(values)
        assert 100 * np.mean(values < estimate) <= percentile + points
        assert 100 * np.mean(values <= estimate) >= percentile - points


def test_approx_offer_distance_percentiles_within_tolerance(spark, large_dir):
    estimates = mart.approx_offer_distance_percentiles(spark, large_dir)
    assert_ranks_within(
        estimates, "plans/mart/sql/offer_distances.sql", large_dir, points=0.1
    )


def test_approx_covariate_edges_within_tolerance(spark, rough_dir):
    estimates = design.approx_covariate_edges(spark, rough_dir)
    assert_ranks_within(
        estimates, "plans/design/sql/city_covariates.sql", rough_dir, points=0.5
    )


def test_approx_stage_reach_within_tolerance(spark, large_dir):
    _, exact_rows = run_sql(
        read_sql("plans/readout/sql/exact_stage_reach.sql"), large_dir
    )
    expected = {row[:3]: row[3:] for row in exact_rows}
    estimates = readout.approx_stage_reach(spark, large_dir).collect()
    assert len(estimates) == len(expected)
    for row in estimates:
        row_count, entity_count = expected[row[:3]]
        assert row.row_count == row_count
        assert abs(row.entities - entity_count) <= max(2, 0.05 * entity_count)
