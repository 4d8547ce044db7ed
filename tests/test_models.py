"""Test that models recover known patterns in synthetic data and generalise to held-out data."""

from datetime import date, timedelta
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col

from cohortlab.operators.learning import kmeans_cluster, roc_auc_scores
from cohortlab.plans import models
from tests.checks import collect_sorted

MEASURES = ["rides", "hours", "earnings", "active_days"]
FIRST_MONDAY = date(2025, 3, 24)


def pairwise_auc(scores, labels) -> float:
    positives = np.array(scores)[labels]
    negatives = np.array(scores)[~np.array(labels)]
    return float(np.mean((np.sign(positives[:, None] - negatives) + 1) / 2))


def test_entities_are_assigned_to_nearest_centroid(spark, rough_dir, settings):
    result = models.behaviour_clusters(spark, rough_dir)
    matrix = np.array(collect_sorted(result, *MEASURES, "cluster"), dtype=float)
    log_features = np.log1p(matrix[:, :4].clip(0))
    clusters = matrix[:, 4]
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array([points[clusters == cluster].mean(0) for cluster in range(4)])
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(1)
    assert np.mean(nearest == clusters) >= 0.95

    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"}
    )
    assert collect_sorted(
        models.behaviour_clusters(spark, rough_dir)
    ) == collect_sorted(result)


def test_entities_with_identical_features_share_a_cluster(spark, warehouse):
    rows = [
        {"entity_id": entity_id, "rides": 1, "order_earnings": -5}
        for entity_id in range(3)
    ]
    clustered = models.behaviour_clusters(spark, warehouse(earnings_daily=rows))
    assert collect_sorted(clustered, "cluster") == [(0,)] * 3


def test_roc_auc_counts_ties_as_half(spark):
    scores = [0.1, 0.4, 0.4, 0.4, 0.8, 1.0]
    labels = [False, True, False, True, False, True]
    df = spark.createDataFrame(list(zip(scores, labels, strict=True)), ["s", "hit"])
    auc = pairwise_auc(scores, labels)
    assert roc_auc_scores(df, [col("s"), 1 - col("s")], "hit") == pytest.approx(
        [auc, 1 - auc]
    )


def test_propensity_is_calibrated_and_ranks_as_well_as_active_days(spark, large_dir):
    rows = models.adoption_propensity(spark, large_dir).filter("arm = 'test'").collect()
    scores = [row.score for row in rows]
    adopted = [row.adopted for row in rows]
    assert all(0 <= score <= 1 for score in scores)
    assert np.mean(scores) == pytest.approx(np.mean(adopted), abs=0.01)
    baseline_auc = pairwise_auc([row.active_days for row in rows], adopted)
    assert pairwise_auc(scores, adopted) >= baseline_auc - 0.001


def make_members(arms: dict[int, str]) -> list[dict]:
    return [
        {"entity_id": i, "arm": arm, "list_name": "exp_plan_choice"}
        for i, arm in arms.items()
    ]


def test_propensity_generalises_to_held_out_members(spark, warehouse):
    rng = np.random.default_rng(4)
    hours = rng.integers(1, 100, 400)
    adopted = hours + rng.normal(0, 15, 400) > 50
    data_dir = warehouse(
        cohort_lists=make_members(
            {i: "test" if i < 200 else "control" for i in range(400)}
        ),
        earnings_daily=[
            {"entity_id": i, "day": "2025-01-10", "rides": 1, "login_hours": hours[i]}
            for i in range(400)
        ],
        app_events=[
            {"entity_id": i, "kind": "plan_confirmed"} for i in range(200) if adopted[i]
        ],
    )
    scored = collect_sorted(
        models.adoption_propensity(spark, data_dir), "entity_id", "score"
    )
    assert pairwise_auc([score for _, score in scored[200:]], adopted[200:]) > 0.9


def test_propensity_falls_back_to_base_rate_for_single_class_test_arm(spark, warehouse):
    data_dir = warehouse(
        cohort_lists=make_members({1: "test", 2: "control"}),
        app_events=[{"kind": "plan_confirmed"}],
    )
    scored = models.adoption_propensity(spark, data_dir)
    assert collect_sorted(scored) == [
        (1, "test", 0, 0, 0, 0, True, 1),
        (2, "control", 0, 0, 0, 0, False, 1),
    ]


def make_weekly_orders(day_offsets: range, city: str = "North") -> list[dict]:
    """Build orders with weekly seasonality: none on Mondays, one on Tuesdays, and so on."""
    dates = (FIRST_MONDAY + timedelta(offset) for offset in day_offsets)
    return [
        {"day": str(day), "city": city} for day in dates for _ in range(day.weekday())
    ]


def test_pure_weekly_seasonality_has_zero_residual(spark, warehouse):
    data_dir = warehouse(
        order_facts=make_weekly_orders(range(21))
        + make_weekly_orders(range(12), "Short")
    )
    rows = models.city_order_seasonality(spark, data_dir).collect()
    north_rows = [row for row in rows if row.city == "north"]
    assert len(north_rows) == 20
    expected_seasonal = [row.day.weekday() - 3 for row in north_rows]
    assert [row.seasonal for row in north_rows] == pytest.approx(expected_seasonal)
    assert [row.remainder for row in north_rows if row.trend] == pytest.approx([0] * 14)
    assert {row.seasonal for row in rows if row.city == "short"} == {None}


def test_forecast_extrapolates_seasonality_without_data_leakage(spark, warehouse):
    holdout_orders = make_weekly_orders(range(28, 35)) * 2 + make_weekly_orders(
        range(28, 35), "New"
    )
    data_dir = warehouse(
        order_facts=make_weekly_orders(range(28))
        + make_weekly_orders(range(26, 27), "Young")
        + holdout_orders
    )
    forecast = models.city_order_forecast(spark, data_dir)
    north_rows = collect_sorted(
        forecast.filter("city = 'north'"), "actual", "last_week", "forecast"
    )
    assert north_rows == [(2 * n, n, pytest.approx(n)) for n in range(7)]
    other_rows = collect_sorted(
        forecast.filter("city <> 'north'"), "city", "day", "last_week"
    )
    assert other_rows == [
        ("young", date(2025, 4, 21 + n), 5 * (n == 5)) for n in range(7)
    ]


@pytest.mark.parametrize("learn_until", ["2025-03-12", "2025-04-20"])
def test_forecast_error_is_within_tolerance_of_seasonal_naive_baseline(
    spark, large_dir, learn_until
):
    rows = models.city_order_forecast(
        spark, large_dir, learn_until=learn_until
    ).collect()
    error = sum(abs(row.forecast - row.actual) for row in rows)
    assert error <= 1.1 * sum(abs(row.last_week - row.actual) for row in rows)


def test_kmeans_raises_on_empty_cluster(spark, monkeypatch):
    stub_model = SimpleNamespace(summary=SimpleNamespace(clusterSizes=[9, 0]))
    monkeypatch.setattr("pyspark.ml.clustering.KMeans.fit", lambda *_: stub_model)
    with pytest.raises(ArithmeticError, match="clusters empty"):
        kmeans_cluster(spark.range(9), "id", [col("id").cast("double")], 2, seed=1)
