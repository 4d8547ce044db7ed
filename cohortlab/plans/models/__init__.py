"""Baseline models for experiments: clustering, propensity, seasonality and forecasting."""

from cohortlab.plans.models.behaviour import adoption_propensity, behaviour_clusters
from cohortlab.plans.models.demand import city_order_forecast, city_order_seasonality

__all__ = [
    "adoption_propensity",
    "behaviour_clusters",
    "city_order_forecast",
    "city_order_seasonality",
]
