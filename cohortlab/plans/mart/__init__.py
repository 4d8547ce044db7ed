"""The daily feature mart, metric tables, and incrementally loaded tables."""

from cohortlab.plans.mart.daily import (
    daily_activity_panel,
    daily_feature_mart,
    lifecycle_spine,
)
from cohortlab.plans.mart.features import (
    app_daypart_counts,
    cancellation_features,
    dispatch_features,
    earnings_features,
    login_hour_features,
    order_features,
    suspension_features,
    wallet_features,
)
from cohortlab.plans.mart.loads import (
    app_activity_late_refresh,
    subscription_snapshot_merge,
)
from cohortlab.plans.mart.metrics import metric_table_publish, metric_tables_merge
from cohortlab.plans.mart.reports import (
    approx_offer_distance_percentiles,
    distinct_distance_audit,
    parameterised_order_report,
    plan_fee_report,
    wallet_report,
)
from cohortlab.plans.mart.segments import segment_history
from cohortlab.plans.mart.service_metrics import service_plan_metric_tables
from cohortlab.plans.mart.tags import service_tags
from cohortlab.plans.mart.trailing import trailing_feature_history

__all__ = [
    "app_activity_late_refresh",
    "app_daypart_counts",
    "approx_offer_distance_percentiles",
    "cancellation_features",
    "daily_activity_panel",
    "daily_feature_mart",
    "dispatch_features",
    "distinct_distance_audit",
    "earnings_features",
    "lifecycle_spine",
    "login_hour_features",
    "metric_table_publish",
    "metric_tables_merge",
    "order_features",
    "parameterised_order_report",
    "plan_fee_report",
    "segment_history",
    "service_plan_metric_tables",
    "service_tags",
    "subscription_snapshot_merge",
    "suspension_features",
    "trailing_feature_history",
    "wallet_features",
    "wallet_report",
]
