"""Subscription analytics: plan usage, purchase paths, frequency and spells."""

from cohortlab.plans.subscriptions.frequency import (
    buyers_of_both_plans,
    plan_overlap,
    prices_tried_by_arm,
    purchase_frequency_crosstab,
    purchase_frequency_deciles,
    repeat_buyers_export,
)
from cohortlab.plans.subscriptions.paths import purchase_path_counts, purchase_paths
from cohortlab.plans.subscriptions.reconciliation import purchase_reconciliation
from cohortlab.plans.subscriptions.retention import plan_retention_curves
from cohortlab.plans.subscriptions.settlement import pay_model_audit
from cohortlab.plans.subscriptions.spells import orders_per_spell, plan_spells
from cohortlab.plans.subscriptions.usage import (
    plan_mix_by_arm,
    plan_type_days_by_arm,
    plan_usage,
    post_purchase_economics,
    subscription_orders_by_arm,
    subscription_orders_by_price,
)

__all__ = [
    "buyers_of_both_plans",
    "orders_per_spell",
    "pay_model_audit",
    "plan_mix_by_arm",
    "plan_overlap",
    "plan_retention_curves",
    "plan_spells",
    "plan_type_days_by_arm",
    "plan_usage",
    "post_purchase_economics",
    "prices_tried_by_arm",
    "purchase_frequency_crosstab",
    "purchase_frequency_deciles",
    "purchase_path_counts",
    "purchase_paths",
    "purchase_reconciliation",
    "repeat_buyers_export",
    "subscription_orders_by_arm",
    "subscription_orders_by_price",
]
