"""Experiment design: populations, covariates, strata, splits and split validation."""

from cohortlab.plans.design.audiences import (
    arm_contamination,
    audience_export,
    eligible_by_latest_pay_model,
    experiment_audience_overlap,
)
from cohortlab.plans.design.balance import split_balance
from cohortlab.plans.design.contacts import resolve_contact_sheets
from cohortlab.plans.design.covariates import (
    approx_covariate_edges,
    covariate_base,
    quantile_buckets,
)
from cohortlab.plans.design.experiments import (
    design_contact_sheet_experiment,
    design_quartile_experiment,
    design_tertile_experiment,
    stratified_split,
)
from cohortlab.plans.design.linking import (
    linked_account_leakage,
    linked_accounts,
    linked_group_split,
)

__all__ = [
    "approx_covariate_edges",
    "arm_contamination",
    "audience_export",
    "covariate_base",
    "design_contact_sheet_experiment",
    "design_quartile_experiment",
    "design_tertile_experiment",
    "eligible_by_latest_pay_model",
    "experiment_audience_overlap",
    "linked_account_leakage",
    "linked_accounts",
    "linked_group_split",
    "quantile_buckets",
    "resolve_contact_sheets",
    "split_balance",
    "stratified_split",
]
