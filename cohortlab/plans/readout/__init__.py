"""Experiment readout: event studies, lift, adoption funnels and comparisons of arms."""

from cohortlab.plans.readout.adoption import (
    adopters_by_segment,
    adopters_export,
    adoption_breakdown,
    adoption_funnel,
    adoption_summary,
)
from cohortlab.plans.readout.arms import (
    activity_funnel_by_arm,
    arm_effect_intervals,
    arm_scorecard,
    buyer_order_intensity_by_arm,
    order_intensity_by_arm,
    reach_by_arm,
    visit_sources_by_arm,
)
from cohortlab.plans.readout.attribution import purchase_attribution
from cohortlab.plans.readout.event_study import (
    event_study_city_launch,
    event_study_daily_profile,
    event_study_first_confirmation,
    event_study_first_purchase,
    event_study_from_panel,
    event_study_latest_plan,
    event_study_never_switched,
    event_study_per_entity,
)
from cohortlab.plans.readout.lift import (
    mandate_lift_by_segment,
    mirrored_lift_by_adoption_day,
    mirrored_lift_by_city,
)
from cohortlab.plans.readout.mandates import mandate_flow_edges
from cohortlab.plans.readout.matched import matched_control_lift
from cohortlab.plans.readout.supply import service_work_trend, weekly_supply_flows
from cohortlab.plans.readout.trends import (
    approx_stage_reach,
    segment_migration,
    segment_trend_weekly,
)
from cohortlab.plans.readout.visits import city_window_visits

__all__ = [
    "activity_funnel_by_arm",
    "adopters_by_segment",
    "adopters_export",
    "adoption_breakdown",
    "adoption_funnel",
    "adoption_summary",
    "approx_stage_reach",
    "arm_effect_intervals",
    "arm_scorecard",
    "buyer_order_intensity_by_arm",
    "city_window_visits",
    "event_study_city_launch",
    "event_study_daily_profile",
    "event_study_first_confirmation",
    "event_study_first_purchase",
    "event_study_from_panel",
    "event_study_latest_plan",
    "event_study_never_switched",
    "event_study_per_entity",
    "mandate_flow_edges",
    "mandate_lift_by_segment",
    "matched_control_lift",
    "mirrored_lift_by_adoption_day",
    "mirrored_lift_by_city",
    "order_intensity_by_arm",
    "purchase_attribution",
    "reach_by_arm",
    "segment_migration",
    "segment_trend_weekly",
    "service_work_trend",
    "visit_sources_by_arm",
    "weekly_supply_flows",
]
