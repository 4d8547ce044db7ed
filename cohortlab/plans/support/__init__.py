"""Support analytics: contact volumes, satisfaction and bot-to-phone journeys."""

from cohortlab.plans.support.journeys import (
    bot_rating_call_sequence,
    escalation_reasons,
    time_to_rating,
)
from cohortlab.plans.support.satisfaction import (
    satisfaction_by_city_service,
    support_channels_by_city,
    support_satisfaction_daily,
)
from cohortlab.plans.support.volumes import (
    contact_rate,
    help_clicks_pre_post,
    support_stage_counts,
)

__all__ = [
    "bot_rating_call_sequence",
    "contact_rate",
    "escalation_reasons",
    "help_clicks_pre_post",
    "satisfaction_by_city_service",
    "support_channels_by_city",
    "support_satisfaction_daily",
    "support_stage_counts",
    "time_to_rating",
]
