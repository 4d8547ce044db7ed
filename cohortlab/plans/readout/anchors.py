"""Per-entity anchor days (day zero) for pre/post studies.

Each anchor DataFrame has ``entity_id``, ``anchor_day`` and any columns to group the study by.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, expr, greatest

from cohortlab.operators.joins import forward_asof_join, salted_join
from cohortlab.operators.ordering import first_per_key, latest_per_key
from cohortlab.operators.splits import TEST
from cohortlab.periods import Day, DayRange
from cohortlab.plans import cohorts, facts
from cohortlab.plans.facts import BY_DAY_AND_TIME, BY_TIME, ENTITY
from cohortlab.sources.warehouse import Warehouse

ANCHOR_NAMES = (
    "first_confirmation",
    "first_purchase",
    "city_launch",
    "latest_plan",
    "never_switched",
)


@dataclass(frozen=True)
class Anchors:
    """Builds the five event study anchor types from warehouse tables."""

    warehouse: Warehouse
    cutoff: Day | None = None
    experiment: str = cohorts.PLAN_CHOICE
    plan: str = "per_km"
    watched_until: Day | None = None

    def named(self, name: str) -> DataFrame:
        """Return the anchors for ``name``, which must be one of ``ANCHOR_NAMES``."""
        if name not in ANCHOR_NAMES:
            raise ValueError(
                f"unknown anchor {name!r}: expected one of {', '.join(ANCHOR_NAMES)}"
            )
        return getattr(self, name)()

    def first_confirmation(self) -> DataFrame:
        """Return the day and city of each entity's first confirmation of any plan."""
        return get_first_event(self._confirmations(self.cutoff))

    def first_purchase(self) -> DataFrame:
        """Return each member's first purchase on or after its city's first day of plan page use."""
        days = DayRange(end=self.cutoff)
        plan_page_kinds = ("plan_viewed", "plan_confirmed")
        return get_first_event_after_launch(
            self._members(),
            facts.read_events(
                self.warehouse, *plan_page_kinds, days=days, logged_out=True
            ),
            facts.filter_purchase_payments(self.warehouse.table("ledger_txns", days)),
        )

    def city_launch(self) -> DataFrame:
        """Anchor each member on the day its city's test arm was first uploaded."""
        uploads = cohorts.read_experiment_rows(self.warehouse, self.experiment)
        return city_launch(self._members(), uploads.filter(col("arm") == TEST))

    def latest_plan(self) -> DataFrame:
        """Return each entity's latest confirmation, if it is for ``plan``."""
        return self._with_test_cities(
            get_current_plan_anchors(self._confirmations(self.cutoff), self.plan)
        )

    def never_switched(self) -> DataFrame:
        """Return the first confirmation of entities that confirmed only ``plan`` while observed."""
        anchors = get_never_switched_anchors(
            self._confirmations(self.watched_until), self.plan
        )
        return self._with_test_cities(
            anchors.filter(DayRange(end=self.cutoff).contains("anchor_day"))
        )

    def _confirmations(self, end: Day | None) -> DataFrame:
        return facts.read_plan_confirmations(self.warehouse, DayRange(end=end))

    def _members(self) -> DataFrame:
        return cohorts.get_members(self.warehouse, self.experiment, ["arm", "city"])

    def _with_test_cities(self, anchors: DataFrame) -> DataFrame:
        cities = cohorts.get_member_cities(self.warehouse, self.experiment, TEST)
        return anchors.join(cities, ENTITY, "left")


def get_first_event(events: DataFrame) -> DataFrame:
    """Return the day and city of each entity's first event."""
    projected = events.select("entity_id", *BY_DAY_AND_TIME, "city")
    first_events = first_per_key(projected, ENTITY, BY_DAY_AND_TIME)
    return first_events.select("entity_id", col("day").alias("anchor_day"), "city")


def city_launch(
    members: DataFrame, launch_events: DataFrame, output_col: str = "anchor_day"
) -> DataFrame:
    """Join each member to the earliest day in ``launch_events`` for its city.

    This provides an anchor day for control members, who never adopt.
    """
    launches = launch_events.groupBy("city").agg(F.min("day").alias(output_col))
    return salted_join(members, launches, ["city"], spread_by="entity_id")


def get_first_event_after_launch(
    members: DataFrame, launch_events: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the day of each member's first event on or after its ``city_launch``."""
    member_launches = city_launch(members, launch_events, "launch_day")
    anchors = forward_asof_join(
        member_launches, events, "entity_id", "launch_day", "anchor_day"
    )
    return anchors.drop("launch_day")


def get_current_plan_anchors(confirmations: DataFrame, plan: str) -> DataFrame:
    """Return the day of each entity's latest confirmation, if it is for ``plan``."""
    latest_confirmations = latest_per_key(confirmations.drop("city"), ENTITY, BY_TIME)
    on_plan = latest_confirmations.filter(col("plan") == plan.lower())
    return on_plan.select("entity_id", col("day").alias("anchor_day"))


def get_never_switched_anchors(confirmations: DataFrame, plan: str) -> DataFrame:
    """Return the first confirmation day of entities that confirmed ``plan`` and no other plan."""
    history = confirmations.groupBy(ENTITY).agg(
        F.min("day").alias("anchor_day"),
        bool_and(col("plan") == plan.lower()).alias("loyal"),
    )
    return history.filter("loyal").drop("loyal")


def get_anchor_range(anchors: DataFrame) -> DayRange:
    """Return the date range from the earliest to the latest anchor, for pruning log scans."""
    day = greatest("anchor_day", expr("DATE '0001-01-01'"))
    return DayRange(*anchors.agg(F.min(day), F.max(day)).first())
