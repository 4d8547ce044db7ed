"""Last-touch attribution of subscription purchases to in-app entry sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortlab.operators.ordering import latest_per_key
from cohortlab.periods import Day, DayRange
from cohortlab.plans import facts
from cohortlab.plans.facts import BY_TIME, ENTITY, ENTITY_DAY
from cohortlab.sources.warehouse import Warehouse


def select_payment_visits(app_events: DataFrame) -> DataFrame:
    """Select payment screen visits with their entry ``source``."""
    visits = facts.select_events(app_events, "screen_visit", props=["screen", "source"])
    payment_visits = visits.filter(col("screen").isin(*facts.PAYMENT_SCREENS))
    return payment_visits.select(*ENTITY_DAY, *BY_TIME, "source")


def get_last_touch_visits(visits: DataFrame) -> DataFrame:
    """Return the latest visit per entity and day, to which that day's purchases are attributed."""
    latest_visits = latest_per_key(visits, ENTITY_DAY, BY_TIME)
    return latest_visits.select(
        *ENTITY_DAY, col("event_id").alias("visit_event_id"), "source"
    )


def purchase_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Attribute each entity's latest purchase with a same-day payment visit to the visit source."""
    warehouse = Warehouse(spark, data_dir)
    days = DayRange(start, end)
    order_cols = ["epoch_ms", "txn_id"]
    payments = facts.filter_purchase_payments(warehouse.table("ledger_txns", days))
    latest_per_day = latest_per_key(
        payments.select(*ENTITY_DAY, *order_cols), ENTITY_DAY, order_cols
    )
    visits = get_last_touch_visits(
        select_payment_visits(warehouse.table("app_events", days))
    )
    return latest_per_key(
        latest_per_day.join(visits, ENTITY_DAY), ENTITY, order_cols
    ).select(
        "entity_id",
        "txn_id",
        col("day").alias("purchase_day"),
        "visit_event_id",
        "source",
    )
