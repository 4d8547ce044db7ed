"""Read the latest revision of subscription purchases and look up their plan rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc, get

from cohortlab.functions.columns import all_not_null
from cohortlab.functions.payloads import json_records
from cohortlab.operators.ordering import latest_per_key
from cohortlab.operators.reshape import union_all
from cohortlab.periods import ALL_DAYS, DayRange
from cohortlab.sources.warehouse import Warehouse


def read_purchases(warehouse: Warehouse, days: DayRange, *extra_cols: str) -> DataFrame:
    """Read the latest revision of each subscription, keeping those dated within ``days``.

    Rows include the entity, day, amount and any ``extra_cols``. A revision can change a purchase's
    date, so rows outside the range are scanned too. That scan is limited to the two key columns,
    IDs between the in-range minimum and maximum, and revisions above the in-range minimum.
    """
    changelog = warehouse.table("subscriptions")
    projected = changelog.select(
        "subscription_id", "revision", "entity_id", "day", "amount", *extra_cols
    )
    revisions = projected.filter(days.contains())
    if days != ALL_DAYS:
        id_col = col("subscription_id")
        revision_col = col("revision")
        # Spark would merge three aggregates into a struct, whose fields can't be pushed to a scan.
        min_id, max_id, min_revision = (
            revisions.select(column).orderBy(sort_order(column)).limit(1).scalar()
            for column, sort_order in (
                (id_col, asc),
                (id_col, desc),
                (revision_col, asc),
            )
        )
        out_of_range = changelog.filter(
            ~days.contains() & (id_col >= min_id) & (id_col <= max_id)
        )
        revisions = union_all(
            [
                revisions,
                out_of_range.filter(revision_col > min_revision).select(
                    id_col, revision_col
                ),
            ]
        )
    latest_revisions = latest_per_key(revisions, ["subscription_id"], ["revision"])
    return latest_revisions.filter(all_not_null("day")).drop("revision")


def read_paid_purchases(
    warehouse: Warehouse, days: DayRange, *extra_cols: str
) -> DataFrame:
    """Return the rows of ``read_purchases``, excluding free and refunded purchases."""
    return read_purchases(warehouse, days, *extra_cols).filter("amount > 0")


def with_plan_rules(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Add the plan rule's name, list price, and the type and limit of its first condition."""
    first_condition = get(
        json_records("validity_json", "type: string, max_value: double"), 0
    )
    rules = warehouse.table("subscription_rules").select(
        "rule_id",
        "rule_name",
        "list_price",
        first_condition["type"].alias("plan_type"),
        first_condition["max_value"].alias("plan_limit"),
    )
    return df.join(rules, "rule_id", "left")
