"""Tag entities with the service categories they signed up for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    col,
    lit,
    lower,
    regexp_replace,
)

from cohortlab.operators.tagging import tag_by_terms
from cohortlab.periods import ALL_DAYS, Day, DayRange
from cohortlab.plans import facts
from cohortlab.sources.warehouse import Warehouse

# Categories allowed in a tag, in output order.
TAG_CATEGORIES = ("cab", "bike", "auto", "delivery", "courier")


def tag_entities(
    warehouse: Warehouse, registration_range: DayRange = ALL_DAYS
) -> DataFrame:
    """Return the ``service_tag`` of each entity registered within ``registration_range``."""
    services = facts.read_services(warehouse).filter(
        col("category").isin(*TAG_CATEGORIES)
    )
    terms = services.select(
        col("category").alias("label"),
        regexp_replace(lower("service_level"), "[^a-z0-9]", "").alias("term"),
    )
    # Keep the commas so that a service level cannot match across two list entries.
    profiles = warehouse.table("entity_profile").filter(
        registration_range.contains("registered")
    )
    normalised = profiles.withColumn(
        "text", regexp_replace(lower("service_text"), "[^a-z0-9,]", "")
    )
    ordered_labels = array_intersect(lit(list(TAG_CATEGORIES)), "labels")
    tagged = tag_by_terms(normalised, "entity_id", "text", terms)
    return tagged.select(
        "entity_id", array_join(ordered_labels, "_").alias("service_tag")
    )


def service_tags(
    spark: SparkSession, data_dir: str, *, registered_by: Day | None = None
) -> DataFrame:
    """Convert each entity's free-text list of service levels to a tag such as ``cab_delivery``.

    Case, spaces and punctuation are ignored. Entities with no recognised level get ``''``.
    """
    return tag_entities(Warehouse(spark, data_dir), DayRange(end=registered_by))
