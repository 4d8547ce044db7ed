"""Link accounts that likely belong to one person or household and so are not independent units."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lower

from cohortlab.operators.components import connected_components, shared_value_edges
from cohortlab.operators.joins import salted_join, with_group_size
from cohortlab.operators.reshape import value_counts
from cohortlab.operators.splits import ARMS, split_each_stratum
from cohortlab.plans.facts import ENTITY
from cohortlab.sources.warehouse import Warehouse
from cohortlab.sources.workspace import materialize

IDENTIFIERS = ("contact", "vehicle", "device", "licence")


def link_accounts(
    profiles: DataFrame, identifiers: Sequence[str] = IDENTIFIERS
) -> DataFrame:
    """Find connected components over shared identifiers, with the minimum id as ``group_id``."""
    components = connected_components(
        shared_value_edges(profiles, "entity_id", identifiers)
    )
    linked = profiles.join(
        components.withColumnRenamed("child", "entity_id"), ENTITY, "left"
    )
    group_id = coalesce("parent", "entity_id").alias("group_id")
    return materialize(linked.select("entity_id", group_id))


def linked_accounts(
    spark: SparkSession, data_dir: str, *, identifiers: Sequence[str] = IDENTIFIERS
) -> DataFrame:
    """Group accounts linked transitively by a shared phone, vehicle, device or licence.

    Identifiers must match exactly within the same column. Null and empty values are ignored.
    """
    groups = link_accounts(
        Warehouse(spark, data_dir).table("entity_profile"), identifiers
    )
    return with_group_size(groups, ["group_id"], "entity_id", "group_size")


def linked_account_leakage(
    spark: SparkSession, data_dir: str, *, identifiers: Sequence[str] = IDENTIFIERS
) -> DataFrame:
    """Find linked account groups that span both arms of an experiment and risk spillover."""
    warehouse = Warehouse(spark, data_dir)
    groups = link_accounts(warehouse.table("entity_profile"), identifiers)
    assignments = (
        warehouse.table("cohort_lists")
        .filter((col("kind") == "experiment") & col("arm").isin(*ARMS))
        .select(col("list_name").alias("experiment"), "entity_id", "arm")
        .distinct()
    )
    cross_arm_groups = (
        assignments.join(groups, ENTITY)
        .groupBy("experiment", "group_id")
        .agg(*(count_if(col("arm") == arm).alias(f"{arm}_entities") for arm in ARMS))
        .filter("test_entities > 0 AND control_entities > 0")
    )
    return cross_arm_groups.join(
        value_counts(groups, ["group_id"], "group_size"), "group_id"
    ).select(
        "experiment", "group_id", "group_size", "test_entities", "control_entities"
    )


def linked_group_split(
    spark: SparkSession,
    data_dir: str,
    *,
    identifiers: Sequence[str] = IDENTIFIERS,
    test_fraction: float = 0.5,
    seed: int = 100,
) -> DataFrame:
    """Cluster-randomize by linked account group to prevent leakage between arms.

    A group's stratum is the lower-cased city of the account with the lowest id. ``test_fraction``
    is an exact fraction of groups, not of entities.
    """
    profiles = Warehouse(spark, data_dir).table("entity_profile")
    groups = link_accounts(profiles, identifiers)
    root_profiles = groups.filter("entity_id = group_id").join(profiles, ENTITY)
    units = materialize(
        root_profiles.select("group_id", lower("city").alias("stratum"))
    )
    group_assignments = split_each_stratum(
        units, "group_id", ["stratum"], test_fraction, seed
    )
    assignments = salted_join(
        groups, group_assignments, ["group_id"], spread_by="entity_id"
    )
    return assignments.select("entity_id", "group_id", "stratum", "arm")
