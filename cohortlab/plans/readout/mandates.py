"""Payment mandates: recurring authorisations to charge an entity for its plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, lower, max_by, struct, when

from cohortlab.functions.columns import is_true, all_not_null
from cohortlab.functions.dates import parse_compact_date
from cohortlab.functions.labels import recode
from cohortlab.operators.joins import salted_join
from cohortlab.operators.reshape import aggregate_to_rows
from cohortlab.periods import Day, DayRange
from cohortlab.plans import facts
from cohortlab.plans.facts import BY_DAY_AND_TIME, BY_TIME, ENTITY
from cohortlab.sources.warehouse import Warehouse
from cohortlab.sources.workspace import materialize


def select_mandate_changes(app_events: DataFrame) -> DataFrame:
    """Select mandate events with a lower-cased ``status`` and the mandate's ``created`` date."""
    return facts.select_events(
        app_events, "mandate", props=["status", "created"]
    ).select(
        "entity_id",
        *BY_DAY_AND_TIME,
        lower("status").alias("status"),
        parse_compact_date("created").alias("created"),
    )


def build_mandate_journeys(changes: DataFrame) -> DataFrame:
    """Summarise each entity's mandate lifecycle.

    Returns flags for the successive stages ``activated``, ``revoked`` and ``recreated``, and the
    final state as ``end``. To avoid sorting each entity's history, the flags are derived from three
    timestamps: the first activation, the first revocation after it, and the last initiation.
    """
    valid_changes = changes.filter(all_not_null("status"))
    events = materialize(
        valid_changes.select("entity_id", "status", struct(*BY_TIME).alias("at"))
    )
    status, event_time = col("status"), col("at")
    milestones = events.groupBy(ENTITY).agg(
        F.min(when(status == "active", event_time)).alias("first_active"),
        F.max(when(status == "initiated", event_time)).alias("last_initiated"),
        max_by(status, event_time).alias("last_status"),
    )
    revocations = (
        salted_join(
            events.filter(status == "revoked"), milestones, ENTITY, spread_by="at"
        )
        .filter(event_time > col("first_active"))
        .groupBy(ENTITY)
        .agg(F.min(event_time).alias("first_revoked"))
    )
    end_states = {"active": "now_active", "revoked": "now_revoked"}
    return milestones.join(revocations, ENTITY, "left").select(
        "entity_id",
        all_not_null("first_active").alias("activated"),
        all_not_null("first_revoked").alias("revoked"),
        is_true(col("last_initiated") > col("first_revoked")).alias("recreated"),
        recode("last_status", end_states, lit("failed")).alias("end"),
    )


def mandate_flow_edges(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Count entities per mandate state transition, as an edge list for a flow diagram."""
    app_events = Warehouse(spark, data_dir).table("app_events", DayRange(start, end))
    activated = col("activated")
    revoked = col("revoked")
    recreated = col("recreated")
    outcome = col("end")
    edges = {
        ("initiated", "activated"): activated,
        ("initiated", "failed"): ~activated,
        ("activated", "revoked"): revoked,
        ("activated", "now_active"): activated & ~recreated & (outcome == "now_active"),
        ("revoked", "recreated"): recreated,
        ("revoked", "now_revoked"): revoked & ~recreated & (outcome == "now_revoked"),
        ("revoked", "failed"): revoked & ~recreated & (outcome == "failed"),
        ("recreated", "now_active"): recreated & (outcome == "now_active"),
        ("recreated", "now_revoked"): recreated & (outcome == "now_revoked"),
        ("recreated", "failed"): recreated & (outcome == "failed"),
    }
    rows = ([lit(src), lit(dst), count_if(cond)] for (src, dst), cond in edges.items())
    edge_counts = aggregate_to_rows(
        build_mandate_journeys(select_mandate_changes(app_events)), rows
    )
    return edge_counts.toDF("source", "target", "entities")
