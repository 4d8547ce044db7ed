"""Per-entity state tables that handle out-of-order events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when
from pyspark.sql.types import StructType

from cohortlab.functions.dates import period_start, seconds_between, utc_day
from cohortlab.operators.ordering import latest_per_key, with_next
from cohortlab.operators.reshape import union_with_label
from cohortlab.plans.facts import BY_TIME, ENTITY
from cohortlab.plans.readout.mandates import select_mandate_changes
from cohortlab.plans.support.journeys import select_bot_steps
from cohortlab.plans.support.satisfaction import PLANS_CONTEXT
from cohortlab.sources.output import Output
from cohortlab.sources.tables import MergeRule
from cohortlab.sources.warehouse import FILES_PER_BATCH, Warehouse
from cohortlab.sources.workspace import materialize
from cohortlab.streaming.sinks import BatchTable, IndexedLog, run_stream, with_batch_id

# All of an entity's states hash to the same partition, so compaction drops the outdated ones.
_STATE_BUCKETS = 4

_MANDATE_MERGE_RULE = MergeRule(
    ENTITY,
    BY_TIME,
    columns=("entity_id", "event_id", "day AS changed_day", "status", "created"),
)
_PAIR_MERGE_RULE = MergeRule(
    ["start_event_id"],
    ["batch_id"],
    where="rating_event_id IS NOT NULL",
    columns=("start_event_id", "rating_event_id", "entity_id", "gap_s", "csat"),
)


def stream_mandate_state(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain each entity's mandate status, as of its latest event, in ``mandates``."""
    output = Output(spark, "stream_mandate_state", out_dir)
    source_df = Warehouse(spark, data_dir).stream("app_events", files_per_batch)
    bucket = pmod(F.hash("entity_id"), lit(_STATE_BUCKETS))
    changes = select_mandate_changes(source_df).withColumn("bucket", bucket)
    state = BatchTable(
        output, "mandates", changes.schema, "bucket", rule=_MANDATE_MERGE_RULE
    )
    run_stream(changes, state.add, output, every)
    return state.read()


class RatingPairs:
    """A table that pairs each bot start with the rating that immediately follows it.

    A new event can affect only its own pair and that of the preceding step. Each batch therefore
    reads the recent steps of its entities, and scans older partitions only for inactive entities.
    A pair is retracted by writing a tombstone: its start event with no rating.
    """

    SCHEMA = """start_event_id bigint, rating_event_id bigint, entity_id bigint, gap_s double,
        csat string, week date, batch_id bigint"""

    def __init__(self, output: Output, schema: StructType) -> None:
        self._steps = IndexedLog(output, "log", schema, "entity_id", "week")
        pair_schema = StructType.fromDDL(self.SCHEMA)
        self._pairs = BatchTable(
            output, "pairs", pair_schema, "week", rule=_PAIR_MERGE_RULE
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the pairs that ``batch_df`` completes, and retract those that it invalidates."""
        new_steps = self._steps.unseen(batch_df, ["event_id"])
        steps = union_with_label(
            {True: new_steps, False: self._steps_around(new_steps)}, "is_new"
        )
        next_is_rating = col("next.kind") == "bot_rating"
        changes = (
            with_next(
                steps, ENTITY, BY_TIME, None, ["is_new", "kind", *BY_TIME, "csat"]
            )
            .filter("kind = 'bot_start'")
            .filter(when(col("is_new"), next_is_rating).otherwise(col("next.is_new")))
            .select(
                col("event_id").alias("start_event_id"),
                when(next_is_rating, col("next.event_id")).alias("rating_event_id"),
                "entity_id",
                seconds_between("epoch_ms", "next.epoch_ms").alias("gap_s"),
                "next.csat",
                "week",
            )
        )
        self._pairs.add(with_batch_id(changes, batch_id), batch_id)
        self._steps.add(new_steps, batch_id)

    def read(self) -> DataFrame:
        """Read the pairs as of the last committed batch."""
        return self._pairs.read()

    def _steps_around(self, new_steps: DataFrame) -> DataFrame:
        """Return a superset of the logged steps immediately before and after each new step."""
        weeks = self._steps.table.partitions()
        if not weeks or not (first_week := new_steps.agg(F.min("week")).first()[0]):
            return self._steps.table.read([])
        cutoff = str(first_week - timedelta(weeks=1))
        recent_steps = materialize(
            self._steps.near(new_steps, [week for week in weeks if week >= cutoff])
        )
        active_entities = (
            recent_steps.filter(col("week") < first_week).select(ENTITY).distinct()
        )
        inactive_entities = (
            new_steps.select("entity_id", "week")
            .distinct()
            .join(active_entities, ENTITY, "left_anti")
        )
        older_steps = self._steps.near(
            materialize(inactive_entities), [week for week in weeks if week < cutoff]
        )
        return recent_steps.unionByName(latest_per_key(older_steps, ENTITY, BY_TIME))


def stream_bot_rating_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    context: str = PLANS_CONTEXT,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain bot starts and the ratings that immediately follow them in ``pairs``."""
    output = Output(spark, "stream_bot_rating_pairs", out_dir)
    source_df = Warehouse(spark, data_dir).stream("app_events", files_per_batch)
    week = period_start(utc_day("epoch_ms"), "week")
    steps = select_bot_steps(source_df, context).drop("day").withColumn("week", week)
    pairs = RatingPairs(output, steps.schema)
    run_stream(steps, pairs.apply, output, every)
    return pairs.read()
