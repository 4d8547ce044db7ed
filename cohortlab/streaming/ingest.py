"""Streaming ingestion of the app event log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from cohortlab.functions.payloads import is_json_object
from cohortlab.sources.output import Output
from cohortlab.sources.warehouse import FILES_PER_BATCH, Warehouse
from cohortlab.streaming.sinks import IndexedLog, run_stream

VALID_STATUS = "ok"


def validation_status() -> Column:
    """Return the reason an event fails validation, or ``ok``. The payload is optional."""
    return (
        when(isnull("entity_id"), "no_entity")
        .when(isnotnull("props") & ~is_json_object("props"), "bad_props")
        .otherwise(VALID_STATUS)
    )


def stream_event_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Deduplicate app events, writing valid ones to ``events`` and the rest to ``quarantine``.

    Both tables are partitioned by day. Returns their total and late-arriving event counts.
    """
    output = Output(spark, "stream_event_ingest", out_dir)
    source_df = Warehouse(spark, data_dir).stream("app_events", files_per_batch)
    validated_df = source_df.withColumn("verdict", validation_status())
    events = IndexedLog(output, "events", source_df.schema, "event_id")
    quarantine = IndexedLog(output, "quarantine", validated_df.schema, "event_id")
    is_valid = col("verdict") == VALID_STATUS

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for log, df in (
            (events, batch_df.filter(is_valid)),
            (quarantine, batch_df.filter(~is_valid)),
        ):
            log.add(log.unseen(df, ["event_id"]), batch_id)

    run_stream(validated_df, process_batch, output, every)
    stored_df = (
        events.read()
        .withColumn("verdict", lit(VALID_STATUS))
        .unionByName(quarantine.read())
    )
    return stored_df.groupBy("day", "kind", "verdict").agg(
        count("*").alias("events"),
        count_if(col("loaded_day") > col("day")).alias("late_events"),
    )
