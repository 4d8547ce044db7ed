"""Streaming sinks that write to versioned tables.

These jobs must not drop late rows, so they cannot use a watermark, and without one a state store
would grow unbounded. Stream state is kept in sorted tables instead. A micro-batch looks up only the
stored rows in its own index ranges and appends only its changes, so its cost scales with its size.
Each table stores the rule for merging these changes, so ``read_stored`` returns its current rows
at any time, even while the stream is running.

A sink commits its results first and its log of processed rows last. A replayed batch therefore
identifies the same rows as new, and each table skips a batch it has already committed. This gives
exactly-once results across restarts, provided that the checkpoint and the tables are kept together.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cohortlab.operators.joins import prefilter
from cohortlab.sources.output import Output
from cohortlab.sources.tables import MergeRule, VersionedTable
from cohortlab.sources.workspace import frees_scratch, materialize

Sink = Callable[[DataFrame, int], None]

# Lookups use an IN list for up to this many values, and range predicates beyond that.
_MAX_IN_LIST_VALUES = 256


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add a ``batch_id`` column, so that changes from later batches supersede earlier ones."""
    return df.withColumn("batch_id", lit(batch_id).cast("long"))


def run_stream(
    stream_df: DataFrame, sink: Sink, output: Output, every: str | None = None
) -> None:
    """Send ``sink`` the rows that have arrived since the checkpoint in ``output``, then stop.

    With a trigger interval such as ``every="5 minutes"``, keep running instead.
    """

    @frees_scratch
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink(materialize(batch_df), batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    writer.option(
        "checkpointLocation", output.path("checkpoint")
    ).start().awaitTermination()


class BatchTable:
    """A table with idempotent micro-batch appends and periodic compaction."""

    def __init__(
        self,
        output: Output,
        name: str,
        schema: StructType,
        by: str,
        order: Sequence[str] = (),
        rule: MergeRule | None = None,
    ) -> None:
        self.table = VersionedTable(
            output.spark, output.path(name), schema, by, order, rule
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, unless a previous attempt has already committed it."""
        if str(batch_id) not in self.table.loads():
            self.table.commit(
                df.select(*self.table.schema.names), loads=[str(batch_id)]
            )
        self.table.merge_small_folders()

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.table.read()


class IndexedLog(BatchTable):
    """A log of processed rows, partitioned ``by`` a date column and sorted by an integer column.

    Lookups filter on that ``index_col``, so Parquet can skip non-matching files and pages.
    """

    def __init__(
        self,
        output: Output,
        name: str,
        schema: StructType,
        index_col: str,
        by: str = "day",
    ) -> None:
        super().__init__(output, name, schema, by, [index_col])
        self._index = index_col

    def near(
        self, df: DataFrame, partitions: Collection[object] | None = None
    ) -> DataFrame:
        """Return all stored rows whose index value occurs in ``df``, possibly with false positives.

        Searches the given ``partitions``, defaulting to those present in ``df``.
        """
        if not self.table.partitions():
            return self.table.read()
        index_col = col(self._index)
        stats = (
            df.groupBy(self.table.by)
            .agg(F.min(index_col), F.max(index_col), F.count("*"))
            .collect()
        )
        stored_df = self.table.read(
            [row[0] for row in stats] if partitions is None else partitions
        )
        if sum(count for *_, count in stats) <= _MAX_IN_LIST_VALUES:
            return stored_df.filter(
                index_col.isin([value for (value,) in df.select(index_col).collect()])
            )
        predicates = (
            f"`{self._index}` BETWEEN {low} AND {high}" for _, low, high, _ in stats
        )
        return prefilter(stored_df.filter(" OR ".join(predicates)), df, [self._index])

    def unseen(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Deduplicate and materialize the rows whose key is not in the log.

        Assumes that rows with the same key are exact duplicates.
        """
        new_df = df.distinct().join(
            self.near(df).select(*key_cols), list(key_cols), "left_anti"
        )
        return materialize(new_df)
