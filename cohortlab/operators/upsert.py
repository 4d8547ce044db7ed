"""Upsert changes into a current-state table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortlab.operators.ordering import latest_per_key
from cohortlab.sources.tables import VersionedTable, get_partition_values


def upsert_latest(
    table: VersionedTable,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> None:
    """Upsert ``changes``, keeping each key's latest row by ``order_by``, existing or incoming.

    Out-of-order and duplicate changes are therefore safe. Only partitions that contain or receive
    a changed key are rewritten; the others are scanned for their key columns only.
    """
    existing = table.read().join(
        changes.select(*keys).distinct(), list(keys), "left_semi"
    )
    affected_partitions = get_partition_values(
        changes.select(table.by).union(existing.select(table.by)), *table.by
    )
    if affected_partitions:
        candidates = table.read(affected_partitions).unionByName(
            changes.select(*table.schema.names)
        )
        table.commit(latest_per_key(candidates, keys, order_by), affected_partitions)
