"""Tables maintained by incremental loads instead of full rebuilds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    inline,
    struct,
    trunc,
    when,
)
from pyspark.sql.types import StructType

from cohortlab.operators.upsert import upsert_latest
from cohortlab.periods import ALL_DAYS, Day, DayRange, Days, parse_day
from cohortlab.plans import facts
from cohortlab.plans.facts import ENTITY_DAY
from cohortlab.plans.mart.blocks import APP_COUNTS
from cohortlab.sources.output import Output
from cohortlab.sources.schemas import check_schema
from cohortlab.sources.tables import PlainTable, get_partition_values
from cohortlab.sources.warehouse import Warehouse
from cohortlab.sources.workspace import frees_scratch, materialize

# The dates on which a new load starts.
LOAD_BOUNDARIES = ("2025-03-01", "2025-04-01")


def build_load_ranges(cuts: Sequence[Day]) -> list[DayRange]:
    """Return contiguous ranges covering all dates, starting a new one at each date in ``cuts``."""
    starts = sorted(set(map(parse_day, cuts)))
    ends = [start - timedelta(days=1) for start in starts]
    return [
        DayRange(start, end)
        for start, end in zip([None, *starts], [*ends, None], strict=True)
    ]


class AppActivity:
    """Incrementally maintained table of app event counts per entity and day.

    The ``shares`` column holds a partial aggregate per arrival date. A load replaces the partial
    aggregates for its arrival dates, so loads are idempotent, can be rerun with additional events
    and can be applied in any order.
    """

    _MEASURES = "opens bigint, onlines bigint, offlines bigint, first_open_ms bigint"
    SCHEMA = f"""entity_id bigint, day date, {_MEASURES}, last_loaded_day date,
        shares array<struct<loaded_day date, {_MEASURES}>>"""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = PlainTable(spark, path, StructType.fromDDL(self.SCHEMA))

    @frees_scratch
    def apply(self, app_events: DataFrame) -> None:
        """Merge a batch of events, rewriting only the day partitions that change.

        The batch must contain all events received so far for each of its arrival dates.
        """
        self.table.finish_exchange()
        kind = col("kind")
        merge_keys = [*ENTITY_DAY, "loaded_day"]
        events = facts.select_events(
            check_schema(app_events, "app_events"), *APP_COUNTS.values()
        )
        incoming = materialize(
            events.groupBy(merge_keys).agg(
                *(
                    count_if(kind == value).alias(name)
                    for name, value in APP_COUNTS.items()
                ),
                F.min(when(kind == "app_open", col("epoch_ms"))).alias("first_open_ms"),
            )
        )
        changed = materialize(
            incoming.subtract(self._shares(get_partition_values(incoming)))
        )
        if days := get_partition_values(changed):
            partial_aggs = (
                self._shares(days)
                .join(changed, merge_keys, "left_anti")
                .unionByName(changed)
            )
            updated = partial_aggs.groupBy(ENTITY_DAY).agg(
                *(F.sum(name).alias(name) for name in APP_COUNTS),
                F.min("first_open_ms").alias("first_open_ms"),
                F.max("loaded_day").alias("last_loaded_day"),
                collect_list(struct(*changed.drop(*ENTITY_DAY).columns)).alias(
                    "shares"
                ),
            )
            self.table.commit(updated, days)

    def read(self) -> DataFrame:
        """Read the table as of the latest load."""
        return self.table.read().drop("shares")

    def _shares(self, days: Sequence[date]) -> DataFrame:
        return self.table.read(days).select(*ENTITY_DAY, inline("shares"))


class SubscriptionSnapshot:
    """Snapshot table holding the current state of each subscription.

    It is partitioned by purchase month. Revisions occur soon after a purchase, so a load does not
    need to rewrite older partitions.
    """

    SCHEMA = """subscription_id bigint, revision int, entity_id bigint, day date, epoch_ms bigint,
        rule_id bigint, amount decimal(12,2), consumed boolean, orders_json string, month date"""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = PlainTable(
            spark, path, StructType.fromDDL(self.SCHEMA), by="month"
        )

    def apply(self, changes: DataFrame) -> None:
        """Upsert subscriptions, updating an existing row only if the incoming revision is higher."""
        updates = check_schema(changes, "subscriptions").withColumn(
            "month", trunc("day", "month")
        )
        upsert_latest(self.table, updates, ["subscription_id"], ["revision"])

    def read(self) -> DataFrame:
        """Read the table as of the latest load."""
        return self.table.read().drop("month")


def app_activity_late_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    cuts: Sequence[Day] = LOAD_BOUNDARIES,
    arrived_from: Day | None = None,
    arrived_by: Day | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally refresh daily app activity, accounting for late-arriving events.

    Events are loaded into ``app_activity`` in batches split by arrival date. The result matches a
    single run over the full log, regardless of how the rows arrived between runs. Scheduled runs
    can set ``arrived_from`` to skip earlier arrival dates that are already complete.
    """
    arrival_filter = DayRange(arrived_from, arrived_by).contains("loaded_day")
    events = Warehouse(spark, data_dir).table("app_events").filter(arrival_filter)
    output = Output(spark, "app_activity_late_refresh", out_dir)
    activity = AppActivity(spark, output.path("app_activity"))
    for load_range in build_load_ranges(cuts):
        activity.apply(events.filter(load_range.contains("loaded_day")))
    return activity.read()


def subscription_snapshot_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    cuts: Sequence[Day] = LOAD_BOUNDARIES,
    updated: Days = ALL_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert the subscription change log and return the current state of each subscription.

    Changes are loaded into ``current_subscriptions`` in batches split by update date. Scheduled
    runs can limit ``updated`` to recent dates; overlapping with earlier runs is safe.
    """
    change_log = Warehouse(spark, data_dir).table("subscriptions")
    output = Output(spark, "subscription_snapshot_merge", out_dir)
    snapshot = SubscriptionSnapshot(spark, output.path("current_subscriptions"))
    with_updated_day = change_log.withColumn(
        "updated_day", col("updated_at").cast("date")
    )
    changes = with_updated_day.filter(DayRange.of(updated).contains("updated_day"))
    for load_range in build_load_ranges(cuts):
        snapshot.apply(changes.filter(load_range.contains("updated_day")))
    return snapshot.read()
