"""Test that streaming jobs match batch results regardless of arrival order or restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortlab import streaming
from cohortlab.catalog import get_expected_sql
from cohortlab.sources.schemas import SCHEMAS
from cohortlab.sources.tables import VersionedTable, read_stored
from tests.checks import assert_matches_sql, counting_rows, collect_sorted
from tests.warehouses import append_table_file, midnight_ms

LOG_TABLES = ("app_events", "dispatch_events", "order_facts", "ledger_txns")

# Output table where each streaming job persists the rows it returns.
RESULT_TABLES = {
    "stream_arm_activity": "daily",
    "stream_bot_rating_pairs": "pairs",
    "stream_dispatch_hourly": "hourly",
    "stream_mandate_state": "mandates",
    "stream_purchase_attribution": "credits",
}


def copy_log_files(source_dir: Path, target_dir: Path, file_slice: slice) -> None:
    """Copy a slice of each log table's files, filtered to ten days spanning a month boundary."""
    date_filter = (pc.field("day") >= date(2025, 2, 24)) & (
        pc.field("day") <= date(2025, 3, 5)
    )
    for table in LOG_TABLES:
        for part_file in sorted((source_dir / f"{table}.parquet").iterdir())[
            file_slice
        ]:
            append_table_file(
                target_dir, table, pq.read_table(part_file).filter(date_filter)
            )


@pytest.mark.parametrize("name", streaming.__all__)
def test_out_of_order_and_duplicate_input_matches_batch_result(
    spark, rough_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr("cohortlab.sources.tables.MERGE_FOLDERS", 2)
    job = getattr(streaming, name)
    source_dir = Path(rough_dir)
    data_dir = tmp_path / "warehouse"
    shutil.copytree(
        source_dir,
        data_dir,
        ignore=lambda *_: [f"{table}.parquet" for table in LOG_TABLES],
    )
    copy_log_files(source_dir, data_dir, slice(0, 2))
    job(spark, str(data_dir), files_per_batch=1, out_dir=tmp_path / "out")
    copy_log_files(source_dir, data_dir, slice(2, 3))
    result_df = job(spark, str(data_dir), out_dir=tmp_path / "out")
    assert assert_matches_sql(result_df, get_expected_sql(job), str(data_dir)) > 0
    if name in RESULT_TABLES:
        stored_df = read_stored(spark, tmp_path / "out" / RESULT_TABLES[name])
        assert_matches_sql(stored_df, get_expected_sql(job), str(data_dir))


@pytest.mark.parametrize("committed", [False, True])
def test_batch_replay_is_idempotent(spark, warehouse, out_dir, monkeypatch, committed):
    original_commit = VersionedTable.commit

    def failing_commit(*args, **kwargs):
        if committed:
            original_commit(*args, **kwargs)
        raise InterruptedError("stopped for the test")

    data_dir = warehouse(
        dispatch_events=[{"event_type": "offered"}, {"event_type": "accepted"}]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(VersionedTable, "commit", failing_commit)
        streaming.stream_dispatch_hourly(spark, data_dir, out_dir=out_dir)
    hourly_df = streaming.stream_dispatch_hourly(spark, data_dir, out_dir=out_dir)
    assert collect_sorted(hourly_df, "offers", "accepts", "accept_rate") == [
        (1, 1, 1.0)
    ]


@pytest.mark.parametrize("table", ["daily", "log", "active_days"])
def test_recovers_from_failure_between_log_and_view_commits(
    spark, warehouse, out_dir, monkeypatch, table
):
    original_commit = VersionedTable.commit

    def failing_commit(self, *args, **kwargs):
        if self.path.endswith(table):
            raise InterruptedError("stopped for the test")
        original_commit(self, *args, **kwargs)

    member = {"list_name": "exp_low_price", "arm": "test"}
    data_dir = warehouse(
        order_facts=[{}], cohort_lists=[member, {**member, "entity_id": 2}]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(VersionedTable, "commit", failing_commit)
        streaming.stream_arm_activity(spark, data_dir, out_dir=out_dir)
    daily_df = streaming.stream_arm_activity(
        spark, warehouse(order_facts=[{}]), out_dir=out_dir
    )
    assert collect_sorted(
        daily_df, "orders", "active_entities", "orders_per_member"
    ) == [(2, 1, 1.0)]


def test_partitioned_source_preserves_day_column(spark, warehouse, tmp_path):
    unpartitioned_dir = warehouse(app_events=[{"kind": "mandate", "day": "2025-01-05"}])
    events_df = spark.read.parquet(f"{unpartitioned_dir}/app_events.parquet")
    events_df.write.partitionBy("day").parquet(
        str(tmp_path / "split" / "app_events.parquet")
    )
    state_df = streaming.stream_mandate_state(spark, str(tmp_path / "split"))
    assert collect_sorted(state_df, "changed_day") == [(date(2025, 1, 5),)]


def test_invalid_events_are_quarantined_unchanged_exactly_once(
    spark, warehouse, out_dir
):
    # The payloads are deliberately malformed.
    payloads = {1: (1, None), 2: (1, '{"build":'), 3: (1, "[]"), 4: (None, "{")}
    events = [
        {
            "event_id": event_id,
            "entity_id": entity_id,
            "kind": "app_open",
            "props": props,
        }
        for event_id, (entity_id, props) in payloads.items()
    ]
    for _ in range(2):
        streaming.stream_event_ingest(
            spark, warehouse(app_events=events), out_dir=out_dir
        )
    stored_df = read_stored(spark, out_dir / "events")
    assert collect_sorted(stored_df, "event_id") == [(1,)]
    assert all("/day=2025-02-10/" in path for path in stored_df.inputFiles())
    assert collect_sorted(
        read_stored(spark, out_dir / "quarantine"), "props", "verdict"
    ) == [
        ("[]", "bad_props"),
        ("{", "no_entity"),
        ('{"build":', "bad_props"),
    ]


def test_late_start_event_retracts_stale_pair(spark, warehouse, out_dir):
    def ingest_and_collect_pairs(*event_specs):
        events = [
            {
                "event_id": event_id,
                "kind": kind,
                "day": day,
                "props": {"context": "plans"},
            }
            for event_id, kind, day in event_specs
        ]
        data_dir = warehouse(app_events=events)
        pairs_df = streaming.stream_bot_rating_pairs(spark, data_dir, out_dir=out_dir)
        return collect_sorted(pairs_df, "start_event_id", "rating_event_id")

    assert ingest_and_collect_pairs(
        (1, "bot_start", "2025-01-01"), (2, "bot_rating", "2025-03-01")
    ) == [(1, 2)]
    assert ingest_and_collect_pairs((3, "bot_start", "2025-02-01")) == [(3, 2)]


def test_purchase_is_reattributed_to_latest_visit(spark, warehouse, out_dir):
    def ingest_and_collect_sources(**tables):
        attribution_df = streaming.stream_purchase_attribution(
            spark, warehouse(**tables), out_dir=out_dir
        )
        return collect_sorted(attribution_df, "source")

    def make_visit_event(second, source):
        props = {"screen": "pay_b", "source": source}
        return {"kind": "screen_visit", "second": second, "props": props}

    purchase = {"txn_type": "subscription_purchase", "owner_type": "driver"}
    assert ingest_and_collect_sources(ledger_txns=[purchase]) == [(None,)]
    assert ingest_and_collect_sources(app_events=[make_visit_event(5, "menu")]) == [
        ("menu",)
    ]
    assert ingest_and_collect_sources(
        app_events=[make_visit_event(9, "banner"), make_visit_event(1, "push_link")]
    ) == [("banner",)]


def test_running_stream_picks_up_new_files(spark, warehouse, out_dir):
    def ingest_and_assert_status(status: str, second: int) -> None:
        warehouse(
            app_events=[
                {"kind": "mandate", "second": second, "props": {"status": status}}
            ]
        )
        # The first wait may return after a trigger that listed the source before the file arrived.
        for _ in range(2):
            spark.streams.active[0].processAllAvailable()
        assert collect_sorted(read_stored(spark, out_dir / "mandates"), "status") == [
            (status,)
        ]

    data_dir = warehouse()
    job = partial(streaming.stream_mandate_state, spark, data_dir, out_dir=out_dir)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job, every="100 milliseconds")
        try:
            while not (spark.streams.active or future.done()):
                time.sleep(0.05)
            ingest_and_assert_status("active", 1)
            ingest_and_assert_status("revoked", 2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted(future.result(), "status") == [("revoked",)]


@pytest.mark.parametrize("name", streaming.__all__)
def test_small_batch_has_bounded_io_with_large_history(
    spark, warehouse, tmp_path, name
):
    history_size = 400_000
    kind = {"stream_mandate_state": "mandate", "stream_bot_rating_pairs": "bot_start"}
    table = {
        "stream_dispatch_hourly": "dispatch_events",
        "stream_arm_activity": "order_facts",
    }
    kind, table = kind.get(name, "screen_visit"), table.get(name, "app_events")
    data_dir = warehouse()

    def append_rows(
        table: str, start_id: int, num_rows: int, *extra_exprs: str
    ) -> None:
        empty_df = spark.createDataFrame([], SCHEMAS[table])
        rows_df = spark.range(
            start_id, start_id + num_rows, numPartitions=4
        ).selectExpr(
            *(f"id AS {column}" for column in ("event_id", "entity_id")),
            f"{midnight_ms('2025-02-10')} + id AS epoch_ms",
            "DATE '2025-02-10' AS day",
            "string(id) AS order_id",
            "'completed' AS status",
            f"'{kind}' AS kind",
            """'{"context":"plans","screen":"pay_a"}' AS props""",
            *extra_exprs,
        )
        aligned_df = rows_df.unionByName(empty_df.limit(0), allowMissingColumns=True)[
            empty_df.columns
        ]
        aligned_df.write.mode("append").parquet(f"{data_dir}/{table}.parquet")

    if table == "order_facts":
        append_rows(
            "cohort_lists",
            0,
            history_size + 5,
            "'exp_low_price' AS list_name",
            "'test' AS arm",
        )
    job = partial(getattr(streaming, name), spark, data_dir, out_dir=tmp_path / "out")
    append_rows(table, 0, history_size)
    job()
    append_rows(table, history_size - 5, 10)
    with counting_rows(spark, tmp_path / "out") as row_counts:
        job()
    assert row_counts["read"] <= history_size / 8 and 0 < row_counts["written"] <= 20
