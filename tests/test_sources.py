"""Tests for warehouse reads, file I/O, the shared folder and stored tables."""

from datetime import date
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, raise_error

from cohortlab.periods import DayRange
from cohortlab.sources.delimited import read_delimited, write_delimited
from cohortlab.sources.filesystem import Folder
from cohortlab.sources.output import Output
from cohortlab.sources.schemas import SchemaError
from cohortlab.sources.tables import (
    MergeRule,
    PlainTable,
    VersionedTable,
    read_stored,
    overwrite_day_partitions,
)
from cohortlab.sources.warehouse import Warehouse
from cohortlab.sources.workspace import ScratchScope, materialize, shared_folder
from cohortlab.streaming.sinks import IndexedLog
from tests.checks import list_parquet_files, read_text_table, collect_sorted

MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (date(2025, 1, day) for day in (6, 7, 8, 9))


def create_dated_df(spark, *rows):
    return spark.createDataFrame(list(rows), "day date, id long")


def test_table_with_mismatched_schema_is_rejected(spark, tmp_path):
    rules = spark.createDataFrame([("1", "a")], ["rule_id", "rule_name"])
    rules.write.parquet(str(tmp_path / "subscription_rules.parquet"))
    with pytest.raises(
        SchemaError, match="rule_id should be bigint but is string.*is missing"
    ):
        Warehouse(spark, str(tmp_path)).table("subscription_rules")


def test_partitioned_catalog_table_matches_file_source(spark, sample_dir):
    file_warehouse = Warehouse(spark, sample_dir)
    days = DayRange(TUESDAY, TUESDAY)
    slices = file_warehouse.table("login_slices", DayRange(MONDAY, TUESDAY))
    slices.write.partitionBy("day").saveAsTable("default.login_slices")
    catalog_warehouse = Warehouse(spark, "catalog:default")
    assert catalog_warehouse.stream("login_slices").isStreaming
    from_catalog = catalog_warehouse.table("login_slices", days)
    assert collect_sorted(from_catalog, *slices.columns) == collect_sorted(
        file_warehouse.table("login_slices", days)
    )


@pytest.mark.parametrize("sep", [",", "\t"])
def test_delimited_round_trip_preserves_special_characters(spark, tmp_path, sep):
    # Synthetic phone numbers and notes.
    texts = ["+0012", " 007 ", 'gate "9", left', "a\tb", "two\nlines", "", None]
    texts += map("".join, product('a"\\,\t\r\n #ö', repeat=3))
    df = spark.createDataFrame(list(enumerate(texts)), "id long, contact string")
    write_delimited(df, str(tmp_path / "list"), sep)
    reloaded = read_delimited(
        spark, str(tmp_path / "list"), "id long, contact string", sep, True
    )
    assert collect_sorted(reloaded) == collect_sorted(df)


@pytest.mark.parametrize("content", ["phone\n1\n", "entity_id\nabc\n"])
def test_read_delimited_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "ids.csv").write_text(content)
    with pytest.raises((PySparkException, Py4JJavaError), match="FAILED_READ_FILE"):
        read_delimited(spark, str(tmp_path / "ids.csv"), "entity_id long").collect()


def test_report_is_sorted_and_never_overwritten(spark, out_dir):
    output = Output(spark, "job", str(out_dir))
    df = spark.createDataFrame([("b", 1), (None, 2), ("a", 3)], ["city", "n"])
    output.report(df, "report", ["city"])
    assert [row["n"] for row in read_text_table(out_dir / "report")] == ["3", "1", "2"]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        output.report(df, "report")


def test_materialize_writes_to_shared_folder(spark):
    materialized = materialize(spark.range(3))
    assert all(shared_folder(spark) in path for path in materialized.inputFiles())
    assert collect_sorted(materialized) == [(0,), (1,), (2,)]


def test_scratch_scope_cleans_up_all_but_retained_results(spark):
    def exists(df) -> bool:
        return Folder(spark, df.inputFiles()[0].rpartition("/")[0]).exists()

    with ScratchScope():
        with ScratchScope() as scratch:
            intermediate = materialize(spark.range(2))
            result = materialize(spark.range(1))
            retained = [
                scratch.keep(intermediate.filter("id > 0")),
                scratch.keep(result),
            ]
        assert not exists(intermediate) and [collect_sorted(df) for df in retained] == [
            [(1,)],
            [(0,)],
        ]
    assert not any(map(exists, retained))


def make_fake_session(master: str, settings: dict[str, str]):
    return SimpleNamespace(
        conf=SimpleNamespace(get=settings.get, set=settings.__setitem__),
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    local_session = make_fake_session("local[2]", {})
    assert shared_folder(local_session) == shared_folder(local_session)
    assert tmp_path in Path(shared_folder(local_session)).parents
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session("yarn", {}))
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert shared_folder(cluster_session) == "hdfs:///shared/cohortlab"


def test_create_text_fails_if_file_exists(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "new"))
    folder.create_text("note", "först")
    with pytest.raises(FileExistsError):
        folder.create_text("note", "second")
    assert folder.read_text("note") == "först"


def test_overwrite_preserves_partitions_outside_range(spark, out_dir):
    overwrite_day_partitions(
        create_dated_df(spark, (MONDAY, 1), (TUESDAY, 2)), out_dir, DayRange()
    )
    original_files = list_parquet_files(out_dir)
    assert collect_sorted(
        overwrite_day_partitions(
            create_dated_df(spark, (TUESDAY, 3)), out_dir, DayRange(TUESDAY)
        )
    ) == [(TUESDAY, 3)]
    assert collect_sorted(read_stored(spark, out_dir)) == [(MONDAY, 1), (TUESDAY, 3)]
    assert {
        path.parent.name for path in list_parquet_files(out_dir) ^ original_files
    } == {f"day={TUESDAY}"}


def test_overwrite_clears_partitions_in_range_without_new_rows(spark, out_dir):
    assert (
        collect_sorted(
            overwrite_day_partitions(create_dated_df(spark), out_dir, DayRange())
        )
        == []
    )
    overwrite_day_partitions(
        create_dated_df(spark, (MONDAY, 1), (TUESDAY, 2)), out_dir, DayRange()
    )
    assert (
        collect_sorted(
            overwrite_day_partitions(create_dated_df(spark), out_dir, DayRange(TUESDAY))
        )
        == []
    )
    assert collect_sorted(read_stored(spark, out_dir)) == [(MONDAY, 1)]


def test_indexed_log_deduplicates_within_and_across_batches(spark, out_dir):
    log = IndexedLog(
        Output(spark, "job", out_dir), "log", create_dated_df(spark).schema, "id"
    )
    large_batch = [(TUESDAY, row_id) for row_id in range(2, 999)]
    batches = [[(MONDAY, 1)] * 2, [(MONDAY, 1), (TUESDAY, 2)], large_batch]
    for batch_id, rows in enumerate(batches):
        log.add(log.unseen(create_dated_df(spark, *rows), ["id"]), batch_id)
    assert collect_sorted(log.read()) == [(MONDAY, 1), *batches[-1]]


def test_append_ignores_uncommitted_files(spark, out_dir, stop_before_commit):
    df = create_dated_df(spark, (MONDAY, 1))
    table = VersionedTable(spark, str(out_dir), df.schema)
    with stop_before_commit():
        table.commit(df)
    table.commit(df)
    assert len(list_parquet_files(out_dir)) == 2 and collect_sorted(table.read()) == [
        (MONDAY, 1)
    ]


def test_appended_folders_are_compacted_by_generation(spark, out_dir, monkeypatch):
    monkeypatch.setattr("cohortlab.sources.tables.MERGE_FOLDERS", 2)
    table = VersionedTable(spark, str(out_dir), create_dated_df(spark).schema)
    file_counts = []
    for load_id in range(5):
        table.commit(create_dated_df(spark, (MONDAY, load_id)), loads=[str(load_id)])
        table.merge_small_folders()
        file_counts.append(len(table.read().inputFiles()))
    assert file_counts == [1, 1, 2, 1, 2] and table.loads() == ["4"]
    assert collect_sorted(table.read()) == [(MONDAY, load_id) for load_id in range(5)]


def test_commit_overwrites_or_clears_only_specified_partitions(spark, out_dir):
    table = VersionedTable(spark, str(out_dir), create_dated_df(spark).schema)
    table.commit(
        create_dated_df(spark, (MONDAY, 1), (TUESDAY, 2)), [MONDAY, TUESDAY], ["first"]
    )
    assert table.loads() == ["first"]
    initial_snapshot = table.read()
    table.commit(create_dated_df(spark, (TUESDAY, 3)), [TUESDAY])
    assert collect_sorted(table.read()) == [(MONDAY, 1), (TUESDAY, 3)]
    assert table.unused_versions() == []

    table.commit(create_dated_df(spark), [MONDAY])
    assert collect_sorted(table.read()) == [(TUESDAY, 3)]
    assert collect_sorted(initial_snapshot) == [(MONDAY, 1), (TUESDAY, 2)]
    assert len(table.unused_versions()) == 2


def test_failed_commit_leaves_table_unchanged(spark, out_dir):
    table = VersionedTable(spark, str(out_dir), create_dated_df(spark).schema)
    table.commit(create_dated_df(spark, (MONDAY, 1)), [MONDAY])
    failing_df = create_dated_df(spark, (MONDAY, 2)).withColumn(
        "id", raise_error("lost").cast("long")
    )
    with pytest.raises(PySparkException, match="lost"):
        table.commit(failing_df, [MONDAY], ["second"])
    assert collect_sorted(table.read()) == [(MONDAY, 1)]
    assert table.loads() == []


def test_external_engines_read_only_current_rows_of_plain_table(spark, out_dir):
    overwrite_day_partitions(
        create_dated_df(spark, (MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)),
        out_dir,
        DayRange(),
    )
    for _ in range(2):
        overwrite_day_partitions(
            create_dated_df(spark, (TUESDAY, 4), (THURSDAY, 5)),
            out_dir,
            DayRange(TUESDAY),
        )
    expected = [(MONDAY, 1), (TUESDAY, 4), (THURSDAY, 5)]
    assert collect_sorted(spark.read.parquet(str(out_dir)), "day", "id") == expected
    assert sorted(pq.read_table(out_dir)["id"].to_pylist()) == [1, 4, 5]
    duckdb_result = duckdb.sql(
        f"SELECT day, id FROM '{out_dir}/*/*.parquet' ORDER BY day"
    )
    assert duckdb_result.fetchall() == expected

    unused_folders = map(Path, VersionedTable.open(spark, out_dir).unused_versions())
    superseded = [
        pq.ParquetFile(file).read()
        for folder in unused_folders
        for file in list_parquet_files(folder)
    ]
    assert sorted(arrow_table["id"][0].as_py() for arrow_table in superseded) == [
        2,
        3,
        4,
        5,
    ]


@pytest.mark.parametrize("moves", [1, 2, 3, 4])
def test_interrupted_partition_swap_recovers_without_duplicates(
    spark, out_dir, monkeypatch, moves
):
    table = PlainTable(spark, str(out_dir), create_dated_df(spark).schema)
    table.commit(create_dated_df(spark, (MONDAY, 1), (TUESDAY, 2)))
    original_move = Folder.move
    allowed_moves = iter(range(moves))

    def move_or_interrupt(*args):
        if next(allowed_moves, None) is None:
            raise InterruptedError
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", move_or_interrupt)
        table.commit(
            create_dated_df(spark, (TUESDAY, 3), (WEDNESDAY, 4)), [MONDAY, TUESDAY]
        )
    partitions = [path.parent.name for path in out_dir.glob("*/*.parquet")]
    assert len(partitions) == len(set(partitions))
    assert collect_sorted(read_stored(spark, out_dir)) == [(TUESDAY, 3), (WEDNESDAY, 4)]

    table.commit(table.read([WEDNESDAY]).withColumn("id", col("id") + 1), [WEDNESDAY])
    assert collect_sorted(spark.read.parquet(str(out_dir)), "day", "id") == [
        (TUESDAY, 3),
        (WEDNESDAY, 5),
    ]


def test_plain_table_does_not_overwrite_untracked_partitions(spark, out_dir):
    create_dated_df(spark, (MONDAY, 1)).write.partitionBy("day").parquet(str(out_dir))
    with pytest.raises(FileExistsError, match=f"day={MONDAY}"):
        overwrite_day_partitions(
            create_dated_df(spark, (MONDAY, 2)), out_dir, DayRange()
        )
    assert collect_sorted(spark.read.parquet(str(out_dir)), "day", "id") == [
        (MONDAY, 1)
    ]


def test_every_reader_applies_merge_rule_or_fails(spark, out_dir, monkeypatch):
    monkeypatch.setattr("cohortlab.sources.tables.MERGE_FOLDERS", 2)
    rule = MergeRule(
        ["id"], ["turn"], ["n"], "note IS NOT NULL", ["day", "note", "2 * n AS twice"]
    )
    changes = [
        [(MONDAY, 1, "a"), (TUESDAY, 2, "b")],
        [(MONDAY, 1, "c")],
        [(TUESDAY, 2, None)],
    ]
    snapshots = []
    for batch_id, rows in enumerate(changes):
        batch = spark.createDataFrame(rows, "day date, id long, note string")
        batch = batch.selectExpr("*", f"{batch_id} AS turn", "1L AS n")
        table = VersionedTable(spark, str(out_dir), batch.schema, rule=rule)
        table.commit(batch)
        snapshots.append(read_stored(spark, out_dir))
        table.merge_small_folders()
    assert [
        collect_sorted(snapshot)
        for snapshot in [*snapshots, read_stored(spark, out_dir)]
    ] == [
        [(MONDAY, "a", 2), (TUESDAY, "b", 2)],
        [(MONDAY, "c", 4), (TUESDAY, "b", 2)],
        *[[(MONDAY, "c", 4)]] * 2,
    ]
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(str(out_dir))
