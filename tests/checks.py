"""Assertions and helpers for inspecting test results."""

from __future__ import annotations

import csv
import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a warehouse and return its column names and rows."""
    with duckdb.connect() as db:
        for path in Path(data_dir).glob("*.parquet"):
            table = path.stem
            db.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        result = db.sql(sql)
        return result.columns, result.fetchall()


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows in an order that is insensitive to small floating-point differences."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [None if isinstance(value, float) else value for value in row]
        return repr(non_floats), [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert columns, types and values match the query in any row order; return the row count."""
    columns, expected = run_sql(sql, data_dir)
    assert result.columns == columns
    actual = _sort_rows(result.collect())
    for actual_row, expected_row in zip(actual, _sort_rows(expected), strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    return len(actual)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, sorted ascending with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def read_text_table(folder: Path, sep: str = "\t") -> list[dict[str, str]]:
    """Read a delimited report or export in file order, using the Excel CSV dialect."""
    part_files = sorted(folder.glob("part-*"))
    assert part_files, f"nothing was written to {folder}"
    rows = []
    for part_file in part_files:
        with part_file.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file, delimiter=sep)
    return rows


def list_parquet_files(folder: Path) -> set[Path]:
    """Recursively list the Parquet part files under a folder."""
    return set(folder.rglob("part-*.parquet"))


@contextmanager
def counting_rows(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Count the rows that Spark has ``read`` from and ``written`` to the tables in a folder.

    The ``shuffled`` count includes all shuffled rows, regardless of their source.
    """
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir = folder.with_name("event_log")
    log_dir.mkdir()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "test",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        context.hadoopConfiguration(),
    )
    counts = Counter()
    existing_files = list_parquet_files(folder)
    listener.start()
    context.addSparkListener(listener)
    try:
        yield counts
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()

    events = list(map(json.loads, (log_dir / "test").read_text().splitlines()))
    nodes, scan_ids = [
        e["sparkPlanInfo"] for e in events if "sparkPlanInfo" in e
    ], set()
    for node in nodes:
        nodes += node["children"]
        if f"/{folder.name}/" in node["metadata"].get("Location", ""):
            scan_ids |= {
                m["accumulatorId"]
                for m in node["metrics"]
                if "output rows" in m["name"]
            }
    tasks = (
        event["Task Info"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    )
    updates = (update for task in tasks for update in task["Accumulables"])
    counts["read"] = sum(
        int(update["Update"]) for update in updates if update["ID"] in scan_ids
    )
    metrics = (event["Task Metrics"] for event in events if "Task Metrics" in event)
    counts["shuffled"] = sum(
        m["Shuffle Write Metrics"]["Shuffle Records Written"] for m in metrics
    )
    new_files = list_parquet_files(folder) - existing_files
    counts["written"] = sum(pq.read_metadata(path).num_rows for path in new_files)
