"""Build test warehouses from handwritten rows or as corrupted copies of existing data."""

from __future__ import annotations

import json
import random
from collections.abc import Sequence
from datetime import date
from functools import cache
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from cohortlab.sources.schemas import SCHEMAS

# Non-nullable columns for each table. Tables in UNIQUE_KEY_TABLES never contain duplicate rows.
REQUIRED_COLUMNS = {
    "app_events": "event_id day epoch_ms kind loaded_day",
    "dispatch_events": "event_id entity_id day epoch_ms event_type loaded_day",
    "order_facts": "order_id day epoch_ms status",
    "login_slices": "entity_id day",
    "ledger_txns": "txn_id entity_id day epoch_ms txn_type",
    "earnings_daily": "entity_id day",
    "subscriptions": "subscription_id revision entity_id day epoch_ms updated_at",
    "subscription_rules": "rule_id",
    "service_dim": "service_id",
    "entity_profile": "entity_id",
    "segment_snapshots": "entity_id run_date service service_mode",
    "cohort_lists": "list_name kind day",
}
UNIQUE_KEY_TABLES = ("ledger_txns", "subscription_rules", "entity_profile")

_id_counter = count(1_000_000)


@cache
def arrow_schema(table: str) -> pa.Schema:
    columns_ddl = (
        SCHEMAS[table].translate(str.maketrans("<>", "()", ":")).replace("_ntz", "")
    )
    with duckdb.connect() as conn:
        conn.execute(f"CREATE TABLE t ({columns_ddl})")
        return pa.table(conn.table("t")).schema


def midnight_ms(day: str) -> int:
    return (date.fromisoformat(day) - date(1970, 1, 1)).days * 86_400_000


def _fill_required_columns(table: str, row: dict) -> dict:
    """Return the row with defaults for required columns. ``second`` is its offset from midnight."""
    row_id = next(_id_counter)
    day = row.get("day", "2025-02-10")
    defaults = {
        "event_id": row_id,
        "txn_id": row_id,
        "subscription_id": row_id,
        "order_id": f"o{row_id}",
        "revision": 1,
        "day": day,
        "loaded_day": day,
        "updated_at": day,
        "epoch_ms": midnight_ms(day) + int(row.get("second", 0) * 1000),
        "status": "completed",
        "kind": "experiment",
        "service": "bike",
        "service_mode": "all",
    }
    required_defaults = {
        column: defaults[column]
        for column in REQUIRED_COLUMNS[table].split()
        if column in defaults
    }
    return {"entity_id": 1, **required_defaults, **row}


def _to_arrow_array(values: list, field: pa.Field) -> pa.Array:
    if pa.types.is_string(field.type):
        strings = [
            v if v is None or isinstance(v, str) else json.dumps(v) for v in values
        ]
        return pa.array(strings, field.type)
    if pa.types.is_temporal(field.type) or pa.types.is_decimal(field.type):
        return pa.array([v if v is None else str(v) for v in values], pa.string()).cast(
            field.type
        )
    return pa.array(values, field.type)


def append_table_file(data_dir: Path, table: str, rows: pa.Table) -> None:
    """Atomically append a Parquet file to a table so readers never see a partial write."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / ".draft")
    (table_dir / ".draft").rename(table_dir / f"part-{next(_id_counter)}.parquet")


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Append rows to the given tables and create any other missing tables as empty.

    Each row only needs the columns relevant to its test. Dates and amounts may be plain strings
    and numbers, and JSON payloads may be dicts or lists.
    """
    for table in SCHEMAS:
        if table in tables or not (data_dir / f"{table}.parquet").exists():
            schema = arrow_schema(table)
            input_rows = tables.get(table, [])
            assert {column for row in input_rows for column in row} <= {
                *schema.names,
                "second",
            }
            rows = [_fill_required_columns(table, row) for row in input_rows]
            arrays = [
                _to_arrow_array([row.get(field.name) for row in rows], field)
                for field in schema
            ]
            append_table_file(data_dir, table, pa.table(arrays, schema=schema))
    return str(data_dir)


def _corrupt_row(table: str, row: dict, seed: int) -> list[dict]:
    """Return corrupted copies of a row, seeded by its contents so duplicates stay identical."""
    rng = random.Random(f"{seed}{row}")
    required_columns = REQUIRED_COLUMNS[table].split()
    corrupted_row = {}
    for column, value in row.items():
        draw = rng.random()
        if column in ("epoch_ms", "completed_ms") and value and draw < 0.5:
            value -= value % 600_000
        elif column not in required_columns and draw > 0.95:
            value = None
        elif column not in required_columns and isinstance(value, str) and draw < 0.03:
            # Synthetic corruption: truncate, empty, pad or uppercase the string.
            case_variant = value if "json" in column else value.upper()
            value = rng.choice(
                [value[: rng.randint(0, len(value))], "", f" {value}", case_variant]
            )
        corrupted_row[column] = value
    return [corrupted_row] * (
        rng.choice([2, 3])
        if table not in UNIQUE_KEY_TABLES and rng.random() < 0.1
        else 1
    )


def write_corrupted_copy(source_dir: Path, target_dir: Path, seed: int = 0) -> str:
    """Write a heavily corrupted warehouse copy with shuffled rows and three files per table."""
    for table in SCHEMAS:
        source_table = pq.read_table(source_dir / f"{table}.parquet")
        rows = [
            corrupted_row
            for row in source_table.to_pylist()
            for corrupted_row in _corrupt_row(table, row, seed)
        ]
        random.Random(seed).shuffle(rows)
        for file_index in range(3):
            append_table_file(
                target_dir,
                table,
                pa.Table.from_pylist(rows[file_index::3], source_table.schema),
            )
    return str(target_dir)
