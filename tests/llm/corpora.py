"""Helpers for building test corpora. All text in this module is synthetic."""

from __future__ import annotations

import random
import re
import shutil
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortlab.catalog import read_sql
from tests.checks import collect_sorted

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34 !!",
    "Öl  ÉTÉ İ\r\n漢字 😀 a\x00b\x1cc",
]


def generate_text(num_words: int, seed: object = 0) -> str:
    """Generate random words, with no long sequence repeated within a text or across seeds."""
    rng = random.Random(repr(seed))
    syllables = ["ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo", "é"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any columns in ``extra_schema``."""
    return spark.createDataFrame(
        list(rows), f"doc_id long, text string{extra_schema}"
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: lit("extra") for name in names.split()})


def read_table_rows(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def copy_corpus_with_transform(
    data_dir: str, folder: Path, name: str, transform: Callable[[dict], dict]
) -> str:
    """Copy a corpus into ``folder``, applying ``transform`` to each row of the named table."""
    shutil.copytree(data_dir, folder, dirs_exist_ok=True)
    table = pq.read_table(folder / f"{name}.parquet")
    transformed = table.from_pylist(
        list(map(transform, table.to_pylist())), table.schema
    )
    pq.write_table(transformed, folder / f"{name}.parquet")
    return str(folder)


def assert_agrees_with_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the result's leading columns match the output of a packaged SQL query."""
    with duckdb.connect() as db:
        for table in ("documents", "labels"):
            db.read_parquet(str(Path(data_dir, f"{table}.parquet"))).create_view(table)
        reference = db.sql(read_sql(f"llm/sql/{query_name}.sql"))
        columns = reference.columns
        expected = sorted(reference.fetchall())
    assert result.columns[: len(columns)] == columns
    assert collect_sorted(result, *columns) == [
        tuple(
            pytest.approx(cell, rel=1e-12) if isinstance(cell, float) else cell
            for cell in row
        )
        for row in expected
    ]
