"""Corpus directory fixtures for the LLM job tests."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS

TABLES = ("documents", "labels", "embeddings")


@pytest.fixture(scope="session")
def corpus_dir(sample_dir, tmp_path_factory) -> str:
    """Write the sample corpus in reverse order with edge-case texts and nulls in non-ID columns."""
    folder = tmp_path_factory.mktemp("corpus")
    for name in TABLES:
        table = pq.read_table(Path(sample_dir, f"{name}.parquet"))
        rows = table.to_pylist()[::-1]
        for column_index, column in enumerate(table.column_names[1:], 1):
            for row in rows[column_index * 7 :: 97]:
                row[column] = None
        if name == "documents":
            for row, text in zip(rows[50::50], EDGE_CASE_TEXTS, strict=False):
                row["text"] = text
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="session")
def empty_corpus_dir(sample_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty_corpus")
    for name in TABLES:
        schema = pq.read_schema(Path(sample_dir, f"{name}.parquet"))
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)
