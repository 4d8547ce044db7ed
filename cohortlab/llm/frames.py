"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, isnotnull, lit, pmod, row_number, xxhash64

_HASH_RANGE = 1 << 62


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


@contextmanager
def broadcasting(value: object, spark: SparkSession) -> Iterator[Broadcast]:
    """Broadcast a value of bounded size and destroy the broadcast when the context exits."""
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, row_count: int | None = None
) -> DataFrame:
    """Sample close to, and at most, ``max_rows`` rows, selected and ordered by a hash of ``key``.

    All rows are returned if they fit. Pass ``row_count`` if the size of ``df`` is already known.
    """
    row_count = df.count() if row_count is None else row_count
    key_hash = pmod(xxhash64(key), lit(_HASH_RANGE))
    sampled_df = df.filter(
        key_hash < _HASH_RANGE * max_rows // max(row_count, max_rows)
    )
    return sampled_df.orderBy(key_hash).limit(max_rows)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts first for each ``doc_id``, dropping rows with a null id.

    Ids are counted first, so text is shuffled only if there are duplicates. Even then, each task
    shuffles only its top-ranked row per id, however many duplicates it has.
    """
    non_null_df = docs.filter(isnotnull("doc_id"))
    if non_null_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return non_null_df
    rank_col = unique_column_name(docs, "place")
    window = Window.partitionBy("doc_id").orderBy("text")
    ranked_df = non_null_df.withColumn(rank_col, row_number().over(window))
    return ranked_df.filter(col(rank_col) == 1).drop(rank_col)
