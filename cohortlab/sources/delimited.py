"""Read and write delimited text with a header, the exchange format for lists and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Escape quotes by doubling them, as spreadsheets expect, and preserve surrounding whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT_READ_OPTIONS = {"enforceSchema": False, "mode": "FAILFAST"}


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` to a new directory as one delimited file per task, each with a header."""
    df.write.options(**_CSV_OPTIONS, sep=sep).csv(path)


def read_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: str,
    sep: str = ",",
    free_text: bool = False,
) -> DataFrame:
    """Read delimited files, validating the header and values against ``schema``.

    Types are not inferred, so phone numbers remain strings. With ``free_text``, quoted values may
    be empty or span multiple lines, but files are no longer splittable across tasks.
    """
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, **_STRICT_READ_OPTIONS, sep=sep
    )
    if free_text:
        reader = reader.options(multiLine=True, nullValue="\0")
    return reader.csv(paths if isinstance(paths, str) else list(paths))
