"""Batch and streaming readers for the warehouse tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cohortlab.periods import ALL_DAYS, DayRange
from cohortlab.sources.filesystem import Folder
from cohortlab.sources.schemas import SCHEMAS, check_schema

CATALOG_SCHEME = "catalog:"

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 1_000


class Warehouse:
    """Reader for the tables declared in ``SCHEMAS`` at a given location.

    ``location`` is a folder of ``<table>.parquet`` files or folders on any file system that Spark
    supports, or ``catalog:<namespace>`` for catalog tables.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._in_catalog = str(location).startswith(CATALOG_SCHEME)
        self._location = str(location).removeprefix(CATALOG_SCHEME).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str, days: DayRange = ALL_DAYS) -> DataFrame:
        """Read a table, filtered to the given days. Its schema is validated on first use."""
        df = self._checked(name)
        day_column = "run_date" if name == "segment_snapshots" else "day"
        return df if days == ALL_DAYS else df.filter(days.contains(day_column))

    def open(self, *names: str) -> None:
        """List files and validate schemas in parallel, rather than sequentially on first use."""
        with ThreadPoolExecutor(len(names)) as pool:
            list(pool.map(inheritable_thread_target(self.spark)(self._checked), names))

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read a table as a file stream, using its declared schema."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if self._in_catalog:
            return check_schema(reader.table(f"{self._location}.{name}"), name)
        path = f"{self._location}/{name}.parquet"
        if not Folder(self.spark, path).exists():
            # The file source rejects a single-file path, but accepts a glob that matches it.
            path = f"{self._location}/{{{name}.parquet}}"
        return reader.schema(SCHEMAS[name]).parquet(path)

    def _checked(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = check_schema(self._read(name), name)
        return self._opened[name]

    def _read(self, name: str) -> DataFrame:
        if self._in_catalog:
            return self.spark.table(f"{self._location}.{name}")
        return self.spark.read.parquet(f"{self._location}/{name}.parquet")
