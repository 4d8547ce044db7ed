"""Write a job's reports, exports and tables to its output directory."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from cohortlab.functions.columns import ColumnOrName
from cohortlab.sources.delimited import write_delimited
from cohortlab.sources.filesystem import Folder
from cohortlab.sources.workspace import materialize, shared_folder

logger = logging.getLogger(__name__)


class Output:
    """Writes a job's results to ``out_dir``, by default a new subdirectory of the shared folder.

    Reports, exports and saved tables are never overwritten: writing one twice raises an error.
    """

    def __init__(
        self, spark: SparkSession, job: str, out_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.root = str(
            out_dir or f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex}"
        ).rstrip("/")
        logger.info("%s writes to %s", job, self.root)

    def path(self, name: str, **filters: str | Sequence[str] | None) -> str:
        """Return the output path for the result ``name``.

        Each combination of ``filters`` gets its own path, ignoring the case and order of values.
        """
        for filter_name, filter_value in filters.items():
            if filter_value is not None:
                values = (
                    [filter_value] if isinstance(filter_value, str) else filter_value
                )
                encoded_values = sorted(
                    {quote(value.lower(), safe="") for value in values}
                )
                name += f"-{filter_name}-{'+'.join(encoded_values)}"
        return f"{self.root}/{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet, preserving its schema, and return the stored copy."""
        self._write(name, df.write.parquet)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def export(self, df: DataFrame, name: str) -> None:
        """Write ``df`` as CSV with a header."""
        self._write(name, lambda path: write_delimited(df, path))

    def report(
        self, df: DataFrame, name: str, order_by: Sequence[ColumnOrName] = ()
    ) -> None:
        """Write TSV with a header. Column names in ``order_by`` sort ascending, with nulls last."""
        if order_by:
            df = df.orderBy(
                *(
                    asc_nulls_last(key) if isinstance(key, str) else key
                    for key in order_by
                )
            )
        self._write(name, lambda path: write_delimited(df, path, sep="\t"))

    def publish(
        self, df: DataFrame, order_by: Sequence[ColumnOrName] = ()
    ) -> DataFrame:
        """Materialize ``df``, write it as the job's ``report`` and return the result."""
        result = materialize(df)
        self.report(result, "report", order_by)
        return result

    def _write(self, name: str, write_fn: Callable[[str], None]) -> None:
        write_fn(self.path(name))


class ResumableOutput(Output):
    """An ``Output`` that writes each result atomically, so an interrupted job can be resumed.

    Existing results are not rewritten. The job must derive its reports and exports from saved
    tables: saving rows that differ from the interrupted run's raises ``FileExistsError``.
    """

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet unless it is already saved, and return the stored copy."""
        already_saved = Folder(self.spark, self.root).holds(name)
        stored = super().save(df, name)
        if (
            already_saved
            and not stored.exceptAll(df).union(df.exceptAll(stored)).isEmpty()
        ):
            raise FileExistsError(f"{self.path(name)} holds the rows of another run")
        return stored

    def _write(self, name: str, write_fn: Callable[[str], None]) -> None:
        folder = Folder(self.spark, self.root)
        if not folder.holds(name):
            with folder.drafting(name) as staging_path:
                write_fn(staging_path)
