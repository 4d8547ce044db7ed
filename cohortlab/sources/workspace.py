"""Shared scratch storage for intermediate job results."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec, TypeVar

from pyspark.sql import DataFrame, SparkSession

from cohortlab.sources.filesystem import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_LOCAL_FOLDER_SETTING = "spark.cohortlab.localFolder"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_Options = ParamSpec("_Options")
_Result = TypeVar("_Result")

_ACTIVE_SCRATCH: ContextVar[ScratchScope | None] = ContextVar(
    "open_scratch", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """This library's place in the folder that the cluster names in ``spark.checkpoint.dir``.

    A local session that names none gets a temporary folder. On a cluster that would be a
    different disk for each executor, so there the setting is required.
    """
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return f"{(root or _get_local_folder(spark)).rstrip('/')}/cohortlab"


def _get_local_folder(spark: SparkSession) -> str:
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    if not spark.conf.get(_LOCAL_FOLDER_SETTING, None):
        spark.conf.set(_LOCAL_FOLDER_SETTING, tempfile.mkdtemp(prefix="cohortlab-"))
    return spark.conf.get(_LOCAL_FOLDER_SETTING)


def save_table(df: DataFrame, path: str, codec: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back with the same schema.

    Spark is configured to clean up the write's shuffle files as soon as it ends. Otherwise they
    remain until their plan is garbage collected, and accumulate across a job's steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path, compression=codec)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, codec: str | None = None) -> DataFrame:
    """Compute ``df`` once so that several steps can reuse the result.

    The result is written to the shared folder, so it survives executor loss and gives Spark
    accurate size statistics for broadcast decisions. The table is deleted when the innermost active
    ``ScratchScope`` exits or, if there is none, when the application ends. ``codec`` overrides the
    session's compression.
    """
    return _materialize_in(_ACTIVE_SCRATCH.get(), df, codec)


class ScratchScope:
    """Context manager that deletes, on exit, the tables created by ``materialize`` within it.

    Any result read after exit must be written to permanent storage or retained with ``keep``.
    """

    def __init__(self) -> None:
        self._outer = _ACTIVE_SCRATCH.get()
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> ScratchScope:
        _ACTIVE_SCRATCH.set(self)
        return self

    def __exit__(self, *_: object) -> None:
        _ACTIVE_SCRATCH.set(self._outer)
        self.release(*self._folders)

    def keep(self, df: DataFrame) -> DataFrame:
        """Transfer ``df`` to the enclosing scope, materializing it unless this scope already has."""
        if df not in self._folders:
            return _materialize_in(self._outer, df)
        folder = self._folders.pop(df)
        if self._outer:
            self._outer._folders[df] = folder
        return df

    def release(self, *tables: DataFrame) -> None:
        """Delete tables before this scope exits, such as those from a previous loop iteration."""
        for table in tables:
            self._folders.pop(table).remove()


def frees_scratch(job: Callable[_Options, _Result]) -> Callable[_Options, _Result]:
    """Run ``job`` in its own ``ScratchScope``. Its result must read only from permanent storage."""

    @wraps(job)
    def wrapper(*args: _Options.args, **kwargs: _Options.kwargs) -> _Result:
        with ScratchScope():
            return job(*args, **kwargs)

    return wrapper


def _materialize_in(
    scope: ScratchScope | None, df: DataFrame, codec: str | None = None
) -> DataFrame:
    folder = TemporaryFolder(df.sparkSession, shared_folder(df.sparkSession))
    table = save_table(df, f"{folder.path}/rows", codec)
    if scope:
        scope._folders[table] = folder
    return table
