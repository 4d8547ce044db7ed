"""File operations that DataFrame readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any storage that Spark can write to.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on a local or distributed file system or object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self, prefix: str) -> list[str]:
        """List the file and subdirectory names that start with ``prefix``, non-recursively."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return [
            name
            for entry in entries
            if (name := entry.getPath().getName()).startswith(prefix)
        ]

    def exists(self) -> bool:
        """Return whether this path exists and is a directory."""
        return (
            self._fs.exists(self._path)
            and self._fs.getFileStatus(self._path).isDirectory()
        )

    def holds(self, name: str) -> bool:
        """Return whether a file or directory exists at the relative path ``name``."""
        return self._fs.exists(self._to_path(self._path, name))

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. Raise ``FileExistsError`` if it already exists."""
        with self.drafting(name) as staging_path:
            stream = self._fs.create(self._to_path(staging_path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    @contextmanager
    def drafting(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path and rename it to ``name`` if the block succeeds."""
        staging_name = f".draft-{uuid.uuid4().hex}"
        yield self._to_path(self._path, staging_name).toString()
        self.move(staging_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Move an entry within this directory. Raise ``FileExistsError`` if the target exists."""
        source = self._to_path(self._path, name)
        target = self._to_path(self._path, new_name)
        if self._fs.exists(target):
            raise FileExistsError(target.toString())
        if "/" in new_name:
            self._fs.mkdirs(target.getParent())
        if not self._fs.rename(source, target):
            raise OSError(f"cannot move {source.toString()} to {target.toString()}")


class TemporaryFolder(Folder):
    """A new, uniquely named directory in ``parent``, deleted on application exit at the latest.

    This is the only kind of directory that the library can delete.
    """

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/scratch-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
