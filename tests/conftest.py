"""Shared Spark session and warehouse fixtures."""

from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from cohortlab.session import build_session
from cohortlab.sources.filesystem import Folder
from tests.warehouses import write_corrupted_copy, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "3g",
        # The JVM's optimising compiler costs more than it saves on thousands of tiny queries.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("cohortlab-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample warehouse."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to the 10x sample warehouse, for tests that need a larger sample."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def rough_dir(sample_dir, tmp_path_factory) -> str:
    """Copy the sample warehouse, injecting nulls, duplicates, ties and malformed payloads."""
    return write_corrupted_copy(Path(sample_dir), tmp_path_factory.mktemp("rough"))


@pytest.fixture
def warehouse(tmp_path):
    """Return a function that adds rows to an initially empty warehouse and returns its path."""
    return lambda **tables: write_tables(tmp_path / "warehouse", **tables)


@pytest.fixture
def out_dir(tmp_path) -> Path:
    return tmp_path / "out"


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_conf = {}

    def override_conf(values: dict[str, str]) -> None:
        for name, value in values.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a context manager that interrupts a job between writing and committing its data."""

    def raise_interrupted(*_):
        raise InterruptedError

    @contextmanager
    def interrupt_commit():
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Folder, "create_text", raise_interrupted)
            yield

    return interrupt_commit
