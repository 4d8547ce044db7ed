"""Job registry and the reference SQL for each job's expected output."""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from cohortlab import streaming
from cohortlab.plans import design, mart, models, readout, subscriptions, support

Job = Callable[..., DataFrame]

PACKAGES = (mart, design, readout, subscriptions, support, models, streaming)

JOBS: dict[str, Job] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}

_INCLUDE = re.compile(r"^-- include (\S+)\n", re.MULTILINE)


def get_expected_sql(job: Job) -> str | None:
    """Return the DuckDB query for the job's expected output with default options.

    The query is read from ``sql/<job>.sql`` next to the job's module. Returns ``None`` for jobs
    with no SQL equivalent.
    """
    path = "/".join([*job.__module__.split(".")[1:-1], "sql", f"{job.__name__}.sql"])
    return read_sql(path) if (files(__package__) / path).is_file() else None


def read_sql(path: str) -> str:
    """Read a SQL file from this package and expand its includes.

    Each ``-- include <path>`` line is replaced by a file of shared CTEs, each ending in a comma.
    """
    return _expand_includes(path).replace("),\nSELECT", ")\nSELECT")


def _expand_includes(path: str) -> str:
    sql = (files(__package__) / path).read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: _expand_includes(match[1]), sql)
