"""Parquet tables that jobs update incrementally across runs, loads and micro-batches.

A table is partitioned by low-cardinality columns, such as the day, and a write touches only the
affected partitions. No file is ever overwritten or deleted. Each table assumes a single writer::

    day=2025-01-06/     the current rows of a ``PlainTable``: all that a Parquet reader sees
    _versions/          superseded and staged rows, and the changes appended by streams
    _commits/           one manifest per commit, listing the versions in every partition

Readers that ignore the commit log therefore never see multiple versions of a row.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from cohortlab.periods import DayRange, parse_day
from cohortlab.sources.filesystem import Folder

# Number of same-level folders in a partition that triggers compaction.
MERGE_FOLDERS = 8

_COMMITS = "_commits"
_VERSIONS = "_versions"


def get_partition_values(df: DataFrame, column: str = "day") -> list[date]:
    """Collect the distinct values of a date column. The result size is bounded by the day count."""
    return [row[0] for row in df.select(column).distinct().collect()]


def overwrite_partitions(
    df: DataFrame,
    path: str,
    by: Sequence[str],
    predicate: Callable[..., bool],
    load_id: str = "",
) -> DataFrame:
    """Overwrite the partitions matching ``predicate`` with ``df`` and read them back.

    ``predicate`` receives the partition values as strings. Matching partitions with no new rows are
    emptied, and all others are unchanged. If given, ``load_id`` is added to the recorded loads.
    """
    table = PlainTable(df.sparkSession, path, df.schema, by)

    def get_matching_partitions() -> list[str]:
        return [
            partition
            for partition in table.partitions()
            if predicate(*partition.split("/"))
        ]

    table.commit(
        df, get_matching_partitions(), sorted({*table.loads(), load_id} - {""})
    )
    return table.read(get_matching_partitions())


def overwrite_day_partitions(
    df: DataFrame, path: str, days: DayRange, load_id: str = ""
) -> DataFrame:
    """Apply ``overwrite_partitions`` to the given days of a table partitioned by day."""
    return overwrite_partitions(
        df, path, ["day"], lambda day: parse_day(day) in days, load_id
    )


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of a versioned table, or plain Parquet if it has no commit log."""
    if Folder(spark, str(path)).holds(_COMMITS):
        return VersionedTable.open(spark, path).read()
    return spark.read.parquet(str(path))


@dataclass(frozen=True)
class MergeRule:
    """Merge-on-read rule that reduces a table's appended changes to one current row per ``key``.

    Columns in ``sums`` are summed, and all others come from the latest change by ``order``.
    On read, merged rows are filtered by ``where`` and projected to the SQL expressions ``columns``.
    """

    key: Sequence[str]
    order: Sequence[str] = ()
    sums: Sequence[str] = ()
    where: str = "true"
    columns: Sequence[str] = ("*",)

    def merge(
        self, changes: DataFrame, partition_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate ``changes`` to one row per key. The result can be merged again."""
        group_cols = list(dict.fromkeys([*self.key, *partition_cols]))
        agg_exprs = [F.sum(name).alias(name) for name in self.sums]
        if latest_cols := [
            name for name in changes.columns if name not in (*group_cols, *self.sums)
        ]:
            agg_exprs.append(
                max_by(struct(*latest_cols), struct(*self.order)).alias("_last")
            )
        columns = (
            f"_last.{name}" if name in latest_cols else name for name in changes.columns
        )
        return changes.groupBy(group_cols).agg(*agg_exprs).select(*columns)


class VersionedTable:
    """A partitioned table with atomic commits.

    Each write stores its rows in a new version, sorted by ``order``, and then adds a small commit
    manifest listing the current versions of every partition. A crash at any point leaves the last
    commit readable, and readers are isolated from later commits. A partition is identified by its
    values as strings, joined by ``/``. The optional merge ``rule`` is stored in the manifest and
    applied on every read; all changes to a key must belong to the same partition.
    """

    plain = False

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        by: str | Sequence[str] = "day",
        order: Sequence[str] = (),
        rule: MergeRule | None = None,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.by = [by] if isinstance(by, str) else list(by)
        self.order, self.rule = order, rule
        self._versions = f"{path}/{_VERSIONS}"
        self._commits = Folder(spark, f"{path}/{_COMMITS}")
        self._number: int | None = None

    @staticmethod
    def open(spark: SparkSession, path: str) -> VersionedTable:
        """Open an existing table using the type, schema and merge rule from its last commit."""
        manifest = VersionedTable(spark, path, StructType())._last_commit()
        if not manifest["number"]:
            raise FileNotFoundError(f"no table has been stored at {path}")
        table_cls = PlainTable if manifest["plain"] else VersionedTable
        rule = manifest["rule"] and MergeRule(**manifest["rule"])
        return table_cls(
            spark,
            path,
            StructType.fromJson(manifest["schema"]),
            manifest["by"],
            rule=rule,
        )

    def partitions(self) -> list[str]:
        """List the non-empty partitions."""
        return sorted(self._last_commit()["partitions"])

    def read(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally restricted to the given partitions."""
        versions = self._last_commit()["partitions"]
        selected = (
            versions.keys()
            if partitions is None
            else versions.keys() & map(str, partitions)
        )
        df = self._merged(self._read({p: versions[p] for p in sorted(selected)}))
        return (
            df.filter(self.rule.where).selectExpr(*self.rule.columns)
            if self.rule
            else df
        )

    def loads(self) -> list[str]:
        """Return the IDs of the completed loads recorded in the last commit."""
        return self._last_commit()["loads"]

    def commit(
        self,
        df: DataFrame,
        replace_partitions: Collection[object] = (),
        loads: Sequence[str] = (),
    ) -> None:
        """Append ``df`` and drop the previous contents of ``replace_partitions``.

        The IDs in ``loads`` are recorded atomically with the data, so writers can be idempotent.
        """
        manifest = self._last_commit()
        versions = manifest["partitions"]
        superseded = {
            p: versions.pop(p) for p in versions.keys() & map(str, replace_partitions)
        }
        self._publish(
            df, manifest | {"loads": list(loads), "superseded": superseded}, {}
        )

    def merge_small_folders(self) -> None:
        """Compact a partition's appended folders into one once enough have accumulated.

        Only folders at the same compaction level are merged, so write amplification is
        logarithmic in the number of appends.
        """
        manifest = self._last_commit()
        to_compact = {}
        new_levels = {}
        for partition, levels in manifest["partitions"].items():
            min_level = min(levels.values())
            if (
                len(tier := [v for v, level in levels.items() if level == min_level])
                >= MERGE_FOLDERS
            ):
                to_compact[partition], new_levels[partition] = tier, min_level + 1
                manifest["partitions"][partition] = {
                    v: level for v, level in levels.items() if v not in tier
                }
        if to_compact:
            self._publish(
                self._read(to_compact),
                manifest | {"superseded": to_compact},
                new_levels,
            )
            self.merge_small_folders()

    def unused_versions(self) -> list[str]:
        """List the version folders the last commit does not need, for a retention job to expire."""
        used = self._used_versions()
        versions = Folder(self.spark, self._versions).names("version=")
        return sorted(
            f"{self._versions}/{name}" for name in versions if name not in used
        )

    def _used_versions(self) -> set[str]:
        return set().union(*self._last_commit()["partitions"].values())

    def _merged(self, df: DataFrame) -> DataFrame:
        return self.rule.merge(df, self.by) if self.rule else df

    def _read(self, versions: Mapping[str, Collection[str]]) -> DataFrame:
        """Read the given versions of each partition without listing any other folders."""
        folders = [
            f"{v}/{self._folder(p)}" for p, names in versions.items() for v in names
        ]
        return self._scan(self._versions, folders)

    def _scan(self, base_path: str, folders: Sequence[str]) -> DataFrame:
        if not folders:
            columns = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(0).select(*columns).filter(lit(False))
        reader = self.spark.read.schema(self.schema).option("basePath", base_path)
        df = reader.parquet(*(f"{base_path}/{folder}" for folder in folders))
        return df.selectExpr(*(f"`{name}`" for name in self.schema.names))

    def _folder(self, partition: str) -> str:
        return "/".join(map("{}={}".format, self.by, partition.split("/")))

    def _publish(
        self, df: DataFrame, manifest: dict, levels: Mapping[str, int]
    ) -> None:
        """Commit ``df`` as a new version on top of ``manifest``, at the given compaction levels."""
        commit_number = manifest["number"] + 1
        version = f"version={commit_number}-{uuid.uuid4().hex}"
        # Rebalance to avoid small files while still splitting large partitions across tasks.
        rebalanced_df = self._merged(df).hint("rebalance", *self.by)
        writer = rebalanced_df.sortWithinPartitions(*self.by, *self.order).write
        writer.partitionBy(*self.by).parquet(f"{self._versions}/{version}")
        for partition in self._partitions_in(f"{self._versions}/{version}"):
            manifest["partitions"].setdefault(partition, {})[version] = levels.get(
                partition, 0
            )
        metadata = {
            "number": commit_number,
            "version": version,
            "schema": self.schema.jsonValue(),
            "by": self.by,
            "plain": self.plain,
            "rule": self.rule and asdict(self.rule),
        }
        self._record(manifest | metadata)

    def _record(self, manifest: dict) -> None:
        self._commits.create_text(f"commit-{manifest['number']}", json.dumps(manifest))

    def _partitions_in(self, path: str, depth: int = 0) -> list[str]:
        prefix = f"{self.by[depth]}="
        values = [
            name.removeprefix(prefix) for name in Folder(self.spark, path).names(prefix)
        ]
        if depth + 1 == len(self.by):
            return values
        return [
            f"{value}/{subpartition}"
            for value in values
            for subpartition in self._partitions_in(
                f"{path}/{prefix}{value}", depth + 1
            )
        ]

    def _last_commit(self) -> dict:
        """Read the latest manifest. Streams create many commits, so the log is listed only once."""
        if self._number is None:
            names = self._commits.names("commit-")
            self._number = max(
                (int(name.removeprefix("commit-")) for name in names), default=0
            )
        while self._commits.holds(f"commit-{self._number + 1}"):
            self._number += 1
        if not self._number:
            return {"number": 0, "loads": [], "partitions": {}, "superseded": {}}
        return json.loads(self._commits.read_text(f"commit-{self._number}"))


class PlainTable(VersionedTable):
    """A table whose current rows are ordinary partitioned Parquet, which any engine can read.

    Partitions are always replaced in full. Once a commit is recorded, folders are swapped one
    partition at a time: the superseded folder moves to ``_versions``, and the staged one moves to
    the table root. If the writer is interrupted, ``read`` still returns the full commit, and the
    next writer completes the swap. Meanwhile, external readers see each partition as old or new,
    and one may be missing. An in-flight read fails if its partition is replaced.
    """

    plain = True

    def finish_exchange(self) -> None:
        """Complete any partition swap left by an interrupted writer. The next commit does so too."""
        manifest = self._last_commit()
        self._exchange(manifest, self._waiting(manifest))

    def _record(self, manifest: dict) -> None:
        self.finish_exchange()
        staged = {
            p
            for p, versions in manifest["partitions"].items()
            if manifest["version"] in versions
        }
        if conflicts := staged.intersection(self._partitions_in(self.path)) - {
            *manifest["superseded"]
        }:
            raise FileExistsError(
                f"{self.path}/{self._folder(min(conflicts))} is not to be replaced"
            )
        super()._record(manifest)
        self._exchange(manifest, staged)

    def _exchange(self, manifest: dict, staged: set[str]) -> None:
        root = Folder(self.spark, self.path)
        superseded = manifest["superseded"]
        dropped = superseded.keys() - manifest["partitions"].keys()
        for partition in sorted(staged | dropped):
            folder = self._folder(partition)
            if partition in superseded and root.holds(folder):
                root.move(folder, f"{_VERSIONS}/{min(superseded[partition])}/{folder}")
            if partition in staged:
                root.move(f"{_VERSIONS}/{manifest['version']}/{folder}", folder)

    def _waiting(self, manifest: dict) -> set[str]:
        """Return the commit's partitions that are still staged in its version folder."""
        if not manifest["number"]:
            return set()
        return set(self._partitions_in(f"{self._versions}/{manifest['version']}"))

    def _used_versions(self) -> set[str]:
        manifest = self._last_commit()
        return {manifest["version"]} if self._waiting(manifest) else set()

    def _read(self, versions: Mapping[str, Collection[str]]) -> DataFrame:
        staged = self._waiting(self._last_commit()) & versions.keys()
        df = self._scan(
            self.path, [self._folder(p) for p in versions if p not in staged]
        )
        return (
            df.union(super()._read({p: versions[p] for p in staged})) if staged else df
        )
