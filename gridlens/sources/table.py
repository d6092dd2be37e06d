"""Versioned Parquet tables that support reruns, recovery and upserts.

Each write goes to a new directory and becomes visible only once its commit record exists. An interrupted job
therefore leaves the table unchanged, and a job can read the table it is writing. Files are never deleted::

    <table>/commit=3-5f2c9e1a/ts_year=2022/ts_month=9/part-....parquet
    <table>/_commits/0000000003.json

Concurrent writers are not supported. A :class:`Table` sees the commits made before it was opened, plus its own.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substring_index
from pyspark.sql.types import StructType

from gridlens.runtime import map_concurrently
from gridlens.sources.storage import Folder

# Upserts since the last overwrite are merged on read; after this many, the table is rewritten.
MAX_UPSERTS = 32
# Tiered compaction: this many appends are copied into one directory, this many of those into another, and so on.
COMPACTION_FAN_IN = 16

_COMMIT = "commit"
_REMOVED = "_removed"

Mode = Literal["replace", "append", "upsert"]


@dataclass(frozen=True)
class Commit:
    """The record of a completed write. ``notes`` holds small metadata values, such as a row count.

    ``compacted`` names a directory with the rows of all appends from version ``compacted_from`` through this one.
    """

    version: int
    mode: Mode
    folder: str
    schema: dict[str, Any]
    notes: dict[str, Any]
    compacted: str | None = None
    compacted_from: int | None = None


class Table:
    """A versioned table with optional partition columns (``partition_by``) and merge key (``key``).

    Writers may pass an increasing ``version``, such as a streaming batch ID. Writing an existing
    version is a no-op, which makes batch replays idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.partition_by = list(partition_by)
        self._log = Folder(spark, f"{path}/_commits")
        self._versions = [
            int(name.removesuffix(".json"))
            for name in self._log.names()
            if name.endswith(".json")
        ]
        self._commits: dict[int, Commit] = {}

    def __contains__(self, version: int) -> bool:
        return version in self._versions

    def replace(self, df: DataFrame, version: int | None = None, **notes: Any) -> Table:
        """Overwrite the table with ``df``."""
        return self._write(df, "replace", version, notes)

    def append(self, df: DataFrame, version: int | None = None, **notes: Any) -> Table:
        """Append ``df``. Aggregate columns in ``notes`` are collected as observed metrics during the write."""
        return self._write(df, "append", version, notes)

    def upsert(
        self, df: DataFrame, version: int | None = None, remove: Column | None = None
    ) -> Table:
        """Upsert ``df``, replacing all existing rows with a matching key.

        Rows matching ``remove`` are tombstones that delete their key's existing rows. Only the changes are written.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key to merge on.")
        changes_df = df.withColumn(_REMOVED, lit(False) if remove is None else remove)
        if sum(commit.mode == "upsert" for commit in self.commits()) < MAX_UPSERTS:
            return self._write(changes_df, "upsert", version, {"key": self.key})
        unchanged_df = self.read().join(changes_df, self.key, "left_anti")
        merged_df = (
            changes_df.filter(~col(_REMOVED)).drop(_REMOVED).unionByName(unchanged_df)
        )
        return self.replace(merged_df, version)

    def commit(self, version: int) -> Commit:
        """Return the commit record for ``version``."""
        if version not in self._commits:
            self._commits[version] = Commit(
                **json.loads(self._log.read_text(f"{version:010d}.json"))
            )
        return self._commits[version]

    def latest(self, before: int | None = None) -> Commit | None:
        """Return the latest commit, optionally restricted to versions below ``before``."""
        versions = self._versions_before(before)
        return self.commit(versions[-1]) if versions else None

    def commits(self, before: int | None = None) -> list[Commit]:
        """Return the active commits, oldest first: the last overwrite and all later commits."""
        active_commits = []
        for version in reversed(self._versions_before(before)):
            active_commits.append(self.commit(version))
            if active_commits[-1].mode == "replace":
                break
        return active_commits[::-1]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``."""
        active_commits = self._parts(self._versions_before(before))
        if not active_commits:
            raise FileNotFoundError(f"Nothing has been written to {self.path}.")
        df = self._scan(active_commits)
        upserts = [commit for commit in active_commits if commit.mode == "upsert"]
        if upserts and len(active_commits) > 1:
            key = upserts[-1].notes["key"]
            version = substring_index(_COMMIT, "-", 1).cast("long")
            latest_versions_df = (
                self._scan(upserts).groupBy(*key).agg(F.max(version).alias("_newest"))
            )
            df = df.join(latest_versions_df, key, "left").filter(
                version >= coalesce("_newest", version)
            )
        if upserts:
            df = df.filter(~col(_REMOVED).eqNullSafe(True))
        return df.select(*self._schema().names)

    def read_appended(self, versions: Sequence[int]) -> DataFrame:
        """Read the rows appended in ``versions`` without listing the directories of other commits."""
        return self._scan([self.commit(version) for version in versions]).select(
            *self._schema().names
        )

    def superseded_folders(self) -> list[str]:
        """List the directories the current snapshot no longer references, for retention cleanup."""
        active = {
            commit.folder for commit in (*self.commits(), *self._parts(self._versions))
        }
        names = Folder(self.spark, self.path).names()
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith(f"{_COMMIT}=") and name not in active
        ]

    def _write(
        self, df: DataFrame, mode: Mode, version: int | None, notes: dict[str, Any]
    ) -> Table:
        next_version = self._versions[-1] + 1 if self._versions else 0
        version = next_version if version is None else version
        if version in self:
            return self
        if version < next_version:
            raise ValueError(f"{self.path} is already past version {version}.")

        metrics = [
            value.alias(name)
            for name, value in notes.items()
            if isinstance(value, Column)
        ]
        observation = Observation()
        folder = f"{_COMMIT}={version}-{uuid.uuid4().hex[:8]}"
        observed_df = df.observe(observation, *metrics) if metrics else df
        observed_df.write.partitionBy(*self.partition_by).parquet(
            f"{self.path}/{folder}"
        )

        commit = Commit(
            version,
            mode,
            folder,
            df.schema.jsonValue(),
            notes | (observation.get if metrics else {}),
        )
        commit = self._compact(commit)
        self._log.create_text(
            f"{version:010d}.json",
            json.dumps(asdict(commit)),
            draft_name=f".{folder}.draft",
        )
        self._versions.append(version)
        self._commits[version] = commit
        return self

    def _compact(self, new_commit: Commit) -> Commit:
        """Compact appends every ``COMPACTION_FAN_IN`` commits. The originals are kept for reads by version."""
        span = 1
        while (len(self._versions) + 1) % (span * COMPACTION_FAN_IN) == 0:
            span *= COMPACTION_FAN_IN
        if span == 1:
            return new_commit
        parts = [*self._parts(self._versions[1 - span :]), new_commit]
        if any(part.mode != "append" for part in parts):
            return new_commit
        folder = f"{new_commit.folder}-compacted"
        compacted_df = (
            self._scan(parts)
            .select(*self._schema().names)
            .hint("rebalance", *self.partition_by)
        )
        compacted_df.write.partitionBy(*self.partition_by).parquet(
            f"{self.path}/{folder}"
        )
        return replace(
            new_commit, compacted=folder, compacted_from=self._versions[1 - span]
        )

    def _parts(self, versions: Sequence[int]) -> list[Commit]:
        """Return the active :meth:`commits` among ``versions``, with compacted directories replacing their appends."""
        parts, end = [], len(versions)
        while end and not (parts and parts[-1].mode == "replace"):
            commit = self.commit(versions[end - 1])
            parts.append(replace(commit, folder=commit.compacted or commit.folder))
            end = versions.index(commit.compacted_from) if commit.compacted else end - 1
        return parts[::-1]

    def _schema(self) -> StructType:
        commit_schema = StructType.fromJson(self.commit(self._versions[-1]).schema)
        return StructType(
            [field for field in commit_schema.fields if field.name != _REMOVED]
        )

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        read_schema = self._schema().add(_REMOVED, "boolean").add(_COMMIT, "string")
        paths = [f"{self.path}/{commit.folder}" for commit in commits]
        return (
            self.spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def _versions_before(self, before: int | None) -> list[int]:
        return [
            version for version in self._versions if before is None or version < before
        ]


def store(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    return Table(df.sparkSession, path, partition_by=partition_by).replace(df).read()


def store_all(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write independent tables concurrently with :func:`store`, each to ``<folder>/<name>``."""
    return dict(
        zip(
            tables,
            map_concurrently(
                lambda name: store(tables[name], f"{folder}/{name}"), tables
            ),
            strict=True,
        )
    )
