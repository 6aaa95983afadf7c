"""A merge-on-read Parquet table that supports upserts and deletes without a full rewrite."""

import json
import time
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from hireloom.operators.joins import semi_join
from hireloom.operators.sieve import drop_replaced
from hireloom.sources import files

METADATA_FILE = "keyed-table.json"
COMMITS_FOLDER = "_commits"
COMMIT = "_commit"
DELETED = "_deleted"
SNAPSHOT_MARKER = "_SNAPSHOT"
CHANGES_MARKER = "_CHANGES"
FOLDED_MARKER = "_FOLDED"

# Minimum ratio of delta rows to snapshot rows for a merge to rewrite the snapshot.
COMPACTION_THRESHOLD = 0.25


class KeyedTable:
    """A snapshot plus versioned delta commits, with each key read from its latest commit.

    A merge writes only the changed rows to a new directory, followed by a commit marker.
    Directories without a marker are ignored, so commits are atomic. A key may have several rows,
    which are replaced together, and key matching is null-safe. Once there are `max_commits` deltas,
    they are compacted into a single delta or, if they are large enough, into a new snapshot.
    Concurrent writers are not supported.

    Read the table through this class or a `FolderStore`. A direct Parquet read finds only the
    metadata file and fails, instead of returning stale rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_commits: int = 20
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.max_commits = max_commits
        # Maps each version written by this instance to the last time it was live.
        self._written: dict[int, float] = {}

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "KeyedTable | None":
        """Open the keyed table at `path`, or return `None` if there is none."""
        metadata = files.read_text(spark, files.child(path, METADATA_FILE))
        return cls(spark, path, json.loads(metadata)["keys"]) if metadata else None

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._live_commits())

    def read(self) -> DataFrame:
        """Read the current version. Later commits do not affect the returned DataFrame."""
        snapshot, *deltas = self._live_commits() or [None]
        if snapshot is None:
            raise FileNotFoundError(f"No table has been committed at {self.path}")
        df = self._read([snapshot])
        if deltas:
            df = drop_replaced(df, self._read(deltas), self.keys)
            df = df.unionByName(self._newest(deltas).filter(~col(DELETED)))
        return df.drop(COMMIT, DELETED)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        self._commit(df.withColumn(DELETED, lit(False)), SNAPSHOT_MARKER)

    def merge(self, changes: DataFrame, deleted: str | None = None) -> None:
        """Upsert `changes`, replacing all existing rows for each key.

        `deleted` names a boolean column, not itself stored, that flags the keys to delete. Flagged
        rows are written as tombstones, with all non-key columns set to null.
        """
        is_deleted = col(deleted) if deleted else lit(False)
        columns = [name for name in changes.columns if name != deleted]
        masked_values = {
            name: when(~is_deleted, col(name))
            for name in columns
            if name not in self.keys
        }
        df = changes.withColumns(masked_values) if deleted else changes
        self._commit(df.select(*columns, is_deleted.alias(DELETED)), CHANGES_MARKER)

        snapshot, *deltas = self._live_commits()
        if len(deltas) < self.max_commits:
            return
        if (
            self._read(deltas).count()
            >= COMPACTION_THRESHOLD * self._read([snapshot]).count()
        ):
            self.compact()
        else:
            self._commit(self._newest(deltas).drop(COMMIT), FOLDED_MARKER)

    def compact(self) -> None:
        """Write a new snapshot that has no tombstones and can be read without a join."""
        self.replace(self.read())

    def expire(self, retention: timedelta = timedelta(0)) -> None:
        """Delete commits written by this instance that were superseded at least `retention` ago.

        DataFrames that reference those commits become unreadable. Commits from earlier runs are
        never deleted; use `superseded_folders` to list them.
        """
        live_versions = self._live_commits()
        cutoff = time.monotonic() - retention.total_seconds()
        for version, last_live_at in list(self._written.items()):
            if version not in live_versions and last_live_at <= cutoff:
                file_system, jvm_path = files.hadoop_path(
                    self.spark, self._folder(version)
                )
                file_system.delete(jvm_path, True)
                del self._written[version]

    def superseded_folders(self) -> list[str]:
        """List the superseded commit directories, which a retention policy may delete."""
        live_versions = self._live_commits()
        older = (
            version
            for version in self._numbers()
            if version < max(live_versions, default=0)
        )
        return [
            self._folder(version) for version in older if version not in live_versions
        ]

    def _read(self, versions: Sequence[int]) -> DataFrame:
        reader = self.spark.read.option(
            "basePath", files.child(self.path, COMMITS_FOLDER)
        )
        return reader.parquet(*map(self._folder, versions))

    def _newest(self, versions: Sequence[int]) -> DataFrame:
        """Return the latest rows or tombstone for each key across `versions`."""
        changes = self._read(versions)
        if len(versions) == 1:
            return changes
        latest_per_key = changes.groupBy(self.keys).agg(F.max(COMMIT).alias(COMMIT))
        return semi_join(
            changes, latest_per_key, latest_per_key.columns, nulls_match=True
        )

    def _commit(self, df: DataFrame, marker: str) -> None:
        live_versions = self._live_commits()
        version = max(self._numbers(), default=0) + 1
        if not live_versions:
            metadata = json.dumps({"keys": self.keys})
            files.write_text(
                self.spark, files.child(self.path, METADATA_FILE), metadata
            )
        df.write.parquet(self._folder(version))
        files.write_text(self.spark, files.child(self._folder(version), marker))
        self._written |= dict.fromkeys(
            {version} | self._written.keys() & live_versions, time.monotonic()
        )

    def _live_commits(self) -> list[int]:
        """Return the latest snapshot and its committed, non-superseded deltas, oldest first."""
        deltas, seen_compaction = [], False
        for version in reversed(self._numbers()):
            marker = self._marker(version)
            if marker == SNAPSHOT_MARKER:
                return [version, *reversed(deltas)]
            if marker and not seen_compaction:
                deltas.append(version)
                seen_compaction = marker == FOLDED_MARKER
        return deltas[::-1]

    def _marker(self, version: int) -> str | None:
        folder = self._folder(version)
        markers = (CHANGES_MARKER, FOLDED_MARKER, SNAPSHOT_MARKER)
        return next(
            (m for m in markers if files.exists(self.spark, files.child(folder, m))),
            None,
        )

    def _numbers(self) -> list[int]:
        entries = files.list_names(self.spark, self.path)
        prefix = f"{COMMIT}="
        if not all(
            entry.startswith((".", METADATA_FILE, COMMITS_FOLDER)) for entry in entries
        ):
            raise ValueError(
                f"{self.path} holds files that do not belong to a keyed table"
            )
        commit_dirs = files.list_names(
            self.spark, files.child(self.path, COMMITS_FOLDER)
        )
        return sorted(
            int(name[len(prefix) :]) for name in commit_dirs if name.startswith(prefix)
        )

    def _folder(self, version: int) -> str:
        return files.child(self.path, COMMITS_FOLDER, f"{COMMIT}={version}")
