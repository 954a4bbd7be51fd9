"""A merge-on-read Parquet table that supports upserts and deletes by key.

Parquet cannot be updated in place, and rewriting a large table for every batch is too expensive.
Each commit therefore writes only the changed keys to its own directory, and readers resolve each
key to its latest commit. A commit becomes visible once its directory is complete, so a job that
fails midway leaves the previous state readable. Concurrent writers are not supported.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from pledgebook import files
from pledgebook.operators.joins import skewed_lookup_join
from pledgebook.sinks.clustered import write_clustered, write_sorted
from pledgebook.sources.catalogue import Table

_COMMIT_NAME = re.compile(r"([0-9]{10})\.(snapshot|changes)")


@dataclass(frozen=True)
class KeyedTable:
    """A table stored as a directory of versioned commits. Keys may be non-unique or null.

    Attributes:
        snapshot_every: The number of change commits after which a full snapshot is written,
            which limits how many commits a reader merges. Directories older than the last two
            snapshots are no longer read and can be expired by a storage lifecycle policy.
    """

    spark: SparkSession
    folder: str
    table: Table
    keys: Sequence[str]
    snapshot_every: int = 25

    def last_version(self) -> int:
        """Return the version of the latest complete commit, or -1 if there is none."""
        commits = self._current_commits()
        return commits[0][0] if commits else -1

    def read(
        self, before: int | None = None, where: Column | str = "true"
    ) -> DataFrame:
        """Read the current state, or the state prior to version `before`.

        `where` is a predicate on the keys. It is pushed down to every scan of the key-sorted files.
        """
        commits = self._current_commits(before)
        snapshot_paths = [
            self._path(*commit) for commit in commits if commit[1] == "snapshot"
        ]
        change_versions = [
            version for version, commit_type in commits if commit_type == "changes"
        ]
        if snapshot_paths:
            snapshot = (
                self.spark.read.schema(self.table.schema)
                .parquet(*snapshot_paths)
                .filter(where)
            )
        else:
            snapshot = self.table.empty(self.spark)
        if not change_versions:
            return snapshot

        changes = self._read_changes(change_versions).filter(where)
        latest_versions = changes.groupBy(*self.keys).agg(
            F.max("_version").alias("_version")
        )
        if len(change_versions) > 1:
            changes = skewed_lookup_join(
                changes, latest_versions, [*self.keys, "_version"], "left_semi"
            )
        unchanged_df = skewed_lookup_join(
            snapshot, latest_versions, self.keys, "left_anti"
        )
        return unchanged_df.unionByName(
            changes.filter("NOT _cleared").select(*self.table.columns)
        )

    def written_in(self, version: int) -> DataFrame:
        """Read the rows upserted by one `commit`."""
        return (
            self._read_changes([version])
            .filter("NOT _cleared")
            .select(*self.table.columns)
        )

    def write_snapshot(self, version: int, df: DataFrame) -> None:
        """Commit a full snapshot, unless this version or a later one already exists."""
        if version > self.last_version():
            write_clustered(
                self.table.cast(df), self._path(version, "snapshot"), self.keys
            )

    def commit(
        self, version: int, df: DataFrame, cleared: DataFrame | None = None
    ) -> None:
        """Upsert `df`, replacing all rows for its keys, and delete any other keys in `cleared`.

        Versions that are already committed are skipped, so replaying a batch is idempotent.
        """
        commits = self._current_commits()
        if commits and version <= commits[0][0]:
            return
        changes = self.table.cast(df).withColumn("_cleared", lit(False))
        if cleared is not None:
            tombstones = cleared.selectExpr(*self.keys, "true AS _cleared")
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn("_version", lit(version).cast("long"))
        write_sorted(changes, self._path(version, "changes"), self.keys)
        if (
            sum(commit_type == "changes" for _, commit_type in commits) + 1
            >= self.snapshot_every
        ):
            write_clustered(self.read(), self._path(version, "snapshot"), self.keys)

    def _current_commits(self, before: int | None = None) -> list[tuple[int, str]]:
        """List complete commits as (version, type), from the newest back to the latest snapshot."""
        commits = []
        for name in reversed(files.list_names(self.spark, self.folder)):
            match = _COMMIT_NAME.fullmatch(name)
            if not match or (before is not None and int(match[1]) >= before):
                continue
            if files.is_complete(self.spark, files.join_path(self.folder, name)):
                commits.append((int(match[1]), match[2]))
                if match[2] == "snapshot":
                    break
        return commits

    def _read_changes(self, versions: Sequence[int]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.table.schema}, _cleared boolean, _version bigint"
        )
        return reader.parquet(*(self._path(version, "changes") for version in versions))

    def _path(self, version: int, commit_type: str) -> str:
        return files.join_path(self.folder, f"{version:010d}.{commit_type}")
