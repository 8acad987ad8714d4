"""Upserts on plain Parquet, with cost proportional to the change set rather than the table."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from postlytics.errors import InputError
from postlytics.sources.storage import (
    exists,
    list_names,
    write_bytes_atomically,
    read_bytes,
)


class _Commit(NamedTuple):
    """A data directory with changes up to version ``last``, at compaction level ``level``."""

    last: int
    level: int
    name: str


@dataclass(frozen=True)
class MergeTable:
    """A merge-on-read table stored as versioned change sets.

    ``merge`` reduces rows to one per key and preserves the schema. It must be associative, like
    sum, min and max, because it is applied in stages.

    Each write goes to a new directory and becomes visible once a new manifest references it, so a
    failure at any point leaves the previous version readable. Every ``fan_in`` commits at the same
    level are compacted into one, which keeps reads fast and manifests small with little write
    amplification. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    merge: Callable[[DataFrame], DataFrame]
    fan_in: int = 16

    @property
    def version(self) -> int:
        """The latest committed version, or -1 before the first upsert."""
        return max((commit.last for commit in self._live_commits()), default=-1)

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self.version >= 0

    def upsert(self, changes: DataFrame, version: int | None = None) -> bool:
        """Commit ``changes`` as ``version``, which defaults to the next version.

        Returns False without writing if the version is already committed, so retries are
        idempotent.
        """
        current_version = self.version
        version = current_version + 1 if version is None else version
        if version <= current_version:
            return False
        self._commit(changes, version, level=0, replaced=[])
        while True:
            commits = self._live_commits()
            same_level_commits = [
                commit for commit in commits if commit.level == commits[0].level
            ]
            if len(same_level_commits) < self.fan_in:
                return True
            self._fold(same_level_commits)

    def read(self) -> DataFrame:
        """Read the current snapshot, with one row per key."""
        return self.merge(self.read_unmerged())

    def read_unmerged(self) -> DataFrame:
        """Read the rows without merging, avoiding a shuffle when only key existence matters."""
        return self._read(self._live_commits())

    def compact(self) -> None:
        """Compact the whole table into a single data directory."""
        self._fold(self._live_commits())

    def superseded_paths(self) -> list[str]:
        """List the data directories that new reads no longer use, for a retention job to expire."""
        commits = self._live_commits()
        names = set(list_names(self.spark, f"{self.path}/data")) - {
            commit.name for commit in commits
        }
        # A directory newer than the latest commit may belong to an in-progress write.
        latest = commits[0][:2] if commits else ()
        superseded = (
            name for name in names if tuple(map(int, name.split("-")[:2])) <= latest
        )
        return [f"{self.path}/data/{name}" for name in sorted(superseded)]

    def _fold(self, commits: list[_Commit]) -> None:
        merged = self.merge(self._read(commits))
        self._commit(merged, commits[0].last, commits[-1].level + 1, replaced=commits)

    def _commit(
        self, df: DataFrame, last: int, level: int, replaced: list[_Commit]
    ) -> None:
        commit = _Commit(last, level, f"{last}-{level}-{uuid.uuid4().hex}")
        df.write.parquet(f"{self.path}/data/{commit.name}")
        commits = [
            commit,
            *(old for old in self._live_commits() if old not in replaced),
        ]
        write_bytes_atomically(
            self.spark,
            self._manifest(self._n_manifests()),
            json.dumps(commits).encode(),
        )

    def _read(self, commits: list[_Commit]) -> DataFrame:
        if not commits:
            raise InputError(f"no table has been written at {self.path}")
        return self.spark.read.parquet(
            *(f"{self.path}/data/{commit.name}" for commit in commits)
        )

    def _live_commits(self) -> list[_Commit]:
        """Return the commits in the latest manifest, newest first."""
        if not (n_manifests := self._n_manifests()):
            return []
        entries = json.loads(read_bytes(self.spark, self._manifest(n_manifests - 1)))
        return [_Commit(*entry) for entry in entries]

    def _n_manifests(self) -> int:
        """Count manifests by exponential search. Contiguous numbering avoids a directory listing."""

        def is_missing(manifest_id: int) -> bool:
            return not exists(self.spark, self._manifest(manifest_id))

        bound = 1
        while not is_missing(bound - 1):
            bound *= 2
        return bisect_left(range(bound - 1), True, lo=bound // 2, key=is_missing)

    def _manifest(self, manifest_id: int) -> str:
        return f"{self.path}/manifests/{manifest_id}.json"
