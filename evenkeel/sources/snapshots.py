"""Parquet tables with atomic commits and exactly-once updates.

Parquet files are immutable, so an update writes a new directory and then publishes a small
commit file listing the directories that make up the table. Readers use the latest commit, so
they never see a failed or in-progress update.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from evenkeel.sources import files
from evenkeel.sources.catalog import BucketSpec, write_buckets
from evenkeel.sources.parquet import TABLE_COMPRESSION, write_and_count

_COMMITS_DIR = "_commits"

# Retain replaced directories for this many further rewrites so in-flight readers can finish.
_RETAINED_REWRITES = 2


@dataclass(frozen=True)
class Part:
    """One data directory of a table. ``buckets`` is its hash bucket count, if it is bucketed."""

    name: str
    schema: str
    rows: int
    buckets: int | None


@dataclass(frozen=True)
class Snapshot:
    """Table state after ``number`` commits: its parts and applied step IDs, both oldest first."""

    number: int = 0
    parts: Sequence[Part] = ()
    applied: Sequence[str] = ()

    @property
    def rows(self) -> int:
        return sum(part.rows for part in self.parts)


class SnapshotTable:
    """A table with one writer at a time and any number of readers.

    Each update has a ``step_id``, such as a batch number. The ID is committed together with the
    data, which makes retrying a step idempotent.

    A writer only deletes directories that it wrote and later replaced. Directories that earlier
    runs replaced or left incomplete are ignored; :meth:`expired` lists them for manual cleanup.

    Args:
        remembered_steps: The number of most recent step IDs to retain. Defaults to all.
    """

    def __init__(
        self, spark: SparkSession, path: str, *, remembered_steps: int | None = None
    ):
        self.spark = spark
        self.path = path
        self._remembered_steps = remembered_steps
        self._in_use: list[files.ManagedFolder] = []
        self._replaced: deque[list[files.ManagedFolder]] = deque()

    def snapshot(self) -> Snapshot:
        commit_files = files.find(self.spark, self.path, f"{_COMMITS_DIR}/v*.json")
        if not commit_files:
            return Snapshot()
        commit = json.loads(files.read_text(self.spark, commit_files[-1]))
        parts = [Part(**part) for part in commit["parts"]]
        return Snapshot(commit["number"], parts, commit["applied"])

    def read(self, if_absent: DataFrame | None = None) -> DataFrame:
        """Return the committed rows, or ``if_absent`` if the table has no commits."""
        return self.read_parts(self.snapshot().parts, if_absent)

    def read_parts(
        self, parts: Sequence[Part], if_absent: DataFrame | None = None
    ) -> DataFrame:
        if parts:
            return self.spark.read.schema(parts[0].schema).parquet(
                *map(self.folder_of, parts)
            )
        if if_absent is None:
            raise FileNotFoundError(f"nothing was committed under {self.path}")
        return if_absent

    def folder_of(self, part: Part) -> str:
        return files.join(self.path, part.name)

    def expired(self) -> list[str]:
        """List directories that neither the current snapshot nor an in-progress write can need."""
        snapshot = self.snapshot()
        in_use = {part.name for part in snapshot.parts}
        next_version = f"v{snapshot.number + 1:010d}"
        part_dirs = files.find(self.spark, self.path, "v*-*")
        names = {path: path.rpartition("/")[2] for path in part_dirs}
        return [
            path
            for path, name in names.items()
            if name < next_version and name not in in_use
        ]

    def append(self, df: DataFrame, step_id: str) -> bool:
        """Append ``df``. Return False without writing if ``step_id`` was already applied."""
        snapshot = self.snapshot()
        if step_id in snapshot.applied:
            return False
        self._in_use.append(self._commit(df, step_id, snapshot, kept=snapshot.parts))
        return True

    def replace(
        self, df: DataFrame, step_id: str | None, buckets: BucketSpec | None = None
    ) -> None:
        """Overwrite the table with ``df``. Pass None as ``step_id`` if the data is unchanged."""
        part_dir = self._commit(df, step_id, self.snapshot(), kept=(), buckets=buckets)
        self._replaced.append(self._in_use)
        self._in_use = [part_dir]
        if len(self._replaced) > _RETAINED_REWRITES:
            for expired_dir in self._replaced.popleft():
                expired_dir.remove()

    def _commit(
        self,
        part_df: DataFrame,
        step_id: str | None,
        snapshot: Snapshot,
        kept: Sequence[Part],
        buckets: BucketSpec | None = None,
    ) -> files.ManagedFolder:
        version = snapshot.number + 1
        part_dir = files.ManagedFolder(self.spark, self.path, f"v{version:010d}")
        if buckets:
            row_count = write_and_count(
                part_df, lambda df: write_buckets(df, part_dir.path, buckets)
            )
        else:
            row_count = write_and_count(
                part_df,
                lambda df: df.write.parquet(
                    part_dir.path, compression=TABLE_COMPRESSION
                ),
            )

        part = Part(
            part_dir.name, part_df.schema.toDDL(), row_count, buckets and buckets.count
        )
        applied_steps = deque(snapshot.applied, maxlen=self._remembered_steps)
        if step_id is not None:
            applied_steps.append(step_id)
        commit_json = json.dumps(
            asdict(Snapshot(version, [*kept, part], list(applied_steps)))
        )
        # Concurrent writers rename to the same path, and the file system lets only one succeed.
        commit_file = files.join(self.path, _COMMITS_DIR, f"v{version:010d}.json")
        try:
            files.publish_text(self.spark, commit_file, commit_json)
        except FileExistsError as exc:
            part_dir.remove()
            raise RuntimeError(
                f"another writer has updated {self.path} in the meantime"
            ) from exc
        return part_dir
