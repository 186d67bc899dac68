"""Merge-on-read tables whose upsert cost scales with the batch size, not the table size.

Upserts on Parquet are slow when every small batch rewrites a large table. Here each batch is
committed as a delta alongside the base table and merged in at read time. The table is compacted
once the deltas reach a significant fraction of its size. The base is bucketed by key, so reads
and compactions only shuffle the deltas.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from evenkeel.settings import ROWS_PER_BUCKET, overridden, get_shuffle_partitions
from evenkeel.sources.catalog import (
    BucketSpec,
    choose_grouping_task_count,
    read_buckets,
)
from evenkeel.sources.snapshots import Snapshot, SnapshotTable

# Compact when the pending batches exceed this count or this fraction of the base table's rows.
_MOST_PENDING_BATCHES = 20
_MAX_PENDING_FRACTION = 0.25


def needs_compaction(store: SnapshotTable) -> bool:
    """Return whether the pending batches exceed the count or size threshold for compaction."""
    base, *pending = store.snapshot().parts
    max_rows = max(base.rows * _MAX_PENDING_FRACTION, ROWS_PER_BUCKET.of(store.spark))
    return (
        len(pending) > _MOST_PENDING_BATCHES
        or sum(part.rows for part in pending) > max_rows
    )


@dataclass(frozen=True)
class MergedTable:
    """A snapshot table with a merge function that applies changes to its rows.

    Attributes:
        keys: The merge key columns, which identify the rows a change may affect.
        resolve: Takes the union of the stored rows and any number of change batches, and returns
            the merged rows. Merging batches one at a time or together must give the same result.
        first_buckets: The initial bucket count, which increases as the table grows. Defaults to
            the number of shuffle partitions.
    """

    store: SnapshotTable
    keys: tuple[str, ...]
    resolve: Callable[[DataFrame], DataFrame]
    first_buckets: int | None = None

    def create(self, rows: DataFrame, step_id: str) -> bool:
        """Create the table from already resolved ``rows``. Return False if it already exists."""
        if self.store.snapshot().parts:
            return False
        bucket_spec = BucketSpec(
            self.first_buckets or get_shuffle_partitions(self.store.spark), self.keys
        )
        # Match shuffle partitions to buckets so rows just grouped by key avoid a second shuffle.
        with overridden(
            rows.sparkSession, {"spark.sql.shuffle.partitions": bucket_spec.count}
        ):
            self.store.replace(bucket_spec.distribute(rows), step_id, bucket_spec)
        return True

    def merge(self, changes_df: DataFrame, step_id: str) -> bool:
        """Upsert the changes. Return False without applying them if ``step_id`` is committed.

        Reduce the changes to one row per key first, so that a hot key cannot skew its bucket.
        """
        if not self.store.snapshot().parts:
            return self.create(self.resolve(changes_df), step_id)
        appended = self.store.append(changes_df, step_id)
        if needs_compaction(self.store):
            self.compact()
        return appended

    def compact(self) -> None:
        """Rewrite the table with all pending batches merged in, so that reads are plain scans."""
        snapshot = self.store.snapshot()
        if len(snapshot.parts) > 1:
            self.store.replace(
                self._resolved(snapshot), None, self._buckets_for(snapshot)
            )

    def read(self, if_absent: DataFrame | None = None) -> DataFrame:
        """Return the table as of its latest commit, or ``if_absent`` if it has no commits."""
        snapshot = self.store.snapshot()
        if len(snapshot.parts) > 1:
            return self._resolved(snapshot)
        return self.store.read_parts(snapshot.parts, if_absent)

    def _resolved(self, snapshot: Snapshot) -> DataFrame:
        base, *pending = snapshot.parts
        base_dir = self.store.folder_of(base)
        base_spec = BucketSpec(base.buckets, self.keys)
        base_df = read_buckets(self.store.spark, base_dir, base.schema, base_spec)
        bucket_spec = self._buckets_for(snapshot)
        changes_df = bucket_spec.distribute(self.store.read_parts(pending))
        combined_df = changes_df.unionByName(base_df, allowMissingColumns=True)
        # Spark skips this shuffle when both sides already match the bucket spec.
        return self.resolve(bucket_spec.distribute(combined_df))

    def _buckets_for(self, snapshot: Snapshot) -> BucketSpec:
        """Return the current bucket spec, or a larger one if growth justifies a full shuffle."""
        current_count = snapshot.parts[0].buckets
        target_count = choose_grouping_task_count(self.store.spark, snapshot.rows)
        return BucketSpec(
            target_count if target_count > 2 * current_count else current_count,
            self.keys,
        )
