"""Aggregation with bounded task size for high-cardinality, nearly unique keys.

Spark partially aggregates each input split in a hash table of all its groups, then merges the
results in a fixed number of partitions. When few rows share a key, partial aggregation saves little
and both stages exceed their memory. This module shuffles such rows unaggregated and scales the task
count with the row count. Only groups that would overload a task are aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from evenkeel.functions.salts import key_hash
from evenkeel.operators.task_share import build_planning_sample
from evenkeel.settings import max_rows_per_grouping_task
from evenkeel.sources.catalog import BucketSpec, choose_grouping_task_count


@dataclass(frozen=True)
class Grouping:
    """The partitioning strategy for an aggregation. It affects the query plan, never the results.

    Attributes:
        buckets: The task partitioning, or ``None`` if one task could aggregate the whole table.
        hot_hashes: Key hashes of the groups too large to shuffle without partial aggregation.
        row_count: The row count used for planning.
    """

    buckets: BucketSpec | None = None
    hot_hashes: tuple[int, ...] = ()
    row_count: int | None = None

    @classmethod
    def plan(
        cls, df: DataFrame, keys: Sequence[str], row_count: int | None = None
    ) -> Grouping:
        """Plan the partitioning of ``df``. Triggers a count unless ``row_count`` is given."""
        if df.isStreaming:
            return cls()
        spark = df.sparkSession
        max_task_rows = max_rows_per_grouping_task(df.sparkSession)
        row_count = df.count() if row_count is None else row_count
        if row_count <= max_task_rows:
            return cls(row_count=row_count)
        buckets = BucketSpec(choose_grouping_task_count(spark, row_count), tuple(keys))
        sample = build_planning_sample(
            df.select(*keys), hot_rows=max_task_rows, row_count=row_count
        )
        if sample is None:
            return cls(buckets, row_count=row_count)
        group_sizes = sample.rows.groupBy(key_hash(df.schema, keys)).count()
        hot_groups = group_sizes.filter(col("count") > sample.per_share).collect()
        return cls(
            buckets, tuple(group_hash for group_hash, _ in hot_groups), row_count
        )

    def apply(
        self, df: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``aggregate_fn`` to ``df`` using this plan. It must group by at least the planned keys."""
        if self.buckets is None:
            return aggregate_fn(df)
        if not self.hot_hashes:
            return aggregate_fn(self.buckets.distribute(df))
        hot_df, regular_df = self.split(df)
        return aggregate_fn(self.buckets.distribute(regular_df)).union(
            aggregate_fn(hot_df)
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose key hash is in ``hot_hashes`` and all other rows."""
        is_hot = key_hash(df.schema, self.buckets.keys).isin(*self.hot_hashes)
        return df.filter(is_hot), df.filter(~is_hot)
