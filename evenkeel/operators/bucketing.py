"""Two identically bucketed tables that can be joined repeatedly without a shuffle.

Each bucket is read by a single task, which a hot key would overload. Hot keys are therefore stored
in their own partition and joined separately.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from evenkeel.functions.salts import key_hash
from evenkeel.functions.values import any_of, null_safe_isin
from evenkeel.operators.joins import find_hot_key_hashes, many_to_many_join, plain_join
from evenkeel.sources.catalog import BucketSpec, ExternalTable

KEY_CLASS = "key_class"


@dataclass(frozen=True)
class BucketedPair:
    """Two catalog tables with the same bucket spec, partitioned by ``key_class``.

    The classes are ``regular``, ``hot`` and ``unkeyed`` (a null join key, which never matches).
    """

    left: ExternalTable
    right: ExternalTable
    buckets: BucketSpec

    def store(self, left_df: DataFrame, right_df: DataFrame) -> None:
        """Write both tables in full. Neither may exist yet, as they must use the same hot keys."""
        for table in (self.left, self.right):
            if table.exists():
                raise FileExistsError(f"table {table.name} at {table.path}")
        join_keys = self.buckets.keys
        hot_hashes = find_hot_key_hashes(
            left_df, right_df, join_keys, self.buckets.count
        )
        key_class = (
            when(any_of(isnull(key) for key in join_keys), "unkeyed")
            .when(
                null_safe_isin(key_hash(left_df.schema, join_keys), hot_hashes), "hot"
            )
            .otherwise("regular")
        )
        for table, df in ((self.left, left_df), (self.right, right_df)):
            df = df.withColumn(KEY_CLASS, key_class)
            is_regular = col(KEY_CLASS) == "regular"
            regular_df = self.buckets.distribute(df.filter(is_regular))
            # Don't repartition hot or null keys, as that would send each key to a single task.
            table.append(
                regular_df.union(df.filter(~is_regular)), [KEY_CLASS], self.buckets
            )

    def join(self) -> DataFrame:
        """Read both tables from the catalog and return their inner join."""
        join_keys = self.buckets.keys
        left, right = self._sides("regular")
        joined = plain_join(left, right.hint("merge"), join_keys)
        left, right = self._sides("hot")
        return (
            joined
            if left.isEmpty()
            else joined.union(many_to_many_join(left, right, join_keys))
        )

    def _sides(self, key_class: str) -> list[DataFrame]:
        return [
            table.read().filter(col(KEY_CLASS) == key_class).drop(KEY_CLASS)
            for table in (self.left, self.right)
        ]
