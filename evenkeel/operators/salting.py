"""Add salt columns that distribute skewed keys evenly for downstream operations."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from evenkeel.functions.salts import validate_salt_count, row_hash, salted_key
from evenkeel.functions.values import null_safe_isin
from evenkeel.operators.joins import lookup_join
from evenkeel.operators.sizing import materialize_with_size


def with_uniform_bucket(
    df: DataFrame, output_col: str, num_buckets: Column, *, stable_order: bool = False
) -> DataFrame:
    """Add a bucket ID in ``[0, num_buckets)``, uniformly distributed even across duplicate rows.

    The ID is a hash of the row position, so row order must be deterministic across task retries.
    Rows are sorted within partitions to guarantee this. Set ``stable_order`` to skip the sort
    when ``df`` comes directly from a file scan, which always returns rows in the same order.
    """
    if not stable_order:
        df = df.sortWithinPartitions(row_hash(df.schema))
    bucket = pmod(xxhash64(monotonically_increasing_id()), num_buckets)
    return df.withColumn(output_col, bucket.cast("int"))


def salt_hot_keys(
    df: DataFrame,
    key: str,
    hot_keys: Collection,
    salts: int = 10,
    *,
    stable_order: bool = False,
) -> DataFrame:
    """Add ``salt`` and ``salted_key``, salting only ``hot_keys``. All other keys get salt 0."""
    validate_salt_count(salts)
    num_buckets = when(null_safe_isin(key, hot_keys), salts).otherwise(1)
    salted_df = with_uniform_bucket(df, "salt", num_buckets, stable_order=stable_order)
    return salted_df.withColumn("salted_key", salted_key(key))


def salt_by_size(
    df: DataFrame, key: str, target_size: int = 100_000, *, stable_order: bool = False
) -> DataFrame:
    """Add ``salt_range``, ``salt`` and ``salted_key``, with one salt per ``target_size`` rows.

    Key counts are not collected to the driver. Only keys that need multiple salts are joined back.
    """
    if target_size < 1:
        raise ValueError(f"the target size must be at least 1, not {target_size}")
    ranges_df = (
        df.groupBy(key)
        .agg(floor(count("*") / target_size).cast("int").alias("salt_range"))
        .filter(col("salt_range") > 1)
    )
    # Assign buckets before the join, since a shuffle would make row order nondeterministic.
    bucketed_df = with_uniform_bucket(
        df, "_draw", lit(2**31 - 1), stable_order=stable_order
    )
    ranges_df, size = materialize_with_size(ranges_df, "salt-ranges")
    return (
        lookup_join(
            bucketed_df,
            ranges_df,
            [key],
            "left",
            null_safe=True,
            lookup_size=size,
            key_source=df,
        )
        .withColumn("salt_range", coalesce("salt_range", lit(1)))
        .withColumn("salt", col("_draw") % col("salt_range"))
        .withColumn("salted_key", salted_key(key))
        .drop("_draw")
    )
