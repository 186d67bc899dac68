"""Synthetic orders with configurable skew, for trying out jobs and sizing a cluster."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, pmod, when, xxhash64


def generate_sample_orders(
    spark: SparkSession,
    num_rows: int,
    *,
    hot_key: str = "web_main",
    hot_share: float = 0.8,
    other_keys: int = 100,
    key_prefix: str = "store_",
    customers: int = 100,
    products: int = 50,
    day: date = date(2025, 1, 1),
    seed: int = 0,
) -> DataFrame:
    """Generate order lines with amounts from 10 to 500, about ``hot_share`` of them on ``hot_key``.

    Values are derived from a hash of the row number and ``seed``, so the rows are deterministic
    and generated on the executors. Use a different seed and day for a later batch.
    """

    def random_int(salt: str, upper_bound: int) -> Column:
        return pmod(xxhash64("id", lit(seed), lit(salt)), upper_bound)

    def random_id(prefix: str, cardinality: int) -> Column:
        return concat(lit(prefix), (random_int(prefix, cardinality) + 1).cast("string"))

    is_hot = random_int("hot", 1_000_000) < hot_share * 1_000_000
    return spark.range(num_rows).select(
        when(is_hot, hot_key)
        .otherwise(random_id(key_prefix, other_keys))
        .alias("partition_key"),
        random_id("customer_", customers).alias("customer_id"),
        random_int("order", max(1, num_rows // 2)).alias("order_id"),
        ((random_int("cents", 49_001) + 1_000) / 100).alias("amount"),
        random_id("product_", products).alias("product"),
        lit(day.isoformat()).alias("order_date"),
    )
