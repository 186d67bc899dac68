"""Salt and repartition orders to balance downstream tasks."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from evenkeel.operators import partitioning
from evenkeel.operators.salting import salt_by_size, salt_hot_keys
from evenkeel.plans.orders.loads import HOT_OUTLETS
from evenkeel.sources.tables import read_orders


def hot_key_salting(
    spark: SparkSession, data_dir: str, hot_keys: Collection[str] = HOT_OUTLETS
) -> DataFrame:
    """Salt orders so that each hot outlet is split into ten sub-keys."""
    orders = read_orders(spark, data_dir)
    return salt_hot_keys(orders, "partition_key", hot_keys, salts=10, stable_order=True)


def adaptive_salting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salt orders by outlet size with a large and a small ``target_size`` and union the results."""
    orders = read_orders(spark, data_dir)
    salted_dfs = [
        salt_by_size(orders, "partition_key", target_size, stable_order=True).select(
            lit(target_size).alias("target_size"), "*"
        )
        for target_size in (100_000, 1_000)
    ]
    return reduce(DataFrame.union, salted_dfs)


def salting_effect(
    spark: SparkSession,
    data_dir: str,
    hot_keys: Collection[str] = HOT_OUTLETS,
    num_partitions: int = 200,
) -> DataFrame:
    """Compare salting strategies by the predicted partition balance of a shuffle by outlet."""
    key = "partition_key"
    outlets = read_orders(spark, data_dir).select(key)
    target_size = max(1, outlets.count() // (4 * num_partitions))
    salted_dfs = {
        "named_hot_key": salt_hot_keys(outlets, key, hot_keys, stable_order=True),
        "by_key_size": salt_by_size(outlets, key, target_size, stable_order=True),
    }

    def predict_balance(strategy: str, df: DataFrame, *keys: str) -> DataFrame:
        report = partitioning.predict_shuffle_balance(df, keys, num_partitions)
        return report.select(lit(strategy).alias("salting"), "*")

    reports = [
        predict_balance(strategy, df, key, "salt")
        for strategy, df in salted_dfs.items()
    ]
    return reduce(DataFrame.union, reports, predict_balance("none", outlets, key))


def even_row_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition orders into 100 roughly equal partitions, splitting hot outlets across them."""
    return partitioning.repartition_evenly(
        read_orders(spark, data_dir), 100, stable_order=True
    )


def frequency_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack customers into bins of about 1% of orders each, without splitting any customer."""
    return partitioning.frequency_bins(
        read_orders(spark, data_dir), "customer_id", bins=100
    )


def frequency_bin_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition orders by customer frequency bin, splitting only oversized customer keys."""
    return partitioning.repartition_by_frequency(
        read_orders(spark, data_dir), "customer_id", 100
    )


def size_based_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition orders to a target of 128 MiB per partition and report partition row counts."""
    result = partitioning.repartition_by_size(
        read_orders(spark, data_dir), target_mib=128
    )
    return partitioning.partition_sizes(result.rows, result.count).select(
        "partition_id",
        lit(result.count).alias("partition_count"),
        lit(result.size.mib).alias("size_mb"),
        "row_count",
    )
