"""Sketch-based skew reports, for when exact key counts would cost as much as the job itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from evenkeel.operators import sketches
from evenkeel.sources.tables import read_all_orders, read_orders

_KEY_COLUMNS = ("partition_key", "customer_id", "product")


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which outlets, customers and products account for at least 1% of orders."""
    return sketches.approx_hot_keys(
        read_orders(spark, data_dir), _KEY_COLUMNS, min_share=0.01
    )


def approx_skew_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the skew ratio for each of the outlet, customer and product keys."""
    return sketches.approx_skew(read_orders(spark, data_dir), _KEY_COLUMNS)


def approx_distinct_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and orders per outlet across all deliveries, in fixed memory."""
    return (
        read_all_orders(spark, data_dir)
        .groupBy("partition_key")
        .agg(
            count("*").alias("row_count"),
            sketches.approx_distinct("customer_id").alias("estimated_customers"),
            sketches.approx_distinct("order_id").alias("estimated_orders"),
        )
    )


def approx_amount_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 15 amount quantiles that split each outlet into 16 balanced range partitions."""
    orders = read_orders(spark, data_dir)
    return sketches.approx_cut_points(
        orders, ["partition_key"], "amount", ranges=16
    ).select(
        "partition_key",
        "cut_no",
        col("value_count").alias("amount_count"),
        col("cut_value").alias("cut_amount"),
    )
