"""Exact skew diagnostics: hot keys, skew severity and trends over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    greatest,
    isnotnull,
    lag,
    lit,
    struct,
    unix_date,
)

from evenkeel.functions.dates import parse_iso_date
from evenkeel.functions.ordering import asc, desc
from evenkeel.functions.skew import MITIGATION_RATIO, alert_level
from evenkeel.operators import profiling
from evenkeel.operators.joins import count_rows_per_join_key, plain_join
from evenkeel.operators.partitioning import file_sizes, predict_key_placement
from evenkeel.operators.records import top_per_group
from evenkeel.operators.sizing import column_sizes
from evenkeel.sources.tables import read_all_orders, read_orders, read_table
from evenkeel.sources.workspace import materialize

_COMPOSITE_KEYS = (
    ("partition_key", "customer_id"),
    ("partition_key", "product"),
    ("partition_key", "order_date"),
    ("partition_key", "customer_id", "product"),
)


def count_daily_keys(orders: DataFrame) -> DataFrame:
    """Return ``row_count`` per ``order_day`` and outlet, excluding orders without a valid date."""
    daily_keys = orders.select(
        parse_iso_date("order_date").alias("order_day"), "partition_key"
    )
    return profiling.key_counts(daily_keys, daily_keys.columns).filter(
        isnotnull("order_day")
    )


def compute_daily_skew(orders: DataFrame) -> DataFrame:
    """Compute daily skew across outlets and flag the days on which the top outlet changes."""
    daily_stats = profiling.count_statistics(
        count_daily_keys(orders), ["order_day"], profiling.top_key("partition_key")
    )
    # An unpartitioned window is safe here: there is only one row per calendar day.
    previous_top_key = lag(struct("top_key")).over(Window.orderBy("order_day"))
    return daily_stats.select(
        "order_day",
        "row_count",
        "key_count",
        "top_key",
        "max_count",
        "skew_ratio",
        alert_level("skew_ratio").alias("level"),
        coalesce(previous_top_key != struct("top_key"), lit(False)).alias(
            "top_key_changed"
        ),
    )


def forecast_next_day(daily_counts: DataFrame, key: str) -> DataFrame:
    """Forecast each key's next-day row count by least-squares regression on its daily counts.

    With days x from 0 to n - 1 and counts y, the prediction for day n is
    (6 * sum(x * y) - 2 * (n - 1) * sum(y)) / (n * (n - 1)). Days without rows contribute nothing
    to either sum, so they do not need to be zero-filled.
    """
    epoch_day = unix_date("order_day")
    min_day, max_day = (
        daily_counts.agg(F.min(epoch_day), F.max(epoch_day)).fillna(0).collect()[0]
    )
    days = max_day - min_day + 1
    row_count = col("row_count").cast("double")
    sum_y = F.sum(row_count)
    sum_xy = F.sum(row_count * (epoch_day - min_day))
    forecast = (
        (6 * sum_xy - 2 * (days - 1) * sum_y) / (days * (days - 1))
        if days > 1
        else sum_y
    )
    return daily_counts.groupBy(key).agg(
        date_from_unix_date(lit(max_day + 1)).alias("forecast_day"),
        (sum_y / days).alias("mean_daily_rows"),
        greatest(forecast, lit(0.0)).alias("forecast_rows"),
    )


def key_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlet's order count and share of all orders, ranked by descending count."""
    return profiling.key_frequency(read_orders(spark, data_dir), "partition_key")


def top_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by order count, as candidates for salting."""
    counts = profiling.key_counts(read_orders(spark, data_dir), ["customer_id"])
    return profiling.most_frequent_keys(counts, "customer_id", limit=20)


def skew_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize outlet skew and its severity in one row, and log the top 20 outlets."""
    return profiling.assess_skew(read_orders(spark, data_dir), "partition_key").drop(
        "row_count"
    )


def skew_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure skew on four order columns in one scan, and log an alert for each skewed column."""
    columns = ["partition_key", "customer_id", "product", "order_date"]
    return profiling.monitor_skew(read_orders(spark, data_dir), columns)


def composite_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether adding columns to the outlet key removes aggregation or window skew."""
    key_sets = {",".join(keys): keys for keys in _COMPOSITE_KEYS}
    distribute_by = ("partition_key", "product")
    return profiling.skew_profile(
        read_orders(spark, data_dir), key_sets, distribute_by
    ).select(
        col("label").alias("key_columns"),
        col("key_count").alias("group_count"),
        "max_count",
        "skew_ratio",
        coalesce(col("skew_ratio") > MITIGATION_RATIO, lit(False)).alias("skewed"),
    )


def daily_skew_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily skew across all deliveries to help detect a stale hot key list."""
    return compute_daily_skew(read_all_orders(spark, data_dir))


def key_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each outlet's next-day order count to detect emerging hot keys."""
    counts = materialize(count_daily_keys(read_orders(spark, data_dir)), "daily-counts")
    return forecast_next_day(counts, "partition_key")


def top_customers_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlet's top 20 customers by order count, with their share of its orders."""
    orders = read_orders(spark, data_dir)
    customer_totals = orders.groupBy("partition_key", "customer_id").agg(
        count("*").alias("order_count"), F.sum("amount").alias("total_amount")
    )
    order_by = [desc("order_count"), asc("customer_id", nulls_last=True)]
    top_customers = top_per_group(
        customer_totals, ["partition_key"], order_by, limit=20
    )
    outlet_counts = profiling.key_counts(orders, ["partition_key"])
    return plain_join(
        top_customers, outlet_counts, ["partition_key"], null_safe=True
    ).select(
        "partition_key",
        "position",
        "customer_id",
        "order_count",
        "total_amount",
        (col("order_count") / col("row_count")).alias("key_share"),
    )


def join_size_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-product join cardinality of orders and return lines from key counts alone."""
    return_lines = read_table(spark, data_dir, "return_lines")
    returns = return_lines.withColumnRenamed("product_id", "product")
    join_sizes = (
        count_rows_per_join_key(read_orders(spark, data_dir), returns, ["product"])
        .withColumn("joined_rows", col("left_rows") * col("right_rows"))
        .filter(col("joined_rows") > 0)
    )
    total_joined_rows = join_sizes.select(
        F.sum(col("joined_rows").cast("double"))
    ).scalar()
    return join_sizes.withColumn("joined_share", col("joined_rows") / total_joined_rows)


def partition_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the partition skew from shuffling orders by outlet into 200 partitions."""
    return predict_key_placement(
        read_orders(spark, data_dir), "partition_key", partitions=200
    )


def scan_partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows, bytes and input splits of each orders file to detect file size skew."""
    return file_sizes(read_orders(spark, data_dir))


def memory_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size in bytes of each orders column to guide caching decisions."""
    return column_sizes(read_orders(spark, data_dir))
