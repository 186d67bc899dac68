"""Enrich orders by joining them with lookup tables, dimensions and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from evenkeel.operators.joins import (
    lookup_join,
    many_to_many_join,
    salted_join,
    weighted_salted_join,
)
from evenkeel.operators.sizing import measure_size
from evenkeel.plans.feeds.customers import read_current_customers
from evenkeel.plans.feeds.products import read_current_products
from evenkeel.reporting import log
from evenkeel.sources.tables import read_orders, read_table

# A dimension with fewer rows than this is reported as small.
SMALL_DIMENSION_ROWS = 1_000_000


def small_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to all current and historical district records for its outlet."""
    lookup_df = read_table(spark, data_dir, "key_lookup")
    return many_to_many_join(read_orders(spark, data_dir), lookup_df, ["partition_key"])


def active_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its outlet's active districts, filtering the lookup before the join."""
    active_df = (
        read_table(spark, data_dir, "key_lookup").filter("active").drop("active")
    )
    return many_to_many_join(read_orders(spark, data_dir), active_df, ["partition_key"])


def orders_returns_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order lines to return lines on ``order_id`` with a many-to-many shuffle join."""
    orders_df = read_orders(spark, data_dir).select(
        "order_id", "partition_key", "product", "amount"
    )
    returns_df = read_table(spark, data_dir, "return_lines").select(
        col("sales_order_id").alias("order_id"),
        "return_line_id",
        col("product_id").alias("returned_product"),
        "quantity",
        "reason_code",
    )
    return weighted_salted_join(orders_df, returns_df, ["order_id"])


def size_adaptive_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add customer city and country to orders, and flag whether the customer dimension is small.

    A table with few rows can still be wide, so broadcasting also depends on its size in bytes.
    """
    customers_df = read_current_customers(spark, data_dir, "city", "country")
    size = measure_size(customers_df)
    is_small = size.rows < SMALL_DIMENSION_ROWS
    log.info(
        "%d customers, %.1f MiB: %s",
        size.rows,
        size.mib,
        "small" if is_small else "large",
    )
    joined_df = lookup_join(
        read_orders(spark, data_dir), customers_df, ["customer_id"], lookup_size=size
    )
    return joined_df.withColumn("small_side", lit(is_small))


def hot_key_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to the current product name, group and price, with a ``matched`` flag."""
    orders_df = read_orders(spark, data_dir)
    product_cols = ["product_name", "product_group", "selling_price"]
    products_df = read_current_products(
        spark, data_dir, *product_cols, key_name="product"
    )
    joined_df = lookup_join(
        orders_df, products_df.withColumn("matched", lit(True)), ["product"], "left"
    )
    return joined_df.select(
        *orders_df.columns, isnotnull("matched").alias("matched"), *product_cols
    )


def salted_customer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add customer delivery addresses to orders with a salted left join instead of a broadcast."""
    addresses_df = read_current_customers(
        spark, data_dir, "address1", "postcode", "city", "country"
    )
    orders_df = read_orders(spark, data_dir)
    return salted_join(orders_df, addresses_df.hint("merge"), ["customer_id"], "left")


def orders_unknown_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with no match in the customer feed, with the reason in ``cause``."""
    customer_ids_df = (
        read_table(spark, data_dir, "customer_feed").select("customer_id").distinct()
    )
    unmatched_df = lookup_join(
        read_orders(spark, data_dir), customer_ids_df, ["customer_id"], "left_anti"
    )
    cause = when(isnull("customer_id"), "null_id").otherwise("unknown_id")
    return unmatched_df.withColumn("cause", cause)
