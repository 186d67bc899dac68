"""Aggregate reports on the orders."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, trunc

from evenkeel.functions.dates import parse_iso_date
from evenkeel.functions.ordering import asc, build_sort_struct
from evenkeel.functions.values import null_safe_isin, is_positive
from evenkeel.operators import measures
from evenkeel.operators.aggregation import (
    aggregate,
    aggregate_with_hot_key_salting,
    salted_aggregate,
)
from evenkeel.operators.distinct import distinct_counts
from evenkeel.operators.joins import lookup_join
from evenkeel.operators.percentiles import exact_percentiles
from evenkeel.operators.sizing import cached_if_large
from evenkeel.plans.feeds.customers import read_current_customers
from evenkeel.plans.feeds.products import read_current_products
from evenkeel.sources.parquet import stored
from evenkeel.sources.tables import read_orders
from evenkeel.sources.workspace import new_scratch_path


def write_dimension_reports(
    orders: DataFrame,
    dimensions: Sequence[str],
    output_dir: str,
    cache_above_rows: int = 1_000_000,
) -> DataFrame:
    """Append order counts and totals per dimension to ``output_dir`` and return its contents.

    The orders are cached across reports only if they are large enough to benefit, and are
    unpersisted afterwards.
    """
    if not dimensions:
        raise ValueError("name at least one dimension")
    with cached_if_large(orders.select(*dimensions, "amount"), cache_above_rows) as df:
        for dimension in dimensions:
            report = df.groupBy(
                lit(dimension).alias("dimension"),
                col(dimension).cast("string").alias("dimension_value"),
            ).agg(
                count("*").alias("order_count"), F.sum("amount").alias("total_amount")
            )
            reports = stored(report, output_dir, mode="append")
    return reports


def key_amount_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, sum, min, max, mean and stddev of amounts per outlet, using salting."""
    statistics = {
        "order_count": measures.count(),
        "amount_count": measures.count("amount"),
        "total_amount": measures.total("amount"),
        "min_amount": measures.minimum("amount"),
        "max_amount": measures.maximum("amount"),
        "mean_amount": measures.mean("amount"),
        "stddev_amount": measures.stddev("amount"),
    }
    return salted_aggregate(read_orders(spark, data_dir), ["partition_key"], statistics)


def key_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact amount quartiles and p99 per outlet, which are robust to a few outliers."""
    percentiles = {
        "p25_amount": 25,
        "median_amount": 50,
        "p75_amount": 75,
        "p99_amount": 99,
    }
    return exact_percentiles(
        read_orders(spark, data_dir), ["partition_key"], "amount", percentiles
    )


def isolated_hot_key_totals(
    spark: SparkSession,
    data_dir: str,
    hot_keys: Collection[str] = ("web_main", "app_phone"),
) -> DataFrame:
    """Compute totals per outlet, salting only the hot keys."""
    totals = {"total_amount": measures.total("amount"), "order_count": measures.count()}
    key_totals = aggregate_with_hot_key_salting(
        read_orders(spark, data_dir), "partition_key", totals, hot_keys
    )
    is_hot = null_safe_isin("partition_key", hot_keys).alias("is_hot")
    return key_totals.select("partition_key", is_hot, *totals)


def multi_measure_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count amounts, selling prices and cost prices per outlet and product group."""
    price_cols = ["selling_price", "cost_price"]
    orders = read_orders(spark, data_dir).select("partition_key", "product", "amount")
    products = read_current_products(
        spark, data_dir, "product_group", *price_cols, key_name="product"
    )
    enriched_orders = lookup_join(orders, products, ["product"], "left")
    totals = measures.totals_and_counts(["amount", *price_cols])
    return salted_aggregate(enriched_orders, ["partition_key", "product_group"], totals)


def customer_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's count, sum and first amount without collecting an unbounded list."""
    orders = read_orders(spark, data_dir).withColumn(
        "order_day", parse_iso_date("order_date")
    )
    sort_keys = [asc("order_day", nulls_last=True), asc("order_id", nulls_last=True)]
    aggregations = {
        "count_values": measures.count("amount"),
        "sum_values": measures.total("amount"),
        "first_value": measures.first(
            "amount", build_sort_struct(orders.schema, sort_keys)
        ),
    }
    return aggregate(orders, ["customer_id"], aggregations)


def key_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of customers, products and orders per outlet."""
    distinct_cols = {
        "distinct_customers": "customer_id",
        "distinct_products": "product",
        "distinct_orders": "order_id",
    }
    return distinct_counts(
        read_orders(spark, data_dir), ["partition_key"], distinct_cols
    )


def shared_filter_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders with a positive amount by outlet, by customer and by product."""
    positive_orders = read_orders(spark, data_dir).filter(is_positive("amount"))
    dimensions = ["partition_key", "customer_id", "product"]
    return write_dimension_reports(
        positive_orders, dimensions, new_scratch_path(spark, "dimension_reports")
    )


def monthly_revenue_by_country_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, order count and distinct customers by month, country and product group."""
    order_month = trunc(parse_iso_date("order_date"), "month").alias("order_month")
    orders = read_orders(spark, data_dir).select(
        order_month, "customer_id", "product", "amount"
    )
    products = read_current_products(
        spark, data_dir, "product_group", key_name="product"
    )
    customers = read_current_customers(spark, data_dir, "country")
    enriched_orders = lookup_join(orders, products, ["product"], "left").drop("product")
    return (
        lookup_join(
            enriched_orders, customers, ["customer_id"], "left", key_source=orders
        )
        .groupBy("order_month", "country", "product_group")
        .agg(
            F.sum("amount").alias("total_amount"),
            count("*").alias("order_count"),
            count_distinct("customer_id").alias("customer_count"),
        )
    )
