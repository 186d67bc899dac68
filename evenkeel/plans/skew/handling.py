"""Queries that use ``SkewHandler`` to detect and mitigate skew automatically."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnull,
    lit,
    rank,
    row_number,
    trunc,
    when,
)

from evenkeel.functions.dates import parse_iso_date
from evenkeel.functions.values import is_finite, is_positive
from evenkeel.operators import measures, windows
from evenkeel.operators.handler import SkewHandler
from evenkeel.plans.feeds.products import read_current_products
from evenkeel.sources.tables import read_orders, read_table


def skew_handler_aggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders by outlet and by raw date string, with each key's skew ratio and flag."""
    orders = read_orders(spark, data_dir)
    aggregates = {
        "total_amount": measures.total("amount"),
        "order_count": measures.count(),
    }

    def aggregate_by(key: str) -> DataFrame:
        result = SkewHandler().handle(
            orders, "aggregation", keys=[key], measures=aggregates
        )
        return result.rows.select(
            lit(key).alias("key_column"),
            col(key).alias("key_value"),
            *aggregates,
            lit(result.ratio).cast("double").alias("skew_ratio"),
            lit(result.skewed).alias("skewed"),
        )

    return aggregate_by("partition_key").union(aggregate_by("order_date"))


def skew_handler_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich return lines with product supplier and cost, and flag a skewed join key."""
    return_lines = read_table(spark, data_dir, "return_lines").select(
        "return_line_id", "product_id", "quantity"
    )
    products = read_current_products(spark, data_dir, "supplier_number", "cost_price")
    result = SkewHandler().handle(
        return_lines, "join", other=products, on=["product_id"]
    )
    return result.rows.withColumn("skewed", lit(result.skewed))


def skew_handler_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank orders by amount within each outlet and product, and flag a skewed window key."""
    orders = read_orders(spark, data_dir).select(
        "partition_key", "product", "order_id", "amount"
    )
    result = SkewHandler().handle(
        orders,
        "window",
        partition_by=["partition_key", "product"],
        order_by=["amount"],
        calculation=windows.rank(),
        from_parquet=True,
    )
    return result.rows.withColumn("skewed", lit(result.skewed))


def skew_handler_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salt the hottest product's orders using the handler's fallback for unknown operations."""
    orders = read_orders(spark, data_dir)
    return SkewHandler().handle(orders, "export", key="product", stable_order=True).rows


def caller_defined_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales per outlet with native aggregates, salting if outlets are skewed.

    A sale is an order with a finite, positive amount.
    """
    order_day = parse_iso_date("order_date")
    orders = read_orders(spark, data_dir).withColumn("order_day", order_day)
    is_sale = is_positive("amount")
    sale_amount = when(is_sale, col("amount"))
    result = SkewHandler().aggregation(
        orders.withColumn("order_month", trunc("order_day", "month")),
        keys=["partition_key"],
        also_by=["order_month"],
        measures={
            "order_count": count("*"),
            "sale_count": count(sale_amount),
            "sales_amount": F.sum(sale_amount),
            "mean_sale": avg(sale_amount),
            "largest_sale": F.max(sale_amount),
            "first_sale_day": F.min(when(is_sale, col("order_day"))),
            "anonymous_share": count_if(isnull("customer_id")) / count("*"),
        },
    )
    return result.rows.withColumn("treated", lit(result.treated))


def caller_defined_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each outlet's orders and compute the running min, max and mean of finite amounts."""
    sort_columns = ["order_day", "order_id", "amount"]
    orders = read_orders(spark, data_dir).withColumn(
        "order_day", parse_iso_date("order_date")
    )
    finite_amount = when(is_finite("amount"), col("amount"))
    window_exprs = {
        "order_rank": rank(),
        "lowest_so_far": F.min(finite_amount),
        "highest_so_far": F.max(finite_amount),
        "mean_so_far": avg(finite_amount),
    }
    result = SkewHandler().windows(
        orders.select("partition_key", *sort_columns),
        partition_by=["partition_key"],
        order_by=sort_columns,
        calculations={"row_no": row_number(), **window_exprs},
        from_parquet=True,
    )
    is_mitigated = lit(result.treated).alias("treated")
    return result.rows.select(
        "partition_key", "row_no", *sort_columns, *window_exprs, is_mitigated
    )
