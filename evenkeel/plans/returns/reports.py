"""Reports on return reasons, the value of returned goods, and impact by outlet and product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    trim,
    trunc,
    when,
)

from evenkeel.functions.dates import slashed_day
from evenkeel.functions.skew import frequency_sort_key
from evenkeel.functions.values import any_of, ascii_upper, sum_or_zero
from evenkeel.operators.joins import (
    flag_matched_keys,
    count_rows_per_join_key,
    lookup_join,
)
from evenkeel.operators.records import as_of_join, latest_per_key
from evenkeel.sources.tables import read_orders, read_table
from evenkeel.sources.workspace import materialize

_SALE_KEYS = ["order_id", "product"]


def total_by_reason(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Aggregate the distinct return lines that have a header by case-insensitive reason code."""
    header_keys = headers.select("return_order_id").distinct()
    reasons = lines.distinct().select(
        ascii_upper(trim("reason_code")).alias("reason_code"),
        trim("reason_description").alias("description"),
        "return_order_id",
        "quantity",
    )
    matched_lines = lookup_join(
        reasons, header_keys, ["return_order_id"], "left_semi", key_source=lines
    )
    # One code may account for half of all lines. Grouping by (code, return) and (code, description)
    # reduces that skew. In each grouping set, the other set's column is null.
    by_return = ["reason_code", "return_order_id"]
    by_description = ["reason_code", "description"]
    counts = matched_lines.groupingSets(
        [by_return, by_description], *by_return, "description"
    ).agg(count("*").alias("lines"), F.sum("quantity").alias("units"))
    is_return = isnotnull("return_order_id")
    is_description = isnotnull("description")
    reason_totals = counts.groupBy("reason_code").agg(
        F.min(
            when(is_description, frequency_sort_key("description", "lines"))
        ).key.alias("description"),
        F.sum(when(is_return, col("lines"))).alias("line_count"),
        count_if(is_return).alias("return_count"),
        F.sum(when(is_return, col("units"))).alias("total_quantity"),
    )
    reason_totals = materialize(reason_totals, "return-reasons")
    total_line_count = reason_totals.select(F.sum("line_count")).scalar()
    return reason_totals.withColumn("line_share", col("line_count") / total_line_count)


def value_by_supplier(lines: DataFrame, product_feed: DataFrame) -> DataFrame:
    """Sum the value of distinct return lines by month and supplier, priced as of the dispatch date.

    Lines with the same product and date share a price, so they are aggregated before the as-of join.
    """
    dispatches = (
        lines.distinct()
        .groupBy("product_id", slashed_day("dispatch_date").alias("dispatch_day"))
        .agg(
            count("*").alias("lines"),
            count("quantity").alias("lines_with_units"),
            F.sum("quantity").alias("units"),
        )
    )
    pricing_columns = ["supplier_number", "selling_price", "cost_price"]
    records = product_feed.select(
        "product_id", "delivered_on", "record_id", *pricing_columns
    )
    latest_records = latest_per_key(
        records, ["product_id", "delivered_on"], ["record_id"]
    )
    prices = latest_records.drop("record_id")
    priced_line_count = when(
        isnotnull("selling_price"), col("lines_with_units")
    ).otherwise(0)
    return (
        as_of_join(dispatches, prices, "product_id", "dispatch_day", "delivered_on")
        .groupBy(
            trunc("dispatch_day", "month").alias("dispatch_month"), "supplier_number"
        )
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(col("lines") - priced_line_count).alias("unpriced_lines"),
            F.sum(col("units") * col("selling_price")).alias("selling_value"),
            F.sum(col("units") * col("cost_price")).alias("cost_value"),
        )
    )


def reconcile(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute sales totals, return totals and match status per order and product.

    This is a full outer join written as one aggregation, so neither side needs to be small, and
    map-side aggregation reduces a hot key to one row per task. Keys containing a null are grouped
    separately for each side, so they never match. Return lines are deduplicated first.
    """
    sales = orders.select(*_SALE_KEYS, "amount", lit(True).alias("is_sale"))
    returns = (
        lines.distinct()
        .select("sales_order_id", "product_id", "quantity", lit(False))
        .toDF(*_SALE_KEYS, "quantity", "is_sale")
    )
    is_sale = col("is_sale")
    null_key_side = when(any_of(map(isnull, _SALE_KEYS)), is_sale).alias("own_side")
    order_count = count_if(is_sale)
    line_count = count_if(~is_sale)
    status = when(line_count == 0, "sale_only").when(order_count == 0, "return_only")
    return (
        sales.unionByName(returns, allowMissingColumns=True)
        .groupBy(*_SALE_KEYS, null_key_side)
        .agg(
            status.otherwise("matched").alias("status"),
            order_count.alias("order_count"),
            F.sum("amount").alias("sold_amount"),
            line_count.alias("line_count"),
            F.sum("quantity").alias("returned_quantity"),
        )
        .drop("own_side")
    )


def sales_returns_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all sales with all returns, keeping unmatched rows from both sides."""
    return reconcile(
        read_orders(spark, data_dir), read_table(spark, data_dir, "return_lines")
    )


def returns_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines, returns and units per return reason, with its most frequent description."""
    lines = read_table(spark, data_dir, "return_lines")
    return total_by_reason(lines, read_table(spark, data_dir, "return_orders"))


def supplier_return_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly value of returned goods per supplier, at selling and cost price."""
    lines = read_table(spark, data_dir, "return_lines")
    return value_by_supplier(lines, read_table(spark, data_dir, "product_feed"))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's return rate: the fraction of its orders in which it was returned."""
    key_counts = count_rows_per_join_key(
        read_orders(spark, data_dir), _read_returned_sales(spark, data_dir), _SALE_KEYS
    )
    return (
        key_counts.filter(col("left_rows") > 0)
        .groupBy("product")
        .agg(
            count("*").alias("sold_orders"),
            count_if(col("right_rows") > 0).alias("returned_orders"),
        )
        .withColumn("return_rate", col("returned_orders") / col("sold_orders"))
    )


def key_revenue_after_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each outlet's revenue into returned and retained amounts."""
    orders = read_orders(spark, data_dir).select("partition_key", *_SALE_KEYS, "amount")
    is_returned = col("is_returned")
    amount = col("amount")
    return (
        flag_matched_keys(
            orders, _read_returned_sales(spark, data_dir), _SALE_KEYS, "is_returned"
        )
        .groupBy("partition_key")
        .agg(
            count("*").alias("order_count"),
            count_if(is_returned).alias("returned_count"),
            sum_or_zero(when(is_returned, amount)).alias("returned_amount"),
            sum_or_zero(when(~is_returned, amount)).alias("kept_amount"),
        )
    )


def _read_returned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "return_lines")
    return lines.select("sales_order_id", "product_id").toDF(*_SALE_KEYS)
