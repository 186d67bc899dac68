"""Clean, validate and join return headers and their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_diff, isnotnull, when

from evenkeel.functions.dates import long_year_day, parse_short_year_date, slashed_day
from evenkeel.functions.values import is_blank
from evenkeel.operators.bucketing import BucketedPair
from evenkeel.operators.joins import flag_matched_keys
from evenkeel.sources.catalog import BucketSpec, ExternalTable, choose_bucket_count
from evenkeel.sources.tables import read_table


def return_dates_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each return header's creation date and record its source format in ``date_form``."""
    headers = read_table(spark, data_dir, "return_orders")
    long_year_date = long_year_day("creation_date")
    short_year_date = parse_short_year_date("creation_date")
    date_format = (
        when(isnotnull("long_form"), "long")
        .when(isnotnull("short_form"), "short")
        .when(is_blank("creation_date"), "missing")
        .otherwise("invalid")
    )
    return headers.withColumns(
        {"long_form": long_year_date, "short_form": short_year_date}
    ).select(
        *headers.columns,
        coalesce("long_form", "short_form").alias("created_on"),
        date_format.alias("date_form"),
    )


def orphan_return_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find return lines that reference an unknown product or return header."""
    lines = read_table(spark, data_dir, "return_lines").select(
        "return_line_id", "return_order_id", "product_id", "quantity"
    )
    products = read_table(spark, data_dir, "product_feed")
    headers = read_table(spark, data_dir, "return_orders")
    flagged = flag_matched_keys(lines, products, ["product_id"], "has_product")
    flagged = flag_matched_keys(
        flagged, headers, ["return_order_id"], "has_header", key_source=lines
    )
    return flagged.select(
        *lines.columns,
        (~col("has_product")).alias("unknown_product"),
        (~col("has_header")).alias("unknown_header"),
    ).filter(col("unknown_product") | col("unknown_header"))


def return_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quantity and days to last dispatch per return, including returns without lines.

    Both sides are pre-aggregated to one row per return, so a product recall cannot skew the join.
    """
    headers = (
        read_table(spark, data_dir, "return_orders")
        .filter(isnotnull("return_order_id"))
        .groupBy("return_order_id")
        .agg(F.min(slashed_day("creation_date")).alias("created_on"))
    )
    line_totals = (
        read_table(spark, data_dir, "return_lines")
        .distinct()
        .groupBy("return_order_id")
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("total_quantity"),
            F.max(slashed_day("dispatch_date")).alias("last_dispatch_on"),
        )
    )
    return (
        headers.join(line_totals, "return_order_id", "left")
        .fillna(0, ["line_count"])
        .withColumn("days_to_dispatch", date_diff("last_dispatch_on", "created_on"))
    )


def bucketed_return_join(
    spark: SparkSession, data_dir: str, buckets: int | None = None
) -> DataFrame:
    """Write headers and lines to identically bucketed tables, then join them without a shuffle.

    If ``buckets`` is not given, the bucket count is derived from the number of lines.
    """
    lines = read_table(spark, data_dir, "return_lines")
    bucketed_tables = BucketedPair(
        ExternalTable.fresh(spark, "return_lines_bucketed"),
        ExternalTable.fresh(spark, "return_orders_bucketed"),
        BucketSpec(
            buckets or choose_bucket_count(spark, lines.count()), ("return_order_id",)
        ),
    )
    bucketed_tables.store(lines, read_table(spark, data_dir, "return_orders"))
    return bucketed_tables.join().select(
        "return_order_id",
        "return_order_no",
        "creation_date",
        "return_line_id",
        "product_id",
        "quantity",
        "reason_code",
    )
