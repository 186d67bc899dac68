"""Product feed processing: an initial full load followed by incremental loads.

Each file starts with a control row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    max_by,
    regexp_extract,
    struct,
    trim,
    when,
)

from evenkeel.functions.dates import parse_dashed_date
from evenkeel.operators.dimensions import Type1Dimension, Type2Dimension
from evenkeel.operators.records import latest_per_key
from evenkeel.plans.feeds.maintenance import apply_deliveries, get_latest_records
from evenkeel.sources.schemas import PRODUCT
from evenkeel.sources.tables import read_validated_table, read_table
from evenkeel.sources.workspace import new_scratch_path

# Product dimension attributes, excluding the business key and delivery metadata.
ATTRIBUTES = tuple(
    name for name in PRODUCT.names if name not in ("product_id", "track_changes")
)

PRODUCT_TABLE = Type1Dimension("product_id", tuple(PRODUCT.names[1:]))
PRODUCT_HISTORY = Type2Dimension("product_id", ATTRIBUTES)

_CONTROL_ROW_PATTERN = r"\A([^;]*);(\d{1,9})\z"


def clean_product_feed(feed: DataFrame) -> DataFrame:
    """Drop control rows and rows with a null id, and trim product names."""
    return feed.filter(~_is_control_row()).withColumn(
        "product_name", trim("product_name")
    )


def read_current_products(
    spark: SparkSession, data_dir: str, *columns: str, key_name: str = "product_id"
) -> DataFrame:
    """Read ``columns`` from each product's latest record, with the join key named ``key_name``."""
    feed = read_table(spark, data_dir, "product_feed")
    return get_latest_records(feed, "product_id", *columns).withColumnRenamed(
        "product_id", key_name
    )


def check_control_totals(feed: DataFrame) -> DataFrame:
    """Validate each file's control row and reconcile its declared and actual record counts."""
    file_stats = feed.groupBy("file_id").agg(
        count_if(_is_control_row()).alias("control_rows"),
        count_if(~_is_control_row()).alias("record_count"),
        F.max(
            when(_is_control_row(), parse_dashed_date(_extract_control_field(1)))
        ).alias("declared_on"),
        F.max(
            when(_is_control_row(), _extract_control_field(2).try_cast("long"))
        ).alias("declared_count"),
    )
    is_valid = (col("control_rows") == 1) & isnotnull("declared_on")
    status = (
        when(col("control_rows") == 0, "missing")
        .when(~is_valid, "invalid")
        .when(col("declared_count") == col("record_count"), "ok")
        .otherwise("mismatch")
    )
    declared_cols = {
        name: when(is_valid, col(name)) for name in ("declared_on", "declared_count")
    }
    return file_stats.withColumns({**declared_cols, "status": status})


def count_delivery_changes(records: DataFrame) -> DataFrame:
    """Count inserted, updated, unchanged and superseded records per delivery."""
    product_states = records.select(
        "product_id", "delivered_on", "record_id", struct(*ATTRIBUTES).alias("state")
    )
    latest_records = latest_per_key(
        product_states,
        ["product_id", "delivered_on"],
        ["record_id"],
        count("*").alias("records"),
    )
    # Deduplication leaves at most one row per product and delivery, bounding each window partition.
    previous_state = lag("state").over(
        Window.partitionBy("product_id").orderBy("delivered_on")
    )
    return (
        latest_records.withColumn("earlier", previous_state)
        .groupBy("delivered_on")
        .agg(
            F.sum("records").alias("record_count"),
            count_if(isnull("earlier")).alias("inserted"),
            count_if(col("state") != col("earlier")).alias("updated"),
            count_if(col("state") == col("earlier")).alias("unchanged"),
            F.sum(col("records") - 1).alias("superseded"),
        )
    )


def find_key_conflicts(records: DataFrame) -> DataFrame:
    """Find products with conflicting attributes within a delivery and report the latest record."""
    variants = records.groupBy("delivered_on", "product_id", *ATTRIBUTES).agg(
        count("*").alias("records"), F.max("record_id").alias("record_id")
    )
    return (
        variants.groupBy("delivered_on", "product_id")
        .agg(
            F.sum("records").alias("record_count"),
            count("*").alias("variant_count"),
            F.max("record_id").alias("winning_record_id"),
            max_by("product_name", "record_id").alias("winning_name"),
        )
        .filter(col("variant_count") > 1)
    )


def product_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every product file against its control row to detect truncated files."""
    return check_control_totals(read_table(spark, data_dir, "product_feed"))


def product_delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the changes each delivery makes to the product table."""
    return count_delivery_changes(
        clean_product_feed(read_table(spark, data_dir, "product_feed"))
    )


def product_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicting records in a product delivery, which an upsert would silently resolve."""
    return find_key_conflicts(
        clean_product_feed(read_table(spark, data_dir, "product_feed"))
    )


def product_upsert(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Upsert each delivery into the SCD Type 1 product table."""
    records = clean_product_feed(read_validated_table(spark, data_dir, "product_feed"))
    return apply_deliveries(
        records, PRODUCT_TABLE, path or new_scratch_path(spark, "products")
    )


def product_change_history(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Merge each delivery into the SCD Type 2 product history table."""
    records = clean_product_feed(read_validated_table(spark, data_dir, "product_feed"))
    return apply_deliveries(
        records, PRODUCT_HISTORY, path or new_scratch_path(spark, "product_history")
    )


def _is_control_row() -> Column:
    """Flag control rows. A null id yields null, as the row is neither a control row nor data."""
    return col("product_id").contains(";")


def _extract_control_field(group_index: int) -> Column:
    """Extract the date or count from a control row, or an empty string if the row is malformed."""
    return regexp_extract("product_id", _CONTROL_ROW_PATTERN, group_index)
