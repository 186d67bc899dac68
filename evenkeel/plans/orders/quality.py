"""Data quality checks for orders: invalid rows, duplicates and referential integrity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count_if,
    isnull,
    lit,
    size,
    when,
)

from evenkeel.functions.dates import parse_iso_date
from evenkeel.functions.values import any_of, is_blank, is_positive, sum_or_zero
from evenkeel.operators.quarantine import (
    ACCEPTED,
    QUARANTINED,
    QuarantineResult,
    write_with_quarantine,
)
from evenkeel.sources.schemas import ORDERS, require_schema
from evenkeel.sources.tables import read_all_orders, read_validated_table, read_table
from evenkeel.sources.workspace import new_scratch_path

# Maps each violation to its count column in the report.
_VIOLATION_COUNT_COLUMNS = {
    "missing_key": "missing_keys",
    "missing_customer": "missing_customers",
    "missing_product": "missing_products",
    "missing_order_id": "missing_order_ids",
    "bad_amount": "bad_amounts",
    "bad_date": "bad_dates",
}

# Each foreign key is ((child table, column), (parent table, column)).
_FOREIGN_KEYS = {
    "order_key": (("raw_orders", "partition_key"), ("key_lookup", "partition_key")),
    "order_customer": (("raw_orders", "customer_id"), ("customer_feed", "customer_id")),
    "order_product": (("raw_orders", "product"), ("product_feed", "product_id")),
    "line_header": (
        ("return_lines", "return_order_id"),
        ("return_orders", "return_order_id"),
    ),
    "line_product": (("return_lines", "product_id"), ("product_feed", "product_id")),
    "line_order": (("return_lines", "sales_order_id"), ("raw_orders", "order_id")),
}


def order_violation_conditions() -> dict[str, Column]:
    """Return the condition for each violation, in reporting order. Conditions are never null."""
    return {
        "missing_key": is_blank("partition_key"),
        "missing_customer": is_blank("customer_id"),
        "missing_order_id": isnull("order_id"),
        "bad_amount": ~is_positive("amount"),
        "missing_product": is_blank("product"),
        "bad_date": isnull(parse_iso_date("order_date")),
    }


def violation_names() -> Column:
    """Return an array column of an order's violation names, empty for a valid order."""
    violations = (
        when(condition, name)
        for name, condition in order_violation_conditions().items()
    )
    return array_compact(array(*violations))


def validate_and_load_orders(orders: DataFrame, path: str) -> QuarantineResult:
    """Append valid orders to a clean table and quarantine the rest with a ``faults`` column."""
    require_schema(orders.schema, ORDERS, "orders to screen")
    status = when(any_of(order_violation_conditions().values()), QUARANTINED).otherwise(
        ACCEPTED
    )
    flagged = orders.withColumn("faults", violation_names())
    return write_with_quarantine(flagged, status, path, orders.columns, flagged.columns)


def count_violations(orders: DataFrame, batch_column: str) -> DataFrame:
    """Count total rows, rows with each violation and duplicate rows per ``batch_column`` value."""
    occurrences = col("count")
    conditions = order_violation_conditions()
    violation_counts = [
        sum_or_zero(when(conditions[violation], occurrences)).alias(name)
        for violation, name in _VIOLATION_COUNT_COLUMNS.items()
    ]
    return (
        orders.groupBy(batch_column, *ORDERS.names)
        .count()
        .groupBy(batch_column)
        .agg(
            F.sum(occurrences).alias("row_count"),
            *violation_counts,
            F.sum(occurrences - 1).alias("repeated_rows"),
        )
    )


def check_referential_integrity(
    child_keys: DataFrame, parent_keys: DataFrame
) -> DataFrame:
    """Return one row of null and orphaned key counts. Each input must have a single column.

    Both sides are unioned and counted per key in one aggregation, which avoids a join.
    """
    key = col("value")
    row_count = col("rows")
    is_parent = col("is_parent")
    all_keys = child_keys.select("*", lit(False)).union(
        parent_keys.select("*", lit(True))
    )
    is_orphan = key.isNotNull() & ~col("has_parent")
    return (
        all_keys.toDF("value", "is_parent")
        .groupBy(key)
        .agg(count_if(~is_parent).alias("rows"), bool_or(is_parent).alias("has_parent"))
        .agg(
            sum_or_zero(row_count).alias("child_rows"),
            sum_or_zero(when(key.isNull(), row_count)).alias("null_rows"),
            sum_or_zero(when(is_orphan, row_count)).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_values"),
        )
    )


def order_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load the staged orders, returning all rows with ``faults`` and ``accepted``."""
    orders = read_validated_table(spark, data_dir, "raw_orders")
    result = validate_and_load_orders(
        orders, new_scratch_path(spark, "screened_orders")
    )
    valid_orders = result.accepted.withColumn("faults", array().cast("array<string>"))
    return valid_orders.unionByName(result.quarantined).withColumn(
        "accepted", size("faults") == 0
    )


def order_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations and duplicates per batch. Staged orders have a null ``batch_no``."""
    return count_violations(read_all_orders(spark, data_dir), "batch_no")


def link_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and orphaned references for each foreign key."""

    def read_column(table: str, column: str) -> DataFrame:
        return read_table(spark, data_dir, table).select(column)

    reports = [
        check_referential_integrity(read_column(*child), read_column(*parent)).select(
            lit(name).alias("link"), "*"
        )
        for name, (child, parent) in _FOREIGN_KEYS.items()
    ]
    return reduce(DataFrame.union, reports)
