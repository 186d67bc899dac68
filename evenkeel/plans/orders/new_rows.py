"""Detect new and changed rows in incremental batches, skipping redelivered duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from evenkeel.operators.joins import lookup_join, null_safe_semi_join
from evenkeel.operators.sizing import materialize_with_size
from evenkeel.sources.parquet import stored
from evenkeel.sources.schemas import ORDERS
from evenkeel.sources.tables import read_validated_table
from evenkeel.sources.workspace import new_scratch_path, materialize

_ORDER_LINE_KEYS = ["order_id", "product"]

# Sentinel batch number for already loaded orders: lower than any 32-bit batch number.
_INITIAL_LOAD_BATCH_NO = -(2**32)


def find_new_and_changed_rows(
    loaded_orders: DataFrame, batches: DataFrame
) -> DataFrame:
    """Return the distinct batch rows not already loaded, each with its earliest ``batch_no``.

    A row is ``changed`` if the initial load or an earlier batch has the same order and product,
    otherwise ``new``. The loaded orders are first filtered to keys present in the batches, so the
    remaining work scales with the size of the batches.
    """
    batch_no = col("arrival")
    matched_orders = materialize(
        null_safe_semi_join(loaded_orders, batches, _ORDER_LINE_KEYS), "touched-orders"
    )
    order_history = matched_orders.select(
        *ORDERS.names, lit(_INITIAL_LOAD_BATCH_NO).alias("arrival")
    ).union(batches.select(*ORDERS.names, "batch_no"))
    changes = (
        order_history.groupBy(*ORDERS.names)
        .agg(F.min(batch_no).alias("arrival"))
        .filter(batch_no > _INITIAL_LOAD_BATCH_NO)
    )
    resent_lines, lookup_size = materialize_with_size(
        _resent_lines(order_history), "resent-lines"
    )
    with_history = lookup_join(
        changes,
        resent_lines,
        _ORDER_LINE_KEYS,
        "left",
        null_safe=True,
        lookup_size=lookup_size,
        key_source=batches,
    )
    return with_history.select(
        batch_no.cast("int").alias("batch_no"),
        *ORDERS.names,
        when(col("line_arrival") < batch_no, "changed")
        .otherwise("new")
        .alias("change_kind"),
    )


def order_batches_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only new and changed batch rows, so downstream steps skip redelivered duplicates."""
    orders = read_validated_table(spark, data_dir, "raw_orders")
    changes = find_new_and_changed_rows(
        orders, read_validated_table(spark, data_dir, "order_batches")
    )
    return stored(changes, new_scratch_path(spark, "new_order_rows"))


def _resent_lines(order_history: DataFrame) -> DataFrame:
    """Return the order line keys found in multiple batches, with their earliest batch number."""
    return (
        order_history.filter(isnotnull("order_id"))
        .groupBy(*_ORDER_LINE_KEYS)
        .agg(
            F.min("arrival").alias("line_arrival"),
            F.max("arrival").alias("last_arrival"),
        )
        .filter(col("line_arrival") < col("last_arrival"))
        .drop("last_arrival")
    )
