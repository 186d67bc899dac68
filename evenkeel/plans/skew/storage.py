"""Table memory usage reports and recommendations for more compact column types."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from evenkeel.operators.partitioning import named_memory_report
from evenkeel.operators.type_advice import advise_types
from evenkeel.sources.tables import read_table


def table_memory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and partitioning of the order, order event, product and outlet tables."""
    tables = ("raw_orders", "order_stream", "product_feed", "key_lookup")
    reports = [
        named_memory_report(read_table(spark, data_dir, name), name) for name in tables
    ]
    return reduce(DataFrame.union, reports)


def column_type_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend narrower types for order and feed columns, with counts of castable values."""
    reports = [
        advise_types(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("raw_orders", "product_feed", "customer_feed")
    ]
    return reduce(DataFrame.union, reports)
