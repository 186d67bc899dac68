"""Store orders partitioned by outlet and compact their files to a target size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from evenkeel.operators.compaction import PartitionedTable
from evenkeel.plans.orders.increments import read_batches
from evenkeel.sources.schemas import ORDERS
from evenkeel.sources.tables import read_validated_table
from evenkeel.sources.workspace import new_scratch_path

_FILES_PER_TABLE = 100
_MIN_ROWS_PER_FILE = 1000


def orders_by_outlet(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, ORDERS, "partition_key")


def summarize_outlet_files(table: PartitionedTable) -> DataFrame:
    """Return each outlet's row count, total amount, file count and maximum rows per file."""
    file_stats = table.per_file(F.sum("amount").alias("amount"))
    return file_stats.groupBy("partition_key").agg(
        F.sum("file_rows").alias("row_count"),
        F.sum("amount").alias("total_amount"),
        count("*").cast("int").alias("file_count"),
        F.max("file_rows").alias("largest_file_rows"),
    )


def order_table_compaction(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    rows_per_file: int | None = None,
) -> DataFrame:
    """Append every delivery, then merge small outlets' files and split those of hot outlets.

    ``rows_per_file`` defaults to 1% of the table's rows, with a minimum of 1,000.
    """
    table = orders_by_outlet(spark, path or new_scratch_path(spark, "orders_by_outlet"))
    table.append(read_validated_table(spark, data_dir, "raw_orders"), "initial")
    for batch in read_batches(spark, data_dir):
        table.append(batch.rows, str(batch.label))
    if rows_per_file is None:
        rows_per_file = max(
            table.read().count() // _FILES_PER_TABLE, _MIN_ROWS_PER_FILE
        )
    table.compact(rows_per_file)
    return summarize_outlet_files(table)
