"""Daily totals per outlet, restated one day at a time for late-arriving orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit

from evenkeel.functions.dates import parse_iso_date
from evenkeel.operators.joins import lookup_join
from evenkeel.reporting import reported
from evenkeel.sources import files
from evenkeel.sources.parquet import arranged_by_folder
from evenkeel.sources.snapshots import SnapshotTable
from evenkeel.sources.tables import read_validated_table
from evenkeel.sources.workspace import new_scratch_path

_TOTALS_SCHEMA = (
    "order_day date, partition_key string, total_amount double, order_count bigint, "
    "restated boolean"
)


class DailyTotals:
    """A Parquet table partitioned by ``order_day``, which is null for missing or invalid dates.

    Per-delivery totals are stored in a hidden subdirectory, and each day is always recomputed from
    them. Restating a day therefore reads no earlier orders and is safe to retry after a failure.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._deliveries = SnapshotTable(spark, files.join(folder, "_deliveries"))

    def load(self, orders: DataFrame) -> None:
        """Write the daily totals of the staged orders."""
        self._add(orders, "initial", is_late=False)

    def restate(self, late_orders: DataFrame, delivery_id: str) -> None:
        """Overwrite only the day partitions affected by a delivery.

        A delivery replayed with the same ``delivery_id`` is counted only once.
        """
        self._add(late_orders, delivery_id, is_late=True)

    def read(self) -> DataFrame:
        totals = self._spark.read.schema(_TOTALS_SCHEMA).parquet(self._folder)
        return totals.select("order_day", *totals.drop("order_day").columns)

    def _add(self, orders: DataFrame, delivery_id: str, is_late: bool) -> None:
        delivery_totals = orders.groupBy(
            parse_iso_date("order_date").alias("order_day"), "partition_key"
        ).agg(
            F.sum("amount").alias("total_amount"),
            count("*").alias("order_count"),
            lit(delivery_id).alias("delivery"),
            lit(is_late).alias("is_late"),
        )
        with reported(f"daily totals of delivery {delivery_id}"):
            self._deliveries.append(delivery_totals, delivery_id)
            self._overwrite_days_of(delivery_id)

    def _overwrite_days_of(self, delivery_id: str) -> None:
        delivery_totals = self._deliveries.read()
        is_affected = bool_or(col("delivery") == delivery_id).alias("is_touched")
        day_flags = delivery_totals.groupBy("order_day").agg(
            is_affected, F.max("is_late").alias("restated")
        )
        totals = (
            lookup_join(
                delivery_totals,
                day_flags.filter("is_touched"),
                ["order_day"],
                null_safe=True,
            )
            .groupBy("order_day", "partition_key", "restated")
            .agg(*(F.sum(name).alias(name) for name in ("total_amount", "order_count")))
        )
        max_rows = self._deliveries.snapshot().rows
        with arranged_by_folder(totals, "order_day", max_rows) as output_df:
            writer = output_df.write.option("partitionOverwriteMode", "dynamic")
            writer.parquet(self._folder, mode="overwrite", partitionBy="order_day")


def daily_totals_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged orders' daily totals, then restate days affected by incremental batches."""
    totals = DailyTotals(spark, new_scratch_path(spark, "daily_totals"))
    totals.load(read_validated_table(spark, data_dir, "raw_orders"))
    totals.restate(
        read_validated_table(spark, data_dir, "order_batches"), "later batches"
    )
    return totals.read()
