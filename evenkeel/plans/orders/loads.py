"""Write the staged orders and their rollup to target tables."""

from __future__ import annotations

import time
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)
from pyspark.sql.types import TimestampType

from evenkeel.functions.dates import parse_iso_date
from evenkeel.functions.folders import DIGEST_BITS, encode_partition_column
from evenkeel.functions.values import sum_or_zero
from evenkeel.operators.grouping import Grouping
from evenkeel.operators.profiling import find_dominant_keys
from evenkeel.plans.orders.rollup import GROUP, rollup, rollup_by_outlet, stamped
from evenkeel.reporting import log, reported, show
from evenkeel.sources.catalog import ExternalTable, unique_name
from evenkeel.sources.parquet import overwrite_and_read
from evenkeel.sources.schemas import ORDERS, build_schema, require_schema
from evenkeel.sources.tables import read_validated_table

HOT_OUTLETS = ("web_main",)

TIMESTAMPED_ORDERS = build_schema(*ORDERS, processed_timestamp=TimestampType())


@dataclass(frozen=True)
class Load:
    """The table contents after an append, and the compute and write time in seconds."""

    rows: DataFrame
    seconds: float

    def records_per_key(self) -> DataFrame:
        """Return the row count per outlet, in descending order."""
        counts = self.rows.groupBy("partition_key").agg(
            count("*").alias("record_count")
        )
        return counts.orderBy(desc("record_count"), asc_nulls_last("partition_key"))


@contextmanager
def staged_view(orders: DataFrame, name: str) -> Iterator[str]:
    """Register the orders as the temporary view ``name`` and drop it on exit."""
    require_schema(orders.schema, ORDERS, "staged orders")
    orders.createOrReplaceTempView(name)
    try:
        yield name
    finally:
        orders.sparkSession.catalog.dropTempView(name)


def append_with_timestamp(
    view: str, target: ExternalTable, run_time: datetime | None = None
) -> Load:
    """Append orders from a view or table to the typed target, adding ``processed_timestamp``."""
    with reported("stamped order load"):
        target.create(TIMESTAMPED_ORDERS)
        orders = target.spark.sql(
            "SELECT * FROM IDENTIFIER(:view)", args={"view": view}
        )
        append_result = target.append(stamped(orders, run_time))
    return Load(target.read(), append_result.seconds)


def append_balanced(
    orders: DataFrame,
    table: ExternalTable,
    hot_keys: Collection[str] = (),
    run_time: datetime | None = None,
    grouping: Grouping | None = None,
) -> Load:
    """Append the rollup to an unpartitioned table, in files of roughly equal size.

    The rollup's shuffle already distributes rows evenly by group. Repartitioning by outlet before
    the write would add a shuffle and put the whole hot outlet in one file. For ``hot_keys``
    and ``grouping`` see :func:`~evenkeel.plans.orders.rollup.rollup`.
    """
    with reported("balanced rollup load"):
        start_time = time.perf_counter()
        table.append(stamped(rollup(orders, hot_keys, grouping=grouping), run_time))
        load = Load(table.read(), time.perf_counter() - start_time)
        show(f"Preview of {table.name}", load.rows)
        _log_rows_per_outlet(table, load)
    return load


def append_partitioned(
    orders: DataFrame,
    table: ExternalTable,
    run_time: datetime | None = None,
    grouping: Grouping | None = None,
) -> Load:
    """Append the rollup to a table partitioned by outlet, for queries that filter by outlet.

    Partition directories do not distinguish empty keys from null, so the two are aggregated
    together. A key that is not a valid directory name is replaced by its hash. The original is
    stored in ``full_partition_key``, from which :func:`read_partitioned` restores it.
    """
    with reported("partitioned rollup load"):
        start_time = time.perf_counter()
        key = col("partition_key")
        normalized = orders.withColumn("partition_key", when(key != "", key))
        if grouping and grouping.hot_hashes:
            # Replan, since replacing an empty key with null changes a hot group's hash.
            grouping = Grouping.plan(normalized, GROUP, grouping.row_count)
        rollups = rollup_by_outlet(normalized, grouping)
        table.append(
            encode_partition_column(stamped(rollups, run_time), "partition_key"),
            ["partition_key"],
        )
        seconds = time.perf_counter() - start_time
        load = Load(read_partitioned(table), seconds)
        _log_rows_per_outlet(table, load)
    return load


def read_partitioned(table: ExternalTable) -> DataFrame:
    """Read a table written by :func:`append_partitioned`, restoring the original keys.

    Hashed keys are read separately so that partition pruning still applies to outlet filters.
    """
    df = table.read()
    other_columns = df.drop("full_partition_key", "partition_key").columns
    is_hashed = (length("partition_key") == DIGEST_BITS // 4) & isnotnull(
        "full_partition_key"
    )
    unhashed = df.filter(isnull("full_partition_key")).select(
        "partition_key", *other_columns
    )
    return unhashed.union(
        df.filter(is_hashed).select("full_partition_key", *other_columns)
    )


def overwrite_typed(orders: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with the orders as compressed Parquet, parsing dates into ``order_day``."""
    typed_orders = orders.withColumn("order_day", parse_iso_date("order_date")).drop(
        "order_date"
    )
    return overwrite_and_read(typed_orders, folder)


def order_target_stamped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged orders into a new typed target table with a processing timestamp."""
    orders = read_validated_table(spark, data_dir, "raw_orders")
    with staged_view(orders, unique_name("staged_orders")) as view:
        return append_with_timestamp(
            view, ExternalTable.fresh(spark, "order_target")
        ).rows


def order_rollup_balanced_append(
    spark: SparkSession, data_dir: str, hot_keys: Collection[str] = HOT_OUTLETS
) -> DataFrame:
    """Run the main load: roll up the staged orders into a new table with evenly sized files.

    The ``hot_keys`` are salted and aggregated in two phases, which does not affect the result.
    """
    orders = read_validated_table(spark, data_dir, "raw_orders")
    return append_balanced(
        orders, ExternalTable.fresh(spark, "rollup_balanced"), hot_keys
    ).rows


def order_rollup_salted_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main load, detecting which outlets to salt when they are not known in advance."""
    hot_keys = find_dominant_keys(
        read_validated_table(spark, data_dir, "raw_orders"), "partition_key"
    )
    log.info("salting the outlets %s", hot_keys)
    return order_rollup_balanced_append(spark, data_dir, hot_keys)


def order_rollup_partitioned_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the staged orders into a new table partitioned by outlet."""
    orders = read_validated_table(spark, data_dir, "raw_orders")
    return append_partitioned(
        orders, ExternalTable.fresh(spark, "rollup_partitioned")
    ).rows


def rollup_write_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark both layouts on the same orders, comparing write time and file statistics.

    Each layout is loaded twice, once before and once after the other, and the faster run is
    reported to avoid cold-start bias. ``file_balance`` is the ratio of the maximum to the mean
    row count per file; 1 is perfectly even.
    """
    orders = read_validated_table(spark, data_dir, "raw_orders")
    writers = {"partitioned": append_partitioned, "balanced": append_balanced}
    tables = {}
    timings = {layout: [] for layout in writers}
    for layout in [*writers, *reversed(writers)]:
        tables[layout] = ExternalTable.fresh(spark, f"rollup_{layout}")
        timings[layout].append(writers[layout](orders, tables[layout]).seconds)
    reports = (
        _build_layout_report(layout, tables[layout], min(timings[layout]))
        for layout in writers
    )
    return DataFrame.union(*reports)


def _build_layout_report(
    layout: str, table: ExternalTable, seconds: float
) -> DataFrame:
    file_stats = (
        table.read().groupBy("_metadata.file_path", "_metadata.file_size").count()
    )
    return file_stats.agg(
        lit(layout).alias("layout"),
        lit(seconds).alias("write_seconds"),
        sum_or_zero("count").alias("record_count"),
        count("*").alias("file_count"),
        sum_or_zero("file_size").alias("stored_bytes"),
        (F.max("count") / avg("count")).alias("file_balance"),
    )


def _log_rows_per_outlet(table: ExternalTable, load: Load) -> None:
    log.info("appended to %s in %.2f s", table.name, load.seconds)
    show(f"Rows per outlet in {table.name}", load.records_per_key())
