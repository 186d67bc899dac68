"""Load incremental order batches into a rollup table by append or upsert."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from evenkeel.plans.orders.rollup import (
    GROUP,
    merge_rollups,
    rollup,
    stamped,
    summarize_rollups,
)
from evenkeel.reporting import log, reported
from evenkeel.sources.catalog import ExternalTable, choose_grouping_task_count
from evenkeel.sources.deliveries import Delivery, split_deliveries
from evenkeel.sources.merged import MergedTable
from evenkeel.sources.schemas import ORDER_BATCHES, require_schema
from evenkeel.sources.snapshots import SnapshotTable
from evenkeel.sources.tables import read_validated_table
from evenkeel.sources.workspace import new_scratch_path


def read_batches(spark: SparkSession, data_dir: str) -> list[Delivery]:
    """Read the incremental batches in ascending ``batch_no`` order."""
    return split_deliveries(
        read_validated_table(spark, data_dir, "order_batches"), "batch_no"
    )


def append_batches(
    batches: Iterable[Delivery],
    table: ExternalTable,
    hot_keys: Collection[str] = (),
    run_time: datetime | None = None,
    *,
    keep_batch_no: bool = True,
) -> list[int]:
    """Append each batch's rollup without merging, and return the table's row count after each.

    Not idempotent: use :func:`load_batches` to skip batches that were already loaded.
    """
    row_counts = []
    for batch in batches:
        with reported(f"append of batch {batch.label}"):
            require_schema(batch.rows.schema, ORDER_BATCHES, f"batch {batch.label}")
            rollup_df = stamped(
                rollup(batch.rows, hot_keys, row_count=batch.row_count), run_time
            )
            append_result = table.append(
                _with_batch_no(rollup_df, batch.label) if keep_batch_no else rollup_df
            )
            row_counts.append(
                row_counts[-1] + append_result.rows
                if row_counts
                else table.read().count()
            )
        log.info(
            "%s holds %d rows after batch %s", table.name, row_counts[-1], batch.label
        )
    return row_counts


def load_batches(
    batches: Sequence[Delivery], table: SnapshotTable, max_batches: int | None = None
) -> list[int]:
    """Append the rollup of each pending batch and return the batch numbers loaded.

    A batch's rows and number are committed atomically. After an interruption at any point, the
    next run therefore skips committed batches and rewrites a partially written one.

    Args:
        max_batches: Maximum number of batches to load. The rest are left for a later run.
    """
    applied = table.snapshot().applied
    pending = [batch for batch in batches if str(batch.label) not in applied][
        :max_batches
    ]
    for batch in pending:
        with reported(f"load of batch {batch.label}"):
            rollup_df = rollup(batch.rows, row_count=batch.row_count)
            table.append(_with_batch_no(rollup_df, batch.label), str(batch.label))
    log.info("loaded %d batches; %d were finished before", len(pending), len(applied))
    return [batch.label for batch in pending]


class CurrentRollup:
    """A rollup table with one row per group, including the ``last_batch_no`` that updated it."""

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self._table = MergedTable(
            SnapshotTable(spark, path), GROUP, self._resolve, buckets
        )

    def exists(self) -> bool:
        return bool(self._table.store.snapshot().parts)

    def load(self, orders: DataFrame) -> bool:
        """Create the table from the staged orders. If it exists, do nothing and return False."""
        return self._table.create(self._changes(rollup(orders), None), "initial")

    def merge(self, batch: Delivery) -> bool:
        """Upsert the batch's groups. If it was already merged, do nothing and return False."""
        with reported(f"merge of batch {batch.label}"):
            totals = rollup(batch.rows, row_count=batch.row_count)
            return self._table.merge(
                self._changes(totals, batch.label), str(batch.label)
            )

    def compact(self) -> None:
        self._table.compact()

    def read(self) -> DataFrame:
        return self._table.read()

    @staticmethod
    def _changes(totals: DataFrame, batch_no: int | None) -> DataFrame:
        return totals.withColumn("last_batch_no", lit(batch_no).cast("int"))

    @staticmethod
    def _resolve(df: DataFrame) -> DataFrame:
        return merge_rollups(df, last_batch_no=F.max("last_batch_no"))


def merge_new_batches(spark: SparkSession, data_dir: str, path: str) -> CurrentRollup:
    """Merge pending batches into the table at ``path``, creating it if it does not exist."""
    target = CurrentRollup(spark, path)
    if not target.exists():
        orders = read_validated_table(spark, data_dir, "raw_orders")
        target = CurrentRollup(
            spark, path, choose_grouping_task_count(spark, orders.count())
        )
        target.load(orders)
    for batch in read_batches(spark, data_dir):
        target.merge(batch)
    return target


def order_rollup_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged orders' rollup, then append the rollup of each incremental batch."""
    table = ExternalTable.fresh(spark, "rollup_by_batch")
    initial_rollup = stamped(
        rollup(read_validated_table(spark, data_dir, "raw_orders"))
    )
    table.append(_with_batch_no(initial_rollup, None))
    append_batches(read_batches(spark, data_dir), table)
    return table.read()


def order_rollup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged orders' rollup, then merge incremental batches into one row per group."""
    target = merge_new_batches(
        spark, data_dir, new_scratch_path(spark, "rollup_current")
    )
    target.compact()
    return target.read()


def order_batches_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load half of the batches, resume, rerun, and summarize the stored rows per batch."""
    orders = read_validated_table(spark, data_dir, "order_batches")
    batches = split_deliveries(orders, "batch_no")
    path = new_scratch_path(spark, "rollup_resumable")
    for max_batches in (len(batches) // 2, None, None):
        load_batches(batches, SnapshotTable(spark, path), max_batches)
    empty_df = _with_batch_no(rollup(orders.limit(0)), None)
    batch_summary = summarize_rollups(
        SnapshotTable(spark, path).read(if_absent=empty_df), "batch_no"
    )
    # An unpartitioned window is safe here: one row per batch fits in a single task.
    cumulative_window = Window.orderBy("batch_no")
    return batch_summary.withColumn(
        "target_records", F.sum("record_count").over(cumulative_window)
    )


def _with_batch_no(df: DataFrame, batch_no: int | None) -> DataFrame:
    return df.select(lit(batch_no).cast("int").alias("batch_no"), "*")
