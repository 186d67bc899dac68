"""Run the order load end to end."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from evenkeel.operators.grouping import Grouping
from evenkeel.plans.orders import increments, loads
from evenkeel.plans.orders.rollup import (
    GROUP,
    order_id_pages,
    rollup,
    summarize_rollups,
)
from evenkeel.reporting import StepFailed, log, reported
from evenkeel.sources import files
from evenkeel.sources.catalog import ExternalTable, unique_name
from evenkeel.sources.tables import read_validated_table
from evenkeel.sources.workspace import new_scratch_path


@dataclass(frozen=True)
class OrderLoadRun:
    """The result of an order load: its two rollup tables and any stage failures."""

    partitioned: ExternalTable
    balanced: ExternalTable
    failures: list[StepFailed]

    def require_complete(self) -> None:
        if self.failures:
            raise ExceptionGroup("the order load is incomplete", self.failures)

    def summary(self) -> DataFrame:
        """Read back the written tables and summarize them by ``target`` and outlet."""
        targets = {
            "partitioned": loads.read_partitioned(self.partitioned),
            "balanced": self.balanced.read(),
        }
        labelled_dfs = [
            df.withColumn("target", lit(name)) for name, df in targets.items()
        ]
        combined_df = reduce(DataFrame.unionByName, labelled_dfs)
        return summarize_rollups(combined_df, "target", "partition_key")


def run_order_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    name_prefix: str = "orders",
    hot_keys: Collection[str] = (),
    run_time: datetime | None = None,
) -> OrderLoadRun:
    """Stage the orders, run the three rollups and append the incremental batches.

    The tables ``<name_prefix>_target``, ``_partitioned`` and ``_balanced`` are stored under
    ``output_dir``. The stages are independent, so a failed stage is reported and the rest still
    run. The staging view is always dropped, even on failure.
    """
    run_time = run_time or datetime.now(timezone.utc)
    target, partitioned, balanced = (
        ExternalTable(spark, f"{name_prefix}_{suffix}", files.join(output_dir, suffix))
        for suffix in ("target", "partitioned", "balanced")
    )

    def append_incremental_batches() -> None:
        with reported("reading the later batches"):
            batches = increments.read_batches(spark, data_dir)
        increments.append_batches(
            batches, balanced, run_time=run_time, keep_batch_no=False
        )

    staged_df = read_validated_table(spark, data_dir, "raw_orders")
    with loads.staged_view(staged_df, f"{name_prefix}_staged") as view:
        target.create(loads.TIMESTAMPED_ORDERS)
        orders = spark.table(view)
        row_count = orders.count()
        log.info("staged %d orders as %s", row_count, view)
        grouping = _plan_shared_grouping(orders, row_count)
        failures = _run_stages(
            lambda: _count_list_rollup(orders, grouping),
            lambda: loads.append_partitioned(orders, partitioned, run_time, grouping),
            lambda: loads.append_balanced(
                orders, balanced, hot_keys, run_time, grouping
            ),
            append_incremental_batches,
        )
    return OrderLoadRun(partitioned, balanced, failures)


def order_load_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full order load into new tables and return a summary per table and outlet."""
    output_dir = new_scratch_path(spark, "order_load")
    run = run_order_load(spark, data_dir, output_dir, name_prefix=unique_name("orders"))
    run.require_complete()
    return run.summary()


def _plan_shared_grouping(orders: DataFrame, row_count: int) -> Grouping | None:
    """Plan one grouping for all three rollups.

    Returns ``None`` on failure, so each rollup plans its own and reports its own outcome.
    """
    try:
        with reported("planning the rollups"):
            return Grouping.plan(orders, GROUP, row_count)
    except StepFailed:
        return None


def _count_list_rollup(orders: DataFrame, grouping: Grouping | None = None) -> None:
    """Compute all order ID lists without storing them, paginated so no group is too large."""
    with reported("rollup with order lists"):
        order_id_pages(orders, grouping=grouping).write.save(
            format="noop", mode="append"
        )
        row_count = rollup(orders, grouping=grouping).count()
    log.info("the rollup with order lists has %d rows", row_count)


def _run_stages(*stages: Callable[[], object]) -> list[StepFailed]:
    failures = []
    for stage in stages:
        try:
            stage()
        except StepFailed as failure:
            failures.append(failure)
    return failures
