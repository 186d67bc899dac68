"""The order rollup: one row per outlet, customer and product."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, isnotnull, lit, size

from evenkeel.functions.dates import parse_iso_date
from evenkeel.functions.salts import task_salt
from evenkeel.operators import measures, windows
from evenkeel.operators.aggregation import (
    aggregate,
    sorted_aggregate,
    split_by_hot_keys,
)
from evenkeel.operators.grouping import Grouping
from evenkeel.reporting import log, reported, show
from evenkeel.sources.catalog import BucketSpec
from evenkeel.sources.parquet import repartition_groups_by_folder
from evenkeel.sources.tables import read_validated_table, read_orders
from evenkeel.sources.workspace import materialize

GROUP = ("partition_key", "customer_id", "product")


def rollup(
    orders: DataFrame,
    hot_keys: Collection[str] = (),
    salts: int = 10,
    *,
    row_count: int | None = None,
    grouping: Grouping | None = None,
) -> DataFrame:
    """Compute ``total_amount``, ``order_count``, ``avg_amount`` and ``first_date`` per group.

    The shuffle uses the full grouping key, so customer and product spread a hot outlet across all
    partitions, and map-side aggregation reduces a hot group to one row per task. The partition
    count scales with the number of orders, which are counted unless ``row_count`` is given. Several
    rollups of the same orders can share one ``grouping``, planned on ``GROUP``.

    Rows with ``hot_keys`` are salted and pre-aggregated in ``salts`` subgroups. This shuffles them
    twice, and only helps if even one row per task is too many for a group. The result is the same.
    """
    partials = _to_single_order_rollups(orders)
    if hot_keys:
        hot, regular = split_by_hot_keys(partials, "partition_key", hot_keys)
        preaggregated = aggregate(
            hot.withColumn("salt", task_salt(salts)), [*GROUP, "salt"], _merged()
        )
        partials = regular.union(preaggregated.select(*regular.columns))
    return (grouping or Grouping.plan(orders, GROUP, row_count)).apply(
        partials, merge_rollups
    )


def rollup_by_outlet(orders: DataFrame, grouping: Grouping | None = None) -> DataFrame:
    """Compute :func:`rollup` so that a write partitioned by outlet needs no additional shuffle."""
    grouping = grouping or Grouping.plan(orders, GROUP)
    partials = _to_single_order_rollups(orders)
    if grouping.hot_hashes:
        hot, regular = grouping.split(partials)
        partials = regular.union(merge_rollups(hot).select(*regular.columns))
    repartitioned = repartition_groups_by_folder(
        partials, "partition_key", GROUP, grouping.row_count, task="_task"
    )
    return aggregate(repartitioned, ["_task", *GROUP], _merged()).drop("_task")


def merge_rollups(rollups: DataFrame, **extra: Column) -> DataFrame:
    """Merge partial rollups into one row per group, appending any ``extra`` aggregate columns."""
    return aggregate(rollups, GROUP, _merged() | extra)


def summarize_rollups(rollups: DataFrame, *group_columns: str) -> DataFrame:
    """Return the rollup row count, order count and total amount, grouped by ``group_columns``."""
    return rollups.groupBy(*group_columns).agg(
        F.count("*").alias("record_count"),
        F.sum("order_count").alias("order_count"),
        F.sum("total_amount").alias("total_amount"),
    )


def stamped(df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Add a ``processed_timestamp`` column set to ``run_time``, defaulting to the current time."""
    return df.withColumn(
        "processed_timestamp", lit(run_time or datetime.now(timezone.utc))
    )


def rollup_with_lists(orders: DataFrame) -> DataFrame:
    """Compute the rollup with each group's sorted order ids, duplicates included, in ``order_list``.

    Each list must fit in a single row. Use :func:`order_id_pages` for larger groups.
    """
    aggregations = _merged() | {"order_list": measures.sorted_list("order_id")}
    return sorted_aggregate(
        _to_single_order_rollups(orders, "order_id"), GROUP, aggregations
    )


def order_id_pages(
    orders: DataFrame,
    page_size: int = 10_000,
    *,
    from_parquet: bool = False,
    grouping: Grouping | None = None,
) -> DataFrame:
    """Paginate each group's order ids in ascending order, with at most ``page_size`` per page.

    Concatenating a group's pages by ``page_no`` gives its full list. No row or task ever holds
    more than a page or a slice of it, so this works for groups of any size. For ``from_parquet``
    see :func:`~evenkeel.operators.windows.with_windows`, and for ``grouping`` see :func:`rollup`.
    """
    grouping = grouping or Grouping.plan(orders, GROUP)
    order_ids = orders.filter(isnotnull("order_id")).select(*GROUP, "order_id")
    page_keys = (*GROUP, "page_no")
    page_grouping = Grouping()
    is_balanced = grouping.buckets is not None and not grouping.hot_hashes
    if is_balanced:
        # The same task numbers and paginates a group. It sorts twice, so halve the rows per task.
        order_ids = BucketSpec(2 * grouping.buckets.count, GROUP).distribute(order_ids)
    elif grouping.buckets:
        # Page size is bounded, so there is no need to number the rows just to sample for skew.
        page_grouping = Grouping(BucketSpec(grouping.buckets.count, page_keys))
    window_columns = {"row_no": windows.row_number()}
    numbered = windows.with_windows(
        order_ids,
        GROUP,
        ["order_id"],
        window_columns,
        split_hot_groups=not is_balanced,
        from_parquet=from_parquet,
    )
    paginated = numbered.withColumn("page_no", ceil(col("row_no") / page_size))
    aggregations = {"order_list": measures.sorted_list("order_id")}
    return sorted_aggregate(paginated, page_keys, aggregations, page_grouping)


def report_rollup_with_lists(
    orders: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Materialize :func:`rollup_with_lists`, then log a preview and the row count."""
    with reported("rollup with order lists"):
        result = materialize(
            stamped(rollup_with_lists(orders), run_time), "rollup-with-lists"
        )
        show("Rollup with order lists", result)
        log.info("the rollup with order lists has %d rows", result.count())
    return result


def order_rollup_with_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the staged orders, keeping order ids so totals can be traced to their orders."""
    return report_rollup_with_lists(read_validated_table(spark, data_dir, "raw_orders"))


def order_rollup_with_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the orders with sets of order ids, which are deduplicated before the shuffle."""
    aggregations = {
        "total_amount": measures.total("amount"),
        "order_count": measures.count(),
        "order_set": measures.sorted_set("order_id"),
    }
    rollups = sorted_aggregate(read_orders(spark, data_dir), GROUP, aggregations)
    return rollups.withColumn("distinct_orders", size("order_set").cast("long"))


def order_list_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every group's order ids in pages of 100, for groups too large for a single list."""
    return order_id_pages(
        read_orders(spark, data_dir), page_size=100, from_parquet=True
    )


def _to_single_order_rollups(orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert each order to a partial rollup, so orders and rollups share the same merge logic."""
    return orders.select(
        *GROUP,
        col("amount").alias("total_amount"),
        lit(1).cast("long").alias("order_count"),
        parse_iso_date("order_date").alias("first_date"),
        *extra_columns,
    )


def _merged() -> dict[str, Column]:
    total = F.sum("total_amount")
    count = F.sum("order_count")
    return {
        "total_amount": total,
        "order_count": count,
        "avg_amount": total / count,
        "first_date": F.min("first_date"),
    }
