"""Upsert corrected order lines into a validated order table and maintain its rollup."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide, when

from evenkeel.functions.dates import parse_iso_date
from evenkeel.functions.values import any_of
from evenkeel.operators.grouping import Grouping
from evenkeel.operators.joins import null_safe_semi_join, sparse_join
from evenkeel.operators.key_filter import BlockedBloomFilter
from evenkeel.operators.records import latest_per_key
from evenkeel.operators.sizing import Size, materialize_with_size
from evenkeel.plans.orders.increments import read_batches
from evenkeel.plans.orders.quality import violation_names, order_violation_conditions
from evenkeel.plans.orders.rollup import GROUP
from evenkeel.reporting import reported
from evenkeel.sources import files
from evenkeel.sources.catalog import (
    BucketSpec,
    choose_grouping_task_count,
    read_buckets,
)
from evenkeel.sources.deliveries import Delivery
from evenkeel.sources.merged import MergedTable, needs_compaction
from evenkeel.sources.schemas import ORDERS, require_schema
from evenkeel.sources.snapshots import Part, SnapshotTable
from evenkeel.sources.tables import read_validated_table
from evenkeel.sources.workspace import new_scratch_path, get_scratch_dir

_ORDER_LINE_KEYS = ["order_id", "product"]
_INITIAL_STEP = "initial"

# A subset is not worth writing if the batches may affect more than this fraction of the groups.
_MAX_SUBSET_FRACTION = 0.25

# Keep Bloom filter false positives rare: each pulls the order line's whole group into the subset.
_LINE_FILTER_LOAD = 4


class CorrectedOrders:
    """Manage the ``orders``, ``rollup`` and ``quarantine`` tables under one directory.

    A delivery's valid rows supersede all earlier rows with the same order and product. They are
    appended to the order table, which is compacted only once enough batches accumulate, and only
    the affected groups are re-aggregated. Each table tracks its applied deliveries, so a run
    interrupted between table commits is completed by the next run.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._orders = SnapshotTable(spark, files.join(folder, "orders"))
        self._rollup = SnapshotTable(spark, files.join(folder, "rollup"))
        self._quarantine = SnapshotTable(spark, files.join(folder, "quarantine"))
        self._excerpts: dict[Part, files.ManagedFolder] = {}
        self._resent: dict[tuple[Part, ...], tuple[DataFrame, Size]] = {}

    def exists(self) -> bool:
        return bool(self._rollup.snapshot().parts)

    def apply(self, delivery: DataFrame, batch_no: int | None = None) -> bool:
        """Apply a batch, or the staged orders if ``batch_no`` is ``None``.

        Returns False if the delivery was already applied. Raises ``ValueError`` for an unapplied
        delivery that is older than the last one applied.
        """
        require_schema(delivery.schema, ORDERS, "delivered orders", allow_extra=True)
        self._update_rollup()
        step = _INITIAL_STEP if batch_no is None else str(batch_no)
        applied = self._orders.snapshot().applied
        if step in applied:
            return False
        if applied and _step_sort_key(step) < _step_sort_key(applied[-1]):
            raise ValueError(
                f"delivery {step} comes after the later delivery {applied[-1]}"
            )
        df = delivery.select(lit(batch_no).cast("int").alias("batch_no"), *ORDERS.names)
        is_invalid = any_of(order_violation_conditions().values())
        with reported(f"corrections of delivery {step}"):
            valid_count = self._add_faulty(df, is_invalid, step)
            self._add_orders(df.filter(~is_invalid), step, valid_count)
            self._update_rollup()
            if needs_compaction(self._orders):
                self._orders.replace(self.orders(), None)
        return True

    def apply_all(self, batches: Sequence[Delivery]) -> None:
        """:meth:`apply` the batches in order, prefiltering the stored orders once for all of them.

        Each batch is committed to all three tables before the next. Its groups are read from a
        materialized subset of the stored orders, which is rebuilt if they are compacted mid-run.
        """
        self._update_rollup()
        applied = self._orders.snapshot().applied
        pending = [batch for batch in batches if str(batch.label) not in applied]
        try:
            for index, batch in enumerate(pending):
                with reported(f"corrections of delivery {batch.label}"):
                    self._make_excerpt(pending[index:])
                self.apply(batch.rows, batch.label)
        finally:
            subset_dirs, self._excerpts = self._excerpts, {}
            for subset_dir in subset_dirs.values():
                subset_dir.remove()

    def compact(self) -> None:
        """Rewrite the orders and rollup without superseded rows, so reads are plain scans."""
        self._update_rollup()
        if len(self._orders.snapshot().parts) > 1:
            self._orders.replace(self.orders(), None)
        self._merged_rollup().compact()

    def orders(self) -> DataFrame:
        """Return the current order rows, each with its source ``batch_no``."""
        stored_df = self._orders.read()
        if len(self._orders.snapshot().parts) == 1:
            return stored_df
        return (
            _flag_current_rows(stored_df, *self._resent_lines())
            .filter("in_force")
            .drop("in_force")
        )

    def rollup(self) -> DataFrame:
        """Return one row per outlet, customer and product that has current orders."""
        return self._merged_rollup().read().drop("revision")

    def quarantine(self) -> DataFrame:
        """Return the invalid rows with their ``batch_no`` and ``faults``."""
        return self._quarantine.read()

    def _add_faulty(self, df: DataFrame, is_invalid: Column, step: str) -> int | None:
        """Quarantine invalid rows. Return the valid count, or ``None`` if already quarantined."""
        observation = Observation()
        invalid_df = df.observe(observation, F.count("*").alias("rows")).filter(
            is_invalid
        )
        if not self._quarantine.append(
            invalid_df.withColumn("faults", violation_names()), step
        ):
            return None
        return observation.get["rows"] - self._quarantine.snapshot().parts[-1].rows

    def _add_orders(
        self, valid_df: DataFrame, step: str, row_count: int | None
    ) -> None:
        """Drop exact duplicates from a delivery's valid rows and commit the result.

        A large initial delivery keeps the bucketing used for deduplication, so its rollup needs
        no shuffle. It is written unbucketed if any group is too large for a bucket.
        """
        grouping = Grouping.plan(valid_df, GROUP, row_count)
        deduplicated_df = grouping.apply(valid_df, lambda df: df.distinct())
        if self._orders.snapshot().parts or grouping.hot_hashes:
            self._orders.append(deduplicated_df, step)
        else:
            self._orders.replace(deduplicated_df, step, grouping.buckets)

    def _make_excerpt(self, batches: Sequence[Delivery]) -> None:
        """Materialize the subset of the table's large base part that ``batches`` can affect.

        It covers the batches' own groups and those that currently contain their order lines. The
        Bloom filters may admit extra groups but never partial ones. No stored order is shuffled.
        """
        parts = self._orders.snapshot().parts
        row_count = sum(batch.row_count for batch in batches)
        if len(batches) < 2 or not parts or parts[0] in self._excerpts:
            return
        if row_count > self._rollup.snapshot().rows * _MAX_SUBSET_FRACTION:
            return
        incoming_df = reduce(
            DataFrame.union, (batch.rows.select(*ORDERS.names) for batch in batches)
        )
        line_filter = BlockedBloomFilter.of(
            incoming_df, _ORDER_LINE_KEYS, row_count, _LINE_FILTER_LOAD
        )
        if line_filter is None:
            return
        superseded_df, _ = line_filter.split(self._orders.read())
        affected_groups = incoming_df.select(*GROUP).union(superseded_df.select(*GROUP))
        group_filter = BlockedBloomFilter.of(affected_groups, GROUP, row_count)
        if group_filter is None:
            return
        subset_df, _ = group_filter.split(self._orders.read_parts(parts[:1]))
        subset_dir = files.ManagedFolder(
            self._spark, get_scratch_dir(self._spark), "order-excerpt"
        )
        self._excerpts[parts[0]] = subset_dir
        subset_df.write.parquet(subset_dir.path)

    def _orders_within_reach(self) -> DataFrame:
        """Read the stored orders, using the base part's materialized subset if there is one."""
        base_part, *delta_parts = self._orders.snapshot().parts
        if base_part not in self._excerpts:
            return self._orders.read()
        paths = self._excerpts[base_part].path, *map(
            self._orders.folder_of, delta_parts
        )
        return self._spark.read.schema(base_part.schema).parquet(*paths)

    def _update_rollup(self) -> None:
        """Re-aggregate groups that gained or lost rows in the last delivery, if not yet done."""
        snapshot = self._orders.snapshot()
        if (
            not snapshot.applied
            or snapshot.applied[-1] in self._rollup.snapshot().applied
        ):
            return
        step = snapshot.applied[-1]
        table = self._merged_rollup()
        if len(snapshot.applied) == 1:
            table.create(self._first_totals(), step)
            return
        updated_lines, lookup_size = self._resent_lines()
        stored_df = self._orders_within_reach()
        changed_df = null_safe_semi_join(
            stored_df, self._orders.read_parts(snapshot.parts[-1:]), _ORDER_LINE_KEYS
        )
        affected_df = _flag_current_rows(
            null_safe_semi_join(stored_df, changed_df, GROUP),
            updated_lines,
            lookup_size,
            stored_df,
        )
        table.merge(_rollup_current_rows(affected_df, snapshot.number), step)

    def _first_totals(self) -> DataFrame:
        """Compute the rollup of a single-delivery table, in which every row is current."""
        snapshot = self._orders.snapshot()
        [part] = snapshot.parts

        def compute_totals(df: DataFrame) -> DataFrame:
            return _rollup_current_rows(
                df.withColumn("in_force", lit(True)), snapshot.number
            )

        if part.buckets:
            folder = self._orders.folder_of(part)
            bucket_spec = BucketSpec(part.buckets, GROUP)
            return compute_totals(
                read_buckets(self._spark, folder, part.schema, bucket_spec)
            )
        stored_df = self._orders.read()
        return Grouping.plan(stored_df, GROUP, part.rows).apply(
            stored_df, compute_totals
        )

    def _resent_lines(self) -> tuple[DataFrame, Size]:
        """Return ``last_batch_no`` for each order line received since the last table rewrite."""
        delta_parts = tuple(self._orders.snapshot().parts[1:])
        if delta_parts not in self._resent:
            delta_df = self._orders.read_parts(delta_parts)
            updated_lines = delta_df.groupBy(*_ORDER_LINE_KEYS).agg(
                F.max("batch_no").alias("last_batch_no")
            )
            self._resent = {
                delta_parts: materialize_with_size(updated_lines, "resent-lines")
            }
        return self._resent[delta_parts]

    def _merged_rollup(self) -> MergedTable:
        snapshot = self._orders.snapshot()
        order_buckets = snapshot.parts[0].buckets if snapshot.parts else None
        buckets = order_buckets or choose_grouping_task_count(
            self._spark, snapshot.rows
        )
        return MergedTable(self._rollup, GROUP, _get_latest_totals, buckets)


def order_corrections_load(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Apply pending deliveries to the tables at ``path`` and return the rollup."""
    tables = CorrectedOrders(spark, path or new_scratch_path(spark, "corrected_orders"))
    is_initial_load = not tables.exists()
    if is_initial_load:
        tables.apply(read_validated_table(spark, data_dir, "raw_orders"))
    tables.apply_all(read_batches(spark, data_dir))
    if is_initial_load:
        tables.compact()
    return tables.rollup()


def _step_sort_key(step: str) -> float:
    return float("-inf") if step == _INITIAL_STEP else int(step)


def _flag_current_rows(
    orders: DataFrame,
    updated_lines: DataFrame,
    lookup_size: Size,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add ``in_force``, which is false if a later batch contains the same order and product."""
    last_batch_no = col("last_batch_no")
    joined_df = sparse_join(
        orders,
        updated_lines,
        _ORDER_LINE_KEYS,
        "left",
        lookup_size=lookup_size,
        key_source=key_source,
    )
    is_current = last_batch_no.isNull() | last_batch_no.eqNullSafe(col("batch_no"))
    return joined_df.select(*orders.columns, is_current.alias("in_force"))


def _rollup_current_rows(orders: DataFrame, revision: int) -> DataFrame:
    """Aggregate current rows. A group with none is kept as a tombstone for its stored row."""
    is_current = col("in_force")
    total = F.sum(when(is_current, col("amount")))
    count = count_if(is_current)
    return orders.groupBy(*GROUP).agg(
        total.alias("total_amount"),
        count.alias("order_count"),
        try_divide(total, count).alias("avg_amount"),
        F.min(when(is_current, parse_iso_date("order_date"))).alias("first_date"),
        lit(revision).alias("revision"),
    )


def _get_latest_totals(rollups: DataFrame) -> DataFrame:
    return latest_per_key(rollups, GROUP, ["revision"]).filter(col("order_count") > 0)
