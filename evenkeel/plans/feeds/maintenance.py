"""Incremental dimension loading shared by the product and customer feeds."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    expr,
    isnotnull,
    isnull,
    xxhash64,
)

from evenkeel.operators.dimensions import DELIVERED_ON, RECORD_ID, Dimension
from evenkeel.operators.records import latest_per_key
from evenkeel.reporting import log, reported
from evenkeel.sources.catalog import choose_grouping_task_count
from evenkeel.sources.deliveries import split_deliveries
from evenkeel.sources.merged import MergedTable
from evenkeel.sources.snapshots import SnapshotTable


class _Step(NamedTuple):
    """Metadata for one commit: delivery date, record id high-water mark and checksum of the ids."""

    day: str
    last_id: int
    checksum: int

    @classmethod
    def parse(cls, label: str) -> _Step:
        day, last_id, checksum = label.split()
        return cls(day, int(last_id), int(checksum))

    @property
    def label(self) -> str:
        return " ".join(map(str, self))


def get_latest_records(feed: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return ``key`` and ``columns`` from the latest feed record for each non-null key."""
    order_cols = [DELIVERED_ON, RECORD_ID]
    records = feed.filter(isnotnull(key)).select(key, *columns, *order_cols)
    return latest_per_key(records, [key], order_cols).drop(*order_cols)


def apply_deliveries(
    records: DataFrame, dimension: Dimension, path: str, *, compact: bool = False
) -> DataFrame:
    """Merge the deliveries in ``records``, oldest first, into the table at ``path`` and return it.

    Each delivery is committed separately and already applied records are skipped, so it is safe to
    rerun on a growing feed or after a failure. Late-arriving files for an applied date are merged
    too. Records that cannot be applied correctly raise an error and are never silently dropped.

    Args:
        compact: Compact the table afterwards so that reads are plain scans. A new table is always
            compacted; an existing one is otherwise compacted once enough updates accumulate.
    """
    spark = records.sparkSession
    snapshot_table = SnapshotTable(spark, path)
    applied_steps = sorted(map(_Step.parse, snapshot_table.snapshot().applied))
    new_records, replayed_steps = (
        _unseen(records, applied_steps) if applied_steps else (records, set())
    )
    changes = dimension.changes(new_records)
    deliveries = split_deliveries(changes, DELIVERED_ON)
    if not (applied_steps or deliveries):
        return dimension.resolve(changes)

    steps_by_day = {step.day: step for step in _collect_steps(new_records)}
    num_buckets = choose_grouping_task_count(
        spark, sum(delivery.row_count for delivery in deliveries)
    )
    table = MergedTable(
        snapshot_table, (dimension.key,), dimension.resolve, num_buckets
    )
    for delivery in deliveries:
        day = str(delivery.label)
        with reported(f"delivery of {day} to {path}"):
            if (
                applied_steps
                and day <= applied_steps[-1].day
                and not dimension.takes_late_deliveries
            ):
                if day < applied_steps[-1].day:
                    raise ValueError(
                        f"the later delivery of {applied_steps[-1].day} was applied already"
                    )
                if not replayed_steps.issuperset(
                    step for step in applied_steps if step.day == day
                ):
                    raise ValueError(
                        "a further file of a day must come with the earlier ones"
                    )
                _require_disjoint_keys(
                    delivery.rows, records, applied_steps[-1], dimension.key
                )
            table.merge(delivery.rows, steps_by_day[day].label)
        log.info("delivery of %s: %d keys updated or inserted", day, delivery.row_count)
    if compact or not applied_steps:
        table.compact()
    return table.read()


def _day() -> Column:
    return col(DELIVERED_ON).cast("string")


def _collect_steps(records: DataFrame, *group_cols: str) -> set[_Step]:
    agg_exprs = F.max(RECORD_ID), bit_xor(xxhash64(RECORD_ID))
    step_stats = records.groupBy(_day(), *group_cols).agg(*agg_exprs).drop(*group_cols)
    return {_Step(*row) for row in step_stats.collect()}


def _unseen(
    records: DataFrame, applied_steps: list[_Step]
) -> tuple[DataFrame, set[_Step]]:
    """Return the unprocessed records and the applied steps that the input replays in full."""
    id_ranges = [
        (
            step.day,
            previous.last_id if previous and previous.day == step.day else None,
            step.last_id,
        )
        for previous, step in zip([None, *applied_steps], applied_steps)
    ]
    ranges_df = records.sparkSession.createDataFrame(
        id_ranges, "_day string, _after long, _last long"
    )
    in_range = expr(
        f"{RECORD_ID} <= _last AND ({RECORD_ID} > _after OR _after IS NULL)"
    )
    joined_df = records.join(
        broadcast(ranges_df), (_day() == col("_day")) & in_range, "left"
    )
    replayed_steps = _collect_steps(joined_df.filter(isnotnull("_last")), "_last")
    if mismatched_steps := replayed_steps.difference(applied_steps):
        raise ValueError(
            f"the early records of {min(mismatched_steps).day} differ from those applied"
        )
    return joined_df.filter(isnull("_last")).select(*records.columns), replayed_steps


def _require_disjoint_keys(
    changes: DataFrame, records: DataFrame, last_step: _Step, key: str
) -> None:
    """Raise if a key was already applied that day, as SCD Type 2 history cannot retract records."""
    applied_records = records.filter(
        (_day() == last_step.day) & (col(RECORD_ID) <= last_step.last_id)
    )
    if conflict := changes.join(applied_records.select(key).distinct(), key).first():
        raise ValueError(
            f"{conflict[key]} was applied for this day already; build the history anew"
        )
