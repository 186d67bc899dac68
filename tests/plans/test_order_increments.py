"""Tests for incremental batch loads, including failure recovery and idempotent reruns."""

import pytest
from pyspark.sql.functions import lit

from evenkeel.plans.orders import daily_totals, increments, new_rows
from evenkeel.plans.orders import sql as expected
from evenkeel.reporting import StepFailed
from evenkeel.settings import overridden
from evenkeel.sources.catalog import ExternalTable
from evenkeel.sources.deliveries import Delivery
from evenkeel.sources.schemas import ORDERS
from evenkeel.sources.snapshots import SnapshotTable
from evenkeel.sources.tables import read_orders, read_table, table_path
from tests.comparing import (
    assert_same_rows,
    parametrize_queries,
    collect_rows,
    count_shuffled_rows,
    get_file_mtimes,
)
from tests.faults import crash_before_commit

INCREMENTAL_ROLLUPS_SQL = (
    f"SELECT * FROM ({expected.ROLLUP_PER_BATCH}) WHERE batch_no IS NOT NULL"
)


@pytest.fixture
def batches(spark, awkward):
    return increments.read_batches(spark, awkward.folder)


@parametrize_queries(
    (increments.order_rollup_merge, expected.MERGED_ROLLUP),
    (increments.order_batches_resume, expected.BATCH_SUMMARY),
    (daily_totals.daily_totals_restate, expected.RESTATED_DAILY_TOTALS),
    (new_rows.order_batches_new_rows, expected.NEW_AND_CHANGED_ROWS),
)
def test_query_matches_reference_sql(spark, tables, query, sql):
    tables.assert_matches(query(spark, tables.folder), sql)


def test_incremental_append_uses_one_timestamp_per_batch(spark, tables):
    result = increments.order_rollup_incremental_append(spark, tables.folder)
    tables.assert_matches(result.drop("processed_timestamp"), expected.ROLLUP_PER_BATCH)
    timestamps = set(collect_rows(result.select("batch_no", "processed_timestamp")))
    assert len(dict(timestamps)) == len(timestamps) and all(dict(timestamps).values())


def test_append_returns_cumulative_counts_and_rejects_schema_mismatch(
    spark, awkward, batches
):
    table = ExternalTable.fresh(spark, "rollup")
    totals = awkward.rows(
        f"SELECT target_records FROM ({expected.BATCH_SUMMARY}) ORDER BY 1"
    )
    assert increments.append_batches(batches, table) == [total for (total,) in totals]
    extra_column_batch = Delivery(11, 1, batches[0].rows.withColumn("note", lit("")))
    with pytest.raises(StepFailed, match="note is not declared"):
        increments.append_batches([extra_column_batch], table)
    with pytest.raises(StepFailed, match="batch_no is missing"):
        increments.append_batches(batches, table, keep_batch_no=False)
    assert (table.read().count(),) == totals[-1]


def test_uncommitted_batch_is_reloaded_without_duplicates(
    spark, awkward, batches, tmp_path
):
    def run_load():
        return increments.load_batches(batches, SnapshotTable(spark, str(tmp_path)))

    with crash_before_commit(number=2), pytest.raises(StepFailed):
        run_load()
    assert run_load() == [0, 10]
    mtimes_before = get_file_mtimes(tmp_path)
    assert run_load() == [] and get_file_mtimes(tmp_path) == mtimes_before
    awkward.assert_matches(
        SnapshotTable(spark, str(tmp_path)).read(), INCREMENTAL_ROLLUPS_SQL
    )


def test_batch_merge_is_idempotent_and_atomic(spark, awkward, batches, tmp_path):
    target = increments.CurrentRollup(spark, str(tmp_path), buckets=2)
    assert target.load(read_orders(spark, awkward.folder))
    assert target.merge(batches[0])
    rows_before = collect_rows(target.read())
    with crash_before_commit(), pytest.raises(StepFailed):
        target.merge(batches[1])

    reopened = increments.CurrentRollup(spark, str(tmp_path))
    assert_same_rows(reopened.read(), rows_before)
    assert not reopened.load(read_orders(spark, awkward.folder))
    assert [reopened.merge(batch) for batch in batches] == [False, True, True]
    awkward.assert_matches(reopened.read(), expected.MERGED_ROLLUP)


def test_merge_updates_existing_rollup_without_order_history(spark, awkward, tmp_path):
    target_path = f"{tmp_path}/rollup"
    batches_dir = str(tmp_path)
    increments.CurrentRollup(spark, target_path, buckets=2).load(
        read_orders(spark, awkward.folder)
    )
    batches_df = read_table(spark, awkward.folder, "order_batches")
    batches_df.write.parquet(table_path(batches_dir, "order_batches"))
    merged = increments.merge_new_batches(spark, batches_dir, target_path)
    awkward.assert_matches(merged.read(), expected.MERGED_ROLLUP)


def test_merged_rollup_buckets_stay_within_aggregation_row_limit(
    spark, sample, tmp_path
):
    with overridden(spark, {"spark.evenkeel.aggregation.rows": 1000}):
        merged = increments.merge_new_batches(spark, sample.folder, str(tmp_path))
        merged.compact()
    rows_per_file = merged.read().groupBy("_metadata.file_path").count()
    assert max(row_count for _, row_count in rows_per_file.collect()) <= 1000
    sample.assert_matches(merged.read(), expected.MERGED_ROLLUP)


def test_change_detection_shuffles_history_once(spark, as_if_large):
    history = spark.range(50_000).selectExpr(
        "'web'", "'K'", "id", "1D", "'P'", "'2025-01-01'"
    )
    history = history.toDF(*ORDERS.names)
    batch = history.filter("order_id < 10").withColumns(
        {"amount": lit(2.0), "batch_no": lit(1)}
    )

    def detect_changes():
        changes = new_rows.find_new_and_changed_rows(history, batch)
        assert [row.change_kind for row in changes.collect()] == ["changed"] * 10

    assert 50_000 < count_shuffled_rows(spark, detect_changes) < 60_000


def test_restate_is_idempotent_and_skips_unaffected_partitions(
    spark, awkward, tmp_path
):
    totals = daily_totals.DailyTotals(spark, str(tmp_path))
    totals.load(read_orders(spark, awkward.folder))
    unaffected = tmp_path / "order_day=2025-01-05"
    affected = tmp_path / "order_day=2025-01-02"
    mtimes_before = {
        partition: get_file_mtimes(partition) for partition in (unaffected, affected)
    }
    for _ in range(2):
        totals.restate(read_table(spark, awkward.folder, "order_batches"), "late")
        awkward.assert_matches(totals.read(), expected.RESTATED_DAILY_TOTALS)
    assert get_file_mtimes(unaffected) == mtimes_before[unaffected] != {}
    assert get_file_mtimes(affected).keys().isdisjoint(mtimes_before[affected])
