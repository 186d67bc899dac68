"""Tests for external tables, idempotent snapshot tables and tables that merge updates by key."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from evenkeel import settings
from evenkeel.sources.catalog import ExternalTable, unique_name
from evenkeel.sources.merged import MergedTable
from evenkeel.sources.schemas import SchemaMismatch
from evenkeel.sources.snapshots import SnapshotTable
from tests.comparing import assert_same_rows, get_physical_plan, get_file_mtimes
from tests.faults import SimulatedCrash, crash_before_commit, inject_task_failures


def ones(spark, start, end):
    return spark.range(start, end, numPartitions=1).selectExpr("id", "1L AS total")


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotTable(spark, str(tmp_path))


@pytest.fixture
def merged(store):
    def sum_totals_by_id(df):
        return df.groupBy("id").agg(F.sum("total").alias("total"))

    return MergedTable(store, ("id",), sum_totals_by_id, first_buckets=2)


def test_external_table_appends_by_column_name_without_casting(spark, tmp_path):
    table = ExternalTable(spark, unique_name("pairs"), str(tmp_path / "it's a table"))
    table.append(spark.sql("SELECT 1 AS a, 2 AS b"))
    table.append(spark.sql("SELECT 4 AS b, 3 AS a"))
    with pytest.raises(SchemaMismatch, match="b is bigint, not int"):
        table.append(spark.sql("SELECT 5 AS a, 6L AS b"))
    assert_same_rows(spark.sql(f"SELECT a, b FROM {table.name}"), [(1, 2), (3, 4)])


def test_task_retries_do_not_duplicate_or_double_count_rows(spark):
    table = ExternalTable.fresh(spark, "numbers")
    df = spark.range(100, numPartitions=4)
    assert table.append(inject_task_failures(df)).rows == 100
    assert_same_rows(table.read(), df)


def test_snapshot_append_is_idempotent_and_atomic(spark, store):
    with pytest.raises(FileNotFoundError):
        store.read()
    assert store.append(spark.range(2), "first")
    with crash_before_commit(), pytest.raises(SimulatedCrash):
        store.append(spark.range(2, 4), "second")
    assert_same_rows(store.read(), spark.range(2))
    assert [store.append(spark.range(2, 4), step) for step in ("first", "second")] == [
        False,
        True,
    ]
    assert_same_rows(store.read(), spark.range(4))


def test_writer_deletes_only_its_own_superseded_directories(spark, store, tmp_path):
    SnapshotTable(spark, str(tmp_path)).replace(spark.range(1), "earlier run")
    mtimes_before = get_file_mtimes(tmp_path)
    for step in range(2, 8):
        previous_df = store.read()
        store.replace(spark.range(step), str(step))
        assert previous_df.count() == step - 1
    assert len(list(tmp_path.glob("v*"))) == 4
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_small_batch_merge_does_not_rewrite_or_shuffle_table(spark, merged, tmp_path):
    merged.merge(ones(spark, 0, 100), "load")
    mtimes_before = get_file_mtimes(tmp_path)
    merged.merge(ones(spark, 99, 101), "batch")
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    assert [part.rows for part in merged.store.snapshot().parts] == [100, 2]
    assert get_physical_plan(merged.read()).count("Exchange") == 1

    expected_rows = [(row_id, 2 if row_id == 99 else 1) for row_id in range(101)]
    assert_same_rows(merged.read(), expected_rows)
    merged.compact()
    assert "Aggregate" not in get_physical_plan(merged.read())
    assert_same_rows(merged.read(), expected_rows)


def test_merge_rebuckets_table_that_exceeds_bucket_capacity(spark, merged):
    with settings.overridden(spark, {settings.ROWS_PER_BUCKET.key: 50}):
        merged.merge(ones(spark, 0, 100), "load")
        merged.merge(ones(spark, 0, 400), "batch")
    [part] = merged.store.snapshot().parts
    assert part.buckets == 10
    assert_same_rows(
        merged.read(), [(row_id, 1 + (row_id < 100)) for row_id in range(400)]
    )


def test_concurrent_commit_of_same_version_is_rejected(spark, store, tmp_path):
    other_writer = SnapshotTable(spark, str(tmp_path))
    with mock.patch.object(
        other_writer, "snapshot", return_value=other_writer.snapshot()
    ):
        store.append(spark.range(2), "first")
        with pytest.raises(RuntimeError, match="another writer"):
            other_writer.append(spark.range(5), "rival")
    assert_same_rows(store.read(), spark.range(2))
    [first_version_dir] = tmp_path.glob("v*")
    other_writer.replace(spark.range(3), "second")
    assert store.expired() == [f"file:{first_version_dir}"]
