"""Tests for appending to and compacting a table partitioned by outlet."""

import shutil

import pyarrow.parquet as pq
import pytest

from evenkeel.plans.orders.compaction import order_table_compaction, orders_by_outlet
from evenkeel.plans.orders.sql import COMPACTED_OUTLET_FILES
from evenkeel.plans.sql_parts import ALL_ORDERS
from evenkeel.sources.schemas import ORDERS, SchemaMismatch
from tests.awkward_tables import to_arrow_table
from tests.comparing import assert_same_rows, get_file_mtimes
from tests.faults import SimulatedCrash, crash_before_commit

ROWS = [("hot", "K1", 1, 1.0, "P1", "2025-01-01")] * 56 + [
    ("rare", "K2", 2, None, "P2", None)
]


@pytest.fixture
def orders(spark):
    return spark.createDataFrame(to_arrow_table(ROWS, ORDERS))


def file_rows(path):
    return sorted(
        pq.read_metadata(file).num_rows for file in get_file_mtimes(path, "*.parquet")
    )


def test_compaction_writes_expected_files_and_preserves_rows(spark, tables, tmp_path):
    report = order_table_compaction(spark, tables.folder, str(tmp_path))
    tables.assert_matches(report, COMPACTED_OUTLET_FILES)
    assert len(file_rows(tmp_path)) == sum(row.file_count for row in report.collect())
    columns = (
        "* EXCLUDE (batch_no) REPLACE (nullif(partition_key, '') AS partition_key)"
    )
    compacted_df = orders_by_outlet(spark, str(tmp_path)).read()
    tables.assert_matches(compacted_df, f"SELECT {columns} FROM {ALL_ORDERS}")


def test_compaction_splits_duplicates_evenly_and_skips_right_sized_files(
    spark, orders, tmp_path
):
    table = orders_by_outlet(spark, str(tmp_path))
    table.append(orders, "monday")
    mtimes_before = get_file_mtimes(tmp_path / "partition_key=rare")
    assert table.compact(5) == 1
    assert file_rows(tmp_path / "partition_key=hot") == [5] * 10 + [6]
    assert get_file_mtimes(tmp_path / "partition_key=rare") == mtimes_before
    assert table.compact(5) == 0
    assert_same_rows(spark.read.parquet(str(tmp_path)).select(*ORDERS.names), ROWS)


@pytest.mark.parametrize("mark", [1, 2])
def test_append_is_idempotent_after_crash(spark, orders, tmp_path, mark):
    with crash_before_commit(mark), pytest.raises(SimulatedCrash):
        orders_by_outlet(spark, str(tmp_path)).append(orders, "day 1/2")
    table = orders_by_outlet(spark, str(tmp_path))
    table.append(orders, "day 1/2")
    assert not table.append(orders, "day 1/2")
    assert_same_rows(table.read(), ROWS)


def test_recovers_partition_lost_during_interrupted_compaction(spark, orders, tmp_path):
    table = orders_by_outlet(spark, str(tmp_path))
    table.append(orders, "monday")
    with crash_before_commit(2), pytest.raises(SimulatedCrash):
        table.compact(5)
    shutil.rmtree(tmp_path / "partition_key=hot")
    table.append(orders, "tuesday")
    table.compact(50)
    assert_same_rows(table.read(), ROWS * 2)
    assert file_rows(tmp_path / "partition_key=hot") == [56, 56]


def test_compaction_rejects_columns_not_in_schema(spark, orders, tmp_path):
    path = str(tmp_path / "orders")
    orders.selectExpr("*", "1 AS note").write.parquet(path, partitionBy="partition_key")
    with pytest.raises(SchemaMismatch, match="note"):
        orders_by_outlet(spark, path).compact(5)
