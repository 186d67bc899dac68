"""Tests for aggregating staged orders and loading them into tables."""

from datetime import date, datetime, timezone
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from evenkeel.plans.orders import full_run, loads, rollup
from evenkeel.plans.orders import sql as expected
from evenkeel.reporting import StepFailed
from evenkeel.settings import ROWS_PER_AGGREGATION, overridden
from evenkeel.sources.catalog import ExternalTable, unique_name
from evenkeel.sources.samples import generate_sample_orders
from evenkeel.sources.schemas import ORDER_BATCHES, ORDERS
from evenkeel.sources.tables import read_orders, table_path
from tests.comparing import (
    Tables,
    assert_same_rows,
    get_physical_plan,
    parametrize_queries,
    collect_rows,
    count_shuffled_rows,
    collect_stage_metrics,
    get_file_mtimes,
)

RUN_TIME = datetime(2025, 4, 1, 6, 30, tzinfo=timezone.utc)


@pytest.fixture
def table(spark, tmp_path):
    return ExternalTable(spark, unique_name("rollup"), str(tmp_path / "rollup"))


@parametrize_queries(
    (rollup.order_rollup_with_sets, expected.ROLLUP_WITH_SETS),
    (rollup.order_list_pages, expected.ORDER_ID_PAGES),
    (full_run.order_load_full_run, expected.TARGET_SUMMARY),
)
def test_query_matches_reference_sql(spark, tables, query, sql):
    tables.assert_matches(query(spark, tables.folder), sql)


@parametrize_queries(
    (rollup.order_rollup_with_lists, expected.ROLLUP_WITH_LISTS),
    (loads.order_rollup_balanced_append, expected.ROLLUP),
    (loads.order_rollup_salted_append, expected.ROLLUP),
    (loads.order_rollup_partitioned_append, expected.ROLLUP_BY_FOLDER_KEY),
    (loads.order_target_stamped_load, expected.STAGED_ORDERS),
)
def test_load_writes_rows_with_single_timestamp(spark, tables, query, sql):
    result = query(spark, tables.folder)
    tables.assert_matches(result.drop("processed_timestamp"), sql)
    assert result.dtypes[-1] == ("processed_timestamp", "timestamp")
    timestamps = set(collect_rows(result.select("processed_timestamp")))
    assert len(timestamps) <= 1 and (None,) not in timestamps


def test_rollup_handles_duplicates_nulls_and_invalid_dates(spark):
    orders = spark.createDataFrame(
        [
            ("web", "K1", 2, 30.0, "P1", "2025-01-03"),
            ("web", "K1", 1, None, "P1", "2025-01-02"),
            ("web", "K1", 2, 30.0, "P1", "2024-02-30"),
            (None, None, None, None, None, None),
        ],
        ORDERS,
    )
    assert_same_rows(
        rollup.rollup_with_lists(orders),
        [
            ("web", "K1", "P1", 60.0, 3, 20.0, date(2025, 1, 2), [1, 2, 2]),
            (None, None, None, None, 1, None, None, []),
        ],
    )


@pytest.mark.parametrize("hot_keys", [[], ["web", None, "absent"]])
def test_rollup_is_independent_of_hot_keys(spark, awkward, hot_keys):
    orders = read_orders(spark, awkward.folder)
    awkward.assert_matches(rollup.rollup(orders, hot_keys, salts=2), expected.ROLLUP)


def test_rollup_uses_single_hash_aggregation_and_prunes_order_id(spark, sample):
    plan = get_physical_plan(rollup.rollup(read_orders(spark, sample.folder)))
    assert plan.count("Exchange") == 1
    assert "Sort" not in plan and "order_id" not in plan


@pytest.mark.parametrize("hot_keys", [[], ["web_main"]])
def test_output_files_are_balanced_despite_outlet_skew(spark, table, hot_keys):
    orders = generate_sample_orders(spark, 40_000, hot_share=0.8, customers=5_000)
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        load = loads.append_balanced(orders, table, hot_keys)
    row_counts = [
        pq.read_metadata(path).num_rows for path in Path(table.path).glob("*.parquet")
    ]
    assert len(row_counts) == 8 and max(row_counts) < 1.1 * min(row_counts)
    assert load.records_per_key().first().partition_key == "web_main"


@pytest.mark.parametrize("rows, task_size", [(40_000, "150k"), (600_000, "1GB")])
def test_hot_outlet_is_written_by_multiple_tasks(spark, table, rows, task_size):
    orders = generate_sample_orders(
        spark, rows, hot_share=0.8, other_keys=20, customers=rows // 8
    )
    with overridden(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": task_size}
    ):
        loads.append_partitioned(orders, table)
    table_dir = Path(table.path)
    assert len(list(table_dir.glob("partition_key=*"))) == 21
    assert len(list(table_dir.glob("partition_key=web_main/*.parquet"))) > 2


def test_partitioned_load_shuffles_once(spark, table):
    orders = generate_sample_orders(
        spark, 20_000, hot_share=0.8, other_keys=3, customers=20_000
    )
    assert (
        count_shuffled_rows(spark, lambda: loads.append_partitioned(orders, table))
        < 21_000
    )


def test_outlet_filter_prunes_other_partitions(spark, table):
    loads.append_partitioned(generate_sample_orders(spark, 300, other_keys=3), table)
    for path in Path(table.path).glob("partition_key=web_main/*.parquet"):
        path.write_text("damaged on purpose for this test")
    outlet_df = loads.read_partitioned(table).filter("partition_key = 'store_1'")
    assert {row.partition_key for row in outlet_df.collect()} == {"store_1"}


@pytest.mark.parametrize("append", [loads.append_balanced, loads.append_partitioned])
def test_append_from_new_session_preserves_existing_rows(spark, table, append):
    orders = generate_sample_orders(spark, 300, other_keys=3)
    initial_rows = collect_rows(append(orders, table, run_time=RUN_TIME).rows)
    mtimes_before = get_file_mtimes(Path(table.path), "*.parquet")
    table.unregister()
    assert_same_rows(append(orders, table, run_time=RUN_TIME).rows, initial_rows * 2)
    assert (
        mtimes_before.items() < get_file_mtimes(Path(table.path), "*.parquet").items()
    )
    assert {row[-1] for row in initial_rows} == {RUN_TIME}


def test_load_logs_preview_duration_and_outlet_counts(spark, table, reports):
    load = loads.append_balanced(generate_sample_orders(spark, 300), table)
    preview, duration, outlet_counts = reports.messages
    assert len(preview.splitlines()) == 2 + 20
    assert f"{load.seconds:.2f} s" in duration
    assert outlet_counts.splitlines()[2].startswith("web_main")


def test_preview_shows_only_length_of_long_list(spark, reports):
    single_group = generate_sample_orders(
        spark, 5_000, hot_share=1, customers=1, products=1
    )
    assert (
        len(rollup.report_rollup_with_lists(single_group).first().order_list) == 5_000
    )
    preview, row_count = reports.messages
    assert "(5000 items)" in preview and "has 1 rows" in row_count


def test_failed_load_logs_cause_and_writes_no_rows(spark, table, reports):
    orders = generate_sample_orders(spark, 10).withColumn(
        "amount", raise_error("bad disk").cast("double")
    )
    with pytest.raises(StepFailed, match="balanced rollup load"):
        loads.append_balanced(orders, table)
    assert "bad disk" in reports.messages[-1]
    assert table.read().isEmpty()


def test_typed_overwrite_replaces_all_previous_output(spark, tmp_path):
    output_dir = tmp_path / "typed"
    generate_sample_orders(spark, 50).write.parquet(str(output_dir))
    rows = [
        ("", " k", 2**40, 0.001, None, "2025-01-02"),
        (None, None, None, None, "p", "2025-2-1"),
    ]
    typed_df = loads.overwrite_typed(
        spark.createDataFrame(rows, ORDERS), str(output_dir)
    )
    assert_same_rows(typed_df, [(*rows[0][:5], date(2025, 1, 2)), (*rows[1][:5], None)])
    largest_file = max(
        output_dir.glob("*.parquet"), key=lambda path: path.stat().st_size
    )
    assert pq.read_metadata(largest_file).row_group(0).column(0).compression == "SNAPPY"


def test_typed_overwrite_protects_input_and_unrelated_files(spark, tmp_path):
    generate_sample_orders(spark, 50).write.parquet(f"{tmp_path}/raw_orders.parquet")
    orders = read_orders(spark, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(ValueError, match="read from it"):
        loads.overwrite_typed(orders, f"{tmp_path}/raw_orders.parquet")
    with pytest.raises(FileExistsError, match="not part of an earlier copy"):
        loads.overwrite_typed(orders, str(tmp_path))
    with pytest.raises(NotADirectoryError):
        loads.overwrite_typed(orders, str(max(mtimes_before)))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_write_timing_reports_both_layouts(spark, awkward):
    timing = loads.rollup_write_timing(spark, awkward.folder)
    layouts = {row.layout: row for row in timing.collect()}
    assert layouts["balanced"].record_count == len(awkward.rows(expected.ROLLUP))
    assert layouts["partitioned"].record_count == len(
        awkward.rows(expected.ROLLUP_BY_FOLDER_KEY)
    )
    assert layouts["partitioned"].file_count > layouts["balanced"].file_count
    assert all(
        row.write_seconds > 0 and row.file_balance >= 1 for row in layouts.values()
    )


def test_write_timing_excludes_cold_start(spark, empty, monkeypatch):
    seconds = iter([60.0, 1.0, 1.0, 1.0])
    monkeypatch.setattr(
        loads, "Load", lambda df, _, load=loads.Load: load(df, next(seconds))
    )
    timing = loads.rollup_write_timing(spark, empty.folder)
    assert [row.write_seconds for row in timing.collect()] == [1.0, 1.0]


def test_full_run_paginates_order_id_lists(spark, awkward, monkeypatch, reports):
    pages_spy = mock.Mock(wraps=full_run.order_id_pages)
    monkeypatch.setattr(full_run, "order_id_pages", pages_spy)
    full_run._count_list_rollup(read_orders(spark, awkward.folder))
    assert (
        pages_spy.called
        and f"has {len(awkward.rows(expected.ROLLUP))} rows" in reports.text
    )


def test_full_run_plans_once_and_shuffles_once_per_rollup(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    out_dir = str(tmp_path / "out")
    prefix = unique_name("orders")
    orders = generate_sample_orders(spark, 20_000, other_keys=3, customers=20_000)
    orders.write.parquet(table_path(data_dir, "raw_orders"))
    spark.createDataFrame([], ORDER_BATCHES).write.parquet(
        table_path(data_dir, "order_batches")
    )
    with overridden(spark, {ROWS_PER_AGGREGATION.key: 15_000}):
        stages = collect_stage_metrics(
            spark,
            lambda: full_run.run_order_load(
                spark, data_dir, out_dir, name_prefix=prefix
            ),
        )
    # Allow for seven scans of the orders, a report on each of the two tables, and a preview.
    assert sum(stage.inputRecords() for stage in stages) < 10 * 20_000
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 4.5 * 20_000


@pytest.mark.parametrize("hot_rows", [0, 600])
def test_pagination_preserves_null_keys_and_duplicate_ids(
    spark, tmp_path, as_if_large, hot_rows
):
    customer_expr = f"if(id < {hot_rows}, null, 'K' || id % 71)"
    columns = (
        "if(id % 2 = 0, null, '')",
        customer_expr,
        "nullif(id % 9, 0)",
        "1D",
        "'P'",
        "''",
    )
    orders = spark.range(1200).selectExpr(*columns).toDF(*ORDERS.names)
    orders.write.parquet(table_path(str(tmp_path), "raw_orders"))
    pages = rollup.order_list_pages(spark, str(tmp_path))
    assert ("_slice" in get_physical_plan(pages)) == bool(hot_rows)
    Tables(str(tmp_path), ["raw_orders"]).assert_matches(pages, expected.ORDER_ID_PAGES)


def test_full_run_continues_after_planning_failure(
    spark, empty, tmp_path, monkeypatch, reports
):
    monkeypatch.setattr(
        full_run, "Grouping", mock.Mock(**{"plan.side_effect": OSError("lost")})
    )
    prefix = unique_name("orders")
    run = full_run.run_order_load(
        spark, empty.folder, str(tmp_path), name_prefix=prefix
    )
    assert not run.failures and "planning the rollups failed: lost" in reports.text


def test_full_run_continues_after_step_failure(spark, awkward, tmp_path):
    (tmp_path / "partitioned").write_text("a file where the table's folder should be")
    prefix = unique_name("orders")
    run = full_run.run_order_load(
        spark, awkward.folder, str(tmp_path), name_prefix=prefix
    )
    assert [failure.step for failure in run.failures] == ["partitioned rollup load"]
    assert run.balanced.read().count() == len(awkward.rows(expected.ROLLUP_PER_BATCH))
    assert spark.table(f"{prefix}_target").schema == loads.TIMESTAMPED_ORDERS
    assert not spark.catalog.tableExists(f"{prefix}_staged")
    with pytest.raises(ExceptionGroup):
        run.require_complete()


def test_interrupted_full_run_drops_staging_view(spark, empty, tmp_path, monkeypatch):
    def interrupt(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(loads, "append_partitioned", interrupt)
    prefix = unique_name("orders")
    with pytest.raises(KeyboardInterrupt):
        full_run.run_order_load(spark, empty.folder, str(tmp_path), name_prefix=prefix)
    assert not spark.catalog.tableExists(f"{prefix}_staged")
