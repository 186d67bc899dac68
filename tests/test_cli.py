"""Tests for CLI commands, run in the test SparkSession. The malformed CSV line is synthetic."""

import pytest

from evenkeel import cli
from evenkeel.plans.feeds.sql import LATEST_PRODUCTS
from evenkeel.plans.orders.sql import MERGED_ROLLUP, ROLLUP_PER_BATCH
from evenkeel.plans.skew.sql import TOP_CUSTOMERS
from evenkeel.sources.snapshots import SnapshotTable
from evenkeel.sources.tables import table_path, table_glob
from evenkeel.streaming.sql import DISTRICT_TOTALS, OUTLET_TOTALS
from tests.comparing import get_file_mtimes


@pytest.fixture
def run(spark):
    def run_command(*args):
        return cli.run(spark, cli.build_parser().parse_args([str(arg) for arg in args]))

    return run_command


def test_sample_orders_can_be_profiled(run, tmp_path, reports):
    assert run("sample", tmp_path / "orders", "--rows", 2000) == 0
    assert run("profile", tmp_path / "orders", "partition_key", "product") == 0
    assert "CRITICAL skew on partition_key" in reports.text
    assert "max_partition_rows" in reports.text
    assert "skew on product" not in reports.text


def test_query_writes_only_to_new_directory(spark, run, awkward, tmp_path):
    command = ["query", "top_keys", awkward.folder, "--output", tmp_path / "top"]
    assert [run(*command), run(*command)] == [0, 1]
    awkward.assert_matches(spark.read.parquet(f"{tmp_path}/top"), TOP_CUSTOMERS)


def test_load_orders_reports_row_count(run, awkward, tmp_path, reports):
    options = ["--prefix", "by_command", "--hot-keys", "web_main"]
    assert run("load-orders", awkward.folder, tmp_path, *options) == 0
    expected_count = len(awkward.rows(ROLLUP_PER_BATCH))
    assert f"by_command_balanced holds {expected_count} rows" in reports.messages[-1]


@pytest.mark.parametrize(
    "command, options, folder, sql",
    [
        ("merge-orders", ["--compact"], "", MERGED_ROLLUP),
        ("update-dimensions", ["--only", "products"], "products", LATEST_PRODUCTS),
    ],
    ids=["orders", "products"],
)
def test_update_is_idempotent(
    spark, run, awkward, tmp_path, command, options, folder, sql
):
    assert run(command, awkward.folder, tmp_path, *options) == 0
    mtimes_before = get_file_mtimes(tmp_path)
    assert run(command, awkward.folder, tmp_path, *options) == 0
    assert get_file_mtimes(tmp_path) == mtimes_before
    awkward.assert_matches(SnapshotTable(spark, str(tmp_path / folder)).read(), sql)


def test_csv_files_are_loaded(run, tmp_path, reports):
    (tmp_path / "returns.csv").write_text("id,no,date\n1,2,3/2/25\n1,2,never\n")
    assert run("load-csv", "return_order", tmp_path / "returns.csv", tmp_path) == 0
    assert "1 rows accepted, 1 quarantined" in reports.text


def test_rewrite_orders_is_idempotent(spark, run, awkward, tmp_path):
    assert [run("rewrite-orders", awkward.folder, tmp_path) for _ in range(2)] == [0, 0]
    assert (
        spark.read.parquet(str(tmp_path)).count()
        == awkward.order_counts("product").total()
    )


@pytest.mark.parametrize(
    "job, sql",
    [("key-totals", OUTLET_TOTALS), ("district-totals", DISTRICT_TOTALS)],
    ids=["outlets", "districts"],
)
def test_stream_once_processes_all_available_files(
    spark, run, awkward, tmp_path, job, sql
):
    source = table_glob(awkward.folder, "order_stream")
    target = f"{tmp_path}/totals"
    options = [
        "--once",
        "--max-files",
        2,
        "--lookup",
        table_path(awkward.folder, "key_lookup"),
    ]
    assert run("stream", job, source, target, tmp_path / "progress", *options) == 0
    awkward.assert_matches(spark.read.parquet(target), sql)


def test_load_feeds_ingests_each_file_once(run, tmp_path, reports):
    (tmp_path / "in" / "return_order").mkdir(parents=True)
    (tmp_path / "in" / "return_order" / "a.csv").write_text(
        "id,no,date\n1,1,3/2/25\n\nx,1,\n"
    )
    for expected_summary in (
        "1 lines accepted, 1 skipped, 1 rejected",
        "0 lines accepted, 0 skipped",
    ):
        reports.clear()
        assert run("load-feeds", tmp_path / "in", tmp_path / "out") == 0
        assert f"return_order: {expected_summary}" in reports.text


def test_advise_types_accepts_any_table(run, awkward, reports):
    assert run("advise-types", table_path(awkward.folder, "return_lines")) == 0
    assert "advised_type" in reports.text and "sales_order_id" in reports.text
