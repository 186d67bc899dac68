"""Tests for exact and approximate skew reports and for operations planned by the skew handler."""

import math
from collections import Counter, defaultdict
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from evenkeel.plans.skew import diagnostics, estimates, handling
from evenkeel.plans.skew import sql as expected
from evenkeel.plans.sql_parts import ALL_ORDERS
from tests.comparing import assert_same_rows, parametrize_queries, collect_rows

KEY_COLUMNS = ["partition_key", "customer_id", "product"]


@parametrize_queries(
    (diagnostics.key_frequency, expected.KEY_FREQUENCY),
    (diagnostics.top_keys, expected.TOP_CUSTOMERS),
    (diagnostics.skew_stats, expected.OUTLET_SKEW),
    (diagnostics.skew_monitor, expected.SKEW_PER_COLUMN),
    (diagnostics.composite_key_skew, expected.COMPOSITE_SKEW),
    (diagnostics.daily_skew_alerts, expected.DAILY_SKEW),
    (diagnostics.key_volume_forecast, expected.VOLUME_FORECAST),
    (diagnostics.top_customers_per_key, expected.TOP_CUSTOMERS_PER_OUTLET),
    (diagnostics.join_size_by_key, expected.JOIN_SIZES),
    (diagnostics.memory_estimate, expected.COLUMN_SIZES),
    (handling.skew_handler_aggregation, expected.TOTALS_WITH_DECISION),
    (handling.skew_handler_join, expected.RETURN_COSTS_WITH_DECISION),
    (handling.skew_handler_window, expected.RANKS_WITH_DECISION),
)
def test_query_matches_reference_sql(spark, tables, query, sql):
    tables.assert_matches(query(spark, tables.folder), sql)


def test_forecast_extrapolates_trend_and_clamps_at_zero(spark):
    rising = [("rising", date(1, 1, day), 2 * day) for day in (1, 2, 3)]
    counts = spark.createDataFrame(
        [*rising, ("gone", date(1, 1, 1), 9)],
        "key string, order_day date, row_count long",
    )
    assert_same_rows(
        diagnostics.forecast_next_day(counts, "key"),
        [("rising", date(1, 1, 4), 4.0, 8.0), ("gone", date(1, 1, 4), 3.0, 0.0)],
    )


def test_skew_stats_logs_top_20_outlets(spark, sample, reports):
    diagnostics.skew_stats(spark, sample.folder)
    outlet_lines = reports.messages[0].splitlines()[2:]
    assert len(outlet_lines) == 20 and "web_main" in outlet_lines[0]


def test_each_outlet_maps_to_one_of_200_partitions(spark, tables):
    counts = tables.order_counts("partition_key")
    partitions = collect_rows(diagnostics.partition_row_counts(spark, tables.folder))
    assert sorted(partition_id for partition_id, _, _ in partitions) == list(range(200))
    assert Counter(key for _, keys, _ in partitions for key in keys) == Counter(
        counts.keys()
    )
    for _, keys, row_count in partitions:
        assert keys == sorted(keys, key=lambda key: (key is None, key))
        assert row_count == sum(counts[key] for key in keys)


def test_input_file_row_counts_sum_to_order_count(spark, tables):
    sizes = diagnostics.scan_partition_sizes(spark, tables.folder).collect()
    assert (
        sum(size.row_count for size in sizes)
        == tables.order_counts("partition_key").total()
    )


def test_sizes_are_reported_per_file_when_task_reads_multiple_files(spark, tmp_path):
    table_dir = tmp_path / "raw_orders.parquet"
    expected_sizes = []
    table_dir.mkdir()
    for i in range(1, 13):
        path = table_dir / f"{i}.parquet"
        pq.write_table(pa.table({"product": ["abc"] * i**2}), path)
        expected_sizes.append((f"file:{path}", path.stat().st_size, 1, i**2, 19 * i**2))
    assert_same_rows(
        diagnostics.scan_partition_sizes(spark, str(tmp_path)), expected_sizes
    )


@pytest.mark.parametrize("tables", ["larger_sample", "awkward", "empty"], indirect=True)
class TestEstimatesStayWithinTheirBounds:
    def test_hot_keys(self, spark, tables):
        hot_keys = defaultdict(dict)
        for column, value, estimate in collect_rows(
            estimates.approx_hot_keys(spark, tables.folder)
        ):
            hot_keys[column][value] = estimate
        for column in KEY_COLUMNS:
            counts = tables.order_counts(column)
            row_count = counts.total()
            assert {
                value for value in counts if counts[value] >= row_count / 100
            } <= set(hot_keys[column])
            for value, estimate in hot_keys[column].items():
                assert counts[value] >= 0.005 * row_count
                assert abs(estimate - counts[value]) <= 0.0025 * row_count

    def test_skew_ratio(self, spark, tables):
        report = collect_rows(estimates.approx_skew_ratio(spark, tables.folder))
        assert sorted(row[0] for row in report) == sorted(KEY_COLUMNS)
        for column, row_count, key_count, max_count, ratio in report:
            counts = tables.order_counts(column)
            assert row_count == counts.total()
            assert key_count == pytest.approx(len(counts), rel=0.05, abs=2)
            assert max_count == pytest.approx(
                max(counts.values(), default=0), abs=0.0025 * row_count
            )
            assert ratio == (
                pytest.approx(max_count * key_count / row_count) if row_count else None
            )

    def test_distinct_values(self, spark, tables):
        exact_counts = tables.rows(
            "SELECT partition_key, count(*), count(DISTINCT customer_id), count(DISTINCT order_id)"
            f" FROM {ALL_ORDERS} GROUP BY 1"
        )
        report = collect_rows(estimates.approx_distinct_per_key(spark, tables.folder))
        approx_counts = {
            (key, row_count): distinct for key, row_count, *distinct in report
        }
        assert len(report) == len(exact_counts)
        for key, row_count, *distinct in exact_counts:
            assert approx_counts[key, row_count] == pytest.approx(distinct, rel=0.05)

    def test_cut_points(self, spark, tables):
        amounts = defaultdict(list)
        quantiles = defaultdict(dict)
        for key, amount in tables.rows("SELECT partition_key, amount FROM raw_orders"):
            if amount is not None and math.isfinite(amount):
                amounts[key].append(amount)
        report = collect_rows(estimates.approx_amount_cut_points(spark, tables.folder))
        for key, cut_no, count, quantile in report:
            quantiles[key][cut_no] = quantile
            assert count == len(amounts[key]) and quantile in amounts[key]
            assert (
                sum(amount < quantile for amount in amounts[key])
                <= (cut_no / 16 + 0.01) * count + 1
            )
            assert (
                sum(amount <= quantile for amount in amounts[key])
                >= (cut_no / 16 - 0.01) * count - 1
            )
        assert len(report) == 15 * len(amounts)
        for key in amounts:
            assert [quantiles[key][cut_no] for cut_no in range(1, 16)] == sorted(
                quantiles[key].values()
            )
