"""Tests that salting and repartitioning preserve all orders and distribute them evenly."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from evenkeel.plans.orders.sql import STAGED_ORDERS
from evenkeel.plans.skew import handling, spreading
from evenkeel.plans.skew import sql as expected
from evenkeel.sources.schemas import ORDERS
from tests.comparing import parametrize_queries, collect_rows


def count_rows_per_salt(salted_df, key_column):
    """Check the ``salted_key`` format and return the row count for each key and salt."""
    rows = collect_rows(salted_df.select(key_column, "salt", "salted_key"))
    for value, salt, salted_key in rows:
        assert salted_key == (None if value is None else f"{value}_{salt}")
    return Counter((value, salt) for value, salt, _ in rows)


def assert_hot_keys_salted(tables, salted_df, key_column, hot_keys):
    tables.assert_matches(salted_df.drop("salt", "salted_key"), STAGED_ORDERS)
    counts = tables.order_counts(key_column)
    for (value, salt), row_count in count_rows_per_salt(salted_df, key_column).items():
        if value in hot_keys:
            assert 0 <= salt < 10 and row_count <= 0.15 * counts[value] + 50
        else:
            assert salt == 0


@parametrize_queries(
    (spreading.frequency_bins, expected.FREQUENCY_BINS),
    (spreading.frequency_bin_placement, expected.ORDERS_WITH_BIN),
)
def test_query_matches_reference_sql(spark, tables, query, sql):
    tables.assert_matches(query(spark, tables.folder), sql)


def test_only_specified_outlet_is_salted(spark, tables):
    salted_df = spreading.hot_key_salting(spark, tables.folder)
    assert_hot_keys_salted(tables, salted_df, "partition_key", ["web_main"])


def test_fallback_salts_only_most_frequent_product(spark, tables, reports):
    hot_keys = dict(tables.order_counts("product").most_common(1))
    salted_df = handling.skew_handler_fallback(spark, tables.folder)
    assert_hot_keys_salted(tables, salted_df, "product", hot_keys)
    assert "is unknown" in reports.text and "skew ratio" in reports.text


@pytest.mark.parametrize("tables", ["larger_sample", "awkward", "empty"], indirect=True)
def test_salt_range_scales_with_outlet_row_count(spark, tables):
    counts = tables.order_counts("partition_key")
    result = spreading.adaptive_salting(spark, tables.folder)
    for target_size in (100_000, 1_000):
        salted_df = result.filter(col("target_size") == target_size)
        tables.assert_matches(salted_df.select(*ORDERS.names), STAGED_ORDERS)
        salt_ranges = {
            key: max(1, row_count // target_size) for key, row_count in counts.items()
        }
        assert (
            set(collect_rows(salted_df.select("partition_key", "salt_range")))
            == salt_ranges.items()
        )
        for (key, salt), row_count in count_rows_per_salt(
            salted_df, "partition_key"
        ).items():
            assert (
                0 <= salt < salt_ranges[key]
                and row_count <= 1.5 * counts[key] / salt_ranges[key]
            )


def test_adaptive_salting_reduces_skew_more_than_hot_key_salting(spark, awkward):
    results = (
        spreading.salting_effect(spark, awkward.folder).orderBy("imbalance").collect()
    )
    assert [row.salting for row in results] == ["by_key_size", "named_hot_key", "none"]
    assert (
        results[-1].largest_partition
        >= awkward.order_counts("partition_key")["web_main"]
    )


def test_rows_are_evenly_distributed_to_assigned_partitions(spark, tables):
    repartitioned_df = spreading.even_row_spread(spark, tables.folder)
    tables.assert_matches(repartitioned_df.drop("partition_id"), STAGED_ORDERS)
    sizes = Counter(
        collect_rows(repartitioned_df.select("partition_id", spark_partition_id()))
    )
    for (assigned_id, actual_id), row_count in sizes.items():
        assert (
            0 <= assigned_id == actual_id < 100
            and row_count <= 0.015 * sizes.total() + 50
        )


def test_small_table_uses_single_partition(spark, tables):
    sql = f"SELECT 0, 1, size_mb, row_count FROM ({expected.COLUMN_SIZES}) WHERE column_name = '*'"
    assert collect_rows(
        spreading.size_based_partitions(spark, tables.folder)
    ) == tables.rows(sql)
