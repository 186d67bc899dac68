"""Tests that every aggregation strategy returns the same rows and types as a plain groupBy."""

import statistics

import pytest
from pyspark.sql.functions import col, median

from evenkeel.operators import aggregation, measures
from evenkeel.operators.percentiles import exact_percentiles
from evenkeel.operators.salting import salt_by_size
from evenkeel.sources.tables import read_orders
from tests.comparing import assert_same_rows, partition_rows
from tests.faults import inject_task_failures

KEY = "partition_key"

STRATEGIES = {
    "sorted": lambda df, aggs: aggregation.sorted_aggregate(df, [KEY], aggs),
    "salted": lambda df, aggs: aggregation.salted_aggregate(df, [KEY], aggs),
    "one salt": lambda df, aggs: aggregation.salted_aggregate(df, [KEY], aggs, salts=1),
    "retried": lambda df, aggs: aggregation.salted_aggregate(
        inject_task_failures(df), [KEY], aggs
    ),
    "salted before": lambda df, aggs: aggregation.salted_aggregate(
        salt_by_size(df, KEY, target_size=10), [KEY], aggs, salt_column="salt"
    ),
    "isolated": lambda df, aggs: aggregation.aggregate_with_hot_key_salting(
        df, KEY, aggs, ["web", "ab"]
    ),
    "null is hot": lambda df, aggs: aggregation.aggregate_with_hot_key_salting(
        df, KEY, aggs, [None]
    ),
}


def build_all_measures():
    return {
        "rows": measures.count(),
        **measures.totals_and_counts(["amount", "price"]),
        "smallest": measures.minimum("amount"),
        "last_product": measures.maximum("product"),
        "mean": measures.mean("amount"),
        "spread": measures.stddev("amount"),
        "first": measures.first("amount", col("order_id")),
        "ids": measures.sorted_list("order_id"),
        "customers": measures.sorted_set("customer_id"),
    }


@pytest.fixture
def orders(spark, awkward):
    price = col("amount").try_cast("decimal(14,3)")
    return read_orders(spark, awkward.folder).withColumn("price", price)


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_strategy_matches_plain_aggregation(orders, strategy):
    expected = aggregation.aggregate(orders, [KEY], build_all_measures())
    actual = STRATEGIES[strategy](orders, build_all_measures())
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual, expected)


def test_global_aggregation_of_empty_input_returns_one_row(orders):
    empty_df = orders.filter("order_id = 12345")
    assert_same_rows(
        aggregation.salted_aggregate(empty_df, [], build_all_measures()),
        aggregation.aggregate(empty_df, [], build_all_measures()),
    )


def test_stddev_merge_is_numerically_stable(spark):
    df = spark.range(1000, numPartitions=5).select((col("id") % 7 + 1e9).alias("value"))
    aggregated_df = aggregation.salted_aggregate(
        df, [], {"spread": measures.stddev("value")}
    )
    assert aggregated_df.first().spread == pytest.approx(
        statistics.stdev(n % 7 for n in range(1000))
    )


@pytest.mark.usefixtures("as_if_large")
def test_global_percentiles_are_not_interpolated(spark):
    df = spark.range(2000).selectExpr("id DIV 2 + 1 AS value")
    percentiles = {"least": 0, "seventh": 7, "median": 50, "top": 99.9, "most": 100}
    assert_same_rows(
        exact_percentiles(df, [], "value", percentiles), [(1, 70, 500, 999, 1000)]
    )


def test_split_by_hot_keys_preserves_all_rows(orders):
    hot_df, regular_df = aggregation.split_by_hot_keys(orders, KEY, ["web_main"])
    assert {row[KEY] for row in hot_df.collect()} == {"web_main"}
    assert_same_rows(hot_df.union(regular_df), orders)


def test_split_by_hot_keys_rejects_bare_string(orders):
    with pytest.raises(TypeError, match="collection of values"):
        aggregation.split_by_hot_keys(orders, KEY, "web_main")


def test_salted_aggregate_rejects_non_mergeable_aggregate(orders):
    with pytest.raises(TypeError, match="no merge rule for middle"):
        aggregation.salted_aggregate(orders, [KEY], {"middle": median("amount")})


def test_list_aggregation_bounds_partition_size(spark, as_if_large):
    df = spark.range(6000).selectExpr("id % 3000 AS key", "id")
    aggregated_df = aggregation.sorted_aggregate(
        df, ["key"], {"ids": measures.sorted_list("id")}
    )
    assert max(partition_rows(aggregated_df)) < 200
    assert_same_rows(aggregated_df, [(key, [key, key + 3000]) for key in range(3000)])
