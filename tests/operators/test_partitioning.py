"""Tests for salting, partition inspection and repartitioning."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from evenkeel.operators import partitioning, salting
from tests.comparing import (
    assert_same_rows,
    partition_rows,
    get_physical_plan,
    collect_rows,
)
from tests.faults import inject_task_failures


def make_keyed_df(spark, counts):
    rows = [(key,) for key, count in counts.items() for _ in range(count)]
    return spark.createDataFrame(rows, "key int")


def expected_bin_assignments(counts, num_bins):
    target_size = sum(counts.values()) // num_bins
    packed_bins = [[]]
    for key in sorted(counts, key=lambda key: (counts[key], key is None, key)):
        packed_bins[-1].append(key)
        if sum(map(counts.get, packed_bins[-1])) >= target_size:
            packed_bins.append([])
    return [
        (key, counts[key], bin_id, sum(map(counts.get, keys)))
        for bin_id, keys in enumerate(packed_bins)
        for key in keys
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("bins", [1, 7, 100, 100_000])
def test_frequency_bins_match_sequential_bin_packing(spark, bins):
    rng = random.Random(bins)
    counts = {key: rng.choice([1, 1, 1, 2, 3, 8, 40]) for key in [None, *range(150)]}
    actual = partitioning.frequency_bins(make_keyed_df(spark, counts), "key", bins)
    assert_same_rows(actual, expected_bin_assignments(counts, bins))


def test_repartition_by_frequency_splits_only_oversized_keys(spark):
    df = spark.range(3000).selectExpr("if(id < 1000, -1, id % 200) AS key", "id")
    repartitioned_df = partitioning.repartition_by_frequency(df, "key", bins=15)
    partitions_per_key = Counter(
        key
        for key, _ in set(
            collect_rows(repartitioned_df.select("key", spark_partition_id()))
        )
    )
    assert partitions_per_key.pop(-1) == 5 and set(partitions_per_key.values()) == {1}
    assert max(partition_rows(repartitioned_df)) < 1.25 * 3000 / 15


def test_predicted_placement_matches_actual_shuffle(spark):
    df = make_keyed_df(spark, {None: 3, -5: 1, 0: 40, 7: 2, 8: 2})
    predicted_df = partitioning.predict_key_placement(df, "key", 9).drop(
        "partition_keys"
    )
    shuffled_df = df.repartition(9, "key")
    size_bytes = col("row_count") * 4
    assert_same_rows(
        predicted_df.select("*", size_bytes), partitioning.partition_sizes(shuffled_df)
    )
    sizes = partition_rows(shuffled_df)
    expected_balance = (len(sizes), max(sizes), max(sizes) * 9 / sum(sizes))
    assert_same_rows(
        partitioning.predict_shuffle_balance(df, ["key"], 9), [expected_balance]
    )


def test_partition_count_scales_with_data_size(spark):
    one_mib_df = spark.range(2**17, numPartitions=3).select(
        lit(0).cast("long").alias("key")
    )
    result = partitioning.repartition_by_size(one_mib_df, target_mib=0.3)
    assert (result.size.mib, result.count) == (1, 3)
    assert partition_rows(result.rows) == pytest.approx([2**17 / 3] * 3, abs=3)


def test_duplicate_rows_are_salted_evenly_without_shuffle(spark):
    duplicates_df = spark.range(5000, numPartitions=1).select(lit("hot").alias("key"))
    salted_df = salting.salt_hot_keys(duplicates_df, "key", ["hot"], salts=5)
    rows_per_salt = Counter(salt for (salt,) in collect_rows(salted_df.select("salt")))
    assert [rows_per_salt[salt] for salt in range(5)] == pytest.approx(
        [1000] * 5, rel=0.1
    )
    assert "Exchange" not in get_physical_plan(
        salted_df
    ) and "Python" not in get_physical_plan(salted_df)


def test_repartition_evenly_is_deterministic_across_task_retries(spark):
    df = spark.range(400, numPartitions=4).selectExpr(
        "id % 90 AS key", "map('a', id) AS tags"
    )
    assert_same_rows(
        partitioning.repartition_evenly(inject_task_failures(df), 7),
        partitioning.repartition_evenly(df, 7),
    )


def test_rejects_non_positive_salt_count_and_target_size(spark):
    with pytest.raises(ValueError, match="salts"):
        salting.salt_hot_keys(spark.range(1), "id", [0], salts=0)
    with pytest.raises(ValueError, match="target size"):
        salting.salt_by_size(spark.range(1), "id", target_size=0)
