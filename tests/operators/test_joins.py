"""Tests that each join strategy matches a plain join without oversized tasks or broadcasts."""

from unittest import mock

import pytest
from pyspark.sql.functions import col

from evenkeel import settings
from evenkeel.operators import joins
from evenkeel.operators.bucketing import BucketedPair
from evenkeel.operators.task_share import build_planning_sample
from evenkeel.sources.catalog import BucketSpec, ExternalTable
from evenkeel.sources.schemas import SchemaMismatch
from tests.comparing import (
    assert_same_rows,
    partition_rows,
    get_physical_plan,
    count_shuffled_rows,
)
from tests.faults import inject_task_failures

NUM_ROWS = 3000
JOIN_KEYS = ["key", "kind"]
MANY_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": 32}


@pytest.fixture
def facts(spark):
    """Build a skewed fact table: 1/3 duplicate rows on one hot key, 1/6 null keys and 1/6 unmatched keys."""
    return spark.range(NUM_ROWS, numPartitions=24).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN null WHEN id % 6 = 2 THEN -1"
        " ELSE id % 400 END AS key",
        "'a' AS kind",
        "if(id % 3 = 0, 0, id) AS fact",
    )


@pytest.fixture
def lookup(spark):
    """Build a lookup table with mostly unique keys, some duplicate keys and a null key."""
    return spark.range(360).selectExpr(
        "nullif(id % 300, 7) AS key", "'a' AS kind", "id AS detail"
    )


@pytest.fixture
def pair(spark):
    tables = [ExternalTable.fresh(spark, side) for side in ("facts", "lookup")]
    return BucketedPair(*tables, BucketSpec(8, tuple(JOIN_KEYS)))


@pytest.mark.usefixtures("as_if_large")
class TestLargeSides:
    @pytest.mark.parametrize("how", joins.JOIN_TYPES)
    def test_lookup_join_matches_native_join(self, facts, lookup, how):
        assert_same_rows(
            joins.lookup_join(facts, lookup, JOIN_KEYS, how),
            facts.join(lookup, JOIN_KEYS, how),
        )

    def test_null_safe_join_matches_null_keys(self, facts, lookup):
        joined_df = joins.lookup_join(facts, lookup, JOIN_KEYS, null_safe=True)
        assert_same_rows(
            joined_df.fillna(-9), facts.fillna(-9).join(lookup.fillna(-9), JOIN_KEYS)
        )

    def test_hot_keys_are_split_across_partitions(self, spark, facts, lookup):
        with settings.overridden(spark, MANY_PARTITIONS_CONF):
            assert (
                max(partition_rows(joins.plain_join(facts, lookup, JOIN_KEYS, "left")))
                > NUM_ROWS / 3
            )
            assert (
                max(partition_rows(joins.lookup_join(facts, lookup, JOIN_KEYS, "left")))
                < NUM_ROWS / 6
            )

    def test_key_skewed_on_both_sides_is_split_across_partitions(self, spark, facts):
        right_df = spark.range(90).selectExpr(
            "greatest(id - 30, 0) AS key", "'a' AS kind", "id"
        )
        with settings.overridden(spark, MANY_PARTITIONS_CONF):
            joined_df = joins.many_to_many_join(facts, right_df, JOIN_KEYS)
            sizes = partition_rows(joined_df)
        assert max(sizes) < sum(sizes) / 6
        assert_same_rows(joined_df, facts.join(right_df, JOIN_KEYS))

    def test_skew_estimation_does_not_shuffle_large_side(self, spark):
        large_df = spark.range(200_000)
        small_df = spark.range(1000)
        assert (
            count_shuffled_rows(
                spark, lambda: joins.many_to_many_join(large_df, small_df, ["id"])
            )
            < 10_000
        )

    def test_task_retries_do_not_drop_or_duplicate_rows(self, facts, lookup):
        joined_df = joins.salted_join(
            inject_task_failures(facts.coalesce(4)), lookup, JOIN_KEYS, key_source=facts
        )
        assert_same_rows(joined_df, facts.join(lookup, JOIN_KEYS))

    def test_hot_keys_are_stored_separately_from_buckets(self, facts, lookup, pair):
        pair.store(facts, lookup)
        key_classes = dict(
            pair.left.read().select("key", "key_class").distinct().collect()
        )
        assert (key_classes[0], key_classes[None], key_classes[4]) == (
            "hot",
            "unkeyed",
            "regular",
        )
        assert_same_rows(pair.left.read().drop("key_class"), facts)
        assert_same_rows(pair.join(), facts.join(lookup, JOIN_KEYS))


@pytest.mark.parametrize(
    "limit, value, is_broadcast",
    [
        (settings.BROADCAST_ROWS, 361, True),
        (settings.BROADCAST_ROWS, 360, False),
        (settings.BROADCAST_BYTES, 1000, False),
    ],
)
def test_lookup_is_broadcast_only_below_row_and_byte_limits(
    spark, facts, lookup, limit, value, is_broadcast
):
    with settings.overridden(
        spark, {limit.key: value, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        plan = get_physical_plan(joins.lookup_join(facts, lookup, JOIN_KEYS))
    assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_hot_key_threshold_scales_with_partition_count(spark):
    mock_df = mock.Mock(sparkSession=spark, count=lambda: 10**12)
    for num_partitions in (1000, 20_000, 500_000):
        with settings.overridden(
            spark, {"spark.sql.shuffle.partitions": num_partitions}
        ):
            sample = build_planning_sample(mock_df)
        sample_fraction = mock_df.sample.call_args.args[0]
        assert sample.per_share / sample_fraction == pytest.approx(
            10**12 / num_partitions
        )


def test_bucketed_tables_join_without_shuffle_and_reject_overwrite(facts, lookup, pair):
    pair.store(facts, lookup)
    assert "Exchange" not in get_physical_plan(pair.join())
    with pytest.raises(FileExistsError):
        pair.store(facts, lookup)


def test_flag_matched_keys_keeps_each_row_once(facts, lookup):
    flagged_df = joins.flag_matched_keys(facts, lookup, JOIN_KEYS, "known")
    assert_same_rows(
        flagged_df.filter("known").drop("known"), facts.join(lookup, JOIN_KEYS, "semi")
    )
    assert_same_rows(
        flagged_df.filter("NOT known").drop("known"),
        facts.join(lookup, JOIN_KEYS, "anti"),
    )


def test_null_safe_semi_join_keeps_matching_rows(facts, lookup):
    matched_df = joins.null_safe_semi_join(facts, lookup, JOIN_KEYS)
    assert_same_rows(
        matched_df,
        joins.plain_join(facts, lookup, JOIN_KEYS, "left_semi", null_safe=True),
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", joins.JOIN_TYPES)
def test_key_filter_does_not_change_join_result(spark, facts, lookup, how, null_safe):
    with settings.overridden(spark, {settings.BROADCAST_ROWS.key: 6}):
        joined_df = joins.sparse_join(
            facts, lookup, JOIN_KEYS, how, null_safe=null_safe
        )
    assert "_filter_block" in get_physical_plan(joined_df)
    assert_same_rows(
        joined_df, joins.plain_join(facts, lookup, JOIN_KEYS, how, null_safe=null_safe)
    )


def test_salted_join_rejects_full_join_and_mismatched_key_types(facts, lookup):
    with pytest.raises(ValueError, match="join type"):
        joins.salted_join(facts, lookup, JOIN_KEYS, "full")
    with pytest.raises(SchemaMismatch, match="key is int, not bigint"):
        joins.salted_join(
            facts, lookup.withColumn("key", col("key").cast("int")), JOIN_KEYS
        )
