"""Tests that grouping bounds task size and pre-aggregates hot keys before the shuffle."""

from pyspark.sql import functions as F

from evenkeel import settings
from evenkeel.operators.grouping import Grouping
from tests.comparing import assert_same_rows, partition_rows, count_shuffled_rows


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("id"))


def test_task_size_is_bounded_under_key_skew(spark, as_if_large):
    df = spark.range(6000).selectExpr("if(id % 2 = 0, null, id) AS key", "id")
    grouped_df = Grouping.plan(df, ["key"]).apply(df, add_up)
    assert max(partition_rows(grouped_df)) <= settings.max_rows_per_grouping_task(spark)
    assert count_shuffled_rows(spark, grouped_df.collect) < 3100
    assert_same_rows(grouped_df, add_up(df))
