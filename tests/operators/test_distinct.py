"""Tests that distinct counts are exact and that the task count scales with table size."""

from evenkeel.operators.distinct import distinct_counts
from evenkeel.plans.analytics.totals import key_distinct_counts
from evenkeel.sources.schemas import ORDERS
from evenkeel.sources.tables import table_path
from tests.comparing import assert_same_rows, get_physical_plan, collect_stage_metrics


def test_keeps_null_keys_and_ignores_null_values(spark):
    rows = [(None, "", None), (None, "", None), (None, "a", None), ("web", None, 1)]
    df = spark.createDataFrame(rows, "key string, name string, id int")
    counts = distinct_counts(df, ["key"], {"names": "name", "ids": "id"})
    assert_same_rows(counts, [(None, 3, 2, 0), ("web", 1, 0, 1)])


def test_single_hot_key_uses_bounded_tasks_without_expand(spark, tmp_path, as_if_large):
    columns = "'web'", "'K' || id % 900", "id", "1D", "'P' || id % 700", "''"
    orders = spark.range(5000).selectExpr(*columns)
    orders.toDF(*ORDERS.names).write.parquet(table_path(str(tmp_path), "raw_orders"))
    counts = key_distinct_counts(spark, str(tmp_path))
    assert "Expand" not in get_physical_plan(counts)
    tasks_per_stage = [
        stage.numCompleteTasks()
        for stage in collect_stage_metrics(spark, counts.collect)
    ]
    assert sum(count >= 5000 / 250 for count in tasks_per_stage) == 3
    assert_same_rows(counts, [("web", 5000, 900, 700, 5000)])
