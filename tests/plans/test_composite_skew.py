"""Tests that composite key counts are exact and task size stays bounded as the table grows."""

import pytest

from evenkeel import settings
from evenkeel.plans.skew import sql as expected
from evenkeel.plans.skew.diagnostics import composite_key_skew
from evenkeel.sources.schemas import ORDERS
from evenkeel.sources.tables import table_path
from tests.comparing import Tables, collect_stage_metrics


def stage_orders(spark, data_dir, num_rows, outlet, customer, product, order_date):
    orders = spark.range(num_rows).selectExpr(
        outlet, customer, "id", "1D", product, order_date
    )
    orders.toDF(*ORDERS.names).write.parquet(table_path(str(data_dir), "raw_orders"))
    return Tables(str(data_dir), ["raw_orders"])


@pytest.mark.parametrize("count", [1500, 3000])
def test_task_count_scales_with_unique_key_count(spark, tmp_path, as_if_large, count):
    tables = stage_orders(spark, tmp_path, count, "'web'", "'K'", "'P' || id", "''")
    report = composite_key_skew(spark, tables.folder)
    stages = collect_stage_metrics(spark, report.collect)
    max_tasks = max(stage.numCompleteTasks() for stage in stages)
    assert max_tasks >= 2 * count / settings.max_rows_per_grouping_task(spark)
    assert sum(stage.inputRecords() for stage in stages) < 2 * count
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.5 * count
    tables.assert_matches(report, expected.COMPOSITE_SKEW)


def test_splitting_hot_key_preserves_nulls_and_duplicates(spark, tmp_path, as_if_large):
    outlet = "if(id % 2 = 0, null, 'a')"
    customer = "get(array('a', '', 'A', ' a'), int(id % 5))"
    product = "if(id < 900, if(id % 2 = 0, 'a', null), 'P' || id % 97)"
    tables = stage_orders(
        spark, tmp_path, 1500, outlet, customer, product, "if(id < 9, null, '')"
    )
    tables.assert_matches(
        composite_key_skew(spark, tables.folder), expected.COMPOSITE_SKEW
    )
