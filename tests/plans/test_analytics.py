"""Tests for aggregation, join and window queries on orders."""

import pytest

from evenkeel.plans.analytics import enrichment, rankings, totals
from evenkeel.plans.analytics import sql as expected
from evenkeel.sources.tables import read_orders
from tests.comparing import get_physical_plan, parametrize_queries


@parametrize_queries(
    (totals.key_amount_statistics, expected.AMOUNT_STATISTICS),
    (totals.key_amount_percentiles, expected.AMOUNT_PERCENTILES),
    (totals.isolated_hot_key_totals, expected.HOT_AND_REGULAR_TOTALS),
    (totals.multi_measure_totals, expected.PRODUCT_GROUP_MEASURES),
    (totals.customer_value_summary, expected.CUSTOMER_VALUES),
    (totals.key_distinct_counts, expected.DISTINCT_COUNTS),
    (totals.shared_filter_reports, expected.DIMENSION_TOTALS),
    (totals.monthly_revenue_by_country_group, expected.MONTHLY_REVENUE),
    (enrichment.small_lookup_join, expected.ORDERS_WITH_LOOKUP),
    (enrichment.active_lookup_join, expected.ORDERS_WITH_ACTIVE_LOOKUP),
    (enrichment.orders_returns_join, expected.ORDER_RETURN_PAIRS),
    (enrichment.size_adaptive_join, expected.ORDERS_WITH_CITY),
    (enrichment.hot_key_left_join, expected.ORDERS_WITH_PRODUCT),
    (enrichment.salted_customer_join, expected.ORDERS_WITH_ADDRESS),
    (enrichment.orders_unknown_customers, expected.ORDERS_WITHOUT_CUSTOMER),
    (rankings.window_amount_ranks, expected.AMOUNT_RANKS),
    (rankings.window_amount_distribution, expected.AMOUNT_DISTRIBUTION),
    (rankings.window_running_totals, expected.RUNNING_TOTALS),
    (rankings.window_neighbour_amounts, expected.LAG_LEAD_AMOUNTS),
    (rankings.window_key_share, expected.OUTLET_SHARES),
)
def test_query_matches_reference_sql(spark, tables, query, sql):
    tables.assert_matches(query(spark, tables.folder), sql)


def test_lookup_join_pushes_down_filter_and_avoids_shuffle(spark, sample):
    plan = get_physical_plan(enrichment.active_lookup_join(spark, sample.folder))
    assert "EqualTo(active,true)" in plan
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_statistics_query_prunes_unused_columns(spark, sample):
    plan = get_physical_plan(totals.key_amount_statistics(spark, sample.folder))
    assert "ReadSchema: struct<partition_key:string,amount:double>" in plan


@pytest.mark.parametrize("cache_above_rows", [0, 10**9])
def test_reports_match_with_or_without_caching_and_release_cache(
    spark, sample, tmp_path, cache_above_rows
):
    paid_df = read_orders(spark, sample.folder).filter("amount > 0")
    dimensions = ["partition_key", "customer_id", "product"]
    reports = totals.write_dimension_reports(
        paid_df, dimensions, str(tmp_path), cache_above_rows
    )
    sample.assert_matches(reports, expected.DIMENSION_TOTALS)
    assert not spark.sparkContext._jsc.getPersistentRDDs()
