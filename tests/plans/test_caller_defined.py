"""Tests for skew handling of caller-defined Spark expressions."""

from evenkeel.plans.skew import handling
from evenkeel.plans.skew import sql as expected
from tests.comparing import parametrize_queries


@parametrize_queries(
    (handling.caller_defined_aggregates, expected.MONTHLY_OUTLET_SALES),
    (handling.caller_defined_windows, expected.OUTLET_ORDER_SEQUENCE),
)
def test_query_matches_reference_sql(spark, tables, query, sql):
    tables.assert_matches(query(spark, tables.folder), sql)
