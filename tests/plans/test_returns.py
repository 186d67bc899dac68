"""Tests for product return checks and reports."""

from datetime import date
from decimal import Decimal

import pytest

from evenkeel.plans.returns import checks, reports
from evenkeel.plans.returns import sql as expected
from tests.comparing import assert_same_rows, get_physical_plan, parametrize_queries


@parametrize_queries(
    (checks.return_dates_normalised, expected.HEADER_DATES),
    (checks.orphan_return_lines, expected.ORPHAN_LINES),
    (checks.return_order_summary, expected.RETURN_SUMMARY),
    (checks.bucketed_return_join, expected.HEADER_LINE_PAIRS),
    (reports.returns_by_reason, expected.TOTALS_BY_REASON),
    (reports.supplier_return_value, expected.VALUE_BY_SUPPLIER),
    (reports.product_return_rates, expected.RETURN_RATES),
    (reports.key_revenue_after_returns, expected.REVENUE_AFTER_RETURNS),
    (reports.sales_returns_reconciliation, expected.RECONCILED_SALES),
)
def test_query_matches_reference_sql(spark, tables, query, sql):
    tables.assert_matches(query(spark, tables.folder), sql)


@pytest.mark.usefixtures("as_if_large")
def test_bucketed_join_is_independent_of_bucket_count(spark, awkward):
    joined = checks.bucketed_return_join(spark, awkward.folder, buckets=7)
    awkward.assert_matches(joined, expected.HEADER_LINE_PAIRS)


def test_price_is_effective_from_delivery_date(spark):
    return_lines = spark.createDataFrame(
        [
            ("P1", 1, "9/1/25"),
            ("P1", 2, "10/1/25"),
            ("P1", 4, "19/1/25"),
            ("P1", 8, "20/01/2025"),
        ],
        "product_id string, quantity int, dispatch_date string",
    )
    product_feed = spark.createDataFrame(
        [
            ("P1", date(2025, 1, 10), 1, 7, Decimal("1.00"), Decimal("0.50")),
            ("P1", date(2025, 1, 20), 2, 7, Decimal("99.00"), None),
            ("P1", date(2025, 1, 20), 3, 7, Decimal("10.00"), None),
        ],
        "product_id string, delivered_on date, record_id long, supplier_number long, "
        "selling_price decimal(12,2), cost_price decimal(12,2)",
    )
    january = date(2025, 1, 1)
    assert_same_rows(
        reports.value_by_supplier(return_lines, product_feed),
        [
            (january, None, 1, 1, None, None),
            (january, 7, 3, 0, Decimal("86.00"), Decimal("3.00")),
        ],
    )


def test_reconciliation_does_not_match_null_keys(spark):
    orders = spark.createDataFrame(
        [(1, "P1", 2.0), (1, "P1", 2.0), (1, None, 5.0)],
        "order_id long, product string, amount double",
    )
    return_lines = spark.createDataFrame(
        [(1, "P1", 3), (1, "P1", 3), (1, None, None)],
        "sales_order_id long, product_id string, quantity int",
    )
    reconciled = reports.reconcile(orders, return_lines)
    assert "Join" not in get_physical_plan(reconciled)
    assert_same_rows(
        reconciled,
        [
            (1, "P1", "matched", 2, 4.0, 1, 3),
            (1, None, "sale_only", 1, 5.0, 0, None),
            (1, None, "return_only", 0, None, 1, None),
        ],
    )
