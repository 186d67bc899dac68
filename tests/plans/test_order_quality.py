"""Tests for order validation, duplicates and referential integrity. Invalid rows are synthetic."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import isnull, lit, raise_error, when

from evenkeel.plans.orders import quality
from evenkeel.plans.orders import sql as expected
from evenkeel.sources.schemas import ORDERS, SchemaMismatch
from tests.comparing import assert_same_rows, parametrize_queries, collect_stage_metrics

VALID_ORDER = ("web", "K1", 1, 0.01, "P1", "2024-02-29")
ALL_FIELDS_INVALID_ORDER = ("  ", "", None, float("inf"), None, "2025-02-29")


@parametrize_queries(
    (quality.order_validation_quarantine, expected.VALIDATED_ORDERS),
    (quality.order_quality_report, expected.VIOLATION_COUNTS),
    (quality.link_integrity_report, expected.REFERENTIAL_INTEGRITY_COUNTS),
)
def test_query_matches_reference_sql(spark, tables, query, sql):
    tables.assert_matches(query(spark, tables.folder), sql)


def test_validation_logs_row_counts_and_lists_all_violations(spark, tmp_path, reports):
    orders = spark.createDataFrame(
        [VALID_ORDER, VALID_ORDER, ALL_FIELDS_INVALID_ORDER], ORDERS
    )
    result = quality.validate_and_load_orders(orders, f"{tmp_path}/screened")
    assert_same_rows(result.accepted, [VALID_ORDER, VALID_ORDER])
    assert_same_rows(
        result.quarantined,
        [(*ALL_FIELDS_INVALID_ORDER, list(quality.order_violation_conditions()))],
    )
    assert "2 rows accepted, 1 quarantined" in reports.text


def test_validation_does_not_buffer_rows_for_sorting(spark, tmp_path):
    orders = spark.createDataFrame([VALID_ORDER, ALL_FIELDS_INVALID_ORDER] * 50, ORDERS)
    stages = collect_stage_metrics(
        spark, lambda: quality.validate_and_load_orders(orders, str(tmp_path))
    )
    assert [stage.peakExecutionMemory() for stage in stages] == [0]


def test_failure_on_rejected_row_commits_no_accepted_rows(spark, tmp_path):
    orders = spark.createDataFrame([VALID_ORDER, ALL_FIELDS_INVALID_ORDER], ORDERS)
    product = when(isnull("order_id"), raise_error("unreadable")).otherwise(
        orders.product
    )
    with pytest.raises(PySparkException, match="unreadable"):
        quality.validate_and_load_orders(
            orders.withColumn("product", product), str(tmp_path)
        )
    assert not list(tmp_path.glob("verdict=*"))


def test_schema_mismatch_is_rejected_before_writing(spark, tmp_path):
    orders = (
        spark.createDataFrame([VALID_ORDER], ORDERS)
        .drop("product")
        .withColumn("amount", lit("1"))
    )
    with pytest.raises(
        SchemaMismatch, match="product is missing; amount is string, not double"
    ):
        quality.validate_and_load_orders(orders, f"{tmp_path}/screened")
    assert not list(tmp_path.iterdir())
