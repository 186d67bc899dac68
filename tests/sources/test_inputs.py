"""Tests for reading inputs, generating sample data and resolving the scratch directory."""

from datetime import date
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, rand

from evenkeel.sources import workspace
from evenkeel.sources.deliveries import split_deliveries
from evenkeel.sources.samples import generate_sample_orders
from evenkeel.sources.schemas import ORDERS, SchemaMismatch, require_schema
from evenkeel.sources.tables import read_validated_table, table_path
from tests.comparing import assert_same_rows, collect_rows


def test_sample_orders_are_deterministic_and_match_requested_skew(spark):
    orders = generate_sample_orders(spark, 5000, hot_share=0.8)
    require_schema(orders.schema, ORDERS, "sample")
    hot_share = avg((col("partition_key") == "web_main").cast("int"))
    share, min_amount, max_amount = orders.agg(
        hot_share, F.min("amount"), F.max("amount")
    ).first()
    assert (
        share == pytest.approx(0.8, abs=0.02) and 10 <= min_amount < max_amount <= 500
    )
    assert_same_rows(orders, generate_sample_orders(spark, 5000))
    assert collect_rows(orders) != collect_rows(
        generate_sample_orders(spark, 5000, seed=1)
    )


def test_validated_read_rejects_missing_column(spark, tmp_path):
    generate_sample_orders(spark, 5).drop("amount").write.parquet(
        table_path(tmp_path, "raw_orders")
    )
    with pytest.raises(SchemaMismatch, match="amount is missing"):
        read_validated_table(spark, str(tmp_path), "raw_orders")


def test_deliveries_are_sorted_oldest_first_including_edge_case_dates(spark):
    days = [date.min, date(1582, 10, 10), date(2025, 1, 1), date.max]
    deliveries = split_deliveries(
        spark.createDataFrame(zip(days[::-1] * 2), "day date"), "day"
    )
    actual = [
        (batch.label, batch.row_count, collect_rows(batch.rows)) for batch in deliveries
    ]
    assert actual == [(day, 2, [(day,)] * 2) for day in days]


def test_split_deliveries_rejects_null_batch_keys(spark):
    with pytest.raises(ValueError, match="2 rows have no batch_no"):
        split_deliveries(
            spark.range(6).selectExpr("nullif(id % 3, 0) AS batch_no"), "batch_no"
        )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = workspace.materialize(
        spark.range(50).select(rand().alias("draw")), "draws"
    )
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_SETTING)
    assert {checkpoint_dir in path for path in materialized_df.inputFiles()} == {True}
    assert_same_rows(materialized_df, materialized_df)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    session = mock.Mock()
    session.sparkContext.master = "yarn"
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_scratch_dir(session)
