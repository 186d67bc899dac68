"""Tests for table memory usage reports and column type recommendations."""

import pytest

from evenkeel.operators.partitioning import named_memory_report
from evenkeel.operators.type_advice import advise_types
from evenkeel.plans.skew import storage
from evenkeel.plans.skew.sql import TYPE_ADVICE
from tests.comparing import assert_same_rows


def test_type_advice_matches_reference_sql(spark, tables):
    tables.assert_matches(storage.column_type_advice(spark, tables.folder), TYPE_ADVICE)


def test_type_is_recommended_only_if_all_values_fit(spark):
    columns = {
        "small": ["-2147483648", "0", None],
        "large": ["2147483648", "9223372036854775807", "1"],
        "a.fraction": ["0.5", "-1234567.12345678", "3"],
        "day": ["2024-02-29", "0001-01-01", None],
        "code": ["0042", "1.", " 1"],
        "long": ["9223372036854775808", "2025-02-29", ""],
        "unused": [None, None, None],
    }
    schema = ", ".join(f"`{name}` string" for name in columns)
    assert_same_rows(
        advise_types(spark.createDataFrame(zip(*columns.values()), schema)).drop(
            "current_type"
        ),
        [
            ("small", 2, 2, 2, 2, 0, "int"),
            ("large", 3, 1, 3, 2, 0, "bigint"),
            ("a.fraction", 3, 1, 1, 3, 0, "double"),
            ("day", 2, 0, 0, 0, 2, "date"),
            ("code", 3, 0, 0, 0, 0, "string"),
            ("long", 3, 0, 0, 0, 0, "string"),
            ("unused", 0, 0, 0, 0, 0, "string"),
        ],
    )


def test_type_advice_is_empty_without_string_or_integer_columns(spark):
    assert advise_types(spark.range(3).selectExpr("id / 2 AS half")).isEmpty()


def test_partition_row_counts_sum_to_table_row_count(spark, tables):
    report = storage.table_memory_report(spark, tables.folder).collect()
    assert len(report) == 4
    for row in report:
        [(expected_count,)] = tables.rows(f"SELECT count(*) FROM {row.table_name}")
        assert row.row_count == sum(row.partition_rows) == expected_count
        assert row.partition_count == len(row.partition_rows)
        assert row.size_mb == row.size_bytes / 2**20


def test_memory_report_includes_empty_partitions_in_order(spark, reports):
    df = (
        spark.range(0, 12, 1, 4)
        .filter("id < 2 OR id > 7")
        .selectExpr("id", "'é' AS text")
    )
    report = named_memory_report(df, "few")
    assert_same_rows(report, [("few", 6, 60, 60 / 2**20, 4, [2, 0, 1, 3])])
    assert "few: 0.00 MB in 4 partitions of [2, 0, 1, 3] rows" in reports.text


@pytest.mark.parametrize("key", ["id", "a"])
def test_memory_report_matches_actual_partitions_after_shuffle(spark, key):
    wide_df = spark.range(150_000).selectExpr(
        "id", *(f"xxhash64(id, '{n}') AS {n}" for n in "abc")
    )
    shuffled_df = wide_df.repartition(key)
    report = named_memory_report(shuffled_df, "shuffled").first()
    assert report.partition_rows == shuffled_df.rdd.glom().map(len).collect()
