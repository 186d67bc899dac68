"""Tests that a sort struct orders rows exactly as Spark's native sort does."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import array, col, explode, lit, rank

from evenkeel.functions.ordering import SortKey, desc, build_sort_struct

VALUES = {
    "bigint": ["-9223372036854775808", "-1", "0", "9223372036854775807"],
    "double": ["-inf", "-1.5", "-0.0", "0.0", "1e-300", "inf", "NaN"],
    "decimal(12,2)": ["-9999999999.99", "0", "0.01"],
    "boolean": ["true", "false"],
    "date": ["0001-01-01", "1970-01-01", "2025-03-30"],
    "timestamp": [
        "1960-01-01 00:00:00",
        "2025-03-30 00:59:59.999999",
        "2025-03-30 02:00:00",
    ],
    "timestamp_ntz": [
        "1960-01-01 00:00:00",
        "2025-03-30 01:30:00",
        "2025-03-30 02:15:00",
    ],
    "string": ["", " ", "a", "a\0", "ab", "B", "é", "￮", "😀"],
}


@pytest.mark.parametrize("kind", VALUES)
def test_sort_struct_matches_native_sort_for_all_orderings(spark, kind):
    texts = explode(lit([None, *VALUES[kind]] * 2)).alias("value")
    df = spark.range(1).select(texts).select(col("value").cast(kind))
    keys = [
        SortKey("value", descending, nulls_last)
        for descending in (False, True)
        for nulls_last in (False, True)
    ]
    rank_matches = [
        rank().over(Window.orderBy(key.sort_column()))
        == rank().over(Window.orderBy(build_sort_struct(df.schema, [key])))
        for key in keys
    ]
    assert all(all(row) for row in df.select(*rank_matches).collect())


def test_descending_sort_rejects_unsupported_type(spark):
    df = spark.range(1).select(array("id").alias("value"))
    with pytest.raises(TypeError, match="array<bigint>"):
        build_sort_struct(df.schema, [desc("value")])
