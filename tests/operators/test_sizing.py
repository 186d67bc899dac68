"""Tests for DataFrame size measurement and caching above a row count threshold."""

import pytest

from evenkeel.operators.sizing import (
    Size,
    cached_if_large,
    materialize_with_size,
    measure_size,
)


@pytest.mark.parametrize(
    "value, size",
    [
        ("'é😀 '", 7),
        ("string(null)", 0),
        ("double(null)", 8),
        ("date '2025-01-01'", 4),
        ("cast(1 AS decimal(20, 2))", 16),
        ("array('ab', null, 'c')", 3),
        ("map('key', array(1, 2))", 11),
        ("named_struct('flag', true, 'bytes', x'0102')", 3),
    ],
)
def test_measures_size_by_data_type(spark, value, size):
    assert measure_size(spark.range(3).selectExpr(f"{value} AS value")) == Size(
        3, 3 * size
    )


@pytest.mark.parametrize("row_count", [0, 100])
def test_measures_size_during_materialization(spark, row_count):
    materialized_df, size = materialize_with_size(spark.range(row_count), "numbers")
    assert size == measure_size(materialized_df) == Size(row_count, 8 * row_count)


@pytest.mark.parametrize("min_rows, is_cached", [(9, True), (10, False)])
def test_caches_above_threshold_and_unpersists_on_error(spark, min_rows, is_cached):
    df = spark.range(10)
    with pytest.raises(LookupError), cached_if_large(df, min_rows) as maybe_cached_df:
        assert maybe_cached_df.storageLevel.useMemory == is_cached
        raise LookupError
    assert not df.storageLevel.useMemory


def test_preserves_existing_cache(spark):
    df = spark.range(10).persist()
    with cached_if_large(df, 0):
        pass
    assert df.storageLevel.useMemory
    df.unpersist()
