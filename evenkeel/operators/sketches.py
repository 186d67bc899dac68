"""Estimate data skew cheaply by scanning every row but shuffling only fixed-size sketches.

Column-level sketches are merged in two stages, so that no single task has to merge one sketch per
input task, of which there may be hundreds of thousands.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)

from evenkeel.functions.salts import task_salt
from evenkeel.functions.skew import skew_ratio
from evenkeel.functions.values import is_finite, sum_or_zero

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION = 14

# A frequent-items sketch of this size has a count error below 0.1% of the total row count.
_TRACKED_VALUES = 3_000
_COUNT_ERROR = 0.001

_MERGE_GROUPS = 256


def approx_distinct(column: str) -> Column:
    """Return an aggregate expression that estimates the number of distinct non-null values.

    Values are hashed first because the sketch ignores empty strings.
    """
    value_hash = when(isnotnull(column), xxhash64(column))
    return hll_sketch_estimate(hll_sketch_agg(value_hash, _HLL_PRECISION))


def approx_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return each column's values that occur in at least ``min_share`` of the rows, as strings.

    There are no false negatives, but values up to 0.2 percentage points below the threshold may
    also be returned.
    """
    if not 2 * _COUNT_ERROR < min_share <= 1:
        raise ValueError(f"min_share must lie above {2 * _COUNT_ERROR} and not above 1")
    threshold = min_share - _COUNT_ERROR
    return (
        _sketch_columns(
            df, columns, top=math.ceil(1 / (threshold - _COUNT_ERROR)), count_keys=False
        )
        .select("key_column", "row_count", inline("top"))
        .filter(col("count") >= col("row_count") * threshold)
        .selectExpr("key_column", "item AS key_value", "count AS estimated_count")
    )


def approx_skew(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate cardinality, maximum key frequency and skew ratio, returning one row per column."""
    # The sketch evicts all values when none is frequent; each key then has about one row.
    max_count = coalesce(array_max("top.count"), least("row_count", lit(1)))
    return (
        _sketch_columns(df, columns, top=1, count_keys=True)
        .select(
            "key_column",
            "row_count",
            "estimated_keys",
            max_count.alias("estimated_max"),
        )
        .withColumn(
            "estimated_ratio",
            skew_ratio("estimated_max", "estimated_keys", "row_count"),
        )
    )


def approx_cut_points(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    ranges: int,
    rank_error: float = 0.002,
) -> DataFrame:
    """Compute ``ranges`` - 1 evenly spaced approximate quantiles of each key's finite values.

    Returns ``value_count``, a 1-based ``cut_no`` and ``cut_value``, which is always an observed
    value for that key.
    """
    if ranges < 2:
        raise ValueError(f"cutting takes at least 2 ranges, not {ranges}")
    probabilities = [i / ranges for i in range(1, ranges)]
    quantiles = percentile_approx(column, probabilities, math.ceil(1 / rank_error))
    return (
        df.filter(is_finite(column))
        .groupBy(*keys)
        .agg(count("*").alias("value_count"), quantiles.alias("cuts"))
        .select(*keys, "value_count", posexplode("cuts").alias("cut_no", "cut_value"))
        .withColumn("cut_no", col("cut_no") + 1)
    )


def _sketch_columns(
    df: DataFrame, columns: Sequence[str], top: int, count_keys: bool
) -> DataFrame:
    """Return ``row_count``, the ``top`` values and optionally ``estimated_keys`` per column."""
    max_items = lit(_TRACKED_VALUES)

    def build_sketches(name: str) -> Column:
        top_k = call_function(
            "approx_top_k_accumulate", col(name).cast("string"), max_items
        )
        fields = [lit(name).alias("key_column"), top_k.alias("frequent")]
        if count_keys:
            fields.append(hll_sketch_agg(xxhash64(name), _HLL_PRECISION).alias("keys"))
        return struct(count("*").alias("row_count"), *fields)

    sketches = array(*map(build_sketches, columns)).alias("sketches")
    partial_df = (
        df.withColumn("_salt", task_salt(_MERGE_GROUPS)).groupBy("_salt").agg(sketches)
    )
    # Add empty sketches so that every column appears in the result even if the input is empty.
    partial_df = partial_df.select("sketches").union(df.limit(0).agg(sketches))
    merged_top_k = call_function("approx_top_k_combine", col("frequent"), max_items)
    merge_exprs = [
        sum_or_zero("row_count").alias("row_count"),
        call_function("approx_top_k_estimate", merged_top_k, lit(top)).alias("top"),
    ]
    if count_keys:
        merge_exprs.append(
            hll_sketch_estimate(hll_union_agg("keys")).alias("estimated_keys")
        )
    return partial_df.select(inline("sketches")).groupBy("key_column").agg(*merge_exprs)
