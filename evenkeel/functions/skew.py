"""Expressions for the skew ratio, its severity levels and the most frequent key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import struct, try_divide, when

from evenkeel.functions.values import ColumnOrName, as_column

# Skew ratio thresholds above which a key is classified as moderately or highly skewed.
MODERATE_RATIO = 3
HIGH_RATIO = 10

# Default skew ratio at which mitigation is worth its overhead. Callers can override it.
MITIGATION_RATIO = 5


def skew_ratio(
    max_count: ColumnOrName, key_count: ColumnOrName, row_count: ColumnOrName
) -> Column:
    """Return the largest key's row count divided by the mean rows per key; null for no rows.

    Dividing last avoids rounding errors for ratios that fall exactly on a threshold.
    """
    return try_divide(
        as_column(max_count).cast("double") * as_column(key_count), row_count
    )


def severity(ratio: ColumnOrName) -> Column:
    return _classify_skew_ratio(as_column(ratio), "LOW", "MODERATE", "HIGH")


def alert_level(ratio: ColumnOrName) -> Column:
    return _classify_skew_ratio(as_column(ratio), "OK", "WARNING", "CRITICAL")


def frequency_sort_key(key: ColumnOrName, count: ColumnOrName) -> Column:
    """Build a struct that sorts by descending count, then by ascending key with nulls last.

    Its minimum is the most frequent key. The ``key`` and ``rows`` fields hold the key and count.
    """
    key, count = as_column(key), as_column(count)
    return struct(
        (-count).alias("rarity"),
        key.isNull().alias("unnamed"),
        key.alias("key"),
        count.alias("rows"),
    )


def _classify_skew_ratio(ratio: Column, low: str, moderate: str, high: str) -> Column:
    return (
        when(ratio > HIGH_RATIO, high)
        .when(ratio > MODERATE_RATIO, moderate)
        .otherwise(low)
    )
