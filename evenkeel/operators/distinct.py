"""Exact distinct counts, with task size independent of table size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from evenkeel.functions.values import sum_or_zero
from evenkeel.operators.grouping import Grouping


def distinct_counts(
    df: DataFrame, keys: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Return each key's ``row_count`` and the number of distinct non-null values per column.

    ``columns`` maps output names to input columns. Each column is grouped separately, by key *and*
    value, which also spreads a hot key across tasks.
    """
    if not columns:
        raise ValueError("name at least one column to count")
    row_count = df.count()

    def count_distinct_per_key(name: str) -> DataFrame:
        pairs = df.select(*keys, col(columns[name]).alias("_value"))
        grouping = Grouping.plan(pairs, pairs.columns, row_count)
        frequency = count("*").alias("_rows")
        value_counts = grouping.apply(
            pairs, lambda rows: rows.groupBy(*pairs.columns).agg(frequency)
        )
        return value_counts.groupBy(*keys).agg(
            lit(name).alias("_name"),
            F.sum("_rows").alias("_rows"),
            count("_value").alias("_values"),
        )

    first_name = next(iter(columns))
    key_rows = sum_or_zero(when(col("_name") == first_name, col("_rows"))).alias(
        "row_count"
    )
    counts = [
        sum_or_zero(when(col("_name") == name, col("_values"))).alias(name)
        for name in columns
    ]
    return (
        reduce(DataFrame.union, map(count_distinct_per_key, columns))
        .groupBy(*keys)
        .agg(key_rows, *counts)
    )
