"""Exact percentiles for groups of any size.

Partial percentiles cannot be merged, so salting does not help, and Spark's built-in exact
percentile holds all distinct values of a group in a single task's memory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from evenkeel.operators import windows
from evenkeel.operators.aggregation import aggregate
from evenkeel.operators.profiling import key_counts
from evenkeel.sources.workspace import materialize


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact nearest-rank ``percentiles`` (0 to 100) of ``column`` for each group.

    Nulls are ignored, and all-null groups are omitted. Values are pre-aggregated into counts
    before the shuffle, and a sliced window then computes the cumulative counts.
    """
    if not all(0 <= percent <= 100 for percent in percentiles.values()):
        raise ValueError("percents must lie from 0 to 100")
    counts = materialize(
        key_counts(df.filter(isnotnull(column)), [*keys, column]), "value-counts"
    )
    sums = {
        "_so_far": windows.running_sum("row_count"),
        "_all": windows.group_sum("row_count"),
    }

    def build_percentile_expr(percent: float) -> Column:
        return F.min(when(col("_so_far") * 100 >= col("_all") * percent, col(column)))

    aggregates = {
        name: build_percentile_expr(percent) for name, percent in percentiles.items()
    }
    return aggregate(
        windows.with_windows(counts, keys, [column], sums), keys, aggregates
    )
