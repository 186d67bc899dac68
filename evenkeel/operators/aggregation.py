"""Plain, salted and hot-key-only salted aggregation. All three return the same rows.

Spark already computes one partial aggregate per key and input task. For a hot key, the remaining
bottleneck is merging those partial aggregates in a single task, which is slow with very many
input tasks or large partial aggregates. Salting turns that merge into a two-level tree.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from evenkeel.functions.salts import key_hash, task_salt
from evenkeel.functions.values import null_safe_isin
from evenkeel.operators.grouping import Grouping
from evenkeel.operators.measures import Measure, infer_measure


def aggregate(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure | Column]
) -> DataFrame:
    """Aggregate by ``keys`` with one shuffle. Any Spark aggregate can be used as a measure."""
    agg_exprs = [
        (measure.whole if isinstance(measure, Measure) else measure).alias(name)
        for name, measure in measures.items()
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def sorted_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure | Column],
    grouping: Grouping | None = None,
) -> DataFrame:
    """Run :func:`aggregate` for measures that use sort-based aggregation, such as lists and sets.

    Sorting is only fast when the eight-byte prefix of the first key differs between rows, which is
    rare for a skewed key. Using a hash of all keys as the first key makes the prefixes differ.

    Large tables are repartitioned so that each task can sort in memory. The hash is added afterwards
    to keep it out of the shuffle. Planning the partitions scans ``df`` unless ``grouping`` is given.
    """
    hash_expr = key_hash(df.schema, keys)

    def aggregate_with_hash(rows: DataFrame) -> DataFrame:
        return aggregate(
            rows.withColumn("_hash", hash_expr), ["_hash", *keys], measures
        ).drop("_hash")

    return (grouping or Grouping.plan(df, keys)).apply(df, aggregate_with_hash)


def salted_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure | Column],
    salts: int = 100,
    *,
    salt_column: str | None = None,
) -> DataFrame:
    """Aggregate by ``keys`` and a salt, then merge up to ``salts`` partial aggregates per group.

    Args:
        measures: Also accepts Spark's built-in sum, count, min, max, avg and stddev.
        salt_column: An existing salt column to use, as added by :mod:`evenkeel.operators.salting`.
    """
    measures = {name: infer_measure(df, measure) for name, measure in measures.items()}
    if unmergeable := find_unmergeable_measures(df, measures):
        raise TypeError(
            f"no merge rule for {', '.join(unmergeable)}; see evenkeel.operators.measures"
        )
    unsalted_schema = aggregate(df, keys, measures).schema
    merged_df = (
        df.withColumn("_salt", col(salt_column) if salt_column else task_salt(salts))
        .groupBy(*keys, "_salt")
        .agg(*(measure.partial.alias(name) for name, measure in measures.items()))
        .groupBy(*keys)
        .agg(
            *(
                measure.merge(col(name)).alias(name)
                for name, measure in measures.items()
            )
        )
    )
    # Summing twice widens decimal precision twice, so cast back to the unsalted result type.
    decimal_fields = [
        field for field in unsalted_schema if isinstance(field.dataType, DecimalType)
    ]
    return merged_df.withColumns(
        {f.name: col(f.name).cast(f.dataType) for f in decimal_fields}
    )


def split_by_hot_keys(
    df: DataFrame, key: str, hot_keys: Collection
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into hot and regular rows. Null keys are hot only if ``None`` is listed."""
    is_hot = null_safe_isin(key, hot_keys)
    return df.filter(is_hot), df.filter(~is_hot)


def aggregate_with_hot_key_salting(
    df: DataFrame,
    key: str,
    measures: Mapping[str, Measure | Column],
    hot_keys: Collection,
    salts: int = 50,
) -> DataFrame:
    """Aggregate by ``key``, salting only ``hot_keys`` so that the rest skip the second shuffle."""
    hot_df, regular_df = split_by_hot_keys(df, key, hot_keys)
    hot_agg_df = salted_aggregate(hot_df, [key], measures, salts)
    return aggregate(regular_df, [key], measures).unionByName(hot_agg_df)


def find_unmergeable_measures(
    df: DataFrame, measures: Mapping[str, Measure | Column]
) -> list[str]:
    """Return the names of the measures that have no merge rule and so cannot be salted."""
    return [
        name
        for name, expr in measures.items()
        if isinstance(infer_measure(df, expr), Column)
    ]
