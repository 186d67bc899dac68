"""Exact key skew metrics. Null is treated as a distinct key."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    explode,
    greatest,
    grouping_id,
    lit,
    pmod,
    row_number,
    stddev_samp,
    when,
)

from evenkeel.functions.ordering import SortKey, asc, desc
from evenkeel.functions.salts import key_hash, row_salt
from evenkeel.functions.skew import (
    HIGH_RATIO,
    alert_level,
    severity,
    skew_ratio,
    frequency_sort_key,
)
from evenkeel.functions.values import sum_or_zero
from evenkeel.operators import windows
from evenkeel.operators.grouping import Grouping
from evenkeel.reporting import log, show
from evenkeel.sources.catalog import BucketSpec, choose_grouping_task_count
from evenkeel.sources.workspace import materialize


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` for each combination of ``keys``."""
    return df.groupBy(*keys).agg(count("*").alias("row_count"))


def key_frequency(df: DataFrame, key: str) -> DataFrame:
    """Return each key with ``row_count``, ``row_share`` and ``position``, most frequent first."""
    counts = materialize(key_counts(df, [key]), "key-counts")
    total_rows = counts.select(F.sum("row_count")).scalar()
    position = {"position": windows.row_number()}
    ranked = windows.with_windows(counts, [], _frequency_sort_order(key), position)
    row_share = (col("row_count") / total_rows).alias("row_share")
    return ranked.select(key, "row_count", row_share, "position").orderBy("position")


def most_frequent_keys(counts: DataFrame, key: str, limit: int = 20) -> DataFrame:
    """Return the top ``limit`` rows of :func:`key_counts` by frequency, with their ``position``."""
    order_by = [sort_key.sort_column() for sort_key in _frequency_sort_order(key)]
    position = row_number().over(Window.orderBy(*order_by)).alias("position")
    return counts.orderBy(*order_by).limit(limit).select(position, key, "row_count")


def find_dominant_keys(df: DataFrame, key: str, min_share: float = 0.01) -> list:
    """Collect the highly skewed keys with over ``min_share`` of all rows, which limits their number."""
    counts = key_counts(df, [key])
    threshold = greatest(HIGH_RATIO * avg("row_count"), min_share * F.sum("row_count"))
    dominant = counts.filter(col("row_count") > counts.select(threshold).scalar())
    return [row[key] for row in dominant.collect()]


def count_statistics(
    counts: DataFrame, group_by: Sequence[str] = (), *extra_aggregates: Column
) -> DataFrame:
    """Summarize :func:`key_counts` in one row, or in one row per value of ``group_by``."""
    return (
        counts.groupBy(*group_by)
        .agg(
            sum_or_zero("row_count").alias("row_count"),
            count("row_count").alias("key_count"),
            avg("row_count").alias("avg_count"),
            F.max("row_count").alias("max_count"),
            F.min("row_count").alias("min_count"),
            stddev_samp("row_count").alias("stddev_count"),
            *extra_aggregates,
        )
        .withColumn("skew_ratio", skew_ratio("max_count", "key_count", "row_count"))
    )


def assess_skew(df: DataFrame, key: str) -> DataFrame:
    """Return one row of :func:`count_statistics` with ``severity``, and log the top keys."""
    counts = materialize(key_counts(df, [key]), "key-counts")
    show(f"Most frequent values of {key}", most_frequent_keys(counts, key))
    return count_statistics(counts).withColumn("severity", severity("skew_ratio"))


def top_key(key: str) -> Column:
    """Aggregate :func:`key_counts` to the most frequent key, breaking ties by smallest key."""
    return F.min(frequency_sort_key(key, "row_count")).key.alias("top_key")


def skew_profile(
    df: DataFrame,
    key_sets: Mapping[str, Sequence[str]],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Compute :func:`count_statistics` for several keys in one scan, always one row per ``label``.

    Composite keys are grouped column by column, never concatenated, so ("a", "bc") and
    ("ab", "c") do not collide.

    Args:
        partition_by: The columns shared by any keys whose cardinality is close to the row count.
            If given, a large table is first counted and sampled, then repartitioned by these
            columns into tasks of bounded size. This does not affect the result.
    """
    columns = list(dict.fromkeys(name for keys in key_sets.values() for name in keys))
    set_ids = {
        label: int("".join("0" if name in keys else "1" for name in columns), 2)
        for label, keys in key_sets.items()
    }
    grouping_sets = {set_ids[label]: list(keys) for label, keys in key_sets.items()}
    grouping = Grouping.plan(df, partition_by) if partition_by else Grouping()
    if grouping.buckets:
        counts = _repartition_and_count_keys(
            df.select(*columns), grouping_sets, grouping
        )
    else:
        counts = (
            df.groupingSets(list(grouping_sets.values()), *columns)
            .agg(grouping_id().alias("set_id"), count("*").alias("row_count"))
            .select("set_id", "row_count")
        )
    # A null-count placeholder row keeps each grouping set in the result when the input is empty.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(grouping_sets))), lit(None)
    )
    labels = array(
        *(when(col("set_id") == set_id, name) for name, set_id in set_ids.items())
    )
    return (
        count_statistics(counts.union(placeholders), ["set_id"])
        .withColumn("label", explode(array_compact(labels)))
        .drop("set_id")
    )


def log_alert(level: str, column: str, ratio: float) -> None:
    log_fn = log.critical if level == "CRITICAL" else log.warning
    log_fn(
        "%s skew on %s: its largest key has %.2f times the mean rows",
        level,
        column,
        ratio,
    )


def monitor_skew(
    df: DataFrame,
    columns: Sequence[str],
    alert: Callable[[str, str, float], None] = log_alert,
) -> DataFrame:
    """Classify the skew of each column and call ``alert`` for those that are not ``OK``."""
    report = (
        skew_profile(df, {name: [name] for name in columns})
        .select(
            col("label").alias("key_column"),
            col("max_count").alias("max_records"),
            col("avg_count").alias("avg_records"),
            "skew_ratio",
            (col("stddev_count") / col("avg_count")).alias("coefficient_variation"),
            alert_level("skew_ratio").alias("level"),
        )
        .toArrow()
    )
    for row in report.to_pylist():
        if row["level"] != "OK":
            alert(row["level"], row["key_column"], row["skew_ratio"])
    return df.sparkSession.createDataFrame(report)


def _repartition_and_count_keys(
    df: DataFrame, grouping_sets: Mapping[int, list[str]], grouping: Grouping
) -> DataFrame:
    """Return ``set_id`` and ``row_count`` for every key, repartitioning before aggregating.

    A key that includes the partition columns is fully counted within one task. A second shuffle
    merges only the partial counts of other keys and of hot groups, which are salted over all tasks.
    """
    partition_by = grouping.buckets.keys
    colocated_sets = [
        set_id
        for set_id, keys in grouping_sets.items()
        if set(partition_by) <= set(keys)
    ]
    cross_partition_sets = [
        set_id for set_id in grouping_sets if set_id not in colocated_sets
    ]
    # Each row yields one key per set. Size tasks for the larger list, with headroom for hot rows.
    keys_per_row = max(len(colocated_sets), len(cross_partition_sets)) + 1
    num_tasks = choose_grouping_task_count(
        df.sparkSession, grouping.row_count * keys_per_row
    )
    hashed_key = key_hash(df.schema, partition_by)
    is_hot = hashed_key.isin(*grouping.hot_hashes)
    task_id = when(is_hot, row_salt(df.schema, num_tasks)).otherwise(
        pmod(hashed_key, lit(num_tasks))
    )
    repartitioned = df.withColumn("_task", task_id.cast("int")).repartitionById(
        num_tasks, "_task"
    )

    def null_unless_grouped(name: str) -> Column:
        set_ids = [set_id for set_id, keys in grouping_sets.items() if name in keys]
        return when(col("set_id").isin(set_ids), col(name)).alias(name)

    def count_per_task(regular_sets: list[int], hot_sets: list[int]) -> DataFrame:
        set_ids = (
            when(is_hot, lit(hot_sets)).otherwise(lit(regular_sets)).cast("array<long>")
        )
        exploded = repartitioned.withColumn("set_id", explode(set_ids))
        keys_df = exploded.select(
            "_task", "set_id", *map(null_unless_grouped, df.columns)
        )
        return key_counts(keys_df, keys_df.columns)

    bucket_spec = BucketSpec(num_tasks, ("set_id", *df.columns))
    partial_counts = bucket_spec.distribute(
        count_per_task(cross_partition_sets, hot_sets=list(grouping_sets))
    )
    merged_counts = partial_counts.groupBy(*bucket_spec.keys).agg(
        F.sum("row_count").alias("row_count")
    )
    colocated_counts = count_per_task(colocated_sets, hot_sets=[])
    return colocated_counts.select("set_id", "row_count").union(
        merged_counts.select("set_id", "row_count")
    )


def _frequency_sort_order(key: str) -> list[SortKey]:
    return [desc("row_count"), asc(key, nulls_last=True)]
