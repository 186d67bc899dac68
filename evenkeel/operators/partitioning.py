"""Inspect and rebalance the distribution of rows across partitions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    count_distinct,
    expr,
    get,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from evenkeel.functions.ordering import asc
from evenkeel.functions.salts import row_salt
from evenkeel.functions.skew import skew_ratio
from evenkeel.functions.values import sum_or_zero
from evenkeel.operators import windows
from evenkeel.operators.joins import lookup_join
from evenkeel.operators.profiling import key_counts
from evenkeel.operators.salting import with_uniform_bucket
from evenkeel.operators.sizing import Size, measure_size, row_bytes
from evenkeel.reporting import log
from evenkeel.settings import MIB
from evenkeel.sources.workspace import materialize


def partition_sizes(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Return ``row_count`` and ``size_bytes`` per ``partition_id``, including empty partitions.

    Pass the number of ``partitions`` if it is known; determining it runs the shuffles of ``df``.
    """
    if partitions is None:
        df, partitions = _with_optimizer_barrier(df)
    sizes = df.groupBy(spark_partition_id().alias("partition_id")).agg(
        F.count("*").alias("row_count"), F.sum(row_bytes(df)).alias("size_bytes")
    )
    return _with_empty_partitions(sizes, partitions)


def file_sizes(scan: DataFrame) -> DataFrame:
    """Return the on-disk size, row count and in-memory size of each file with rows in ``scan``.

    ``split_count`` is the number of input splits. A large file with one split causes a straggler.
    """
    metadata = scan.metadataColumn("_metadata")
    file_columns = [
        metadata.file_path.alias("file_path"),
        metadata.file_size.alias("file_bytes"),
    ]
    return scan.groupBy(*file_columns).agg(
        count_distinct(metadata.file_block_start).alias("split_count"),
        F.count("*").alias("row_count"),
        F.sum(row_bytes(scan)).alias("size_bytes"),
    )


def memory_report(df: DataFrame) -> DataFrame:
    """Return a one-row summary of partition count, row count, size and partition skew."""
    return partition_sizes(df).agg(
        F.count("*").alias("partition_count"),
        sum_or_zero("row_count").alias("row_count"),
        sum_or_zero("size_bytes").alias("size_bytes"),
        F.min("row_count").alias("min_partition_rows"),
        F.max("row_count").alias("max_partition_rows"),
        F.max("size_bytes").alias("max_partition_bytes"),
    )


def named_memory_report(df: DataFrame, name: str) -> DataFrame:
    """Log and return a one-row summary of the size of ``df`` and its row counts by partition ID."""
    partition_rows = sort_array(
        collect_list(struct("partition_id", "row_count"))
    ).row_count
    size_bytes = sum_or_zero("size_bytes")
    summary = partition_sizes(df).select(
        lit(name).alias("table_name"),
        sum_or_zero("row_count").alias("row_count"),
        size_bytes.alias("size_bytes"),
        (size_bytes / MIB).alias("size_mb"),
        F.count("*").cast("int").alias("partition_count"),
        partition_rows.alias("partition_rows"),
    )
    report = summary.toArrow()
    log.info(
        "%(table_name)s: %(size_mb).2f MB in %(partition_count)d partitions"
        " of %(partition_rows)s rows",
        report.to_pylist()[0],
    )
    return df.sparkSession.createDataFrame(report)


def predict_key_placement(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Predict each partition's keys and row count after ``df.repartition(partitions, key)``.

    Only key counts are shuffled, so this detects a skewed task without running it.
    """
    # Wrapped in a struct because collect_list drops nulls.
    keys = array_sort(collect_list(struct(key)).getField(key))
    placement = (
        key_counts(df, [key])
        .groupBy(_hash_partition_id([key], partitions))
        .agg(keys.alias("partition_keys"), F.sum("row_count").alias("row_count"))
    )
    return _with_empty_partitions(placement, partitions).withColumn(
        "partition_keys", coalesce("partition_keys", array())
    )


def predict_shuffle_balance(
    df: DataFrame, keys: Sequence[str], partitions: int
) -> DataFrame:
    """Return a one-row skew summary for ``df.repartition(partitions, *keys)`` without running it.

    ``imbalance`` is the largest partition's row count divided by the mean; 1 is perfectly balanced.
    """
    sizes = key_counts(
        df.select(_hash_partition_id(keys, partitions)), ["partition_id"]
    )
    return sizes.agg(
        F.count("*").alias("used_partitions"),
        F.max("row_count").alias("largest_partition"),
        skew_ratio(F.max("row_count"), lit(partitions), F.sum("row_count")).alias(
            "imbalance"
        ),
    )


def repartition_evenly(
    df: DataFrame, partitions: int = 100, *, stable_order: bool = False
) -> DataFrame:
    """Add a uniformly distributed ``partition_id`` and shuffle each row to that exact partition.

    See :func:`~evenkeel.operators.salting.with_uniform_bucket` for ``stable_order``.
    """
    bucketed = with_uniform_bucket(
        df, "partition_id", lit(partitions), stable_order=stable_order
    )
    return bucketed.repartitionById(partitions, "partition_id")


@dataclass(frozen=True)
class SizedPartitions:
    rows: DataFrame
    count: int
    size: Size


def repartition_by_size(df: DataFrame, target_mib: float = 128) -> SizedPartitions:
    """Measure ``df`` and repartition it round-robin into one partition per full ``target_mib``."""
    size = measure_size(df)
    num_partitions = max(1, int(size.mib // target_mib))
    return SizedPartitions(df.repartition(num_partitions), num_partitions, size)


def frequency_bins(df: DataFrame, key: str, bins: int = 100) -> DataFrame:
    """Pack whole keys into bins, least frequent first, filling each to 1/``bins`` of all rows.

    Returns every key with its ``row_count``, ``bin_id`` and ``bin_rows``.

    Packing is sequential, but keys with equal counts are interchangeable. Bin boundaries can
    therefore be derived from the histogram of counts, which for N rows has under sqrt(2N) entries.
    Keys are never collected to the driver; each is assigned a bin by its position in packing order.
    """
    counts = materialize(key_counts(df, [key]), "key-counts")
    histogram = counts.groupBy("row_count").count().toArrow().sort_by("row_count")
    end_positions, bin_rows = _pack_bins(
        *(column.to_numpy() for column in histogram.columns), bins
    )
    order_by = ["row_count", asc(key, nulls_last=True)]
    ranked = windows.with_windows(
        counts, [], order_by, {"position": windows.row_number()}
    )
    preceding_bins = F.filter(
        _long_array_literal(end_positions), lambda end: end < col("position")
    )
    return ranked.select(
        key, "row_count", F.size(preceding_bins).alias("bin_id")
    ).withColumn("bin_rows", get(_long_array_literal(bin_rows), "bin_id"))


def repartition_by_frequency(df: DataFrame, key: str, bins: int = 100) -> DataFrame:
    """Add each row's ``bin_id`` from :func:`frequency_bins` and give every bin its own partition.

    A key stays in one partition unless its row count alone exceeds the target bin size. Its bin
    then gets as many partitions as it needs, and the key is salted across them.
    """
    key_bins = materialize(frequency_bins(df, key, bins), "key-bins")
    bin_sizes = (
        key_bins.select("bin_id", "bin_rows").distinct().toArrow().sort_by("bin_id")
    )
    bin_rows = bin_sizes["bin_rows"].to_pylist()
    target_rows = _target_rows_per_bin(sum(bin_rows), bins)
    spans = [max(1, row_count // target_rows) for row_count in bin_rows]
    start_partitions = list(accumulate(spans, initial=0))
    placement = key_bins.select(
        key,
        "bin_id",
        get(_long_array_literal(start_partitions), "bin_id").alias("_partition"),
        when(
            col("row_count") > target_rows, get(_long_array_literal(spans), "bin_id")
        ).alias("_span"),
    )
    offset = coalesce(row_salt(df.schema, col("_span")), lit(0))
    return (
        lookup_join(df, placement, [key], null_safe=True)
        .withColumn("_partition", (col("_partition") + offset).cast("int"))
        .repartitionById(max(1, start_partitions[-1]), "_partition")
        .drop("_partition", "_span")
    )


def _hash_partition_id(keys: Sequence[str], partitions: int) -> Column:
    return pmod(F.hash(*keys), partitions).alias("partition_id")


def _target_rows_per_bin(total_rows: int, bins: int) -> int:
    return max(1, total_rows // bins)


def _pack_bins(
    key_sizes: np.ndarray, keys_per_size: np.ndarray, bins: int
) -> tuple[list[int], list[int]]:
    """Compute each bin's end position and row count from a histogram of key sizes."""
    cumulative_rows = np.cumsum(key_sizes * keys_per_size)
    cumulative_keys = np.cumsum(keys_per_size)
    total_rows = int(cumulative_rows[-1]) if len(cumulative_rows) else 0
    target_rows = _target_rows_per_bin(total_rows, bins)
    end_positions, bin_rows, packed_rows = [], [], 0
    while packed_rows < total_rows:
        target_end = min(packed_rows + target_rows, total_rows)
        index = np.searchsorted(cumulative_rows, target_end)
        excess_keys = (cumulative_rows[index] - target_end) // key_sizes[index]
        actual_end = int(cumulative_rows[index] - excess_keys * key_sizes[index])
        end_positions.append(int(cumulative_keys[index] - excess_keys))
        bin_rows.append(actual_end - packed_rows)
        packed_rows = actual_end
    return end_positions, bin_rows


def _with_optimizer_barrier(df: DataFrame) -> tuple[DataFrame, int]:
    """Return ``df`` behind an optimizer barrier, along with its partition count.

    A report reads only some columns. Column pruning would shrink a shuffle in ``df`` and produce
    fewer partitions than the caller gets. The rows stay in the JVM.
    """
    spark, jvm_rdd = df.sparkSession, df._jdf.rdd()
    jvm_df = spark._jsparkSession.createDataFrame(jvm_rdd, df._jdf.schema())
    return DataFrame(jvm_df, spark), jvm_rdd.getNumPartitions()


def _long_array_literal(values: list[int]) -> Column:
    return expr(f"array({', '.join(map(str, values))})").cast("array<bigint>")


def _with_empty_partitions(partition_stats: DataFrame, partitions: int) -> DataFrame:
    ids = partition_stats.sparkSession.range(partitions, numPartitions=1)
    all_ids = ids.select(col("id").cast("int").alias("partition_id"))
    return all_ids.join(partition_stats, "partition_id", "full").fillna(0)
