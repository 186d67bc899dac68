"""Helpers for writing plain Parquet directories."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    least,
    lit,
    pmod,
    xxhash64,
)

from evenkeel.functions.salts import key_hash
from evenkeel.settings import (
    MIB,
    get_bytes_setting,
    overridden,
    max_rows_per_grouping_task,
)
from evenkeel.sources import files

# High-cardinality IDs overflow Parquet's dictionaries, and Snappy does poorly on plain encoding.
TABLE_COMPRESSION = "zstd"

_ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_MIN_PARTITION_SIZE_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionSize"

# Low-end estimate of a row's size in compressed shuffle data.
_SHUFFLED_ROW_BYTES = 24

_FILES_PER_TASK = 4


def stored(
    df: DataFrame,
    path: str,
    *,
    mode: str = "errorifexists",
    partition_by: str | None = None,
) -> DataFrame:
    """Write ``df`` as Snappy-compressed Parquet and read it back."""
    df.write.parquet(path, mode, partition_by, compression="snappy")
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df


def overwrite_and_read(df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``output_dir`` with ``df`` and read it back.

    Spark's overwrite mode clears the directory before writing, so this raises if the directory
    contains anything other than Spark's Parquet output, or if ``df`` reads from it.
    """
    spark = df.sparkSession
    existing_paths = files.find(spark, output_dir, "[^.]*")
    if unexpected_paths := set(existing_paths) - set(
        files.find(spark, output_dir, "{part-*.parquet,_SUCCESS}")
    ):
        raise FileExistsError(f"{min(unexpected_paths)} is not part of an earlier copy")
    if files.is_file(spark, output_dir):
        raise NotADirectoryError(output_dir)
    data_files = (
        spark.read.schema(df.schema).parquet(output_dir).inputFiles()
        if existing_paths
        else []
    )
    if set(data_files) & set(df.inputFiles()):
        raise ValueError(
            f"{output_dir} cannot be overwritten with rows that are read from it"
        )
    return stored(df, output_dir, mode="overwrite")


def write_and_count(rows: DataFrame, write_fn: Callable[[DataFrame], object]) -> int:
    """Write ``rows`` with ``write_fn`` and return the row count without a separate count job."""
    observation = Observation()
    write_fn(rows.observe(observation, count("*").alias("rows")))
    return observation.get["rows"]


def write_once(rows: DataFrame, output_dir: str, name: str) -> None:
    """Atomically write the subdirectory ``name``, unless a previous attempt already did.

    The rows are evaluated either way, because stateful streaming queries require it.
    """
    spark = rows.sparkSession
    path = files.join(output_dir, name)
    staging_dir = files.ManagedFolder(spark, output_dir, "_draft")
    rows.write.parquet(staging_dir.path)
    if files.exists(spark, path):
        staging_dir.remove()
    else:
        staging_dir.publish_as(path)


def replace_part_files(
    rows: DataFrame, output_dir: str, file_no_col: Column
) -> set[int]:
    """Write one ``part-<n>.parquet`` per value of ``file_no_col`` and return the numbers written.

    Each file is replaced atomically and other files are untouched, so any Parquet reader can read
    the directory, even after a crash, and old versions do not accumulate.
    """
    spark = rows.sparkSession
    staging_dir = files.ManagedFolder(spark, output_dir, "_draft")
    partitioned_df = rows.withColumn("file_no", file_no_col).repartition("file_no")
    try:
        partitioned_df.write.option("maxRecordsPerFile", 0).parquet(
            staging_dir.path, partitionBy="file_no"
        )
        staged_files = _index_paths_by_number(
            files.find(spark, staging_dir.path, "*/*.parquet"), r".*file_no=(-?\d+)/"
        )
        for file_no, staged_file in staged_files.items():
            staging_dir.publish_file(staged_file, _part_path(output_dir, file_no))
    finally:
        staging_dir.remove()
    return set(staged_files)


def sync_folder(rows: DataFrame, output_dir: str, key: str, file_count: int) -> None:
    """Replace all data in a directory written by :func:`replace_part_files` with ``rows``.

    Each ``key`` value always hashes to the same file, so a partial update cannot duplicate it.
    """
    spark = rows.sparkSession
    existing_files = _index_paths_by_number(
        files.find(spark, output_dir, "part-*.parquet"), r".*/part-(\d+)\.parquet"
    )
    updated_file_nos = replace_part_files(
        rows, output_dir, pmod(xxhash64(key), file_count)
    )
    # An empty result still needs one file so that readers can infer the schema.
    for file_no in (existing_files.keys() | updated_file_nos or {0}) - updated_file_nos:
        staging_dir = files.ManagedFolder(spark, output_dir, "_draft")
        rows.limit(0).write.parquet(staging_dir.path)
        [empty_file] = files.find(spark, staging_dir.path, "*.parquet")
        staging_dir.publish_file(empty_file, _part_path(output_dir, file_no))
        staging_dir.remove()


@contextmanager
def arranged_by_folder(
    rows: DataFrame, column: str, most_rows: int
) -> Iterator[DataFrame]:
    """Yield ``rows`` rebalanced for a write partitioned by ``column``. Write inside the block.

    Each small partition is written as one file. Adaptive query execution splits a partition across
    tasks once it exceeds the advisory partition size or one core's share of ``most_rows``. Every
    file has a fixed creation cost, so even a small result is spread across all cores.
    """
    spark = rows.sparkSession
    with overridden(
        spark,
        {
            _ADVISORY_PARTITION_SIZE_SETTING: _target_task_bytes(spark, most_rows),
            _MIN_PARTITION_SIZE_SETTING: 1,
        },
    ):
        yield rows.hint("rebalance", column)


def repartition_groups_by_folder(
    rows: DataFrame, column: str, keys: Sequence[str], most_rows: int, task: str
) -> DataFrame:
    """Repartition like :func:`arranged_by_folder`, ahead of an aggregation by ``keys``.

    ``keys`` must include ``column``. Large partitions are split between groups, never within one,
    so grouping by ``keys`` and the added ``task`` column and then writing needs no further shuffle.
    """
    spark = rows.sparkSession
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    rows_per_task = min(
        _target_task_bytes(spark, most_rows) // _SHUFFLED_ROW_BYTES,
        max_rows_per_grouping_task(spark),
    )
    num_tasks = max(num_cores, math.ceil(most_rows / max(1, rows_per_task)))
    # Partition values can hash to the same task, so an even load needs several files per task.
    rows_per_file = max(1, rows_per_task // _FILES_PER_TASK)
    hashed_df = rows.withColumn("_folder", key_hash(rows.schema, [column]))
    split_counts_df = hashed_df.groupBy("_folder").agg(
        ceil(count("*") / rows_per_file).alias("_span")
    )
    large_partitions_df = spark.createDataFrame(
        split_counts_df.filter("_span > 1").toArrow()
    )
    num_splits = least(coalesce("_span", lit(1)), lit(num_tasks))
    task_index = pmod("_folder", lit(num_tasks)) + pmod(
        key_hash(rows.schema, keys), num_splits
    )
    return (
        hashed_df.join(broadcast(large_partitions_df), "_folder", "left")
        .select(*rows.columns, (task_index % num_tasks).cast("int").alias(task))
        .repartitionById(num_tasks, task)
    )


def _target_task_bytes(spark: SparkSession, most_rows: int) -> int:
    bytes_per_core = (
        most_rows * _SHUFFLED_ROW_BYTES // spark.sparkContext.defaultParallelism
    )
    return min(
        get_bytes_setting(spark, _ADVISORY_PARTITION_SIZE_SETTING),
        max(MIB, bytes_per_core),
    )


def _part_path(output_dir: str, file_no: int) -> str:
    return files.join(output_dir, f"part-{file_no:05d}.parquet")


def _index_paths_by_number(paths: list[str], pattern: str) -> dict[int, str]:
    return {int(match[1]): path for path in paths if (match := re.match(pattern, path))}
