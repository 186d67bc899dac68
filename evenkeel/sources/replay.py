"""Recreate file drops from archived data so that they can be replayed through a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame

from evenkeel.sources import files
from evenkeel.sources.catalog import choose_bucket_count
from evenkeel.sources.deliveries import split_deliveries


def replay_drops(df: DataFrame, drop_column: str, landing_dir: str) -> int:
    """Write each drop to ``landing_dir`` in order and return the number of files per drop.

    Drops are padded with empty files to the same file count, so a stream that reads that many
    files per trigger, oldest first, processes exactly one drop per micro-batch.
    """
    spark = df.sparkSession
    drops = split_deliveries(df, drop_column)
    files_per_drop = choose_bucket_count(
        spark, max((drop.row_count for drop in drops), default=0)
    )
    files.make_folder(spark, landing_dir)
    for drop_count, drop in enumerate(drops, start=1):
        drop.rows.repartition(files_per_drop).write.parquet(landing_dir, mode="append")
        for _ in range(
            drop_count * files_per_drop
            - len(files.find(spark, landing_dir, "*.parquet"))
        ):
            df.limit(0).write.parquet(landing_dir, mode="append")
    return files_per_drop
