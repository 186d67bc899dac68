"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from evenkeel.sources.files import ManagedFolder
from evenkeel.sources.parquet import stored

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may go without one; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="evenkeel-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory, for jobs with no explicit output path."""
    return ManagedFolder(spark, get_scratch_dir(spark), label).path


def materialize(
    df: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to the scratch directory and read it back, truncating its lineage.

    The result can be read any number of times until the Spark application ends.
    """
    output_dir = ManagedFolder(df.sparkSession, get_scratch_dir(df.sparkSession), label)
    materialized_df = stored(df, output_dir.path, partition_by=partition_by)
    output_dir.remove_at_exit()
    return materialized_df
