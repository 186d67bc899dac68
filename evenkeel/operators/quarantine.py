"""Write accepted and quarantined rows to separate tables, and count both."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count_if

from evenkeel.reporting import log
from evenkeel.settings import overridden
from evenkeel.sources import files

ACCEPTED = "accepted"
QUARANTINED = "quarantined"
SKIPPED = "skipped"

# Spark sorts a task's rows by partition column unless it may open more writers than verdict values.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 4}


@dataclass(frozen=True)
class QuarantineResult:
    """Both tables as read back from storage, and the number of rows this run appended to each."""

    accepted: DataFrame
    quarantined: DataFrame
    accepted_rows: int
    quarantined_rows: int


def write_with_quarantine(
    df: DataFrame,
    verdict: Column,
    path: str,
    accepted_columns: Sequence[str],
    quarantined_columns: Sequence[str],
) -> QuarantineResult:
    """Append each row to the table ``<path>/verdict=<its verdict>``.

    This is a single write, so each row is classified once and a failure appends to neither table.
    Rows are written without sorting, so a task's memory usage does not grow with its input.
    """
    spark = df.sparkSession
    observation = Observation()
    output_columns = dict.fromkeys([*accepted_columns, *quarantined_columns])
    counts = [
        count_if(col("verdict") == name).alias(name) for name in (ACCEPTED, QUARANTINED)
    ]
    classified = df.select(*output_columns, verdict.alias("verdict")).observe(
        observation, *counts
    )
    with overridden(spark, _UNSORTED_WRITE_CONF):
        classified.write.parquet(path, mode="append", partitionBy="verdict")

    def read_partition(name: str, columns: Sequence[str]) -> DataFrame:
        partition_path = files.join(path, f"verdict={name}")
        files.make_folder(spark, partition_path)
        return spark.read.schema(df.select(*columns).schema).parquet(partition_path)

    row_counts = observation.get[ACCEPTED], observation.get[QUARANTINED]
    log.info("%s: %d rows accepted, %d quarantined", path, *row_counts)
    tables = read_partition(ACCEPTED, accepted_columns), read_partition(
        QUARANTINED, quarantined_columns
    )
    return QuarantineResult(*tables, *row_counts)
