"""Daily totals that are emitted once, when the watermark passes the end of the day."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    timestamp_seconds,
    to_date,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from evenkeel.sources.replay import replay_drops
from evenkeel.sources.schemas import ORDER_EVENTS
from evenkeel.sources.tables import read_table
from evenkeel.sources.workspace import new_scratch_path
from evenkeel.streaming.jobs import StreamJob

CLOSED_DAYS_SCHEMA = (
    "event_day date, partition_key string, total_amount double, order_count bigint"
)

# To support chained stateful operators, Spark filters late rows by the previous batch's watermark,
# which would let a closed day accept rows for one more drop. This job has only one such operator.
_CURRENT_WATERMARK_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}


def start_closed_daily_totals(job: StreamJob, grace: str = "1 hour") -> StreamingQuery:
    """Append each outlet's daily total once event time reaches the end of the day plus ``grace``.

    Events with a null time and late events for a day closed by an earlier micro-batch are dropped.
    Set ``files_per_trigger`` to the files per drop to make this independent of when the job runs.
    """
    totals_df = (
        job.read(ORDER_EVENTS)
        .filter(isnotnull("event_time"))
        .withColumns(
            {
                "event_day": to_date("event_time"),
                "clock": _to_watermark_timestamp("event_time"),
            }
        )
        .withWatermark("clock", grace)
        .groupBy(window("clock", "1 day"), "event_day", "partition_key")
        .agg(F.sum("amount").alias("total_amount"), count("*").alias("order_count"))
        .drop("window")
    )
    writer = (
        totals_df.writeStream.outputMode("append")
        .format("parquet")
        .option("path", job.target)
    )
    return job.start(writer, _CURRENT_WATERMARK_SETTINGS)


def read_closed_days(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(CLOSED_DAYS_SCHEMA).parquet(target)


def stream_closed_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order events one drop at a time and return the totals for closed days."""
    landing_dir = new_scratch_path(spark, "order_drops")
    files_per_drop = replay_drops(
        read_table(spark, data_dir, "order_stream"), "drop_no", landing_dir
    )
    job = StreamJob.over_table(spark, data_dir, "order_stream")
    num_partitions = min(files_per_drop, job.partition_count)
    job = replace(
        job,
        source=landing_dir,
        files_per_trigger=files_per_drop,
        partitions=num_partitions,
    )
    start_closed_daily_totals(job).awaitTermination()
    return read_closed_days(spark, job.target)


def _to_watermark_timestamp(ntz_column: str) -> Column:
    """Convert a ``timestamp_ntz`` column to a timestamp that supports watermarking.

    Unlike a cast, this ignores the session time zone. Measuring from year 1 keeps every value
    ahead of the initial watermark, which would otherwise drop days before 1970. As a result,
    progress reports show the watermark shifted 1969 years into the future.
    """
    elapsed = col(ntz_column) - lit("0001-01-01").cast("timestamp_ntz")
    return timestamp_seconds(elapsed.cast("decimal(19,6)"))
