"""Deduplicate an at-least-once event stream so that each event is written exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from evenkeel.sources import files
from evenkeel.sources.parquet import write_once
from evenkeel.sources.schemas import ORDER_EVENTS
from evenkeel.streaming.jobs import ROCKSDB_STATE_STORE_SETTINGS, StreamJob

EVENT_SCHEMA = StructType([field for field in ORDER_EVENTS if field.name != "drop_no"])


def start_distinct_events(job: StreamJob) -> StreamingQuery:
    """Write each micro-batch's previously unseen events to its own subdirectory of the target.

    ``dropDuplicates`` would shuffle all copies of an event to one task, whereas an aggregation
    combines them map-side. It tracks the first and last micro-batch containing each event by batch
    timestamp, which Spark checkpoints and reuses when it retries a batch.
    Duplicates can arrive arbitrarily late, so events are never evicted from the state.
    """
    new_events_df = (
        job.read(EVENT_SCHEMA)
        .withColumn("batch_time", current_timestamp())
        .groupBy(*EVENT_SCHEMA.names)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_first"))
        .filter("is_first")
        .drop("is_first")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_once(batch_df, job.target, f"micro_batch={batch_id}")

    files.make_folder(job.spark, job.target)
    writer = new_events_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return job.start(writer, ROCKSDB_STATE_STORE_SETTINGS)


def read_distinct_events(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(EVENT_SCHEMA).parquet(target).select(*EVENT_SCHEMA.names)


def stream_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order events and return the deduplicated table."""
    job = StreamJob.over_table(spark, data_dir, "order_stream")
    start_distinct_events(job).awaitTermination()
    return read_distinct_events(spark, job.target)
