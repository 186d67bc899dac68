"""Log a stream's cumulative key skew after each file drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, greatest
from pyspark.sql.streaming import StreamingQuery

from evenkeel.functions.skew import alert_level, skew_ratio, frequency_sort_key
from evenkeel.operators.profiling import key_counts
from evenkeel.sources import files
from evenkeel.sources.parquet import sync_folder, replace_part_files
from evenkeel.sources.schemas import ORDER_EVENTS
from evenkeel.streaming.jobs import StreamJob

SKEW_LOG_SCHEMA = """drop_no int, row_count bigint, key_count bigint, top_key string, max_count bigint,
    skew_ratio double, level string"""


def compute_cumulative_skew(counts_df: DataFrame) -> DataFrame:
    """Compute cumulative skew metrics for each drop from ``row_count`` per drop and outlet.

    Cumulative counts never decrease, so the top key after a drop is the one with the highest
    running count so far. Outlets therefore need no rows for drops they are absent from, and each
    window partition holds at most one row per drop.
    """
    outlet_window = Window.partitionBy("partition_key").orderBy("drop_no")
    per_drop_df = (
        counts_df.withColumn("reached", F.sum("row_count").over(outlet_window))
        .groupBy("drop_no")
        .agg(
            F.sum("row_count").alias("rows"),
            count_if(col("reached") == col("row_count")).alias("new_keys"),
            F.min(frequency_sort_key("partition_key", "reached")).alias("best"),
        )
    )
    cumulative_window = Window.orderBy("drop_no")
    top_outlet = F.min("best").over(cumulative_window)
    return (
        per_drop_df.select(
            "drop_no",
            F.sum("rows").over(cumulative_window).alias("row_count"),
            F.sum("new_keys").over(cumulative_window).alias("key_count"),
            top_outlet.key.alias("top_key"),
            top_outlet.rows.alias("max_count"),
        )
        .withColumn("skew_ratio", skew_ratio("max_count", "key_count", "row_count"))
        .withColumn("level", alert_level("skew_ratio"))
    )


def start_skew_alerts(job: StreamJob, open_drops: int = 8) -> StreamingQuery:
    """Maintain a plain Parquet skew log with one file, row and alert level per drop.

    The state holds per-outlet counts for the latest ``open_drops`` drops, whose rows may arrive
    out of order. Earlier drops are rolled up into the oldest open one. Rows with a closed or null
    ``drop_no`` also count toward the oldest open drop, leaving earlier log rows unchanged.
    """
    if open_drops < 1:
        raise ValueError(f"at least one drop must be open, not {open_drops}")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Alternate between two state directories so a retried batch reads the same prior state.
        previous_dir, current_dir = (
            _counts_folder(job, i) for i in (batch_id - 1, batch_id)
        )
        counts_df = key_counts(batch_df, ["drop_no", "partition_key"])
        reader = batch_df.sparkSession.read.schema(counts_df.schema)
        if batch_id:
            counts_df = _merge_counts(
                reader.parquet(previous_dir), counts_df, open_drops
            )
        sync_folder(counts_df, current_dir, "partition_key", job.partition_count)
        replace_part_files(
            compute_cumulative_skew(reader.parquet(current_dir)),
            job.target,
            col("drop_no"),
        )

    return job.start(job.read(ORDER_EVENTS).writeStream.foreachBatch(write_batch))


def stream_skew_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order events and return the skew log, one row per drop."""
    job = StreamJob.over_table(spark, data_dir, "order_stream")
    start_skew_alerts(job).awaitTermination()
    return spark.read.schema(SKEW_LOG_SCHEMA).parquet(job.target)


def _counts_folder(job: StreamJob, batch_id: int) -> str:
    return files.join(job.checkpoint, f"outlet-counts-{batch_id % 2}")


def _merge_counts(
    previous_df: DataFrame, new_df: DataFrame, open_drops: int
) -> DataFrame:
    """Sum the previous and new counts, rolling closed drops up into the oldest open drop."""
    open_drops_df = (
        previous_df.select("drop_no")
        .distinct()
        .orderBy(desc("drop_no"))
        .limit(open_drops)
    )
    drop_no = greatest("drop_no", open_drops_df.select(F.min("drop_no")).scalar())
    combined_df = previous_df.union(new_df).withColumn("drop_no", drop_no)
    return combined_df.groupBy("drop_no", "partition_key").agg(
        F.sum("row_count").alias("row_count")
    )
