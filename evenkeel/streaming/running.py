"""Running totals, updated incrementally as order files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from evenkeel.plans.orders.rollup import GROUP, merge_rollups, rollup
from evenkeel.sources.merged import MergedTable
from evenkeel.sources.schemas import ORDER_EVENTS, ORDERS
from evenkeel.sources.tables import read_table
from evenkeel.streaming.jobs import StreamJob


def start_key_totals(job: StreamJob) -> StreamingQuery:
    """Start a query that sums amounts per outlet. With no watermark, no late event is dropped."""
    events = job.read(ORDER_EVENTS)
    totals = events.groupBy("partition_key").agg(F.sum("amount").alias("total_amount"))
    return job.publish(totals, "partition_key")


def start_district_totals(job: StreamJob, key_lookup: DataFrame) -> StreamingQuery:
    """Start a query that sums amounts and counts events per district.

    An outlet with several active districts is assigned to the one that sorts first. Events are
    pre-aggregated per outlet before the lookup join, so both sides have one row per outlet
    regardless of skew in the stream.
    """
    districts = (
        key_lookup.filter("active")
        .groupBy("partition_key")
        .agg(F.min("lookup_value").alias("district"))
    )
    outlet_totals = (
        job.read(ORDER_EVENTS)
        .groupBy("partition_key")
        .agg(F.sum("amount").alias("amount"), count("*").alias("events"))
    )

    def aggregate_by_district(outlets: DataFrame) -> DataFrame:
        return (
            outlets.join(districts, "partition_key", "left")
            .groupBy("district")
            .agg(
                F.sum("amount").alias("total_amount"),
                F.sum("events").alias("order_count"),
            )
        )

    return job.publish(outlet_totals, "district", aggregate_by_district)


def start_rollup_upsert(job: StreamJob) -> StreamingQuery:
    """Start a query that upserts each micro-batch into the order rollup.

    The rollup is nearly as large as the orders, so it is merged into the target table instead of
    being duplicated in Spark's state store.
    """
    return job.merge(job.read(ORDERS), rollup, get_rollup_table(job))


def get_rollup_table(job: StreamJob) -> MergedTable:
    """Return the target table of :func:`start_rollup_upsert`. It can be read while the job runs."""
    return MergedTable(job.target_table(), GROUP, merge_rollups, job.partition_count)


def stream_key_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order events into a running total per outlet."""
    job = StreamJob.over_table(spark, data_dir, "order_stream")
    start_key_totals(job).awaitTermination()
    return spark.read.parquet(job.target)


def stream_district_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order events into running totals per sales district."""
    job = StreamJob.over_table(spark, data_dir, "order_stream")
    start_district_totals(
        job, read_table(spark, data_dir, "key_lookup")
    ).awaitTermination()
    return spark.read.parquet(job.target)


def stream_rollup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the incremental order batches into a rollup table with one current row per group."""
    job = StreamJob.over_table(spark, data_dir, "order_batches")
    start_rollup_upsert(job).awaitTermination()
    return get_rollup_table(job).read()
