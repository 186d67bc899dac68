"""Daily totals of returned goods, from lines and headers that arrive in separate directories."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from evenkeel.functions.dates import slashed_day
from evenkeel.sources.schemas import RETURN_LINES, RETURN_ORDERS
from evenkeel.sources.tables import table_glob
from evenkeel.streaming.jobs import ROCKSDB_STATE_STORE_SETTINGS, StreamJob


def start_return_totals(job: StreamJob, header_source: str) -> StreamingQuery:
    """Start a query that counts the distinct lines and units in ``job.source`` by header date.

    Instead of a stream-stream join, both streams are aggregated into one state row per return, so
    a recall with millions of lines is one row, and a late header reassigns them all at once. Either
    side can be arbitrarily late, so state never expires and is stored on disk. The totals have one
    row per day and are published as a single file, so readers never see a line under two dates.
    """
    lines = (
        _deduplicate_within_batches(job.read(RETURN_LINES))
        .dropDuplicates()
        .select("return_order_id", "quantity", lit(False).alias("is_header"))
    )
    created_on = slashed_day("creation_date").alias("created_on")
    headers = (
        replace(job, source=header_source)
        .read(RETURN_ORDERS)
        .filter(isnotnull("return_order_id"))
        .select("return_order_id", created_on, lit(True).alias("is_header"))
    )
    return_totals = (
        lines.unionByName(headers, allowMissingColumns=True)
        .groupBy("return_order_id")
        .agg(
            bool_or("is_header").alias("has_header"),
            F.min("created_on").alias("created_on"),
            count_if(~col("is_header")).alias("lines"),
            F.sum("quantity").alias("units"),
        )
    )
    return job.publish(
        return_totals,
        "created_on",
        _aggregate_by_day,
        file_count=1,
        settings=ROCKSDB_STATE_STORE_SETTINGS,
    )


def stream_return_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream return lines and their headers into totals per return date."""
    job = StreamJob.over_table(spark, data_dir, "return_lines")
    start_return_totals(job, table_glob(data_dir, "return_orders")).awaitTermination()
    return spark.read.parquet(job.target)


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch to avoid shuffling every duplicate of a row to a single task."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def _aggregate_by_day(returns: DataFrame) -> DataFrame:
    return (
        returns.filter(col("lines") > 0)
        .groupBy("has_header", "created_on")
        .agg(F.sum("lines").alias("line_count"), F.sum("units").alias("total_quantity"))
    )
