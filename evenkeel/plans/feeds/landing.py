"""Audit and load the CSV files of the four feeds, from a folder or from their archived lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when
from pyspark.sql.types import DateType, StructType

from evenkeel.functions.dates import long_year_day
from evenkeel.operators.csv_loading import (
    LINE_KINDS,
    CsvLayout,
    load_lines,
    parse_lines,
    with_line_kind,
)
from evenkeel.operators.quarantine import QuarantineResult
from evenkeel.reporting import reported
from evenkeel.sources import files, schemas
from evenkeel.sources.tables import read_table


def _with_date(schema: StructType, date_col: str) -> StructType:
    field_types = {field.name: field.dataType for field in schema}
    return schemas.build_schema(**(field_types | {date_col: DateType()}))


FEEDS = {
    "product": CsvLayout(schemas.PRODUCT, has_control_lines=True),
    "customer": CsvLayout(
        _with_date(schemas.CUSTOMER, "onboard_date"), parse_date=long_year_day
    ),
    "return_order": CsvLayout(_with_date(schemas.RETURN_ORDERS, "creation_date")),
    "return_line": CsvLayout(_with_date(schemas.RETURN_LINES, "dispatch_date")),
}


def load_feed(lines: DataFrame, feed: str, output_dir: str) -> QuarantineResult:
    """Load lines into the typed table and the quarantine under ``<output_dir>/<feed>``.

    ``lines`` is the output of :func:`~evenkeel.sources.csv_files.read_csv_lines` or
    :func:`read_archived_lines`.
    """
    with reported(f"{feed} CSV load"):
        return load_lines(lines, FEEDS[feed], files.join(output_dir, feed))


def read_archived_lines(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed's archived CSV lines, excluding headers."""
    lines = read_table(spark, data_dir, "landing_lines")
    return lines.filter((col("feed") == feed) & ~_is_header())


def csv_structure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each landed file's lines by kind to detect malformed files before loading."""
    field_counts = [
        when(col("feed") == feed, len(layout.schema)) for feed, layout in FEEDS.items()
    ]
    control_line_feeds = [
        feed for feed, layout in FEEDS.items() if layout.has_control_lines
    ]
    lines = with_line_kind(
        read_table(spark, data_dir, "landing_lines"),
        width=coalesce(*field_counts),
        has_control_lines=col("feed").isin(control_line_feeds),
    )
    kind = when(_is_header(), "header").otherwise(lines.kind)
    count_exprs = [
        count_if(kind == name).alias(f"{name}_lines")
        for name in ("header", *LINE_KINDS)
    ]
    return lines.groupBy("file_name", "feed").agg(
        count("*").alias("line_count"), *count_exprs
    )


def csv_rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejection count and first line number per file and reason, to report upstream."""
    feed_summaries = [
        parse_lines(read_archived_lines(spark, data_dir, feed), layout)
        .groupBy("feed", "file_name", "reason")
        .agg(
            count("reason").alias("line_count"), F.min("line_no").alias("first_line_no")
        )
        for feed, layout in FEEDS.items()
    ]
    # Filter on the count: predicate pushdown on `reason` would repeat the parsing many times.
    return reduce(DataFrame.union, feed_summaries).filter(col("line_count") > 0)


def _is_header() -> Column:
    return col("line_no") == 1
