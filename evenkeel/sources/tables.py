"""Input tables: one Parquet file or directory named ``<table>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evenkeel.sources import files
from evenkeel.sources.schemas import TABLES, require_schema


def table_path(data_dir: str, table: str) -> str:
    return files.join(data_dir, f"{table}.parquet")


def table_glob(data_dir: str, table: str) -> str:
    """Return the table's path as a glob, which a streaming source needs to read a single file."""
    return files.join(files.escape_glob(data_dir), f"{table}[.]parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLES[table]).parquet(table_path(data_dir, table))


def read_validated_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table for loading, raising if its files do not match the declared schema.

    Without validation, Spark would fill missing columns with nulls and the load would persist
    them.
    """
    path = table_path(data_dir, table)
    df = spark.read.parquet(path)
    require_schema(df.schema, TABLES[table], path, allow_extra=True)
    return df.select(*TABLES[table].names)


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged orders."""
    return read_table(spark, data_dir, "raw_orders")


def read_all_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the incremental batches with the staged orders, which get a null ``batch_no``."""
    batches_df = read_table(spark, data_dir, "order_batches")
    return batches_df.unionByName(
        read_orders(spark, data_dir), allowMissingColumns=True
    )
