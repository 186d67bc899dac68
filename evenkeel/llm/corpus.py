"""Schema conventions and helpers for document tables, shared by all operators.

A document table has ``doc_id`` and ``text`` columns. Both may contain nulls or duplicates, and
additional columns may have any name. Null text is treated as empty, and null ids sort last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    first,
    lit,
    min_by,
    sha2,
    struct,
    substring,
    unhex,
)

from evenkeel.functions.salts import row_hash
from evenkeel.operators.joins import lookup_join
from evenkeel.operators.sizing import materialize_with_size
from evenkeel.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` and ``text`` cast to their standard types, followed by ``extra_cols``."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_id, text_or_empty().alias("text"), *extra_cols)


def text_key() -> Column:
    """Return a 16-byte hash of the text.

    Results are joined back to the documents on this key, since ids may be null or duplicated.
    """
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32)).alias("text_key")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string, mod ``num_folds``, is ``fold``. Never null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def join_materialized(
    df: DataFrame, lookup_df: DataFrame, *on: str, how: str = "inner"
) -> DataFrame:
    """Materialize and join ``lookup_df``, broadcasting it if small or else salting the hot keys."""
    materialized_df, size = materialize_with_size(lookup_df, "lookup")
    return lookup_join(df, materialized_df, on, how, lookup_size=size)


def deduplicate_by_text_key(df: DataFrame) -> DataFrame:
    """Keep one row per ``text_key``, with its row count (``copies``) and min id (``first_id``)."""
    value_cols = [name for name in df.columns if name not in ("doc_id", "text_key")]
    return df.groupBy("text_key").agg(
        F.min("doc_id").alias("first_id"),
        count("*").alias("copies"),
        *(first(name).alias(name) for name in value_cols),
    )


def fetch_texts(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Join ``text`` onto ``keys_df``, which has one row per ``text_key`` and a ``copies`` count.

    Only texts with multiple copies need the deduplication shuffle.
    """
    joined_df = join_materialized(
        texts(docs, text_key()).drop("doc_id"), keys_df, "text_key"
    )
    return joined_df.filter("copies = 1").union(
        joined_df.filter("copies > 1").dropDuplicates(["text_key"])
    )


def exclude_texts(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_df`` on ``text_key``, preserving all input columns."""
    keys_df = excluded_df.select("text_key").distinct()
    return join_materialized(
        _wrap_rows_in_struct(docs), keys_df, "text_key", how="left_anti"
    ).select("row.*")


def deduplicate_by_group(docs: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Keep one row of ``docs`` per group and all ungrouped rows, preserving all input columns.

    ``groups_df`` has one row per grouped ``text_key``, with its ``group`` and ``keep_id``.
    If several rows in a group have that id, the row hash breaks the tie.
    """
    wrapped_df = _wrap_rows_in_struct(docs)
    joined_df = join_materialized(wrapped_df, groups_df, "text_key", how="left")
    deduped_df = (
        joined_df.filter("group IS NOT NULL AND row.doc_id <=> keep_id")
        .groupBy("group")
        .agg(min_by("row", row_hash(wrapped_df.schema)).alias("row"))
    )
    return (
        joined_df.filter("group IS NULL")
        .select("row")
        .union(deduped_df.select("row"))
        .select("row.*")
    )


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Wrap each row in a struct to avoid name collisions with temporary columns."""
    return docs.select(struct("*").alias("row"), text_key())
