"""Encode string values as partition directory names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    octet_length,
    regexp_replace,
    sha2,
    when,
)

DIGEST_BITS = 256

# Maximum file name length on HDFS and common local file systems.
_MAX_NAME_BYTES = 255

# The partition value Spark writes for nulls and empty strings.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Covers every character that Spark writes as a three-byte escape such as %2F.
_ESCAPED_CHAR_PATTERN = r"[\p{Cntrl}\p{Punct}&&[^_.-]]"


def is_valid_partition_value(column: str) -> Column:
    """Check that ``<column>=<value>`` is a valid directory name that round-trips; null for null."""
    value = col(column)
    max_value_bytes = _MAX_NAME_BYTES - len(f"{column}=".encode())
    fits_worst_case = octet_length(value) * 3 <= max_value_bytes
    fits_escaped = (
        octet_length(regexp_replace(value, _ESCAPED_CHAR_PATTERN, "%00"))
        <= max_value_bytes
    )
    return (
        (fits_worst_case | fits_escaped)
        & (value != _HIVE_DEFAULT_PARTITION)
        & ~value.contains("\0")
    )


def full_value_column_name(column: str) -> str:
    """Return the name of the column that preserves invalid partition values of ``column``."""
    return f"full_{column}"


def encode_partition_column(df: DataFrame, column: str) -> DataFrame:
    """Prepare ``df`` for partitioning by ``column``, replacing invalid values with their hash."""
    value = col(column)
    is_valid = is_valid_partition_value(column)
    partition_value = when(is_valid, value).otherwise(sha2(value, DIGEST_BITS))
    return df.withColumns(
        {
            full_value_column_name(column): when(~is_valid, value),
            column: partition_value,
        }
    )


def decode_partition_column(df: DataFrame, column: str) -> DataFrame:
    """Restore the original values replaced by :func:`encode_partition_column`."""
    return df.withColumn(column, coalesce(full_value_column_name(column), column)).drop(
        full_value_column_name(column)
    )
