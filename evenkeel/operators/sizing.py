"""Measure the in-memory size of a DataFrame with a full scan."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    map_keys,
    map_values,
    octet_length,
    struct,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    FloatType,
    IntegerType,
    MapType,
    ShortType,
    StringType,
    StructType,
    VariantType,
)

from evenkeel.functions.values import sum_or_zero
from evenkeel.settings import BROADCAST_BYTES, BROADCAST_ROWS, MIB
from evenkeel.sources.workspace import materialize

# Bytes per value for fixed-width types smaller than 8 bytes.
_NARROW_TYPE_BYTES = {
    BooleanType: 1,
    ByteType: 1,
    ShortType: 2,
    IntegerType: 4,
    FloatType: 4,
    DateType: 4,
}


@dataclass(frozen=True)
class Size:
    rows: int
    bytes: int

    @property
    def mib(self) -> float:
        return self.bytes / MIB

    def fits_broadcast(self, spark: SparkSession) -> bool:
        return self.rows < BROADCAST_ROWS.of(spark) and self.bytes < BROADCAST_BYTES.of(
            spark
        )


def measure_size(df: DataFrame) -> Size:
    """Return the row count of ``df`` and the total size of its values in bytes. Runs one job."""
    return Size(*df.agg(*_size_aggregates(df)).collect()[0])


def materialize_with_size(df: DataFrame, label: str) -> tuple[DataFrame, Size]:
    """Materialize ``df`` to the shared directory and measure its size in the same pass."""
    observation = Observation()
    return materialize(df.observe(observation, *_size_aggregates(df)), label), Size(
        **observation.get
    )


def column_sizes(df: DataFrame) -> DataFrame:
    """Return each column's size in bytes, plus a total labelled ``*``, in a single scan."""
    byte_totals = [
        sum_or_zero(_value_bytes(df[field.name], field.dataType)) for field in df.schema
    ]
    size_structs = [
        struct(lit(name).alias("column_name"), size.alias("size_bytes"))
        for name, size in zip([*df.columns, "*"], [*byte_totals, sum(byte_totals)])
    ]
    return (
        df.agg(count("*").alias("row_count"), array(*size_structs).alias("sizes"))
        .select("row_count", inline("sizes"))
        .select("column_name", "row_count", "size_bytes")
        .withColumn("size_mb", col("size_bytes") / MIB)
    )


@contextmanager
def cached_if_large(df: DataFrame, min_rows: int) -> Iterator[DataFrame]:
    """Persist ``df`` if it has more than ``min_rows`` rows, and unpersist it on exit.

    A DataFrame that is already cached stays cached.
    """
    if df.is_cached or df.count() <= min_rows:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def row_bytes(df: DataFrame) -> Column:
    """Return an expression for the total size of a row's values in bytes."""
    return sum(_value_bytes(df[field.name], field.dataType) for field in df.schema)


def _size_aggregates(df: DataFrame) -> list[Column]:
    return [count("*").alias("rows"), sum_or_zero(row_bytes(df)).alias("bytes")]


def _value_bytes(value: Column, data_type: DataType) -> Column:
    """Return a value's size in bytes. Nulls count as 0, except in fixed-width types."""
    zero = lit(0).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        return coalesce(octet_length(value), zero)
    if isinstance(data_type, VariantType):
        return _value_bytes(to_json(value), StringType())
    if isinstance(data_type, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in data_type),
            zero,
        )
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        total = aggregate(
            value, zero, lambda acc, x: acc + _value_bytes(x, element_type)
        )
        return coalesce(total, zero)
    if isinstance(data_type, MapType):
        key_bytes = _value_bytes(map_keys(value), ArrayType(data_type.keyType))
        return key_bytes + _value_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    is_wide_decimal = isinstance(data_type, DecimalType) and data_type.precision > 18
    return zero + (
        16 if is_wide_decimal else _NARROW_TYPE_BYTES.get(type(data_type), 8)
    )
