"""Encode sort orders as comparable values for ``min``, ``max`` and range searches."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    concat,
    lit,
    struct,
    translate,
    unix_date,
    unix_micros,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Spark rounds decimals above this precision when negating them.
_EXACT_NEGATION_DIGITS = 34


@dataclass(frozen=True)
class SortKey:
    """A sort column with its direction and null ordering."""

    name: str
    descending: bool = False
    nulls_last: bool = False

    def reversed(self) -> SortKey:
        return SortKey(self.name, not self.descending, not self.nulls_last)

    def sort_column(self) -> Column:
        column = col(self.name)
        if self.descending:
            return (
                column.desc_nulls_last()
                if self.nulls_last
                else column.desc_nulls_first()
            )
        return column.asc_nulls_last() if self.nulls_last else column.asc_nulls_first()


def asc(name: str, *, nulls_last: bool = False) -> SortKey:
    return SortKey(name, descending=False, nulls_last=nulls_last)


def desc(name: str, *, nulls_last: bool = True) -> SortKey:
    return SortKey(name, descending=True, nulls_last=nulls_last)


def to_sort_keys(order_by: Iterable[SortKey | str]) -> list[SortKey]:
    """Convert column names to sort keys using Spark's default of ascending, nulls first."""
    return [asc(key) if isinstance(key, str) else key for key in order_by]


def build_sort_struct(schema: StructType, order_by: Iterable[SortKey | str]) -> Column:
    """Build a value whose ascending order matches the row order given by ``order_by``.

    Spark compares structs field by field, ascending with nulls first, so each key is encoded
    as fields that produce the requested order under that comparison.
    """
    fields = []
    for key in to_sort_keys(order_by):
        value = col(key.name)
        if key.nulls_last:
            fields.append(value.isNull())
        fields += (
            _invert_sort_order(value, schema[key.name].dataType)
            if key.descending
            else [value]
        )
    if not fields:
        return lit(0)
    return struct(
        *(field.alias(f"field_{index}") for index, field in enumerate(fields))
    )


def _invert_sort_order(value: Column, data_type: DataType) -> list[Column]:
    """Return fields that sort in the reverse order of ``value``, preserving nulls."""
    if isinstance(data_type, IntegralType):
        return [bitwise_not(value)]
    if isinstance(data_type, (FloatType, DoubleType)):
        return [value != float("nan"), -value]
    if (
        isinstance(data_type, DecimalType)
        and data_type.precision <= _EXACT_NEGATION_DIGITS
    ):
        return [-value]
    if isinstance(data_type, BooleanType):
        return [~value]
    if isinstance(data_type, DateType):
        return [bitwise_not(unix_date(value))]
    if isinstance(data_type, TimestampType):
        return [bitwise_not(unix_micros(value))]
    if isinstance(data_type, TimestampNTZType):
        return [lit("1970-01-01").cast(data_type) - value]
    if data_type in (StringType(), BinaryType()):
        # The "Z" terminator sorts after every hex digit, which puts "ab" before "a".
        inverted_hex = translate(F.hex(value), "0123456789ABCDEF", "FEDCBA9876543210")
        return [concat(inverted_hex, lit("Z"))]
    raise TypeError(f"descending order is not supported for {data_type.simpleString()}")
