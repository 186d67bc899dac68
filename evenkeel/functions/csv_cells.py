"""Strict parsing of RFC 4180 CSV cells and numbers.

Spark's CSV parser silently repairs malformed quoting and accepts numbers such as ``+1`` or ``1e3``.
These expressions let a load detect such lines so that it can quarantine them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    octet_length,
    regexp_extract_all,
    split,
    substring,
    when,
)
from pyspark.sql.types import DataType, DecimalType

# Possessive quantifiers keep matching linear and avoid stack overflows for cells of any length.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CELL = r'[^",]*+'
_CELL = rf'"{_QUOTED_CONTENT}"|{_UNQUOTED_CELL}'
_EMPTY_CELL = r'" *+"| *+'
_CONTENT_AND_COMMA = rf'"?((?<="){_QUOTED_CONTENT}|{_UNQUOTED_CELL})"?,'
_WELL_FORMED_LINE = rf"\A(?:{_CELL})(?:,(?:{_CELL}))*+\z"
_EMPTY_AFTER_FIRST_CELL = rf"\A(?:{_CELL})(?:,(?:{_EMPTY_CELL}))*+\z"


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing CR, slicing bytes to avoid the cost of counting characters."""
    stripped = substring(line.cast("binary"), 1, octet_length(line) - 1).cast("string")
    return when(line.endswith("\r"), stripped).otherwise(line)


def split_csv_line(line: Column) -> Column:
    """Split a line into cells without their enclosing quotes, for use with :func:`get_cell_text`.

    Return null if the quoting is malformed: a quote is unclosed, or a cell contains quotes without
    being fully quoted.
    """
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_WELL_FORMED_LINE),
        regexp_extract_all(concat(line, lit(",")), lit(_CONTENT_AND_COMMA)),
    )


def is_empty_after_first_cell(line: Column) -> Column:
    return line.rlike(_EMPTY_AFTER_FIRST_CELL)


def get_cell_text(cells_col: str, index: int) -> Column:
    """Return a cell from :func:`split_csv_line`, unescaped and space-trimmed, or null if empty."""
    return expr(
        f"""nullif(trim(replace(get(`{cells_col}`, {index}), '""', '"')), '')"""
    )


def parse_strict_number(cell: Column, data_type: DataType) -> Column:
    """Parse digits with an optional minus sign as ``data_type``; null if malformed or out of range.

    Decimal types also accept a fractional part with at most ``scale`` digits.
    """
    has_scale = isinstance(data_type, DecimalType) and data_type.scale > 0
    fraction_pattern = rf"(?:\.\d{{1,{data_type.scale}}})?" if has_scale else ""
    return when(cell.rlike(rf"\A-?\d+{fraction_pattern}\z"), cell.try_cast(data_type))
