"""Validate and parse CSV lines against a declared layout."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, size, when
from pyspark.sql.types import DataType, DateType, StringType, StructType

from evenkeel.functions import csv_cells
from evenkeel.functions.dates import slashed_day
from evenkeel.operators.quarantine import (
    ACCEPTED,
    QUARANTINED,
    SKIPPED,
    QuarantineResult,
    write_with_quarantine,
)

# Classifications for non-header lines, in order of precedence.
LINE_KINDS = ("bad_quote", "blank", "control", "wrong_width", "record")


@dataclass(frozen=True)
class CsvLayout:
    """The schema and parsing options for one type of CSV file.

    Attributes:
        schema: Column names and types in file order. The first is the required business key.
        parse_date: Parser for date columns.
        has_control_lines: Whether the files contain non-data lines such as ``30-12-2024;400,,,``.
    """

    schema: StructType
    parse_date: Callable[[Column], Column] = slashed_day
    has_control_lines: bool = False

    def typed(self, cell: Column, data_type: DataType) -> Column:
        """Parse ``cell`` as ``data_type``, returning null if it is null or invalid."""
        if isinstance(data_type, StringType):
            return cell
        if isinstance(data_type, DateType):
            return self.parse_date(cell)
        return csv_cells.parse_strict_number(cell, data_type)


def with_line_kind(
    lines: DataFrame, width: Column, has_control_lines: Column
) -> DataFrame:
    """Split ``line_text`` into raw ``cells`` and add ``kind``. A null ``width`` matches no line."""
    line = csv_cells.strip_carriage_return(col("line_text"))
    first_cell = csv_cells.get_cell_text("cells", 0)
    rest_is_empty = col("rest_is_empty")
    kind = (
        when(isnull("cells"), "bad_quote")
        .when(rest_is_empty & first_cell.isNull(), "blank")
        .when(rest_is_empty & has_control_lines & first_cell.contains(";"), "control")
        .when(size("cells") == width, "record")
        .otherwise("wrong_width")
    )
    split_columns = {
        "cells": csv_cells.split_csv_line(line),
        "rest_is_empty": csv_cells.is_empty_after_first_cell(line),
    }
    return (
        lines.withColumns(split_columns).withColumn("kind", kind).drop("rest_is_empty")
    )


def parse_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Add each line's ``kind``, its typed columns and, if invalid, a rejection ``reason``."""
    names = layout.schema.names
    raw_columns = {
        f"_{name}": csv_cells.get_cell_text("cells", index)
        for index, name in enumerate(names)
    }
    typed_columns = {
        name: layout.typed(col(f"_{name}"), layout.schema[name].dataType)
        for name in names
    }
    reason = (
        when(col("kind").isin("bad_quote", "wrong_width"), col("kind"))
        .when(col("kind") != "record", None)
        .when(isnull(f"_{names[0]}"), f"missing_{names[0]}")
    )
    for name in names:
        if layout.schema[name].dataType != StringType():
            reason = reason.when(
                isnotnull(f"_{name}") & isnull(name), f"invalid_{name}"
            )
    return (
        with_line_kind(lines, lit(len(names)), lit(layout.has_control_lines))
        .withColumns(raw_columns)
        .withColumns(typed_columns)
        .withColumn("reason", reason)
        .drop("cells", *raw_columns)
    )


def line_status() -> Column:
    """Classify a line from :func:`parse_lines` as accepted, quarantined or skipped."""
    return (
        when(isnotnull("reason"), QUARANTINED)
        .when(col("kind") == "record", ACCEPTED)
        .otherwise(SKIPPED)
    )


def load_lines(lines: DataFrame, layout: CsvLayout, path: str) -> QuarantineResult:
    """Append valid records to a table and quarantine invalid lines with their rejection reasons.

    ``lines`` must have ``file_name`` and ``line_text``. Blank and control lines are kept separately
    as skipped. See :func:`~evenkeel.operators.quarantine.write_with_quarantine` for the directory
    layout.
    """
    status = line_status()
    parsed_df = parse_lines(lines.select("file_name", "line_text"), layout)
    return write_with_quarantine(
        parsed_df.withColumn("line_text", when(status != ACCEPTED, col("line_text"))),
        status,
        path,
        accepted_columns=["file_name", *layout.schema.names],
        quarantined_columns=["file_name", "reason", "line_text"],
    )
