"""Recommend more compact types that string and integer columns can be cast to losslessly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    translate,
    when,
)

from evenkeel.functions.dates import parse_iso_date

# Candidate target types, in order of preference.
CANDIDATE_TYPES = ("int", "bigint", "double", "date")

_PROFILED_TYPES = ("string", "int", "bigint")
_COUNT_COLUMNS = [f"{prefix}_values" for prefix in ("filled", *CANDIDATE_TYPES)]
_PROFILE_SCHEMA = "column_name string, current_type string, " + ", ".join(
    f"{c} bigint" for c in _COUNT_COLUMNS
)

# Reject leading zeros (e.g. 0042), which a numeric cast would drop.
_INTEGER_PATTERN = r"\A-?(0|[1-9][0-9]*)"

# Any number with up to this many digits round-trips through a double.
_DOUBLE_DIGITS = 15


def advise_types(df: DataFrame) -> DataFrame:
    """Count the values that fit each candidate type for every string, int or bigint column.

    ``advised_type`` is the first candidate that fits all non-null values. It falls back to the
    current type if none fits or the column has no non-null values. All values are checked in a
    single scan, without trimming whitespace.
    """
    renamed_df = df.toDF(*(f"column_{position}" for position in range(len(df.columns))))
    profiles = [
        struct(
            lit(name),
            lit(dtype),
            count(column),
            *map(count_if, _candidate_type_checks(column, dtype)),
        )
        for column, (name, dtype) in zip(renamed_df.columns, df.dtypes)
        if dtype in _PROFILED_TYPES
    ]
    profile_array = (
        array(*profiles).cast(f"array<struct<{_PROFILE_SCHEMA}>>").alias("reports")
    )
    non_null_count = col("filled_values")
    compatible_types = [
        when((non_null_count > 0) & (col(f"{t}_values") == non_null_count), t)
        for t in CANDIDATE_TYPES
    ]
    advised_type = coalesce(*compatible_types, "current_type")
    return (
        renamed_df.agg(profile_array)
        .select(inline("reports"))
        .withColumn("advised_type", advised_type)
    )


def _candidate_type_checks(column: str, dtype: str) -> list[Column]:
    """Return one predicate per candidate type, true if the value can be cast losslessly."""
    value = col(column)
    range_checks = [
        value.try_cast(int_type).isNotNull() for int_type in ("int", "bigint")
    ]
    if dtype != "string":
        max_safe_value = 10**_DOUBLE_DIGITS - 1
        return [
            *range_checks,
            value.between(-max_safe_value, max_safe_value),
            lit(False),
        ]
    is_integer = value.rlike(rf"{_INTEGER_PATTERN}\z")
    is_numeric = value.rlike(rf"{_INTEGER_PATTERN}(\.[0-9]+)?\z")
    fits_double = length(translate(value, "-.", "")) <= _DOUBLE_DIGITS
    is_date = parse_iso_date(column).isNotNull()
    return [
        *(is_integer & check for check in range_checks),
        is_numeric & fits_double,
        is_date,
    ]
