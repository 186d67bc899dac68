"""Mergeable aggregates for two-phase aggregation.

Summing partial results is only correct for sums and counts. Each :class:`Measure` defines its own
merge function, so a salted aggregation returns the same result as an unsalted one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    call_function,
    collect_list,
    collect_set,
    flatten,
    lit,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from evenkeel.functions.calls import parse_function_call, is_literal
from evenkeel.functions.values import ColumnOrName, as_column, sum_or_zero

# Scalar functions that may combine aggregates, as in ``F.sum("a") / F.count("*")``.
_FORMULA_FUNCTIONS = (
    *(
        "+",
        "-",
        "*",
        "/",
        "%",
        "=",
        "<",
        "<=",
        ">",
        ">=",
        "abs",
        "coalesce",
        "greatest",
        "least",
    ),
    *("negative", "nullif", "power", "round", "sqrt", "try_divide"),
)


@dataclass(frozen=True)
class Measure:
    """An aggregate with both single-phase and two-phase forms.

    Attributes:
        whole: The aggregate over all rows of a group.
        partial: The aggregate over a subset of the rows; a struct if it needs several values.
        merge: Merges a column of partial results into an aggregate equivalent to ``whole``.
    """

    whole: Column
    partial: Column
    merge: Callable[[Column], Column]


def total(value: ColumnOrName) -> Measure:
    return Measure(F.sum(value), F.sum(value), F.sum)


def count(value: ColumnOrName = "*") -> Measure:
    """Count all rows or, given a column, its non-null values."""
    return Measure(F.count(value), F.count(value), sum_or_zero)


def minimum(value: ColumnOrName) -> Measure:
    return Measure(F.min(value), F.min(value), F.min)


def maximum(value: ColumnOrName) -> Measure:
    return Measure(F.max(value), F.max(value), F.max)


def mean(value: ColumnOrName) -> Measure:
    value = as_column(value).cast("double")
    partial = struct(F.sum(value).alias("total"), F.count(value).alias("n"))
    return Measure(
        avg(value),
        partial,
        lambda partials: try_divide(F.sum(partials.total), F.sum(partials.n)),
    )


def stddev(value: ColumnOrName) -> Measure:
    """Compute the sample standard deviation.

    Partial results are merged using their deviations from the overall mean. This is numerically
    stable for large values, where a sum of squares would suffer catastrophic cancellation.
    """
    partial = struct(
        F.count(value).alias("n"),
        avg(value).alias("mean"),
        var_pop(value).alias("variance"),
    )

    def merge(partials: Column) -> Column:
        n = F.sum(partials.n)
        overall_mean = try_divide(F.sum(partials.n * partials.mean), n)
        stats_per_salt = collect_list(when(partials.n > 0, partials))
        sum_squared_deviations = F.aggregate(
            stats_per_salt,
            lit(0.0),
            lambda acc, x: acc + x.n * (x.variance + F.pow(x.mean - overall_mean, 2)),
        )
        return when(n > 1, sqrt(sum_squared_deviations / (n - 1)))

    return Measure(stddev_samp(value), partial, merge)


def first(value: ColumnOrName, order_by: Column) -> Measure:
    """Select the non-null value with the smallest ``order_by``, breaking ties by smallest value.

    Unlike Spark's ``first``, the result does not depend on input order.
    """
    value = as_column(value)
    earliest = F.min(
        when(value.isNotNull(), struct(order_by.alias("at"), value.alias("value")))
    )
    return Measure(earliest.value, earliest, lambda partials: F.min(partials).value)


def sorted_list(value: ColumnOrName) -> Measure:
    """Collect all non-null values in ascending order. The result must fit in one row."""
    values = collect_list(value)
    return Measure(
        sort_array(values),
        values,
        lambda partials: sort_array(_collect_flattened(partials)),
    )


def sorted_set(value: ColumnOrName) -> Measure:
    """Collect the distinct non-null values in ascending order. The result must fit in one row."""
    values = collect_set(value)
    return Measure(
        sort_array(values),
        values,
        lambda partials: sort_array(array_distinct(_collect_flattened(partials))),
    )


def totals_and_counts(columns: Sequence[str]) -> dict[str, Measure]:
    """Build ``total_<column>`` and ``count_<column>`` measures for each column."""
    return {
        f"{prefix}_{name}": build_measure(name)
        for name in columns
        for prefix, build_measure in (("total", total), ("count", count))
    }


def infer_measure(df: DataFrame, aggregate: Measure | Column) -> Measure | Column:
    """Convert a Spark aggregate or formula of aggregates to a measure, or return it unchanged."""
    if isinstance(aggregate, Measure):
        return aggregate
    name, arguments = parse_function_call(aggregate)
    if name in (
        "sum",
        "min",
        "max",
        "bool_and",
        "bool_or",
        "bit_and",
        "bit_or",
        "bit_xor",
    ):
        return Measure(aggregate, aggregate, getattr(F, name))
    if name in ("count", "count_if"):
        return Measure(aggregate, aggregate, sum_or_zero)
    double_measures = {
        "avg": mean,
        "mean": mean,
        "std": stddev,
        "stddev": stddev,
        "stddev_samp": stddev,
    }
    if name in double_measures and df.agg(aggregate).dtypes[0][1] == "double":
        return double_measures[name](*arguments)
    return (
        _build_formula_measure(df, aggregate, name, arguments)
        if name in _FORMULA_FUNCTIONS
        else aggregate
    )


def _build_formula_measure(
    df: DataFrame, formula: Column, name: str, operands: list[Column]
) -> Measure | Column:
    """Build a measure that merges each aggregate operand separately, then applies the function."""
    measures = {
        i: infer_measure(df, operand)
        for i, operand in enumerate(operands)
        if not is_literal(operand)
    }
    if not measures or not all(
        isinstance(measure, Measure) for measure in measures.values()
    ):
        return formula

    def merge(partials: Column) -> Column:
        merged = list(operands)
        for i, measure in measures.items():
            result_type = df.agg(measure.whole).schema[0].dataType
            merged[i] = measure.merge(partials[f"part_{i}"]).cast(result_type)
        return call_function(f"`{name}`", *merged)

    partials = (measure.partial.alias(f"part_{i}") for i, measure in measures.items())
    return Measure(formula, struct(*partials), merge)


def _collect_flattened(arrays: Column) -> Column:
    return flatten(collect_list(arrays))
