"""Exact window functions that distribute hot groups across multiple tasks.

Adding a random salt to ``PARTITION BY`` restarts ranks and running totals for every salt. This
module splits a hot group into *contiguous* slices instead. Each slice is evaluated independently,
then combined with a small table of per-slice aggregates to account for the rest of the group::

    with_windows(orders, ["partition_key"], [desc("amount")], {"amount_rank": rank()})

Results match Spark's built-in functions over the default frame, with ranks widened to bigint.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_distinct,
    first,
    get,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from evenkeel.functions.calls import parse_function_call
from evenkeel.functions.ordering import SortKey, to_sort_keys
from evenkeel.functions.values import ColumnOrName, as_column, sum_of
from evenkeel.operators.aggregation import aggregate
from evenkeel.operators.joins import lookup_join
from evenkeel.operators.measures import Measure
from evenkeel.operators.sizing import materialize_with_size
from evenkeel.operators.slicing import is_single_value_run, slice_hot_groups
from evenkeel.operators.window_frame import START, Frame


@dataclass(frozen=True)
class Calculation:
    """A window function that can be evaluated slice by slice.

    Attributes:
        build: Builds the result column.
        reads: Columns read from other rows. They are appended as final tie-breakers, so that
            tied rows are ordered consistently in a slice and in its aggregate.
    """

    build: Callable[[Frame], Column]
    reads: tuple[str, ...] = ()


def with_windows(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[SortKey | str],
    calculations: Mapping[str, Calculation],
    *,
    tie_break: Sequence[SortKey | str] = (),
    split_hot_groups: bool = True,
    from_parquet: bool = False,
    hot_rows: int | None = None,
) -> DataFrame:
    """Add one column per calculation, shuffling the rows once.

    ``df`` is scanned several times and must be deterministic; materialize it first if it is
    nondeterministic or expensive. If ``partition_by`` is empty, the whole table is one group.

    Args:
        order_by: Rows equal in these columns are peers: they share ranks and running totals.
        tie_break: Orders peers for ``row_number``, ``ntile``, ``first_value``, ``lag`` and
            ``lead``.
        split_hot_groups: Set to false to skip planning if the groups are known to be small.
        from_parquet: Set to true if ``df`` only projects and filters a Parquet scan. This avoids
            materializing ``df`` when many rows have identical sort keys.
        hot_rows: Split a group with this many rows even if it fits in one task.
    """
    if not order_by:
        raise ValueError(
            "a window needs an order; see with_group_measures for whole groups"
        )
    for name, calculation in calculations.items():
        if not isinstance(calculation, Calculation):
            raise TypeError(
                f"{name} cannot be split; build it with evenkeel.operators.windows"
            )
    order_keys = to_sort_keys(order_by)
    tie_keys = to_sort_keys(tie_break)
    sort_cols = {key.name for key in [*order_keys, *tie_keys]}
    input_cols = {
        name for calculation in calculations.values() for name in calculation.reads
    }
    tie_keys += to_sort_keys(sorted(input_cols - sort_cols))

    sliced_df = None
    if split_hot_groups:
        sliced_df = slice_hot_groups(
            df, partition_by, order_keys, tie_keys, from_parquet, hot_rows
        )
    frame = Frame(
        df if sliced_df is None else sliced_df, partition_by, order_keys, tie_keys
    )
    results = [
        calculation.build(frame).alias(name)
        for name, calculation in calculations.items()
    ]
    return frame.rows().select(
        *(name for name in df.columns if name not in calculations), *results
    )


def with_group_measures(
    df: DataFrame, partition_by: Sequence[str], measures: Mapping[str, Measure | Column]
) -> DataFrame:
    """Join group-level aggregates to each row without sorting a group or moving it to one task."""
    agg_df, size = materialize_with_size(
        aggregate(df, partition_by, measures), "group-measures"
    )
    return lookup_join(df, agg_df, partition_by, null_safe=True, lookup_size=size)


def row_number() -> Calculation:
    return Calculation(lambda frame: frame.row_number)


def rank() -> Calculation:
    return Calculation(lambda frame: frame.rank)


def dense_rank() -> Calculation:
    def build(frame: Frame) -> Column:
        # Count one value per preceding run plus each slice's additional distinct values, so that
        # a single-value run is counted once regardless of how many slices it spans.
        def count_preceding_values(distinct_counts: Column) -> Column:
            extra_count = F.sum(distinct_counts - 1).over(
                frame.runs.rangeBetween(START, -1)
            )
            return extra_count + F.dense_rank().over(frame.runs) - 1

        offset = frame.carry(count_distinct(frame.order_value), count_preceding_values)
        return sum_of(offset, frame.by_value(F.dense_rank()).cast("long"))

    return Calculation(build)


def percent_rank() -> Calculation:
    return Calculation(
        lambda frame: (frame.rank - 1) / greatest(frame.group_size - 1, lit(1))
    )


def cume_dist() -> Calculation:
    return Calculation(lambda frame: running_count().build(frame) / frame.group_size)


def ntile(num_tiles: int) -> Calculation:
    """Split the group into ``num_tiles`` buckets differing by at most one row, largest first."""
    if num_tiles < 1:
        raise ValueError(f"the number of tiles must be at least 1, not {num_tiles}")

    def build(frame: Frame) -> Column:
        index = frame.row_number - 1
        group_size = frame.group_size
        base_size = _integer_divide(group_size, lit(num_tiles))
        remainder = group_size % num_tiles
        tile = when(
            index < remainder * (base_size + 1), _integer_divide(index, base_size + 1)
        )
        return (tile.otherwise(_integer_divide(index - remainder, base_size)) + 1).cast(
            "int"
        )

    return Calculation(build)


def running_sum(value: ColumnOrName) -> Calculation:
    return _running_aggregate(F.sum(value), F.sum, sum_of)


def running_count(value: ColumnOrName = "*") -> Calculation:
    return _running_aggregate(F.count(value), F.sum, sum_of)


def running_min(value: ColumnOrName) -> Calculation:
    return _running_aggregate(F.min(value), F.min, least)


def running_max(value: ColumnOrName) -> Calculation:
    return _running_aggregate(F.max(value), F.max, greatest)


def running_mean(value: ColumnOrName) -> Calculation:
    total = running_sum(as_column(value).cast("double"))
    count = running_count(value)
    return Calculation(lambda frame: try_divide(total.build(frame), count.build(frame)))


def group_sum(value: ColumnOrName) -> Calculation:
    """Sum over the whole group. Use :func:`with_group_measures` if this is the only calculation."""
    return Calculation(lambda frame: frame.group_total(F.sum(value)))


def first_value(column: str) -> Calculation:
    """Return the value from the group's first row, even if it is null."""

    def build(frame: Frame) -> Column:
        local_value = frame.by_row(first(column))
        if not frame.is_sliced:
            return local_value
        slice_first = F.min(_sortable_value_struct(frame, column))
        group_first = frame.carry(
            slice_first, lambda rows: first(rows).over(frame.slices)
        )
        return when(group_first.isNull(), local_value).otherwise(group_first.value)

    return Calculation(build, reads=(column,))


def lag(column: str, offset: int = 1) -> Calculation:
    """Return the value ``offset`` rows earlier in the group, or null if there is no such row."""
    return _lag_or_lead(column, offset, earlier=True)


def lead(column: str, offset: int = 1) -> Calculation:
    """Return the value ``offset`` rows later in the group, or null if there is no such row."""
    return _lag_or_lead(column, offset, earlier=False)


def from_spark_window_function(
    df: DataFrame, function: Calculation | Column
) -> Calculation | Column:
    """Convert a Spark window function to a calculation, or return it unchanged if unsupported."""
    if isinstance(function, Calculation):
        return function
    name, arguments = parse_function_call(function)
    ranking_functions = (row_number, rank, dense_rank, percent_rank, cume_dist)
    supported = {func.__name__: func for func in ranking_functions}
    supported |= {
        "sum": running_sum,
        "count": running_count,
        "min": running_min,
        "max": running_max,
    }
    if name in ("avg", "mean") and df.agg(function).dtypes[0][1] == "double":
        return running_mean(*arguments)
    return supported[name](*arguments) if name in supported else function


def _running_aggregate(
    agg_expr: Column,
    merge: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> Calculation:
    """Build a cumulative aggregate over all preceding rows, the current row and its peers."""

    def build(frame: Frame) -> Column:
        def merge_partials(partials: Column) -> Column:
            preceding = merge(partials).over(frame.runs.rangeBetween(START, -1))
            with_peers = merge(partials).over(frame.runs)
            is_complete = is_single_value_run()
            value = when(is_complete, with_peers).otherwise(preceding)
            return struct(is_complete.alias("is_whole"), value.alias("value"))

        local_value = frame.by_value(agg_expr)
        if not frame.is_sliced:
            return local_value
        merged = frame.carry(agg_expr, merge_partials)
        return when(merged.is_whole, merged.value).otherwise(
            combine(merged.value, local_value)
        )

    return Calculation(build)


def _lag_or_lead(column: str, offset: int, earlier: bool) -> Calculation:
    if offset < 1:
        raise ValueError(f"the offset must be at least 1, not {offset}")
    shift, boundary_agg = (F.lag, F.max) if earlier else (F.lead, F.min)

    def get_cross_slice_value(frame: Frame) -> Column:
        if offset == 1:
            # A single boundary row can be computed in the same pass as the other slice aggregates.
            boundary_row = boundary_agg(_sortable_value_struct(frame, column))
            return frame.carry(
                boundary_row, lambda rows: shift(rows.value).over(frame.slices)
            )
        rows_to_boundary = frame.by_row(F.row_number()) - 1
        if not earlier:
            rows_to_boundary = (
                frame.by_value(F.count("*"), whole_slice=True) - 1 - rows_to_boundary
            )
        adjacent_values = frame.carry_neighbours(column, offset, earlier=earlier)
        return get(adjacent_values, (offset - 1 - rows_to_boundary).cast("int"))

    def build(frame: Frame) -> Column:
        local_value = frame.by_row(shift(column, offset))
        if not frame.is_sliced:
            return local_value
        is_within_slice = frame.by_row(shift(lit(True), offset))
        return when(is_within_slice, local_value).otherwise(
            get_cross_slice_value(frame)
        )

    return Calculation(build, reads=(column,))


def _sortable_value_struct(frame: Frame, column: str) -> Column:
    """Wrap ``column`` as the ``value`` field of a struct that sorts in window order."""
    return struct(frame.place.alias("place"), col(column).alias("value"))


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
