"""Building blocks for evaluating window functions over groups that may be split into slices."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import count

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    isnotnull,
    lit,
    sort_array,
    struct,
)

from evenkeel.functions.ordering import SortKey, build_sort_struct
from evenkeel.functions.values import sum_of
from evenkeel.operators.records import top_per_group
from evenkeel.operators.slicing import HOT_GROUP, RUN, SLICE

START = Window.unboundedPreceding
END = Window.unboundedFollowing


class Frame:
    """Collects the within-slice and cross-slice expressions that window calculations need.

    Registering an expression returns a reference to a column in the output of :meth:`rows`.
    Cross-slice values are null for groups that were not split.

    Attributes:
        slices: A window over a group's per-slice aggregates, ordered by slice.
        runs: The same window ordered by run, so slices that share an order value are peers.
    """

    def __init__(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        order_by: Sequence[SortKey],
        tie_break: Sequence[SortKey],
    ):
        self.is_sliced = SLICE in df.columns
        self.slices = Window.partitionBy(HOT_GROUP).orderBy(SLICE)
        self.runs = Window.partitionBy(HOT_GROUP).orderBy(RUN)
        self._df = df
        self._value_order = order_by
        self._row_order = [*order_by, *tie_break]
        self._own_slice = Window.partitionBy(
            *([SLICE] if self.is_sliced else []), *partition_by
        )
        self._names = (f"_frame_{index}" for index in count())
        self._by_row: dict[str, Column] = {}
        self._by_value: dict[str, Column] = {}
        self._summaries: list[Column] = []
        self._carries: dict[str, Column] = {}
        self._edges: list[DataFrame] = []

    def by_row(self, function: Column) -> Column:
        """Register a window function over the current slice, ordered with tie-breakers."""
        name = next(self._names)
        self._by_row[name] = function.over(self._ordered(self._row_order))
        return col(name)

    def by_value(self, function: Column, *, whole_slice: bool = False) -> Column:
        """Register a window function over the current slice, ordered without tie-breakers."""
        name = next(self._names)
        window = self._ordered(self._value_order)
        window = window.rowsBetween(START, END) if whole_slice else window
        self._by_value[name] = function.over(window)
        return col(name)

    def carry(self, agg_expr: Column, combine: Callable[[Column], Column]) -> Column:
        """Compute ``agg_expr`` per slice and ``combine`` the results with a window function."""
        if not self.is_sliced:
            return lit(None)
        name = next(self._names)
        self._summaries.append(agg_expr.alias(name))
        self._carries[name] = combine(col(name))
        return col(name)

    def carry_neighbours(self, column: str, num_rows: int, *, earlier: bool) -> Column:
        """Return the values of up to ``num_rows`` rows before or after the slice, nearest first."""
        name = next(self._names)
        boundary_order = [key.reversed() if earlier else key for key in self._row_order]
        window = self.slices.orderBy(desc(SLICE) if earlier else SLICE).rowsBetween(
            1, num_rows
        )
        self._edges.append(
            top_per_group(
                self._hot_rows(), [SLICE], boundary_order, num_rows, position=name
            )
            .groupBy(HOT_GROUP, SLICE)
            .agg(
                sort_array(collect_list(struct(name, column)))
                .getField(column)
                .alias(name)
            )
            .withColumn(
                name, F.slice(flatten(collect_list(name).over(window)), 1, num_rows)
            )
        )
        return col(name)

    def group_total(self, agg_expr: Column) -> Column:
        """Return a sum or count over the whole group."""
        group_window = self.runs.rowsBetween(START, END)
        merged_total = self.carry(
            agg_expr, lambda partials: F.sum(partials).over(group_window)
        )
        return coalesce(merged_total, self.by_value(agg_expr, whole_slice=True))

    @cached_property
    def order_value(self) -> Column:
        """A sortable struct of the row's ``ORDER BY`` columns."""
        return build_sort_struct(self._df.schema, self._value_order)

    @cached_property
    def place(self) -> Column:
        """A sortable struct of the row's ``ORDER BY`` columns and tie-breakers."""
        return build_sort_struct(self._df.schema, self._row_order)

    @cached_property
    def row_number(self) -> Column:
        offset = self._carry_count(self.slices.rowsBetween(START, -1))
        return sum_of(offset, self.by_row(F.row_number()).cast("long"))

    @cached_property
    def rank(self) -> Column:
        offset = self._carry_count(self.runs.rangeBetween(START, -1))
        return sum_of(offset, self.by_value(F.rank()).cast("long"))

    @cached_property
    def group_size(self) -> Column:
        return self.group_total(F.count("*"))

    def rows(self) -> DataFrame:
        """Return the input with all registered columns. Broadcast tables have one row per slice."""
        # Apply the longer sort key first so that Spark can reuse the sort for its prefix.
        result_df = self._df.withColumns(self._by_row).withColumns(self._by_value)
        per_slice_dfs = list(self._edges)
        if self._summaries:
            summary_df = (
                self._hot_rows().groupBy(HOT_GROUP, RUN, SLICE).agg(*self._summaries)
            )
            per_slice_dfs.append(summary_df.withColumns(self._carries))
        for per_slice_df in per_slice_dfs:
            result_df = result_df.join(
                broadcast(per_slice_df.drop(HOT_GROUP, RUN)), SLICE, "left"
            )
        return result_df

    def _carry_count(self, window: WindowSpec) -> Column:
        return self.carry(F.count("*"), lambda counts: F.sum(counts).over(window))

    def _hot_rows(self) -> DataFrame:
        return self._df.filter(isnotnull(HOT_GROUP))

    def _ordered(self, sort_keys: Sequence[SortKey]) -> WindowSpec:
        return self._own_slice.orderBy(*(key.sort_column() for key in sort_keys))
