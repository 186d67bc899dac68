"""Measure an operation's key skew, then run it with or without skew mitigation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import col

from evenkeel.functions.ordering import SortKey, to_sort_keys
from evenkeel.functions.skew import MITIGATION_RATIO
from evenkeel.operators.aggregation import (
    aggregate,
    salted_aggregate,
    find_unmergeable_measures,
)
from evenkeel.operators.joins import lookup_join, plain_join
from evenkeel.operators.measures import Measure
from evenkeel.operators.profiling import count_statistics, key_counts, top_key
from evenkeel.operators.salting import salt_hot_keys
from evenkeel.operators.windows import (
    Calculation,
    from_spark_window_function,
    with_windows,
)
from evenkeel.reporting import log


@dataclass(frozen=True)
class SkewResult:
    """An operation's output and the skew mitigation decision made for it.

    Attributes:
        ratio: The measured skew ratio, or None for empty input.
        skewed: Whether the ratio warrants mitigation.
        treated: Whether the skew-resistant plan was used. Not every function has one.
    """

    rows: DataFrame
    ratio: float | None
    skewed: bool
    treated: bool


@dataclass(frozen=True)
class SkewHandler:
    """Chooses between the plain and the skew-resistant implementation of an operation.

    The skew ratio is the largest key's row count divided by the mean rows per key. It does not
    detect a few keys that are all equally large; in that case, call the operators directly.

    Attributes:
        threshold: The minimum ratio that counts as skewed. Windows must strictly exceed it.
        salts: The number of salt values per key for aggregation and the salting fallback.
    """

    threshold: float = MITIGATION_RATIO
    salts: int = 10

    def handle(self, df: DataFrame, operation: str, **kwargs) -> SkewResult:
        """Dispatch to ``"aggregation"``, ``"join"`` or ``"window"``, forwarding ``kwargs``.

        Unknown operations fall back to :meth:`split_hottest_key`.
        """
        handlers = {
            "aggregation": self.aggregation,
            "join": self.join,
            "window": self.window,
        }
        if operation not in handlers:
            log.warning(
                "operation type %r is unknown; only salting the hottest key", operation
            )
        return handlers.get(operation, self.split_hottest_key)(df, **kwargs)

    def aggregation(
        self,
        df: DataFrame,
        keys: Sequence[str],
        measures: Mapping[str, Measure | Column],
        also_by: Sequence[str] = (),
    ) -> SkewResult:
        """Aggregate by ``keys`` and ``also_by``, measuring skew on ``keys`` only.

        If any measure has no merge rule, the whole aggregation runs unsalted.
        """
        ratio = _collect_key_statistics(df, keys).skew_ratio
        group_keys = [*keys, *also_by]
        unmergeable = ", ".join(find_unmergeable_measures(df, measures))
        skip_reason = (
            unmergeable and f"no merge rule for {unmergeable}; aggregating without salt"
        )
        is_skewed, should_mitigate = self._decide(
            "aggregation", keys, ratio, skip_reason
        )
        if should_mitigate:
            return SkewResult(
                salted_aggregate(df, group_keys, measures, self.salts),
                ratio,
                is_skewed,
                True,
            )
        return SkewResult(aggregate(df, group_keys, measures), ratio, is_skewed, False)

    def join(
        self, df: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> SkewResult:
        """Join with ``other``. For skewed keys, broadcast it if small and salt the join otherwise."""
        ratio = _collect_key_statistics(df, on).skew_ratio
        is_skewed, should_mitigate = self._decide("join", on, ratio)
        joined_df = (lookup_join if should_mitigate else plain_join)(df, other, on, how)
        return SkewResult(joined_df, ratio, is_skewed, should_mitigate)

    def window(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        order_by: Sequence[SortKey | str],
        calculation: Calculation | Column,
        output_column: str = "window_result",
        from_parquet: bool = False,
    ) -> SkewResult:
        """Run :meth:`windows` for a single calculation, adding it as ``output_column``."""
        return self.windows(
            df, partition_by, order_by, {output_column: calculation}, from_parquet
        )

    def windows(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        order_by: Sequence[SortKey | str],
        calculations: Mapping[str, Calculation | Column],
        from_parquet: bool = False,
    ) -> SkewResult:
        """Add one column per calculation, all over the same window.

        The Spark built-ins that support splitting hot partitions are row numbers, ranks and running
        sum, count, min, max and avg. If any calculation is unsupported, none of them is split.
        """
        resolved = {
            name: from_spark_window_function(df, calc)
            for name, calc in calculations.items()
        }
        unsplittable = {
            name: calc for name, calc in resolved.items() if isinstance(calc, Column)
        }
        stats = _collect_key_statistics(df, partition_by)
        ratio = stats.skew_ratio
        max_count = stats.max_count
        skip_reason = (
            f"{', '.join(unsplittable)} cannot be split; each group takes one task"
            if unsplittable
            else ""
        )
        is_skewed, should_mitigate = self._decide(
            "window", partition_by, ratio, skip_reason, must_exceed=True
        )

        # Use temporary names, since one result may overwrite a column that another calculation reads.
        splittable = {
            f"_result_{name}": calc
            for name, calc in resolved.items()
            if name not in unsplittable
        }
        options = {
            "split_hot_groups": should_mitigate,
            "from_parquet": from_parquet,
            "hot_rows": max_count,
        }
        windowed_df = (
            with_windows(df, partition_by, order_by, splittable, **options)
            if splittable
            else df
        )
        sort_columns = [key.sort_column() for key in to_sort_keys(order_by)]
        window_spec = Window.partitionBy(*partition_by).orderBy(*sort_columns)
        results = {
            name: (
                unsplittable[name].over(window_spec)
                if name in unsplittable
                else col(f"`_result_{name}`")
            )
            for name in resolved
        }
        return SkewResult(
            windowed_df.withColumns(results).drop(*splittable),
            ratio,
            is_skewed,
            should_mitigate,
        )

    def split_hottest_key(
        self, df: DataFrame, key: str, stable_order: bool = False
    ) -> SkewResult:
        """Add ``salt`` and ``salted_key``, salting the most frequent key if it is skewed."""
        stats = _collect_key_statistics(df, [key], top_key(key))
        is_skewed, should_mitigate = self._decide("salting", [key], stats.skew_ratio)
        hot_keys = [stats.top_key] if is_skewed else []
        salted_df = salt_hot_keys(
            df, key, hot_keys, self.salts, stable_order=stable_order
        )
        return SkewResult(salted_df, stats.skew_ratio, is_skewed, should_mitigate)

    def _decide(
        self,
        operation: str,
        keys: Sequence[str],
        ratio: float | None,
        skip_reason: str = "",
        must_exceed: bool = False,
    ) -> tuple[bool, bool]:
        """Return whether the keys are skewed and whether to mitigate, and log the decision."""
        if ratio is None:
            is_skewed = False
        else:
            is_skewed = (
                ratio > self.threshold if must_exceed else ratio >= self.threshold
            )
        log_fn = log.warning if is_skewed and skip_reason else log.info
        log_fn(
            "%s on %s: skew ratio %s against threshold %s, %s",
            operation,
            ", ".join(keys),
            ratio,
            self.threshold,
            (skip_reason or "treating the skew") if is_skewed else "no treatment",
        )
        return is_skewed, is_skewed and not skip_reason


def _collect_key_statistics(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> Row:
    return count_statistics(key_counts(df, keys), (), *extra_aggs).collect()[0]
