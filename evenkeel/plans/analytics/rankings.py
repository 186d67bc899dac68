"""Exact per-outlet order rankings and window aggregates that scale to outlets of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, try_divide

from evenkeel.functions.dates import parse_iso_date
from evenkeel.functions.ordering import SortKey, asc, desc
from evenkeel.operators import measures, windows
from evenkeel.sources.tables import read_orders

_OUTLET_KEYS = ["partition_key"]
_ORDER_BY_ID = [asc("order_id", nulls_last=True)]


def window_amount_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and rank each outlet's orders by descending amount."""
    orders_df = read_orders(spark, data_dir).select(
        "partition_key", "order_id", "amount"
    )
    ranks = {
        "row_no": windows.row_number(),
        "amount_rank": windows.rank(),
        "amount_dense_rank": windows.dense_rank(),
    }
    return _with_outlet_windows(
        orders_df, [desc("amount")], ranks, tie_break=_ORDER_BY_ID
    )


def window_amount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percent rank, cumulative distribution and decile of non-null amounts per outlet."""
    orders_df = read_orders(spark, data_dir).select(
        "partition_key", "order_id", "amount"
    )
    metrics = {
        "relative_rank": windows.percent_rank(),
        "cumulative_share": windows.cume_dist(),
        "decile": windows.ntile(10),
    }
    non_null_df = orders_df.filter(isnotnull("amount"))
    ranked_df = _with_outlet_windows(
        non_null_df,
        ["amount"],
        {"row_no": windows.row_number(), **metrics},
        _ORDER_BY_ID,
    )
    return ranked_df.select("partition_key", "row_no", "order_id", "amount", *metrics)


def window_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running revenue and line count per outlet, through the last line of each order."""
    running_totals = {
        "running_amount": windows.running_sum("amount"),
        "running_count": windows.running_count(),
    }
    return _with_outlet_windows(
        _read_dated_amounts(spark, data_dir), ["order_day", "order_id"], running_totals
    )


def window_neighbour_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the previous and next amount to each order line, in chronological order per outlet."""
    lag_lead = {
        "previous_amount": windows.lag("amount"),
        "next_amount": windows.lead("amount"),
    }
    sort_cols = ["order_day", "order_id", "amount"]
    orders_df = _read_dated_amounts(spark, data_dir)
    result_df = _with_outlet_windows(
        orders_df, sort_cols, {"row_no": windows.row_number(), **lag_lead}
    )
    return result_df.select("partition_key", "row_no", *sort_cols, *lag_lead)


def window_key_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add outlet totals and the share of outlet revenue to each order line."""
    orders_df = read_orders(spark, data_dir).select(
        "partition_key", "order_id", "product", "amount"
    )
    totals = {"key_rows": measures.count(), "key_amount": measures.total("amount")}
    with_totals_df = windows.with_group_measures(orders_df, _OUTLET_KEYS, totals)
    return with_totals_df.withColumn("amount_share", try_divide("amount", "key_amount"))


def _with_outlet_windows(
    orders_df: DataFrame,
    order_by: Sequence[SortKey | str],
    calculations: Mapping[str, windows.Calculation],
    tie_break: Sequence[SortKey] = (),
) -> DataFrame:
    return windows.with_windows(
        orders_df,
        _OUTLET_KEYS,
        order_by,
        calculations,
        tie_break=tie_break,
        from_parquet=True,
    )


def _read_dated_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    order_day = parse_iso_date("order_date").alias("order_day")
    return read_orders(spark, data_dir).select(
        "partition_key", order_day, "order_id", "amount"
    )
