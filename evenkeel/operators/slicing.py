"""Range-partition the hot groups of an ordered window into contiguous slices of bounded size.

Split points are rows of a planning sample. They are used to assign three IDs to each hot row:

``HOT_GROUP``
    The hot group that the row belongs to.
``RUN``
    The range of ``ORDER BY`` values that contains the row. An even run holds the single value of
    a split point; its rows are all peers and may span many slices. An odd run holds the values
    between split points and always falls within one slice. Peers therefore never span two runs.
``SLICE``
    The row's slice. IDs are unique across groups and increase in window order within a group.

With the split points 5, 5 and 9, the values 1 2 | 5 5 | 5 5 | 5 | 7 8 | 9 | 12 fall into the runs
1, 2, 2, 2, 3, 4 and 5, and into seven slices.

In all other groups ``HOT_GROUP`` is null and ``SLICE`` is a negative hash of the partition key,
which is faster to sort by than the key itself.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    dense_rank,
    expr,
    isnotnull,
    lit,
    rand,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from evenkeel.functions.ordering import SortKey, build_sort_struct
from evenkeel.functions.salts import key_hash
from evenkeel.operators.joins import plain_join
from evenkeel.operators.task_share import PlanningSample, build_planning_sample
from evenkeel.sources.workspace import materialize

HOT_GROUP = "_hot_group"
RUN = "_run"
SLICE = "_slice"

_PLACE, _DRAW, _CUTS = "_place", "_draw", "_cuts"
_PAGE = "_page"
_ENTRY = "_entry"
_POSITION = "_position"
_PAGE_BITS = 5
_SLICES_PER_GROUP = 2**32
_SAMPLING_SEED = 7_919_000
_SIGN_BIT = -(2**63)


def slice_hot_groups(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[SortKey],
    tie_break: Sequence[SortKey],
    from_parquet: bool = False,
    hot_rows: int | None = None,
) -> DataFrame | None:
    """Add ``HOT_GROUP``, ``RUN`` and ``SLICE`` to ``df``, or return ``None`` if no group is hot."""
    order_key = build_sort_struct(df.schema, order_by).alias("peers")
    tie_key = build_sort_struct(df.schema, tie_break).alias("ties")
    sample = build_planning_sample(df, hot_rows)
    if sample is None:
        return None
    sample_sort_key = struct(
        order_key, tie_key, xxhash64(rand(_SAMPLING_SEED)).alias("draw")
    )
    hot_groups = _compute_split_points(sample, partition_by, sample_sort_key).toArrow()
    if not hot_groups.num_rows:
        return None

    random_key = lit(0).cast("long")
    if pc.any(hot_groups["_cuts_copies"]).as_py():
        df = _with_deterministic_random(df, from_parquet)
        random_key = col(_DRAW)
    sliced_df = _assign_slice_positions(
        df,
        hot_groups,
        partition_by,
        struct(order_key, tie_key, random_key.alias("draw")),
    )
    # Both terms are non-decreasing in window order, so their sum uniquely identifies a slice.
    slice_id = col(_POSITION) + col(RUN)
    if partition_by:
        slice_id = coalesce(
            slice_id, key_hash(df.schema, partition_by).bitwiseOR(_SIGN_BIT)
        )
    sliced_df = sliced_df.withColumn(RUN, _run()).withColumn(SLICE, slice_id)
    return sliced_df.drop(_PAGE, _ENTRY, _POSITION, _PLACE, _DRAW)


def is_single_value_run() -> Column:
    return col(RUN) % 2 == 0


def _compute_split_points(
    sample: PlanningSample, partition_by: Sequence[str], sort_key: Column
) -> DataFrame:
    """Return one row per hot group with its sorted split points, dense-ranked by order value.

    The total number of split points is bounded by the number of slices in the table.
    """
    window = Window.partitionBy(*partition_by)
    split_points = sort_array(
        collect_list(struct(col(_PLACE).alias("place"), "value_no"))
    )
    distinct_split_count = size(collect_set(col(_PLACE).dropFields("draw")))
    return (
        sample.rows.select(*partition_by, sort_key.alias(_PLACE))
        .withColumn("_number", row_number().over(window.orderBy(_PLACE)))
        .withColumn("_size", count("*").over(window))
        .filter(
            (col("_size") > sample.per_share) & (col("_number") % sample.per_slice == 0)
        )
        .withColumn("value_no", dense_rank().over(window.orderBy(col(_PLACE).peers)))
        .groupBy(*partition_by)
        .agg(
            split_points.alias(_CUTS),
            count("*").alias("_cut_count"),
            (distinct_split_count < count("*")).alias("_cuts_copies"),
        )
        .filter(col("_cut_count") > 0)
    )


def _with_deterministic_random(df: DataFrame, from_parquet: bool) -> DataFrame:
    """Add a random tie-breaker so that rows with identical sort keys can be split.

    Slice assignment must be deterministic across scans and task retries, so the value is either
    derived from the file path and row index or materialized with the row.
    """
    if from_parquet:
        return df.withColumn(
            _DRAW, xxhash64("_metadata.file_path", "_metadata.row_index")
        )
    return materialize(df.withColumn(_DRAW, xxhash64(rand())), "drawn-rows")


def _assign_slice_positions(
    df: DataFrame, hot_groups: pa.Table, partition_by: Sequence[str], sort_key: Column
) -> DataFrame:
    """Set each hot row's ``_POSITION`` to its group offset plus the count of earlier split points.

    The search uses a multi-level index of split point pages (every 1024th point, every 32nd, then
    every point), with one broadcast join per level. Searching a group's full array would attach
    it to every row, and Spark's optimization time grows exponentially with chained search steps.
    """
    indexed_groups = hot_groups.append_column(
        HOT_GROUP, pa.array(range(hot_groups.num_rows), pa.int64())
    )
    splits_df = df.sparkSession.createDataFrame(indexed_groups)
    num_bits = pc.max(hot_groups["_cut_count"]).as_py().bit_length()
    top_level, *lower_levels = reversed(range(0, num_bits, _PAGE_BITS))

    pages_df = splits_df.select(
        *partition_by, HOT_GROUP, _split_point_pages(2**top_level)
    )
    if partition_by:
        result_df = plain_join(
            df, broadcast(pages_df), partition_by, "left", null_safe=True
        )
    else:
        result_df = df.withColumns(
            {name: pages_df.select(name).scalar() for name in pages_df.columns}
        )
    result_df = result_df.withColumn(_PLACE, when(isnotnull(HOT_GROUP), sort_key))
    result_df = _search_page(result_df, 2**top_level, steps=num_bits - top_level)
    for level in lower_levels:
        result_df = result_df.drop(_PAGE).join(
            broadcast(splits_df.select(_split_point_pages(2**level))), _POSITION, "left"
        )
        result_df = _search_page(result_df, 2**level, steps=_PAGE_BITS)
    return result_df


def _split_point_pages(stride: int) -> Column:
    """Build pages of every ``stride``-th split point. Consecutive pages overlap by one point."""
    page_size = 2**_PAGE_BITS
    return expr(
        f"""inline(transform(sequence(0, size({_CUTS}), {page_size * stride}), start -> struct(
            {HOT_GROUP} * {_SLICES_PER_GROUP} + start AS {_POSITION},
            transform(sequence(0, {page_size}), n -> get({_CUTS}, start + n * {stride} - 1)) AS {_PAGE}
        )))"""
    )


def _search_page(df: DataFrame, stride: int, steps: int) -> DataFrame:
    """Binary search the page for the last ``_ENTRY`` before the row, and advance ``_POSITION``.

    Each step is a projection, which keeps the search within whole-stage codegen.
    """
    df = df.withColumn(_ENTRY, lit(0))
    for power in reversed(range(steps)):
        probe_index = f"{_ENTRY} + {2**power}"
        is_after_probe = f"get({_PAGE}, {probe_index}).place < {_PLACE}"
        df = df.withColumn(
            _ENTRY, expr(f"if({is_after_probe}, {probe_index}, {_ENTRY})")
        )
    return df.withColumn(_POSITION, col(_POSITION) + col(_ENTRY) * stride)


def _run() -> Column:
    lower_bound = f"get({_PAGE}, {_ENTRY})"
    upper_bound = f"get({_PAGE}, {_ENTRY} + 1)"
    return expr(f"""CASE {_PLACE}.peers
            WHEN {upper_bound}.place.peers THEN 2 * {upper_bound}.value_no
            WHEN {lower_bound}.place.peers THEN 2 * {lower_bound}.value_no
            ELSE 2 * coalesce({lower_bound}.value_no, 0) + 1
        END""")
