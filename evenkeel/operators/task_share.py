"""Determine the hot key threshold and the number of slices to split a hot key into.

A key is hot when its row count exceeds one *share*, the average size of a shuffle partition. There
are therefore fewer hot keys than partitions at any data volume, which bounds the size of every
plan that the join and window operators collect and broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from evenkeel.settings import MIN_HOT_ROWS, get_shuffle_partitions

# Slices are hash-partitioned, so each partition needs many small slices to stay balanced. At high
# partition counts each core processes several anyway, and fewer slices keep the plan small.
_MOST_SLICES_PER_SHARE = 16
_FEWEST_SLICES_PER_SHARE = 2
_TARGET_TOTAL_SLICES = 65_536
_MAX_REQUESTED_SHARES = 2048

_SAMPLED_ROWS_PER_SLICE = 48
_SAMPLE_SEED = 1


def slices_per_share(num_partitions: int) -> int:
    return max(
        _FEWEST_SLICES_PER_SHARE,
        min(_MOST_SLICES_PER_SHARE, _TARGET_TOTAL_SLICES // num_partitions),
    )


@dataclass(frozen=True)
class PlanningSample:
    """A bounded sample used to choose split points. Results are always computed from all rows.

    Attributes:
        rows: The sampled rows.
        per_slice: The number of sampled rows that represent one slice of the full table.
        per_share: The sampled row count above which a key is hot.
    """

    rows: DataFrame
    per_slice: int
    per_share: int


def build_planning_sample(
    df: DataFrame, hot_rows: int | None = None, row_count: int | None = None
) -> PlanningSample | None:
    """Sample ``df`` based on its row count, or return ``None`` if no key can be hot.

    Args:
        hot_rows: Treat a key with this many rows as hot even if it fits in one task, provided it
            has at least about 0.1% of all rows. This minimum keeps the plan size bounded.
        row_count: The row count of ``df``, if already known.
    """
    row_count = df.count() if row_count is None else row_count
    num_partitions = get_shuffle_partitions(df.sparkSession)
    hot_threshold = max(
        1, MIN_HOT_ROWS.of(df.sparkSession), row_count // num_partitions
    )
    if hot_rows:
        hot_threshold = min(
            hot_threshold, max(1, hot_rows // 2, row_count // _MAX_REQUESTED_SHARES)
        )
    if row_count <= hot_threshold:
        return None
    num_slices = min(hot_threshold, slices_per_share(num_partitions))
    rows_per_slice = hot_threshold // num_slices
    samples_per_slice = min(rows_per_slice, _SAMPLED_ROWS_PER_SLICE)
    sampled_df = df.sample(samples_per_slice / rows_per_slice, _SAMPLE_SEED)
    return PlanningSample(
        sampled_df, samples_per_slice, per_share=samples_per_slice * num_slices
    )
