"""Size thresholds for strategy selection. They affect query plans, never results."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

MIB = 1024 * 1024


@dataclass(frozen=True)
class IntSetting:
    """An integer setting that can be overridden in the session's Spark config."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A join side is broadcast only if its measured size is below both thresholds.
BROADCAST_ROWS = IntSetting("spark.evenkeel.broadcast.maxRows", 1_000_000)
BROADCAST_BYTES = IntSetting("spark.evenkeel.broadcast.maxBytes", 64 * MIB)

# Keys at or below this row count are never split, regardless of their share of the table.
MIN_HOT_ROWS = IntSetting("spark.evenkeel.hotKey.minRows", 10_000)

# Target row count per table bucket, replay file or streaming state partition.
ROWS_PER_BUCKET = IntSetting("spark.evenkeel.bucket.rows", 4_000_000)

# Target row count per in-memory aggregation task.
ROWS_PER_AGGREGATION = IntSetting("spark.evenkeel.aggregation.rows", 1_000_000)


def max_rows_per_grouping_task(spark: SparkSession) -> int:
    """Return the row limit for an aggregation task, whose output may be stored as one bucket."""
    return min(ROWS_PER_AGGREGATION.of(spark), ROWS_PER_BUCKET.of(spark))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions, before AQE coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def get_bytes_setting(spark: SparkSession, key: str) -> int:
    """Parse a Spark size setting such as ``64MB`` into bytes."""
    number, unit = re.fullmatch(
        r"(\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
