"""Compare results ignoring row order, with a tolerance for floating-point sums."""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from evenkeel.settings import overridden
from evenkeel.sources.schemas import TABLES


class Tables:
    """The input tables in a directory, also loaded into an in-process DuckDB database."""

    def __init__(self, folder: str, names: Iterable[str] = TABLES):
        self.folder = folder
        # With this optimizer, DuckDB fails on some joins of empty tables.
        self._database = duckdb.connect(
            config={"disabled_optimizers": "statistics_propagation"}
        )
        for table in names:
            self._database.from_arrow(
                pq.read_table(Path(folder, f"{table}.parquet"))
            ).create(table)

    def rows(self, sql: str) -> list[tuple]:
        return self._database.sql(sql).fetchall()

    def order_counts(self, column: str) -> Counter:
        """Count the rows of ``raw_orders`` grouped by ``column``."""
        return Counter(
            dict(self.rows(f"SELECT {column}, count(*) FROM raw_orders GROUP BY 1"))
        )

    def assert_matches(self, result: DataFrame, sql: str) -> None:
        """Assert that ``result`` has the same columns, types and rows as the reference query."""
        expected = pa.table(self._database.sql(sql))
        expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
        actual_type = result.schema.simpleString()
        expected_type = expected_schema.simpleString()
        assert actual_type == expected_type, f"{actual_type} != {expected_type}"
        assert_same_rows(result, expected)


def parametrize_queries(*pairs: tuple[Callable, str]) -> pytest.MarkDecorator:
    """Parametrize a test over pairs of a ``query`` and its reference ``sql``."""
    return pytest.mark.parametrize(
        "query, sql", pairs, ids=[query.__name__ for query, _ in pairs]
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, ignoring order.

    Each argument is a DataFrame, an Arrow table or an iterable of tuples.
    """
    actual, expected = (
        sorted(collect_rows(side), key=_sort_key) for side in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def collect_rows(source) -> list[tuple]:
    if isinstance(source, DataFrame):
        source = source.toArrow()
    if isinstance(source, pa.Table):
        return list(zip(*(column.to_pylist() for column in source.columns)))
    return [tuple(row) for row in source]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def partition_rows(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition, with AQE disabled to prevent coalescing."""
    with overridden(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_ids = df.withColumn("_id", spark_partition_id()).toArrow()["_id"]
    return partition_ids.value_counts().field("counts").to_pylist()


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the shuffle records written by the jobs that ``action`` triggers."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the rows read from files by the jobs that ``action`` triggers."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the metrics of each stage it triggers."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # In a long session Spark evicts skipped stages first, even recent ones. They ran no tasks.
    retained_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    return [
        jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in retained_ids
    ]


def get_file_mtimes(folder: Path, pattern: str = "*") -> dict[Path, int]:
    """Return the modification time of each matching file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns
        for path in folder.rglob(pattern)
        if path.is_file()
    }


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with exact values first, so float rounding errors cannot misalign rows."""
    exact_keys, float_keys = [], []
    for value in row:
        if isinstance(value, float):
            float_keys.append(
                (1, 0.0) if math.isnan(value) else (0, float(f"{value:.9g}"))
            )
        exact_keys.append("float" if isinstance(value, float) else repr(value))
    return exact_keys, float_keys


def _is_close(found, wanted) -> bool:
    if isinstance(found, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
