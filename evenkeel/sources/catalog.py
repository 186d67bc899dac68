"""Read and write external Parquet tables and bucketed datasets."""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from evenkeel.settings import ROWS_PER_BUCKET, max_rows_per_grouping_task
from evenkeel.sources import files
from evenkeel.sources.parquet import TABLE_COMPRESSION, write_and_count
from evenkeel.sources.schemas import require_schema
from evenkeel.sources.workspace import new_scratch_path

# Below this many rows per bucket, task overhead outweighs the gain in parallelism.
_MIN_ROWS_PER_BUCKET = 25_000


@dataclass(frozen=True)
class BucketSpec:
    """A hash bucketing specification: ``count`` buckets on ``keys``."""

    count: int
    keys: tuple[str, ...]

    def distribute(self, df: DataFrame) -> DataFrame:
        """Repartition to one bucket per task, so that each task writes exactly one file."""
        return df.repartition(self.count, *self.keys)


@dataclass(frozen=True)
class AppendResult:
    """The number of rows appended and the seconds spent computing and writing them."""

    rows: int
    seconds: float


@dataclass(frozen=True)
class ExternalTable:
    """An external table. Dropping it from the catalog does not delete its data files."""

    spark: SparkSession
    name: str
    path: str

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str) -> ExternalTable:
        """Return a table with a unique name and a new path in the shared scratch directory."""
        return cls(spark, unique_name(prefix), new_scratch_path(spark, prefix))

    def create(
        self,
        schema: StructType,
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
    ) -> None:
        """Register the table if it is not in the catalog, keeping any existing data at the path.

        ``saveAsTable`` would clear the path instead, even in append mode, so a session without
        a persistent metastore would delete all data written by previous runs.
        """
        if self.spark.catalog.tableExists(self.name):
            return
        path_existed = files.exists(self.spark, self.path)
        files.make_folder(self.spark, self.path)
        columns_ddl = schema.toNullable().toDDL()
        clauses = [
            f"CREATE TABLE IDENTIFIER(:name) ({columns_ddl}) USING parquet LOCATION :path"
        ]
        clauses.append(f"OPTIONS (compression '{TABLE_COMPRESSION}')")
        if partition_by:
            clauses.append(f"PARTITIONED BY ({_quote_identifiers(partition_by)})")
        if buckets:
            clauses.append(
                f"CLUSTERED BY ({_quote_identifiers(buckets.keys)}) INTO {buckets.count} BUCKETS"
            )
        self.spark.sql(
            " ".join(clauses), args={"name": self.name, "path": self._location()}
        )
        if partition_by and path_existed:
            self.spark.catalog.recoverPartitions(self.name)

    def append(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
    ) -> AppendResult:
        """Append by column name, creating the table if it does not exist.

        Input whose columns or types do not match the table schema is rejected, not cast.
        """

        def write(data: DataFrame) -> None:
            writer = (
                data.write.bucketBy(buckets.count, *buckets.keys)
                if buckets
                else data.write
            )
            part_cols = [*partition_by] or None
            writer.saveAsTable(
                self.name, "parquet", "append", part_cols, path=self._location()
            )

        start_time = time.perf_counter()
        self.create(df.schema, partition_by, buckets)
        require_schema(df.schema, self.read().schema, f"rows for table {self.name}")
        return AppendResult(
            write_and_count(df, write), time.perf_counter() - start_time
        )

    def exists(self) -> bool:
        """Return whether the table is registered in the catalog or its path exists."""
        return self.spark.catalog.tableExists(self.name) or files.exists(
            self.spark, self.path
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def unregister(self) -> None:
        self.spark.sql(
            "DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": self.name}
        )

    def _location(self) -> str:
        return files.qualify_path(self.spark, self.path)


def choose_bucket_count(
    spark: SparkSession, row_count: int, target_rows: int | None = None
) -> int:
    """Choose a bucket count that bounds bucket size and, given enough rows, uses all cores."""
    by_size = math.ceil(row_count / (target_rows or ROWS_PER_BUCKET.of(spark)))
    by_parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_BUCKET
    )
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(max(1, by_size, by_parallelism), max_buckets)


def choose_grouping_task_count(spark: SparkSession, row_count: int) -> int:
    """Apply :func:`choose_bucket_count` for tasks that hold all of a bucket's groups in memory."""
    return choose_bucket_count(spark, row_count, max_rows_per_grouping_task(spark))


def write_buckets(df: DataFrame, folder: str, buckets: BucketSpec) -> None:
    """Write a DataFrame partitioned by ``buckets`` as bucketed files for :func:`read_buckets`."""
    with _temporary_table(df.sparkSession, folder) as table:
        table.create(df.schema, buckets=buckets)
        df.write.insertInto(table.name)


def read_buckets(
    spark: SparkSession, folder: str, schema: str, buckets: BucketSpec
) -> DataFrame:
    """Read bucketed files so that Spark can group or join on the bucket keys without a shuffle."""
    with _temporary_table(spark, folder) as table:
        table.create(StructType.fromDDL(schema), buckets=buckets)
        return table.read()


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


@contextmanager
def _temporary_table(spark: SparkSession, folder: str) -> Iterator[ExternalTable]:
    """Yield a temporary table over ``folder``, as Spark supports bucketing only via the catalog."""
    table = ExternalTable(spark, unique_name("buckets"), folder)
    try:
        yield table
    finally:
        table.unregister()


def _quote_identifiers(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}`" for name in names)
