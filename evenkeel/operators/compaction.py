"""A plain Parquet table, partitioned by key, that supports appends and compaction.

Neither operation is atomic on a file system. Each is therefore fully staged in the hidden
``_journal`` directory and marked ready, after which applying it is idempotent. Every writer starts
by replaying any operation that is marked ready but not done.
"""

from __future__ import annotations

import json
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, greatest, lit, pmod
from pyspark.sql.types import StringType, StructField, StructType

from evenkeel.functions.folders import (
    encode_partition_column,
    full_value_column_name,
    decode_partition_column,
)
from evenkeel.operators.joins import lookup_join
from evenkeel.operators.sizing import materialize_with_size
from evenkeel.reporting import log
from evenkeel.settings import get_shuffle_partitions
from evenkeel.sources import files
from evenkeel.sources.parquet import arranged_by_folder
from evenkeel.sources.schemas import SchemaMismatch

# A partition is balanced if no file exceeds this multiple of its mean rows per file.
_SIZE_TOLERANCE = 1.5


class PartitionedTable:
    """A table with ``schema`` stored at ``path``, partitioned by the string column ``key``.

    Empty keys are stored as null. Only one writer is supported at a time, and other clients should
    not read the table while a compaction is in progress or awaiting recovery.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str):
        self._spark = spark
        self._path = path
        self._key = key
        self._columns = schema.names
        self._stored_schema = StructType(
            [*schema, StructField(full_value_column_name(key), StringType())]
        )
        self._journal = files.join(path, "_journal")

    def read(self) -> DataFrame:
        return decode_partition_column(self._scan(), self._key).select(*self._columns)

    def per_file(self, *measures: Column) -> DataFrame:
        """Return the partition key, ``file_rows`` and any extra ``measures`` for each data file."""
        df = decode_partition_column(self._scan(), self._key)
        return df.groupBy(self._key, "_file").agg(
            count("*").alias("file_rows"), *measures
        )

    def append(self, df: DataFrame, batch_id: str) -> bool:
        """Append ``df`` and return True, or return False if ``batch_id`` was already appended."""
        self.recover()
        operation_id = f"append-{quote(batch_id, safe='')}"
        if files.exists(self._spark, self._mark(operation_id, "done")):
            return False
        staging_dir = files.ManagedFolder(self._spark, self._journal, "delivery")
        encoded_df = encode_partition_column(df.select(*self._columns), self._key)
        with arranged_by_folder(encoded_df, self._key, df.count()) as partitioned_df:
            partitioned_df.write.parquet(staging_dir.path, partitionBy=self._key)
        self._commit(operation_id, staging_dir)
        return True

    def compact(self, rows_per_file: int) -> int:
        """Rewrite each partition as ``rows // rows_per_file`` evenly sized files (at least one).

        Partitions that already have that layout are skipped. Rows are assigned by their index in
        the source file, which is deterministic across task retries and avoids sorting a hot key or
        sending it to a single task. Returns the number of files replaced.
        """
        if rows_per_file < 1:
            raise ValueError(f"a file must hold at least 1 row, not {rows_per_file}")
        self.recover()
        table_df = self._scan()
        plan_df, plan_size = materialize_with_size(
            self._misfit_files(table_df, rows_per_file), "misfit-files"
        )
        if not plan_size.rows:
            return 0
        self._require_declared_columns()
        # Use enough tasks that no task is assigned two output files for the same key.
        num_tasks = max(
            get_shuffle_partitions(self._spark),
            plan_df.agg(F.max("_wanted")).first()[0],
        )
        file_index = (col("_rows_before") + col("_row")) % col("_wanted")
        task_id = (
            pmod(F.hash(self._key) + file_index, num_tasks).cast("int").alias("_task")
        )
        rewrite_df = lookup_join(table_df, plan_df, ["_file"], lookup_size=plan_size)
        staging_dir = files.ManagedFolder(self._spark, self._journal, "compaction")
        rewrite_df.select(*self._stored_schema.names, task_id).write.parquet(
            staging_dir.path
        )
        self._commit(staging_dir.name, staging_dir, num_tasks)
        log.info("%s: compaction replaced %d files", self._path, plan_size.rows)
        return plan_size.rows

    def recover(self) -> None:
        """Replay any operation that an earlier run marked ready but did not finish."""
        ready, done = (
            {
                path.rpartition("/")[2].removesuffix(f".{state}")
                for path in self._marks(state)
            }
            for state in ("ready", "done")
        )
        for operation_id in ready - done:
            staging_path = self._carry_out(operation_id)
            log.warning(
                "finished the interrupted %s; %s can be removed now",
                operation_id,
                staging_path,
            )

    def _scan(self) -> DataFrame:
        metadata = {
            "_file": col("_metadata.file_path"),
            "_row": col("_metadata.row_index"),
        }
        return (
            self._spark.read.schema(self._stored_schema)
            .parquet(self._path)
            .withColumns(metadata)
        )

    def _require_declared_columns(self) -> None:
        """Raise if the files have undeclared columns, which a rewrite would silently drop."""
        file_columns = self._spark.read.parquet(self._path, mergeSchema=True).columns
        if undeclared := [
            name for name in file_columns if name not in self._stored_schema.names
        ]:
            raise SchemaMismatch(f"{self._path}: {', '.join(undeclared)} not declared")

    def _misfit_files(self, table_df: DataFrame, rows_per_file: int) -> DataFrame:
        """Return the files in partitions needing compaction. The windows hold one row per file."""
        key_window = Window.partitionBy(self._key)
        file_rows = col("count")
        key_rows = F.sum(file_rows).over(key_window)
        num_files = count("*").over(key_window)
        target_num_files = greatest(
            call_function("div", key_rows, lit(rows_per_file)), lit(1)
        )
        is_unbalanced = (
            F.max(file_rows).over(key_window) > _SIZE_TOLERANCE * key_rows / num_files
        )
        file_stats_df = (
            table_df.groupBy(self._key, "_file")
            .count()
            .select(
                "_file",
                target_num_files.alias("_wanted"),
                (F.sum(file_rows).over(key_window.orderBy("_file")) - file_rows).alias(
                    "_rows_before"
                ),
                ((num_files != target_num_files) | is_unbalanced).alias("is_misfit"),
            )
        )
        return file_stats_df.filter("is_misfit").drop("is_misfit")

    def _commit(
        self,
        operation_id: str,
        staging_dir: files.ManagedFolder,
        rewrite_tasks: int | None = None,
    ) -> None:
        journal_entry = json.dumps(
            {"draft": staging_dir.name, "rewrite_tasks": rewrite_tasks}
        )
        files.publish_text(
            self._spark, self._mark(operation_id, "ready"), journal_entry
        )
        self._carry_out(operation_id)
        staging_dir.remove()

    def _carry_out(self, operation_id: str) -> str:
        """Apply an operation that is marked ready and return its staging path."""
        journal_entry = json.loads(
            files.read_text(self._spark, self._mark(operation_id, "ready"))
        )
        staging_path = files.join(self._journal, journal_entry["draft"])
        if num_tasks := journal_entry["rewrite_tasks"]:
            df = (
                self._spark.read.parquet(staging_path)
                .repartitionById(num_tasks, "_task")
                .drop("_task")
            )
            writer = df.write.options(
                partitionOverwriteMode="dynamic", maxRecordsPerFile=0
            )
            writer.parquet(self._path, mode="overwrite", partitionBy=self._key)
        else:
            files.publish_partitions(self._spark, staging_path, self._path)
        files.publish_text(self._spark, self._mark(operation_id, "done"), "")
        return staging_path

    def _mark(self, operation_id: str, state: str) -> str:
        return files.join(self._journal, f"{operation_id}.{state}")

    def _marks(self, state: str) -> list[str]:
        return files.find(self._spark, self._journal, f"*.{state}")
