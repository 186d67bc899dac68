"""Source, target and checkpoint configuration for streaming jobs, and their shared sinks."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from evenkeel.settings import overridden, get_shuffle_partitions
from evenkeel.sources import files
from evenkeel.sources.catalog import choose_bucket_count
from evenkeel.sources.merged import MergedTable
from evenkeel.sources.parquet import sync_folder
from evenkeel.sources.snapshots import SnapshotTable
from evenkeel.sources.tables import read_table, table_glob
from evenkeel.sources.workspace import new_scratch_path

# Keep unbounded state on disk instead of on the JVM heap.
ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class CheckpointTargetMismatch(RuntimeError):
    """Raised when a job's target does not match its checkpoint, so continuing would lose rows."""

    def __init__(self, job: StreamJob):
        super().__init__(f"{job.target} was not written from {job.checkpoint}")


@dataclass(frozen=True)
class StreamJob:
    """A job's paths and trigger settings. Always use a ``target`` with the same ``checkpoint``.

    Attributes:
        source: The directory to watch, or a glob pattern.
        interval: The trigger interval. ``None`` processes all available files and stops.
        files_per_trigger: The maximum files per micro-batch. Defaults to all new files.
        partitions: The number of state partitions and target buckets. Spark fixes the former on
            the first run. Defaults to the session's number of shuffle partitions.
    """

    spark: SparkSession
    source: str
    target: str
    checkpoint: str
    interval: str | None = "10 seconds"
    files_per_trigger: int | None = None
    partitions: int | None = None

    @classmethod
    def over_table(cls, spark: SparkSession, data_dir: str, table: str) -> StreamJob:
        """Create a job that streams an input table's files into a new target and then stops."""
        job_dir = new_scratch_path(spark, f"{table}_job")
        bucket_count = choose_bucket_count(
            spark, read_table(spark, data_dir, table).count()
        )
        return cls(
            spark,
            source=table_glob(data_dir, table),
            target=files.join(job_dir, "target"),
            checkpoint=files.join(job_dir, "checkpoint"),
            interval=None,
            partitions=min(bucket_count, get_shuffle_partitions(spark)),
        )

    @property
    def partition_count(self) -> int:
        return self.partitions or get_shuffle_partitions(self.spark)

    def read(self, schema: StructType) -> DataFrame:
        # By default Spark skips files that are a week older than the newest it has seen.
        reader = self.spark.readStream.schema(schema).option("maxFileAge", "36500d")
        if self.files_per_trigger:
            # Disable the file listing cache, which could run out partway through a trigger's files.
            reader = reader.options(
                maxFilesPerTrigger=self.files_per_trigger, maxCachedFiles=0
            )
        return reader.parquet(self.source)

    def start(
        self, writer: DataStreamWriter, settings: Mapping[str, object] | None = None
    ) -> StreamingQuery:
        """Start ``writer``. The query keeps the session settings that it is started with.

        A new checkpoint is rejected if the target already has output: batch IDs would restart
        from zero, and new batches would be treated as already written.
        """
        has_output = files.find(self.spark, self.target, "[^_.]*")
        if has_output and not files.find(self.spark, self.checkpoint, "offsets/*"):
            raise CheckpointTargetMismatch(self)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query_settings = {
            "spark.sql.shuffle.partitions": self.partition_count,
            **(settings or {}),
        }
        with overridden(self.spark, query_settings):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def publish(
        self,
        totals_df: DataFrame,
        key: str,
        build_report: Callable[[DataFrame], DataFrame] = lambda df: df,
        *,
        file_count: int | None = None,
        settings: Mapping[str, object] | None = None,
    ) -> StreamingQuery:
        """Maintain a plain Parquet report on a streaming aggregation, with one row per ``key``.

        Every micro-batch rewrites the full report, so retries after a crash are idempotent.
        The report is split across ``file_count`` files, by default one per partition.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            sync_folder(
                build_report(batch_df),
                self.target,
                key,
                file_count or self.partition_count,
            )

        return self.start(
            totals_df.writeStream.outputMode("complete").foreachBatch(write_batch),
            settings,
        )

    def merge(
        self,
        stream_df: DataFrame,
        summarize: Callable[[DataFrame], DataFrame],
        table: MergedTable,
    ) -> StreamingQuery:
        """Merge a summary of each micro-batch into ``table``, which is the job's only state.

        The batch ID is committed with the rows, so a committed batch is skipped on retry.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            last_batch_id = max(map(int, table.store.snapshot().applied), default=-1)
            if batch_id - last_batch_id not in (0, 1):
                raise CheckpointTargetMismatch(self)
            table.merge(summarize(batch_df), str(batch_id))

        return self.start(stream_df.writeStream.foreachBatch(write_batch))

    def target_table(self) -> SnapshotTable:
        """Return the target as a snapshot table.

        It retains a single batch ID, because Spark only ever retries the latest micro-batch.
        """
        return SnapshotTable(self.spark, self.target, remembered_steps=1)
