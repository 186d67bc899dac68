"""End-to-end incremental load of newly landed files into the four feeds' target tables.

The parsed and validated lines of new files are first committed atomically to the feed's journal,
a write-ahead log. Each entry is then applied idempotently to the target table, the quarantine and
the list of loaded files. Every run first replays pending entries, so a failure at any stage
causes no data loss or duplicates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when
from pyspark.sql.types import DateType

from evenkeel.functions.values import sum_or_zero
from evenkeel.operators.csv_loading import line_status, parse_lines
from evenkeel.operators.joins import lookup_join
from evenkeel.operators.quarantine import ACCEPTED, QUARANTINED, SKIPPED
from evenkeel.operators.records import latest_per_key
from evenkeel.plans.feeds.landing import FEEDS
from evenkeel.plans.feeds.maintenance import get_latest_records
from evenkeel.reporting import log, reported
from evenkeel.sources import files
from evenkeel.sources.catalog import choose_grouping_task_count
from evenkeel.sources.csv_files import read_numbered_lines
from evenkeel.sources.merged import MergedTable
from evenkeel.sources.snapshots import SnapshotTable
from evenkeel.sources.tables import read_validated_table
from evenkeel.sources.workspace import new_scratch_path

# Input tables holding each feed's historical data from before file-based ingestion began.
_SEED_TABLES = {
    "product": "product_feed",
    "customer": "customer_feed",
    "return_order": "return_orders",
    "return_line": "return_lines",
}

# Feeds that are upserted by business key. The others are append-only.
_UPSERT_FEEDS = ("product", "customer")

_LINEAGE_COLUMNS = ["file_name", "line_no"]
_LINE_COUNTS = {"accepted": ACCEPTED, "skipped": SKIPPED, "rejected": QUARANTINED}


class FeedTable:
    """One feed's ``table``, ``quarantine``, ``files`` and ``journal`` under ``<folder>/<feed>``.

    Files are identified by name and must be complete when they land. For each product or customer,
    the last record by file name and line number is kept, regardless of which run loaded it.
    """

    def __init__(self, spark: SparkSession, folder: str, feed: str):
        self.feed = feed
        self.key = FEEDS[feed].schema.names[0]
        self._spark, self._layout = spark, FEEDS[feed]
        self._table, self._quarantine, self._files, self._journal = (
            SnapshotTable(spark, files.join(folder, feed, name))
            for name in ("table", "quarantine", "files", "journal")
        )

    def start_from(self, data_dir: str) -> None:
        """Seed the table with historical data if it does not exist. Invalid dates become null."""
        if self._table.snapshot().parts:
            return
        df = seed_df = read_validated_table(
            self._spark, data_dir, _SEED_TABLES[self.feed]
        )
        if self._layout.has_control_lines:
            df = df.filter(~col(self.key).contains(";"))
        if self.feed in _UPSERT_FEEDS:
            df = get_latest_records(df, *self._layout.schema.names)
        date_cols = [
            field.name for field in self._layout.schema if field.dataType == DateType()
        ]
        df = df.withColumns(
            {name: self._layout.parse_date(col(name)) for name in date_cols}
            | {"file_name": lit(None).cast("string"), "line_no": lit(None).cast("long")}
        )
        if self.feed in _UPSERT_FEEDS:
            self._merged(seed_df.count()).create(df, "initial")
        else:
            self._table.append(df, "initial")

    def load_folder(self, folder: str) -> dict[str, int]:
        """Run :meth:`load` on the files in ``folder``, without reading those already loaded.

        Files whose names start with a dot or an underscore are treated as in progress and ignored.
        """
        paths = files.find(self._spark, folder, "[^_.]*")
        file_entries = [(path.rpartition("/")[2], path) for path in paths]
        landed_files = self._spark.createDataFrame(
            file_entries, "file_name string, path string"
        )
        new_paths = [row.path for row in self._unseen(landed_files).collect()]
        return self.load(read_numbered_lines(self._spark, new_paths))

    def load(self, lines: DataFrame) -> dict[str, int]:
        """Load the new files in ``lines`` (columns ``file_name``, ``line_no``, ``line_text``).

        Returns this run's accepted, skipped and rejected line counts, excluding headers.
        """
        with reported(f"{self.feed} feed load"):
            initial_part_count = len(self._files.snapshot().parts)
            self._apply_journal()
            new_lines = self._unseen(lines.select(*_LINEAGE_COLUMNS, "line_text"))
            if not new_lines.isEmpty():
                self._journal.append(
                    self._judged(new_lines), str(self._journal.snapshot().number)
                )
                self._apply_journal()
        counts = dict.fromkeys(_LINE_COUNTS, 0)
        if new_parts := self._files.snapshot().parts[initial_part_count:]:
            sum_exprs = [sum_or_zero(name).alias(name) for name in counts]
            counts = self._files.read_parts(new_parts).agg(*sum_exprs).first().asDict()
        log.info(
            "%s: %d lines accepted, %d skipped, %d rejected",
            self.feed,
            *counts.values(),
        )
        return counts

    def read(self) -> DataFrame:
        """Read the target table, with each row's source file and line number where available."""
        return (
            self._merged().read() if self.feed in _UPSERT_FEEDS else self._table.read()
        )

    def quarantine(self) -> DataFrame:
        """Read the raw rejected lines with their file name, line number and rejection reason."""
        return self._quarantine.read()

    def origins(self) -> DataFrame:
        """Return the stored row count and last accepted source file and line per business key."""
        lineage = (
            self.read()
            .groupBy(self.key)
            .agg(
                count("*").alias("stored_rows"),
                F.max(struct(*_LINEAGE_COLUMNS)).alias("last"),
            )
        )
        business_id = col(self.key).cast("string").alias("business_id")
        return lineage.select(
            lit(self.feed).alias("feed"), business_id, "stored_rows", "last.*"
        )

    def _unseen(self, df: DataFrame) -> DataFrame:
        if not self._files.snapshot().parts:
            return df
        return lookup_join(
            df, self._files.read().select("file_name"), ["file_name"], "left_anti"
        )

    def _judged(self, lines: DataFrame) -> DataFrame:
        status = when(col("line_no") == 1, "header").otherwise(line_status())
        raw_text = when(status != ACCEPTED, col("line_text")).alias("line_text")
        return parse_lines(lines, self._layout).select(
            *self._layout.schema.names,
            *_LINEAGE_COLUMNS,
            "reason",
            raw_text,
            status.alias("verdict"),
        )

    def _apply_journal(self) -> None:
        """Apply pending journal entries, writing the file list last as the completion marker."""
        applied_entries = set(self._files.snapshot().applied)
        status = col("verdict")
        count_exprs = [
            count_if(status == value).alias(name)
            for name, value in _LINE_COUNTS.items()
        ]
        for entry in self._journal.snapshot().parts:
            if entry.name in applied_entries:
                continue
            lines = self._journal.read_parts([entry])
            accepted = lines.filter(status == ACCEPTED).select(
                *self._layout.schema.names, *_LINEAGE_COLUMNS
            )
            if self.feed in _UPSERT_FEEDS:
                self._merged(entry.rows).merge(self._last_lines(accepted), entry.name)
            else:
                self._table.append(accepted, entry.name)
            rejected = lines.filter(status == QUARANTINED).select(
                *_LINEAGE_COLUMNS, "reason", "line_text"
            )
            self._quarantine.append(rejected, entry.name)
            self._files.append(lines.groupBy("file_name").agg(*count_exprs), entry.name)

    def _merged(self, initial_row_count: int = 0) -> MergedTable:
        num_buckets = choose_grouping_task_count(self._spark, initial_row_count)
        return MergedTable(self._table, (self.key,), self._last_lines, num_buckets)

    def _last_lines(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, [self.key], _LINEAGE_COLUMNS)


def load_landing_folder(
    spark: SparkSession, landing_dir: str, output_dir: str, seed_dir: str | None = None
) -> dict[str, dict[str, int]]:
    """Load new files from each ``<landing_dir>/<feed>`` and return the line counts per feed.

    Args:
        seed_dir: Directory of input tables used to seed target tables that do not exist yet.
    """
    counts = {}
    for feed in FEEDS:
        table = FeedTable(spark, output_dir, feed)
        if seed_dir:
            table.start_from(seed_dir)
        counts[feed] = table.load_folder(files.join(landing_dir, feed))
    return counts


def feed_load_full_run(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Load the archived files into the four target tables and return lineage per business key."""
    path, lines = path or new_scratch_path(spark, "feeds"), read_validated_table(
        spark, data_dir, "landing_lines"
    )
    tables = [FeedTable(spark, path, feed) for feed in FEEDS]
    for table in tables:
        table.start_from(data_dir)
        table.load(lines.filter(col("feed") == table.feed))
    return reduce(DataFrame.union, (table.origins() for table in tables))
