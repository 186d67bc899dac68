"""Read landed CSV files as raw lines, so that malformed lines can be quarantined verbatim."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
    xxhash64,
)

from evenkeel.operators.joins import lookup_join
from evenkeel.operators.sizing import materialize_with_size
from evenkeel.sources.files import escape_glob
from evenkeel.sources.workspace import materialize


def read_csv_lines(
    spark: SparkSession, path: str, file_name: Column | None = None
) -> DataFrame:
    """Read all files under ``path`` as ``file_name`` and ``line_text``, skipping each first line.

    Lines end in LF or CRLF; the CR is preserved. Large files are split across tasks without a
    shuffle. Spark's CSV reader is unsuitable because it drops whitespace-only lines and treats
    the first non-blank line as the header.

    Args:
        file_name: Expression deriving the file name from ``_metadata``. Defaults to the base name.
    """
    if file_name is None:
        file_name = _decoded_file_name()
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        file_name.alias("file_name"),
        col("value").alias("line_text"),
        xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        (col("_metadata.file_block_start") == 0).alias("opens_file"),
    )

    def drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_split = None
        for batch in filter(len, batches):
            splits = batch["split"].to_numpy()
            is_split_start = np.append(
                splits[0] != previous_split, splits[1:] != splits[:-1]
            )
            is_header = is_split_start & batch["opens_file"].to_numpy(
                zero_copy_only=False
            )
            yield batch.select(["file_name", "line_text"]).filter(~is_header)
            previous_split = splits[-1]

    return lines.mapInArrow(drop_headers, "file_name string, line_text string")


def read_numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read every line of the given files as ``file_name``, 1-based ``line_no`` and ``line_text``.

    Large files are split across tasks. Each task numbers its own lines, and only per-split line
    counts are shuffled to compute each split's offset.
    """
    if not paths:
        return spark.createDataFrame(
            [], "file_name string, line_no bigint, line_text string"
        )
    lines = spark.read.text([escape_glob(path) for path in paths], lineSep="\n").select(
        _decoded_file_name().alias("file_name"),
        col("_metadata.file_block_start").alias("first_byte"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line_text"),
    )
    lines = materialize(lines, "landed-lines")
    split_keys = ["file_name", "first_byte"]
    stats = lines.groupBy(*split_keys).agg(
        count("*").alias("n"), F.max("serial").alias("last")
    )
    last_line_no = F.sum("n").over(
        Window.partitionBy("file_name").orderBy("first_byte")
    )
    offsets = stats.select(*split_keys, (last_line_no - col("last")).alias("shift"))
    offsets, offsets_size = materialize_with_size(offsets, "split-shifts")
    line_no = (col("serial") + col("shift")).alias("line_no")
    lines_with_offsets = lookup_join(
        lines, offsets, split_keys, lookup_size=offsets_size
    )
    return lines_with_offsets.select("file_name", line_no, "line_text")


def _decoded_file_name() -> Column:
    """URL-decode the file name (e.g. %20), keeping plus signs rather than making them spaces."""
    return url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
