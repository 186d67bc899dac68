"""Read and write token ids as ORC files sorted by ``doc_id``.

The ids are a list column, which ORC stores with integer run-length encoding. Stripes are small, so
that many tasks can read one file. Row indexes and a Bloom filter on ``doc_id`` let a reader skip
the stripes and row groups that cannot contain the requested documents.

A task only knows document offsets within its own partition. A second table stores the starting
offset of each partition. It is written last, so it also marks the directory as complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from evenkeel.llm import corpus
from evenkeel.llm.batches import to_list_array, slices
from evenkeel.llm.encoding import distribute_encoder
from evenkeel.operators.joins import lookup_join
from evenkeel.settings import MIB
from evenkeel.sources import files

STRIPE_BYTES = 16 * MIB

# The smallest stride that ORC allows. Each row is a whole document, so it still spans megabytes.
_ROW_INDEX_STRIDE = 1000
_ENCODED_SCHEMA = "doc_id long, offset long, n_tokens long, ids array<int>"
_PARTS_SCHEMA = "part int, part_start long"


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    path: str,
    end_id: int,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize each row, append ``end_id`` and write the result to the new directory ``path``.

    A null or empty text is encoded as just ``end_id``. Rows with a duplicate ``doc_id`` are all
    written, ordered by text hash, and rows with a null ``doc_id`` come last. Other columns are
    dropped.
    """
    spark = docs.sparkSession
    encoder = distribute_encoder(spark, tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in slices(batches):
            ids, offsets = encoder.get().encode(batch["text"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_list_array(ids.view(np.int32), offsets),
                }
            )
            tokens_written += len(ids)

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    orc_options = {
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": _ROW_INDEX_STRIDE,
        "orc.row.index.stride": _ROW_INDEX_STRIDE,
        "orc.bloom.filter.columns": "doc_id",
        "orc.compression.zstd.level": 1,
    }
    (
        corpus.texts(docs)
        .repartitionByRange(*sort_keys, spark_partition_id())
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_partition, _ENCODED_SCHEMA)
        .withColumn("part", spark_partition_id())
        .write.options(**orc_options)
        .orc(files.join(path, "tokens"))
    )
    part_sizes = (
        _read_tokens(spark, path).groupBy("part").agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
    part_sizes.select("part", part_start.alias("part_start")).write.orc(
        files.join(path, "parts")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the row's global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes, and ``ids`` is read only if selected.
    """
    part_offsets = spark.read.schema(_PARTS_SCHEMA).orc(files.join(path, "parts"))
    tokens = lookup_join(_read_tokens(spark, path), part_offsets, ["part"])
    return tokens.selectExpr(
        "doc_id", "part_start + offset AS start", "n_tokens", "ids"
    )


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_ENCODED_SCHEMA}, part int").orc(
        files.join(path, "tokens")
    )
