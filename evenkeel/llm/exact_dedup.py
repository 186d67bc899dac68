"""Exact deduplication in pure Spark SQL, using an extendible hash index on shared storage.

Texts are duplicates if they are identical after collapsing each whitespace run to a single space.
The leading bits of a text's hash key select a directory slot, which points to a bucket. A bucket
over capacity is split on its next bit, doubling the directory if that exceeds the global depth.

Each bucket is therefore a key range processed by one task. The task resolves hash collisions by
chaining and byte comparison, so correctness does not depend on the hash. Text content is shuffled
to that task only if another row has the same key. Hot keys that splitting cannot fit in a bucket
are salted across overflow pages. Each page is processed separately, and only the heads of their
chains are merged afterwards.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    ceil,
    col,
    collect_list,
    conv,
    count,
    dense_rank,
    expr,
    inline,
    isnull,
    lit,
    min_by,
    octet_length,
    pmod,
    regexp_replace,
    row_number,
    sha2,
    shiftright,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from evenkeel.llm import corpus
from evenkeel.operators.joins import lookup_join
from evenkeel.settings import MIB
from evenkeel.sources import files
from evenkeel.sources.workspace import new_scratch_path, materialize

KEY_BITS = 60
BUCKET_BYTES = 64 * MIB

# Four million slots: enough for 256 TB of duplicated text when buckets are full.
_MAX_DEPTH = 22
_ENTRY_BYTES = 128
_MIN_BUCKET_BYTES = MIB
_ENTRIES_SCHEMA = """doc_id long, keep_id long, group_size long, kept boolean, text_sha256 string,
    text_key binary, key long, page long, link int, head binary, bucket long"""


@dataclass(frozen=True)
class HashDirectory:
    """Stores the local depth of each slot's bucket. A bucket id is a 1 bit, then its key prefix."""

    local_depths: bytes

    @classmethod
    def even(cls, depth: int) -> HashDirectory:
        return cls(bytes([depth]) * 2**depth)

    @property
    def depth(self) -> int:
        return len(self.local_depths).bit_length() - 1

    def split(self, buckets: Collection[int]) -> HashDirectory:
        """Split each given bucket in two. Other buckets keep their ids and key ranges."""
        if max(buckets).bit_length() > self.depth:
            doubled = bytes(depth for depth in self.local_depths for _ in range(2))
            return HashDirectory(doubled).split(buckets)
        slots = enumerate(self.local_depths, start=len(self.local_depths))
        return HashDirectory(
            bytes(
                depth + (slot >> self.depth - depth in buckets) for slot, depth in slots
            )
        )

    def bucket_of(self, key: Column) -> Column:
        slot = shiftright(key, KEY_BITS - self.depth).cast("int")
        local_depth = F.ascii(
            substring(lit(self.local_depths), slot + 1, 1).cast("string")
        )
        return call_function("shiftright", key + 2**KEY_BITS, KEY_BITS - local_depth)


@dataclass(frozen=True)
class ExactIndex:
    """A persisted index: a hash directory plus entries partitioned by bucket and sorted by key."""

    spark: SparkSession
    path: str
    directory: HashDirectory
    hash_bits: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        *,
        bucket_bytes: int = BUCKET_BYTES,
        hash_bits: int = KEY_BITS,
    ) -> ExactIndex:
        """Index every row of ``docs`` at ``path``, which defaults to a new shared scratch path.

        Args:
            bucket_bytes: Maximum number of bytes a task should process for one bucket.
            hash_bits: Number of hash bits in a key. Using fewer only lengthens collision chains.
        """
        if not 0 <= hash_bits <= KEY_BITS:
            raise ValueError(f"a key has 0 to {KEY_BITS} hash bits, not {hash_bits}")
        spark = docs.sparkSession
        path = path or new_scratch_path(spark, "exact-index")
        keyed_df = _with_hash_key(docs, hash_bits)
        loads = materialize(_compute_key_loads(keyed_df), "key-loads")
        total_bytes = loads.agg(F.sum("load")).first()[0] or 0
        bytes_per_core = total_bytes // spark.sparkContext.defaultParallelism
        capacity = min(bucket_bytes, max(bytes_per_core, _MIN_BUCKET_BYTES))

        directory = _build_directory(
            loads.filter(~_is_overflow_key(capacity)), total_bytes, capacity
        )
        entries = _build_collision_chains(
            _route_to_buckets(keyed_df, loads, directory, capacity)
        )
        entries.write.partitionBy("bucket").parquet(files.join(path, "buckets"))
        header = {"hash_bits": hash_bits, "local_depths": list(directory.local_depths)}
        files.publish_text(
            spark, files.join(path, "directory.json"), json.dumps(header)
        )
        return cls(spark, path, directory, hash_bits)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> ExactIndex:
        header = json.loads(files.read_text(spark, files.join(path, "directory.json")))
        return cls(
            spark,
            path,
            HashDirectory(bytes(header["local_depths"])),
            header["hash_bits"],
        )

    def groups(self) -> DataFrame:
        """Return each indexed row with its duplicate group. An empty index returns no rows.

        ``keep_id`` is the smallest ``doc_id`` among the ``group_size`` rows with the same text,
        and is null only if all their ids are null. Exactly one row per group is marked ``kept``,
        even if entire rows are duplicated. Null and empty texts form one group. ``text_sha256`` is
        the hash of the normalized text.
        """
        entries = self._entries()
        overflow = entries.filter("page > 0")
        merged = corpus.join_materialized(
            overflow.drop("keep_id", "group_size"),
            _merge_overflow_chains(overflow),
            "key",
            "page",
            "link",
        ).withColumn("kept", expr("kept AND page = keep_page"))
        columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256", "text_key"]
        return entries.filter("page = 0").select(columns).union(merged.select(columns))

    def find(self, docs: DataFrame) -> DataFrame:
        """Look up each row of a new batch by SHA-256 and return the indexed text's ``keep_id``.

        ``keep_id`` is null for unmatched texts. Only buckets that the batch's keys map to are read.
        """
        bucket = self.directory.bucket_of(col("key")).alias("bucket")
        probes = _with_hash_key(docs, self.hash_bits).select(
            "doc_id", "text_sha256", bucket
        )
        probes = materialize(probes, "probes")
        bucket_ids = [
            row.bucket for row in probes.select("bucket").distinct().collect()
        ]
        representatives = self._entries().filter(
            col("bucket").isin(bucket_ids) & col("kept")
        )
        keep_ids = representatives.groupBy("text_sha256").agg(
            F.min("keep_id").alias("keep_id")
        )
        joined_df = corpus.join_materialized(
            probes, keep_ids, "text_sha256", how="left"
        )
        return joined_df.select("doc_id", "keep_id")

    def _entries(self) -> DataFrame:
        return self.spark.read.schema(_ENTRIES_SCHEMA).parquet(
            files.join(self.path, "buckets")
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` to the rows kept by :meth:`ExactIndex.groups`, with all columns."""
    duplicates = ExactIndex.build(docs).groups().filter("group_size > 1")
    groups = duplicates.select(
        "text_key", col("text_sha256").alias("group"), "keep_id"
    ).distinct()
    return corpus.deduplicate_by_group(docs, groups)


def _with_hash_key(docs: DataFrame, hash_bits: int) -> DataFrame:
    # Single spaces are already normalized, and skipping them halves the cost of the expression.
    content = regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ").cast(
        "binary"
    )
    hash_prefix = conv(substring("text_sha256", 1, KEY_BITS // 4), 16, 10).cast("long")
    return (
        corpus.texts(docs, corpus.text_key())
        .select("doc_id", "text_key", content.alias("content"))
        .withColumn("text_sha256", sha2("content", 256))
        .withColumn("key", hash_prefix.bitwiseAND(-(2 ** (KEY_BITS - hash_bits))))
    )


def _compute_key_loads(keyed_df: DataFrame) -> DataFrame:
    """Return each key's shuffle ``load`` in bytes and whether it ``is_shared`` by multiple rows."""
    is_shared = count("*") > 1
    content_bytes = when(is_shared, F.sum(octet_length("content"))).otherwise(0)
    load = _ENTRY_BYTES * count("*") + content_bytes
    return keyed_df.groupBy("key").agg(is_shared.alias("is_shared"), load.alias("load"))


def _is_overflow_key(capacity: int) -> Column:
    """Flag hot keys, which would need repeated bucket splits just to separate from each other."""
    return col("load") > capacity // 4


def _build_directory(
    loads: DataFrame, total_bytes: int, capacity: int
) -> HashDirectory:
    """Split buckets that exceed capacity, starting at the minimum depth for the total load."""
    directory = HashDirectory.even(
        min(_MAX_DEPTH, max(1, total_bytes // capacity).bit_length() - 1)
    )
    while True:
        oversized_df = (
            loads.groupBy(directory.bucket_of(col("key")).alias("bucket"))
            .agg(F.sum("load").alias("load"))
            .filter((col("load") > capacity) & (col("bucket") < 2**_MAX_DEPTH))
        )
        buckets = {row.bucket for row in oversized_df.collect()}
        if not buckets:
            return directory
        directory = directory.split(buckets)


def _route_to_buckets(
    keyed_df: DataFrame, loads: DataFrame, directory: HashDirectory, capacity: int
) -> DataFrame:
    """Repartition rows by bucket and page. Hot keys go to overflow pages, all others to page 0."""
    # Include the input partition id in the salt so that identical rows are also spread out.
    salt = xxhash64("doc_id", spark_partition_id())
    page = 1 + pmod("draw", ceil(col("load") / capacity))
    return (
        lookup_join(
            keyed_df.withColumn("draw", salt),
            loads.filter("is_shared"),
            ["key"],
            "left",
        )
        .withColumn("content", when(col("is_shared"), col("content")))
        .withColumn("bucket", directory.bucket_of(col("key")))
        .withColumn("page", when(_is_overflow_key(capacity), page).otherwise(0))
        .repartition("bucket", "page")
    )


def _build_collision_chains(partitioned_df: DataFrame) -> DataFrame:
    """Group duplicates per page, giving each distinct text one ``link`` in its key's chain."""
    chain_window = Window.partitionBy("bucket", "page", "key").orderBy("content")
    content_window = Window.partitionBy("bucket", "page", "key", "content")
    dedup_window = content_window.orderBy(asc_nulls_last("doc_id"), "text_key")
    return (
        partitioned_df.withColumn("kept", row_number().over(dedup_window) == 1)
        .withColumn("keep_id", F.min("doc_id").over(content_window))
        .withColumn("group_size", count("*").over(content_window))
        .withColumn("link", dense_rank().over(chain_window))
        .withColumn("head", expr("if(kept AND page > 0, content, NULL)"))
        .drop("content", "draw", "is_shared", "load")
        .sortWithinPartitions("bucket", "page", "key")
    )


def _merge_overflow_chains(overflow: DataFrame) -> DataFrame:
    """Return cross-page group totals for each page and link, comparing one row's bytes per link."""
    sort_key = struct(isnull("keep_id"), "keep_id", "page")
    return (
        overflow.filter("kept")
        .groupBy("key", "head")
        .agg(
            F.min("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
            min_by("page", sort_key).alias("keep_page"),
            collect_list(struct("page", "link")).alias("links"),
        )
        .select("key", inline("links"), "keep_id", "group_size", "keep_page")
    )
