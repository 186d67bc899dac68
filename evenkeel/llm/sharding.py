"""Size-balanced sharding using a fixed set of virtual slots.

A record's slot is a hash of its text and never changes. A small versioned map assigns slots to
shards, so rebalancing or changing the shard count updates the map and moves only as many whole
slots as necessary.

Identical texts share a slot and therefore a shard. Only duplicate groups large enough to skew the
shard sizes are salted with ``doc_id`` to spread them across all slots; the map lists these groups.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from evenkeel.llm import corpus
from evenkeel.sources import files
from evenkeel.sources.workspace import materialize

SLOTS = 4096

# Shards are balanced if none exceeds the mean shard size by more than this fraction.
_BALANCE_TOLERANCE = 0.02
_UNASSIGNED = -1


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from slots to shards.

    Attributes:
        scattered: Hashes of the texts whose duplicates are salted across all slots.
    """

    version: int
    shard_of_slot: list[int]
    scattered: list[int]

    @classmethod
    def plan(cls, docs: DataFrame, shards: int, slots: int = SLOTS) -> SlotMap:
        """Build the initial map, balancing ``docs`` across ``shards`` by size in bytes."""
        return cls(0, [_UNASSIGNED] * slots, []).rebalanced(docs, shards)

    @classmethod
    def latest(cls, spark: SparkSession, directory: str) -> SlotMap:
        versions = files.find(spark, directory, "_slots-*.json")
        if not versions:
            raise FileNotFoundError(f"{directory} holds no slot map")
        return cls(**json.loads(files.read_text(spark, versions[-1])))

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write this version to ``directory``. Existing versions are never overwritten."""
        path = files.join(directory, f"_slots-{self.version:06d}.json")
        files.publish_text(spark, path, json.dumps(asdict(self)))

    def rebalanced(self, docs: DataFrame, shards: int) -> SlotMap:
        """Return the next version, rebalanced for the given documents and shard count."""
        if not 1 <= shards <= len(self.shard_of_slot):
            raise ValueError(
                f"cannot make {shards} shards of {len(self.shard_of_slot)} slots"
            )
        records = docs.select(
            "doc_id", _text_hash().alias("hash"), record_bytes().alias("bytes")
        )
        records = materialize(records, "record-sizes")
        target_bytes = (records.agg(F.sum("bytes")).first()[0] or 0) / shards
        heavy_groups = _find_heavy_groups(records, _BALANCE_TOLERANCE * target_bytes)
        # First salt only groups larger than a shard. If skew remains, salt all heavy groups.
        for salt_threshold in (target_bytes, 0):
            keys_to_salt = {
                key for key, size in heavy_groups.items() if size > salt_threshold
            }
            candidate = replace(
                self, scattered=sorted(keys_to_salt.union(self.scattered))
            )
            slot_bytes = dict(
                records.groupBy(candidate._slot(col("hash"))).sum("bytes").collect()
            )
            assignments, loads = _rebalance_slots(
                self.shard_of_slot, slot_bytes, shards
            )
            if max(loads) <= (1 + _BALANCE_TOLERANCE) * target_bytes:
                break
        return replace(candidate, version=self.version + 1, shard_of_slot=assignments)

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``virtual_slot`` and ``shard``, without a shuffle.

        Null text is treated as empty. Rows with the same id and text always share a slot.
        """
        shard_lookup = from_json(lit(json.dumps(self.shard_of_slot)), "array<int>")
        with_slot = docs.withColumn("virtual_slot", self._slot(_text_hash()))
        return with_slot.withColumn("shard", get(shard_lookup, "virtual_slot"))

    def _slot(self, text_hash: Column) -> Column:
        salted_hash = xxhash64(text_hash, col("doc_id").cast("long"))
        key = when(text_hash.isin(self.scattered), salted_hash).otherwise(text_hash)
        return pmod(key, len(self.shard_of_slot)).cast("int")


def record_bytes() -> Column:
    """Return the record size: the UTF-8 byte length of its text plus one separator byte."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write all rows and columns to a new directory partitioned by shard, and save the slot map.

    Each shard is written by multiple tasks, sorted by slot and ``doc_id``.
    """
    spark = docs.sparkSession
    rows = slot_map.assign(docs)
    sort_keys = ["shard", "virtual_slot", "doc_id", _text_hash()]
    sorted_rows = rows.repartitionByRange(
        *sort_keys, spark_partition_id()
    ).sortWithinPartitions(*sort_keys)
    sorted_rows.write.partitionBy("shard").parquet(path)
    files.publish_text(spark, files.join(path, "_schema.json"), rows.schema.json())
    slot_map.save(spark, path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the shards, adding or replacing ``position``, the zero-based row index in each shard."""
    schema = json.loads(files.read_text(spark, files.join(path, "_schema.json")))
    stored = spark.read.schema(StructType.fromJson(schema)).parquet(path)
    metadata = stored.metadataColumn("_metadata")
    rows = stored.select(
        struct("*").alias("row"), metadata.file_path, metadata.row_index
    )
    rows = rows.toDF("row", "file", "row_index")
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("file"))
    rows_per_file = rows.groupBy("row.shard", "file").count()
    file_offsets = rows_per_file.select(
        "file", (running_total - col("count")).alias("first")
    )
    indexed_row = col("row").withField("position", col("first") + col("row_index"))
    return (
        corpus.join_materialized(rows, file_offsets, "file")
        .select(indexed_row.alias("row"))
        .select("row.*")
    )


def _text_hash() -> Column:
    return xxhash64(corpus.text_or_empty())


def _find_heavy_groups(records: DataFrame, threshold_bytes: float) -> dict[int, int]:
    """Return the size in bytes of each duplicate group above the threshold, keyed by text hash.

    Only a few groups this large fit in the total size, so the result is safe to collect.
    """
    groups = records.groupBy("hash").agg(
        F.sum("bytes").alias("bytes"), count("*").alias("rows")
    )
    heavy_groups = groups.filter((col("rows") > 1) & (col("bytes") > threshold_bytes))
    return dict(heavy_groups.select("hash", "bytes").collect())


def _rebalance_slots(
    assignments: Sequence[int], slot_bytes: Mapping[int, int], shards: int
) -> tuple[list[int], list[int]]:
    """Return the new slot-to-shard assignments and the size of each shard in bytes.

    Each shard keeps the slots that fit within the target size. The rest are assigned, largest
    first, to the least-loaded shard. Empty slots cost nothing to move and are assigned round-robin.
    """
    target_bytes = sum(slot_bytes.values()) / shards
    new_assignments = [slot % shards for slot in range(len(assignments))]
    loads, unassigned = [0] * shards, []
    for slot in sorted(slot_bytes, key=lambda slot: (-slot_bytes[slot], slot)):
        shard = assignments[slot]
        if 0 <= shard < shards and loads[shard] + slot_bytes[slot] <= target_bytes:
            new_assignments[slot] = shard
            loads[shard] += slot_bytes[slot]
        else:
            unassigned.append(slot)
    load_heap = sorted(zip(loads, range(shards)))
    for slot in unassigned:
        new_assignments[slot] = shard = load_heap[0][1]
        loads[shard] += slot_bytes[slot]
        heapq.heapreplace(load_heap, (loads[shard], shard))
    return new_assignments, loads
