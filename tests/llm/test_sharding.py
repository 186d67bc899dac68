"""Tests that shards are balanced, preserve all rows and rebalance with little data movement."""

import zlib
from collections import Counter, defaultdict

import pytest

from evenkeel.llm import corpus, queries
from evenkeel.llm.sharding import SlotMap, read_shards, write_shards
from evenkeel.settings import overridden
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    assert_rows_preserved,
    make_edge_case_rows,
    generate_text,
    table,
)

VARIABLE_LENGTH_ROWS = [
    (doc_id, generate_text(doc_id // 2, 1 + doc_id // 2 % 9)) for doc_id in range(3000)
]


def assert_shards_balanced(rows, num_shards):
    shard_bytes = Counter()
    for row in rows:
        shard_bytes[row.shard] += len(row.text.encode()) + 1
    assert sorted(shard_bytes) == list(range(num_shards))
    assert max(shard_bytes.values()) < 1.03 * min(shard_bytes.values())


def assert_contiguous_positions(shard_positions):
    sizes = Counter(shard for shard, _ in shard_positions)
    assert sorted(shard_positions) == [
        (shard, n) for shard in sorted(sizes) for n in range(sizes[shard])
    ]


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows() + VARIABLE_LENGTH_ROWS[:200], []],
    ids=["odd", "empty"],
)
def test_shards_round_trip_with_contiguous_positions(spark, tmp_path, rows):
    docs = table(spark, rows)
    path = f"{tmp_path}/shards"
    slot_map = SlotMap.plan(docs, shards=3)
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        write_shards(docs, slot_map, path)
    shards_df = read_shards(spark, path)
    assert_rows_preserved(shards_df.drop("virtual_slot", "shard", "position"), rows)
    assert_contiguous_positions(
        [(row.shard, row.position) for row in shards_df.collect()]
    )
    assert SlotMap.latest(spark, path) == slot_map


@pytest.mark.parametrize("hot_texts", [1, 9])
def test_only_oversized_groups_are_split_across_shards(spark, hot_texts):
    duplicates = [(-i, f"hot {i % hot_texts} " * 40) for i in range(3000)]
    docs = table(spark, VARIABLE_LENGTH_ROWS + duplicates)
    rows = SlotMap.plan(docs, shards=8).assign(docs).collect()
    shards_by_text = defaultdict(set)
    assert_shards_balanced(rows, 8)
    for row in rows:
        shards_by_text[row.text].add(row.shard)
    multi_shard_texts = {
        text for text, shards in shards_by_text.items() if len(shards) > 1
    }
    assert multi_shard_texts == {text for _, text in duplicates}


def test_adding_shard_rebalances_with_minimal_data_movement(spark, tmp_path):
    docs = table(spark, VARIABLE_LENGTH_ROWS)
    initial_map = SlotMap.plan(docs, shards=4)
    rebalanced_map = initial_map.rebalanced(docs, shards=5)
    rows = rebalanced_map.assign(docs).collect()
    assert_shards_balanced(rows, 5)
    moved_rows = [
        row for row in rows if initial_map.shard_of_slot[row.virtual_slot] != row.shard
    ]
    assert sum(len(row.text) for row in moved_rows) < 0.21 * sum(
        len(row.text) for row in rows
    )
    assert_shards_balanced(
        rebalanced_map.rebalanced(docs, shards=2).assign(docs).collect(), 2
    )

    for slot_map in (initial_map, rebalanced_map):
        slot_map.save(spark, str(tmp_path))
    assert SlotMap.latest(spark, str(tmp_path)).version == 2
    with pytest.raises(FileExistsError):
        rebalanced_map.save(spark, str(tmp_path))


def test_query_returns_balanced_shards(spark, sample):
    rows = queries.shard_contents(spark, sample.folder).collect()
    texts = [
        (doc.doc_id, doc.text.encode())
        for doc in corpus.read(spark, sample.folder).collect()
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes") for doc_id, text in texts
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert_contiguous_positions([(row.shard, row.slot) for row in rows])
    sizes = [sum(row.size for row in rows if row.shard == shard) for shard in range(8)]
    assert max(sizes) < 1.01 * min(sizes)
