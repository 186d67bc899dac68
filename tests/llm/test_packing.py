"""Tests that sequence packing preserves every token and leaves little unused capacity."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from evenkeel.llm import corpus, packing, queries
from evenkeel.llm.encoding import resolve_tokenizer_path
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_edge_case_rows, deterministic_settings, table

TOKENIZER_PATH = resolve_tokenizer_path("byte_bpe_50k.json")


def expected_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    for doc_id, text, *_ in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4"
        )
        for chunk_idx, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(0, end - capacity)
            yield doc_id, chunk_idx, start, ids[start:end].tobytes()


def test_best_two_fit_uses_fewer_sequences_than_greedy_packing():
    # Greedy packing needs three sequences: 5 4 | 4 3 2 | 2.
    patterns = packing.best_two_fit({5: 1, 4: 2, 3: 1, 2: 2}, capacity=10)
    assert patterns == [([5, 3, 2], 1), ([4, 4, 2], 1)]


@deterministic_settings
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_has_bounded_size_and_packs_each_chunk_once(histogram):
    patterns = packing.best_two_fit(histogram, capacity=60)
    packed_counts = Counter()
    for lengths, repeats in patterns:
        assert sum(lengths) <= 60
        for length in lengths:
            packed_counts[length] += repeats
    assert packed_counts == histogram
    assert len(patterns) <= 3 * len(histogram)


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows() + [(1, "hot")] * 300, []], ids=["odd", "empty"]
)
def test_assembled_sequences_preserve_all_chunks(spark, as_if_large, rows):
    assignments = packing.assign_chunks_to_sequences(
        packing.split_into_chunks(table(spark, rows), TOKENIZER_PATH, 100, 2), 100
    )
    actual = []
    for _, ids, chunks in packing.assemble_sequences(assignments).collect():
        assert len(ids) == 4 * sum(chunk.length for chunk in chunks) <= 400
        for offset, length, doc_id, chunk_idx in chunks:
            actual.append(
                (doc_id, chunk_idx, bytes(ids[4 * offset : 4 * (offset + length)]))
            )
    expected = [
        (doc_id, chunk_idx, ids)
        for doc_id, chunk_idx, _, ids in expected_chunks(rows, 100)
    ]
    assert Counter(actual) == Counter(expected)


def test_query_packing_is_contiguous_and_near_optimal(spark, sample):
    assignments = queries.packed_pieces(spark, sample.folder).collect()
    chunks = expected_chunks(corpus.read(spark, sample.folder).collect(), 1024)
    expected = [
        (*location, len(ids) // 4, zlib.crc32(ids)) for *location, ids in chunks
    ]
    assert_same_rows([row[:5] for row in assignments], expected)
    sequence_lengths = defaultdict(int)
    for row in sorted(assignments, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 1024
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths.values()) / 1024 + 1
