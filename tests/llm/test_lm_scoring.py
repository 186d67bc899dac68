"""Tests that language model scores match a reference implementation of context-tree weighting (CTW)."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from evenkeel.llm import corpus, lm_scoring, queries
from evenkeel.llm.lm_scoring import LanguageModel
from tests.comparing import assert_same_rows
from tests.faults import inject_task_failures
from tests.llm.corpora import make_edge_case_rows, table, words_of

TRAINING_TEXTS = [
    "The cat sat on the mat.",
    "the  cat\tate the rat",
    "the cat sat",
    "the cat sat",
    None,
]
SCORING_TEXTS = [*TRAINING_TEXTS, "the rat sat on the cat", "É unseen\x00 ☃", " \n"]


def get_bit_contexts(text, depth):
    """Yield (preceding bits in the byte, context, bit) for each encoded bit, most recent context byte first."""
    stream = (
        b"\xff" * depth + b"".join(word + b" " for word in words_of(text)) + b"\xfe"
    )
    for pos in range(depth, len(stream)):
        bits = f"{stream[pos]:08b}"
        yield from (
            (bits[:n], stream[pos - depth : pos][::-1], int(bits[n])) for n in range(8)
        )


def weighted(events):
    """Return a node's CTW probability for its events, given as (remaining context, bit) pairs."""
    kt_estimate = 1.0
    bit_counts = [0, 0]
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= (bit_counts[bit] + 0.5) / (sum(bit_counts) + 1)
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (kt_estimate + math.prod(map(weighted, children.values()))) / 2
        if children
        else kt_estimate
    )


def compute_context_tree_score(text, depth):
    trees = defaultdict(list)
    for prefix, context, bit in (
        event for doc in TRAINING_TEXTS for event in get_bit_contexts(doc, depth)
    ):
        trees[prefix].append((context, bit))
    return sum(
        math.log10(weighted([*trees[prefix], (context, bit)]) / weighted(trees[prefix]))
        for prefix, context, bit in get_bit_contexts(text, depth)
    )


def expected_unigram_scores(rows, training_texts):
    counts = Counter(
        token for text in training_texts for token in [*words_of(text), "end"]
    )
    total = counts.total()
    for doc_id, text, *_ in rows:
        frequencies = [counts[token] for token in [*words_of(text), "end"]]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        yield doc_id, len(frequencies), sum(map(bool, frequencies)), total, score


@pytest.mark.parametrize("depth", [2, 4])
def test_scores_match_reference_implementation(spark, depth):
    model = LanguageModel.train(table(spark, enumerate(TRAINING_TEXTS)), depth)
    scores = model.score(
        inject_task_failures(table(spark, enumerate(SCORING_TEXTS)).drop("a.b"))
    )
    expected = [
        (doc_id, compute_context_tree_score(text, depth))
        for doc_id, text in enumerate(SCORING_TEXTS)
    ]
    assert_same_rows(scores.select("doc_id", "score"), expected)


def test_scores_edge_cases_and_ranks_seen_text_above_shuffled_text(spark):
    seen_text = make_edge_case_rows()[-1][1]
    shuffled_text = "".join(random.Random(1).sample(seen_text, len(seen_text)))
    rows = [*make_edge_case_rows(), (1, seen_text), (2, shuffled_text)]
    scores = (
        LanguageModel.train(table(spark, make_edge_case_rows()))
        .score(table(spark, rows))
        .collect()
    )
    assert_same_rows(
        [row[:5] for row in scores],
        expected_unigram_scores(rows, [row[1] for row in make_edge_case_rows()]),
    )
    bits_per_byte = {row.doc_id: row.bits_per_byte for row in scores}
    assert 0 < bits_per_byte[9009] < bits_per_byte[1] < bits_per_byte[2]


def test_untrained_model_scores_eight_bits_per_byte(spark):
    model = LanguageModel.train(table(spark, []))
    [row] = model.score(table(spark, [(1, "ab")])).collect()
    assert row == pytest.approx((1, 2, 0, 0, 0, -32 * math.log10(2), 8))
    assert not model.score(table(spark, [])).collect()


def test_query_excludes_held_out_documents_from_training(spark, sample):
    docs = corpus.read(spark, sample.folder).collect()
    held_out_ids = {
        doc.doc_id for doc in docs if zlib.crc32(str(doc.doc_id).encode()) % 7 == 2
    }
    training_texts = [doc.text for doc in docs if doc.doc_id not in held_out_ids]
    expected = [
        (doc_id, doc_id in held_out_ids, *rest)
        for doc_id, *rest in expected_unigram_scores(docs, training_texts)
    ]
    scores = queries.language_model_scores(spark, sample.folder).collect()
    assert_same_rows([row[:6] for row in scores], expected)
    assert sum(row.bits_per_byte for row in scores if row.held_out) < 3 * len(
        held_out_ids
    )


def test_key_counts_are_exact_across_buffer_flushes(monkeypatch):
    monkeypatch.setattr(lm_scoring, "_MOST_TALLIED_KEYS", 100)
    keys = np.random.default_rng(1).zipf(1.3, (40, 50))
    totals = Counter()
    for partial_counts in lm_scoring._count_keys(keys):
        totals.update(dict(zip(*partial_counts.to_pydict().values())))
    assert totals == Counter(keys.ravel().tolist())
