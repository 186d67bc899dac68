"""Tests for toxicity scoring with positive-unlabelled (PU) learning. The toxic terms are synthetic."""

import random
import zlib

import pytest

from evenkeel.llm import corpus, queries
from evenkeel.llm.toxicity import ToxicityModel
from tests.llm.corpora import (
    assert_rows_preserved,
    make_edge_case_rows,
    generate_text,
    table,
)

VOCABULARY = generate_text("vocabulary", 400).split()
LABEL_SCHEMA = "doc_id long, toxic int"


def make_document(doc_id):
    """Return a (doc_id, text) row. Every fifth document has one of three toxic stems with random suffixes."""
    rng = random.Random(doc_id)
    words = rng.choices(VOCABULARY, k=rng.randint(10, 300))
    if doc_id % 5 == 0:
        stem = rng.choice(["Zorg", "grümp", "BLARF"])
        words += [
            f"{stem}{generate_text((doc_id, n), 1)}!"
            for n in range(2 + len(words) // 50)
        ]
    return doc_id, " ".join(rng.sample(words, len(words)))


def test_model_is_robust_to_unlabelled_toxic_documents(spark):
    training_rows = [make_document(doc_id) for doc_id in range(1500)]
    positive_df = table(spark, training_rows[::15])
    unlabelled_df = table(spark, training_rows + make_edge_case_rows())
    model = ToxicityModel.fit(positive_df, unlabelled_df, prior=0.2, max_confirmed=80)
    held_out_rows = [make_document(doc_id) for doc_id in range(2000, 2300)]
    clean_rows = make_edge_case_rows() + [row for row in held_out_rows if row[0] % 5]
    assert_rows_preserved(
        model.drop_toxic(table(spark, held_out_rows + make_edge_case_rows())),
        clean_rows,
    )


def test_heavily_duplicated_toxic_text_does_not_mask_other_toxic_terms(spark):
    duplicates = [
        (5 * n, f"{generate_text('copied', 300)} {'zorg ' * 8} {n}")
        for n in range(1000, 1300)
    ]
    docs = table(spark, [make_document(doc_id) for doc_id in range(600)] + duplicates)
    model = ToxicityModel.from_labels(
        docs, docs.selectExpr("doc_id", "doc_id % 5 = 0 AS toxic")
    )
    held_out_rows = [make_document(doc_id) for doc_id in range(2000, 2300)]
    assert_rows_preserved(
        model.drop_toxic(table(spark, held_out_rows)),
        [row for row in held_out_rows if row[0] % 5],
    )


@pytest.mark.parametrize(
    "labels, prior",
    [
        ([], 0),
        ([(9000, 1), (9000, 0), (9001, 0), (9002, None), (None, 1), (5, 1)], 0.5),
    ],
)
def test_scores_equal_prior_without_predictive_stems(spark, labels, prior):
    docs = table(spark, make_edge_case_rows())
    scores = ToxicityModel.from_labels(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA)
    ).score(docs)
    expected = [prior] * len(make_edge_case_rows())
    assert [row.score for row in scores.collect()] == pytest.approx(expected, abs=1e-6)


def test_query_is_accurate_on_held_out_documents(spark, larger_sample):
    labels = corpus.read(spark, larger_sample.folder, "labels")
    labels_by_id = dict(labels.select("doc_id", "toxic").collect())
    rows = queries.toxicity_scores(spark, larger_sample.folder).collect()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    label_prediction_pairs = [
        (labels_by_id.get(row.doc_id), row.predicted) for row in rows if row.held_out
    ]
    true_positives, false_negatives, false_positives = map(
        label_prediction_pairs.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives > false_negatives and true_positives > 9 * false_positives
