"""Tests that the transducer's token counts match SentencePiece."""

from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from evenkeel.llm import corpus, queries
from evenkeel.llm.encoding import resolve_tokenizer_path
from evenkeel.llm.token_counts import Transducer, count_tokens
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_edge_case_rows, deterministic_settings, table

MODEL_PATH = resolve_tokenizer_path("piece_bpe_32k.model")
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)

pieces = st.integers(259, REFERENCE_TOKENIZER.vocab_size() - 1).map(
    REFERENCE_TOKENIZER.id_to_piece
)
runs = st.builds(
    str.__mul__, st.text("ab =-.*\n", min_size=1, max_size=3), st.integers(1, 400)
)
texts = st.lists(pieces | runs | st.text(), max_size=30).map("".join)


@pytest.fixture(scope="module")
def transducer():
    return Transducer(Path(MODEL_PATH).read_bytes())


def counted(rows):
    docs = [(doc_id, text or "") for doc_id, text, *_ in rows]
    return [
        (doc_id, len(text.encode()), len(REFERENCE_TOKENIZER.encode(text)))
        for doc_id, text in docs
    ]


@deterministic_settings
@given(st.lists(texts, min_size=1, max_size=5))
def test_counts_match_sentencepiece_for_arbitrary_text(transducer, text_batch):
    assert transducer.count(text_batch).tolist() == list(
        map(len, REFERENCE_TOKENIZER.encode(text_batch))
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_counts_tokens_for_every_row(spark, rows):
    assert_same_rows(count_tokens(table(spark, rows), MODEL_PATH), counted(rows))


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert_same_rows(
        count_tokens(docs, MODEL_PATH), [(1, 3, len(REFERENCE_TOKENIZER.encode("a�b")))]
    )


def test_query_flags_documents_exceeding_context_length(spark, sample):
    docs = corpus.read(spark, sample.folder).collect()
    expected = [(*row, row[2] > 4096) for row in counted(docs)]
    assert any(over_limit for *_, over_limit in expected)
    assert_same_rows(queries.token_counts(spark, sample.folder), expected)
