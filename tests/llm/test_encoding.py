"""Tests that encoding word by word produces the same token ids as encoding whole texts."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from evenkeel.llm import encoding
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, deterministic_settings

CHARACTERS = "!:×÷ \t\n\r\x0b\x1c\x85\xa0\u2003\u3000,.'aZéßµªÿ1-\u0301"
FRAGMENTS = [*CHARACTERS, "'s", "'ll", "<|endoftext|>"]
texts = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)


def read_tokenizer_definition(name):
    return Path(encoding.resolve_tokenizer_path(name)).read_text(encoding="utf-8")


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both(request):
    tokenizer_json = read_tokenizer_definition(request.param)
    return encoding.Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_same_token_ids(encoder, tokenizer, input_texts):
    ids, offsets = encoder.encode(pa.array(input_texts), end_id=2)
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [2]
        for text in input_texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@deterministic_settings
@given(some_texts=st.lists(texts, min_size=1))
@example(some_texts=EDGE_CASE_TEXTS[1:])
@example(some_texts=["", ""])
def test_token_ids_match_reference_tokenizer(both, some_texts):
    assert_same_token_ids(*both, some_texts)


@deterministic_settings
@given(
    some_texts=st.lists(
        st.text("aaeeinrsthÉéßº ") | st.text(st.characters(max_codepoint=255))
    )
)
def test_bpe_merges_match_reference_tokenizer_on_latin1_text(both, some_texts):
    assert_same_token_ids(*both, ["a", *some_texts])


def test_full_cache_does_not_change_token_ids(both, monkeypatch):
    monkeypatch.setattr(encoding, "_CACHED_PARTS", 100)
    monkeypatch.setattr(encoding, "_PARTS_PER_LOOKUP", 64)
    assert_same_token_ids(*both, [generate_text(1, 256), generate_text(1, 64)])


def test_unrecognized_tokenizer_falls_back_to_whole_text_encoding():
    config = json.loads(read_tokenizer_definition("byte_bpe_50k.json"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    modified_json = json.dumps(config)
    assert_same_token_ids(
        encoding.Encoder(modified_json),
        Tokenizer.from_str(modified_json),
        EDGE_CASE_TEXTS[1:],
    )
