"""Tokenization with a per-word cache, producing the same ids as the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from evenkeel.llm.batches import (
    WorkerLocal,
    to_binary_array,
    counts_to_offsets,
    flatten_bytes,
    sanitize_utf8,
)
from evenkeel.llm.merging import WORD_END, BpeMerger
from evenkeel.llm.words import SPACE, hash_spans

TOKEN_ID_DTYPE = np.dtype("<u4")

# The cache uses up to 130 MB per Python worker and is cleared when full.
_SLOT_BITS = 22
_CACHED_PARTS = 2**_SLOT_BITS * 2 // 3
_MAX_CACHED_IDS = 2**24
_PARTS_PER_LOOKUP = 2**18

_PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
_PLAIN_WORD = f"^ ?[{_PLAIN_LETTERS}]{{1,24}}$"
_PUNCTUATION = ",.!?;:"

# Pre-tokenizer regex for BPE vocabularies that use an end-of-word marker and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def distribute_encoder(
    spark: SparkSession, tokenizer_path: str
) -> WorkerLocal[Encoder]:
    """Create a per-worker encoder. The tokenizer file only needs to exist on the driver."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    return WorkerLocal(spark, lambda: Encoder(tokenizer_json))


class Encoder:
    """Encodes text without adding special tokens, truncating or padding.

    Texts are split into parts at boundaries where the tokenizer would also split. Parts are cached
    by 64-bit hash and only cache misses are encoded: plain words in bulk, the rest by the library.
    Texts are passed whole if the tokenizer is not known to encode words independently.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._is_wordwise = _is_wordwise(config)
        if self._is_wordwise:
            self._spelling = self._plain_spelling()
            self._merger = BpeMerger(config["model"])
        self._forget()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` after each text, and per-text offsets."""
        data, byte_offsets = flatten_bytes(sanitize_utf8(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[byte_offsets] = True
        if self._is_wordwise:
            is_boundary[_find_word_boundaries(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        lookups = [
            self._lookup(data, boundaries[start : start + _PARTS_PER_LOOKUP + 1])
            for start in range(0, len(boundaries), _PARTS_PER_LOOKUP)
        ]
        ids, counts = map(np.concatenate, zip(*lookups))
        id_offsets = counts_to_offsets(counts)[
            np.searchsorted(boundaries, byte_offsets)
        ]
        return np.insert(ids, id_offsets[1:], end_id), id_offsets + np.arange(
            len(id_offsets)
        )

    def _lookup(
        self, data: bytes, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and token counts of the parts between ``boundaries``."""
        if self._part_count > _CACHED_PARTS or self._id_count > _MAX_CACHED_IDS:
            self._forget()
        slots = self._claim_slots(hash_spans(data, boundaries[:-1], boundaries[1:]))
        cache_misses = np.flatnonzero(self._counts[slots] < 0)
        new_slots, first_seen = np.unique(slots[cache_misses], return_index=True)
        parts = to_binary_array(np.frombuffer(data, np.uint8), boundaries).view(
            pa.string()
        )
        self._learn(new_slots, parts.take(cache_misses[first_seen]))
        counts = self._counts[slots]
        offsets = counts_to_offsets(counts)
        shifts = np.repeat(self._firsts[slots] - offsets[:-1], counts)
        return self._ids[shifts + np.arange(offsets[-1])], counts

    def _claim_slots(self, hashes: np.ndarray) -> np.ndarray:
        """Find or allocate a slot for each hash using linear probing. 0 marks an empty slot."""
        hashes = np.maximum(hashes, 1)
        slots = (hashes >> 64 - _SLOT_BITS).view(np.int64)
        pending = np.flatnonzero(self._hashes[slots] != hashes)
        while pending.size:
            to_insert = pending[self._hashes[slots[pending]] == 0]
            self._hashes[slots[to_insert]] = hashes[to_insert]
            pending = pending[self._hashes[slots[pending]] != hashes[pending]]
            slots[pending] = (slots[pending] + 1) % 2**_SLOT_BITS
        return slots

    def _learn(self, slots: np.ndarray, parts: pa.Array) -> None:
        is_plain = (
            pc.match_substring_regex(parts, _PLAIN_WORD).to_numpy(False)
            & self._is_wordwise
        )
        texts = parts.to_numpy(False)
        encode = self._tokenizer.encode
        if is_plain.any():
            words = WORD_END.join([*texts[is_plain], ""]).translate(self._spelling)
            self._store(slots[is_plain], *self._merger.encode(words))
        fallback_ids = [
            encode(text, add_special_tokens=False).ids for text in texts[~is_plain]
        ]
        self._store(
            slots[~is_plain],
            list(chain.from_iterable(fallback_ids)),
            list(map(len, fallback_ids)),
        )

    def _store(
        self, slots: np.ndarray, ids: Sequence[int], counts: Sequence[int]
    ) -> None:
        offsets = self._id_count + counts_to_offsets(counts)
        if offsets[-1] > len(self._ids):
            self._ids = np.pad(self._ids, (0, offsets[-1] * 5 // 4 - len(self._ids)))
        self._ids[offsets[0] : offsets[-1]] = ids
        self._firsts[slots], self._counts[slots] = offsets[:-1], counts
        self._part_count, self._id_count = self._part_count + len(slots), offsets[-1]

    def _forget(self) -> None:
        # Store each slot's fields in one record for memory locality during lookups.
        table = np.zeros(2**_SLOT_BITS, "u8, i4, i4")
        self._hashes, self._firsts, self._counts = (
            table[name] for name in table.dtype.names
        )
        self._counts[:] = -1
        self._ids = np.zeros(0, TOKEN_ID_DTYPE)
        self._part_count = self._id_count = 0

    def _plain_spelling(self) -> list[str | None]:
        """Build a table mapping plain letters and a leading space to their pre-tokenized forms."""

        def pre_tokenize(text: str) -> str:
            if self._tokenizer.normalizer is not None:
                text = self._tokenizer.normalizer.normalize_str(text)
            return self._tokenizer.pre_tokenizer.pre_tokenize_str(text)[0][0]

        char_map = {letter: pre_tokenize(letter) for letter in _PLAIN_LETTERS}
        char_map |= {
            " ": pre_tokenize(" a").removesuffix(char_map["a"]),
            WORD_END: WORD_END,
        }
        return [char_map.get(chr(code)) for code in range(256)]


def _find_word_boundaries(data: bytes) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    Boundaries fall before whitespace, before punctuation that follows a letter, and after a single
    line feed.
    """
    raw = np.frombuffer(data + bytes(3), np.uint8)
    delimiter_table = bytes(
        chr(byte) in string.whitespace + _PUNCTUATION for byte in range(256)
    )
    positions = np.flatnonzero(np.frombuffer(data.translate(delimiter_table), bool))
    prev1 = raw[positions - 1]
    prev2 = raw[positions - 2]
    prev3 = raw[positions - 3]
    # Non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3.
    after_space = (prev1 <= SPACE) | (prev2 == 0xC2) | (prev3 - np.uint8(0xE1) < 3)
    # Characters with lead byte C3 are letters, except for the multiplication and division signs.
    after_accent = (prev2 == 0xC3) & (prev1 | 0x20 != 0xB7)
    after_letter = after_accent | ((prev1 | 0x20) - np.uint8(ord("a")) < 26)
    boundaries = positions[
        np.where(raw[positions] <= SPACE, ~after_space, after_letter)
    ]
    line_starts = boundaries[raw[boundaries] == ord("\n")] + 1
    return np.append(boundaries, line_starts[raw[line_starts].view(np.int8) > SPACE])


def _is_wordwise(config: dict) -> bool:
    """Return whether the tokenizer encodes the parts between word boundaries independently."""

    def get_steps(name: str, sequence_key: str) -> list[dict]:
        return config[name].get(sequence_key, [config[name]]) if config[name] else []

    match get_steps("pre_tokenizer", "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            splits_words = not config["normalizer"]
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": {"Regex": pattern},
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            splits_words = pattern == _WORD_PATTERN
        case _:
            splits_words = False
    return (
        splits_words
        and BpeMerger.suits(config["model"])
        and all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(map(_is_split_safe_token, config["added_tokens"]))
    )


def _is_split_safe_token(added_token: dict) -> bool:
    """Return whether an added token can neither span a word boundary nor occur in a plain word."""
    characters = set(added_token["content"])
    return (
        not any(added_token[flag] for flag in ("lstrip", "rstrip", "single_word"))
        and characters.isdisjoint(string.whitespace + _PUNCTUATION)
        and not characters.issubset(_PLAIN_LETTERS)
    )
