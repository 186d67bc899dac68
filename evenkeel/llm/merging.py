"""Vectorized BPE merging for batches of thousands of words.

Calling the ``tokenizers`` library once per word costs several times more than the merging itself.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from tokenizers.pre_tokenizers import ByteLevel

# Word terminator. Safe to use because it is not part of the byte-level alphabet.
WORD_END = "\n"

_NO_ID = 2**31 - 1


class BpeMerger:
    """Apply BPE merges using lookup tables built from a tokenizer file's ``model`` section."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        ranks = {
            vocabulary[a] << 32 | vocabulary[b]: rank
            for rank, (a, b) in enumerate(merges)
        }
        self._pairs = pd.Index(list(ranks))
        self._ranks = np.array([*ranks.values(), _NO_ID])
        self._merged = np.array([vocabulary[a + b] for a, b in merges])
        chars = [chr(code) for code in range(ord(max(ByteLevel.alphabet())) + 1)]
        self._inner_ids = np.array([vocabulary.get(char, _NO_ID) for char in chars])
        self._last_ids = np.array(
            [vocabulary.get(char + suffix, _NO_ID) for char in chars]
        )

    @staticmethod
    def suits(model: dict) -> bool:
        """Return whether the model is BPE, covers every byte and uses no unsupported options."""
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get("type") != "BPE" or any(map(model.get, unsupported_options)):
            return False
        suffixes = {"", model["end_of_word_suffix"] or ""}
        return all(
            char + suffix in model["vocab"]
            for char in ByteLevel.alphabet()
            for suffix in suffixes
        )

    def encode(self, words: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-word token counts for words in the byte-level alphabet.

        Each iteration merges the lowest-ranked pair in every word, choosing the leftmost on ties.
        """
        code_points = np.frombuffer(words.encode("utf-16-le"), np.uint16)
        ends = np.flatnonzero(code_points == ord(WORD_END))
        ids = self._inner_ids[code_points]
        ids[ends - 1], ids[ends] = self._last_ids[code_points[ends - 1]], _NO_ID
        ranks = self._rank(ids, np.roll(ids, -1))
        starts = np.append(0, ends + 1)[:-1]
        while True:
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), starts)
            can_merge = best >> 32 != _NO_ID
            if not can_merge.any():
                return ids[ids != _NO_ID], np.diff(starts, append=len(ids)) - 1
            merge_idx = best[can_merge] & 2**32 - 1
            ids[merge_idx + 1] = self._merged[ranks[merge_idx]]
            ids = np.delete(ids, merge_idx)
            ranks = np.delete(ranks, merge_idx)
            merge_idx -= np.arange(len(merge_idx))
            starts -= np.cumsum(can_merge) - can_merge
            changed = np.concatenate([merge_idx - 1, merge_idx])
            ranks[changed] = self._rank(ids[changed], ids[changed + 1])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(left << 32 | right)]
