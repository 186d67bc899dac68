"""Vectorized 64-bit hashing of words and word shingles over batches of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from evenkeel.llm.batches import (
    counts_to_offsets,
    expand_group_indices,
    flatten_bytes,
    find_run_offsets,
    sanitize_utf8,
)

SPACE = ord(" ")

_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: str) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps ``separators`` to spaces."""
    source_chars = string.ascii_uppercase + separators
    return bytes.maketrans(
        source_chars.encode(), string.ascii_lowercase.ljust(len(source_chars)).encode()
    )


WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
_PUNCTUATION_TRANSLATION = _build_translation_table(
    "".join(char for char in map(chr, range(128)) if not char.isalnum())
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. For hashes this is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_offsets(sorted_values)[:-1]]


def shingle_spans(
    range_starts: np.ndarray, range_ends: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each shingle's first word index and width, and the shingle offsets of each word range.

    A range shorter than ``width`` yields a single shingle, and an empty range yields none.
    """
    widths = np.clip(range_ends - range_starts, 1, width)
    counts = range_ends - range_starts - widths + 1
    range_ids, positions = expand_group_indices(counts)
    return (
        range_starts[range_ids] + positions,
        widths[range_ids],
        counts_to_offsets(counts),
    )


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, stored contiguously.

    Attributes:
        data: The concatenated bytes of the texts, each followed by a line feed.
        folded: The same bytes with A-Z lowercased and separators replaced by spaces.
        offsets: The start offset of each text in ``data``, followed by the final end offset.
        starts: The start offset of each word in ``data``.
        ends: The end offset of each word in ``data``.
        hashes: The hash of each word after case folding.
        bounds: The index of each text's first word, followed by the total word count.
    """

    data: bytes
    folded: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, translation: bytes = WHITESPACE_TRANSLATION
    ) -> WordBatch:
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        )
        folded = data.translate(translation)
        in_word = np.frombuffer(folded, np.uint8) != SPACE
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        hashes = hash_spans(folded, starts, ends)
        return cls(
            data,
            folded,
            offsets,
            starts,
            ends,
            hashes,
            np.searchsorted(starts, offsets),
        )

    @classmethod
    def plain(cls, texts: pa.Array) -> WordBatch:
        """Split into lowercased Unicode alphanumeric words. ``data`` holds the normalised text."""
        cleaned = pc.replace_substring_regex(
            sanitize_utf8(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
        )
        return cls.of(pc.utf8_lower(cleaned), _PUNCTUATION_TRANSLATION)

    def beginnings(self) -> np.ndarray:
        """Pack up to the first eight bytes of each word plus trailing space, in little-endian order."""
        lengths = np.minimum(self.ends - self.starts + 1, 8)
        return sliding_uint64(self.folded)[self.starts] & _LOW_BYTE_MASKS[lengths]

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def fingerprints(
        self, starts: np.ndarray, num_words: np.ndarray | int
    ) -> np.ndarray:
        """Return a position-independent hash of the ``num_words`` words at each start index."""
        prefix_sums, inverse_powers = self._rolling
        return mix64(
            (prefix_sums[starts + num_words] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    def shingles(
        self, range_starts: np.ndarray, range_ends: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes of word ranges, including duplicates, and per-range offsets."""
        starts, widths, offsets = shingle_spans(range_starts, range_ends, width)
        return self.fingerprints(starts, widths), offsets

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Return the sorted distinct shingle hashes of each text."""
        shingles, offsets = self.shingles(self.bounds[:-1], self.bounds[1:], width)
        return [distinct(shingles[start:end]) for start, end in pairwise(offsets)]

    @cached_property
    def _rolling(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums of a polynomial rolling hash, and inverse powers to cancel word position."""
        powers, inverse_powers = (
            np.cumprod(np.full(len(self.hashes), base, np.uint64))
            for base in (_GOLDEN_RATIO_64, pow(_GOLDEN_RATIO_64, -1, 2**64))
        )
        return (
            np.cumulative_sum(self.hashes * powers, include_initial=True),
            inverse_powers,
        )


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash spans in eight-byte blocks, mixing each block with its distance from the span's end."""
    block_counts = (ends - starts + 7) >> 3
    span_ids, block_indices = expand_group_indices(block_counts)
    block_starts = starts[span_ids] + 8 * block_indices
    remaining = ends[span_ids] - block_starts
    values = (
        sliding_uint64(data)[block_starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    mixed = mix64(values ^ (remaining.view(np.uint64) * np.uint64(_GOLDEN_RATIO_64)))
    return np.diff(
        np.cumulative_sum(mixed, include_initial=True)[counts_to_offsets(block_counts)]
    )
