"""Detect exact and near-exact benchmark contamination using pigeonhole filtering and edit distance.

An item matches a passage if they differ by at most k word insertions, deletions or substitutions.
If the item is split into k + 1 segments, at least one must appear unchanged in any match. Exact
segment matches therefore yield all candidates, which are then verified with Myers' bit-parallel
edit distance algorithm (JACM 1999).

Words are runs of letters and digits, compared case-insensitively. The benchmark is broadcast in
blocks of bounded size, so the search never shuffles the documents.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, pmod, struct, xxhash64

from evenkeel.llm import corpus
from evenkeel.llm.batches import (
    WorkerLocal,
    expand_group_indices,
    map_slices,
    find_run_offsets,
)
from evenkeel.llm.words import WordBatch
from evenkeel.operators.sizing import materialize_with_size
from evenkeel.settings import MIB
from evenkeel.sources.workspace import materialize

ERROR_RATE = 0.2
MIN_WORDS = 5
BLOCK_BYTES = 16 * MIB

# Longer segments are matched by prefix, which limits the number of passes over a document.
_MAX_PROBE_LENGTH = 8
_LEAKS_SCHEMA = """doc_id long, text_key binary, item_id long, item_words long, distance long,
    first_word long, end_word long"""


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row for each pair of a ``docs`` row and a ``benchmark`` item it contains.

    Each row describes the best-matching passage, with ties broken by earliest position: its
    word-level edit ``distance`` and its span from ``first_word`` to ``end_word`` (exclusive).
    Documents and items that are null or have no words never match. Benchmark rows are deduplicated.

    Args:
        benchmark: DataFrame with ``item_id`` and ``text`` columns.
        error_rate: Maximum edit distance as a fraction of an item's word count, rounded down.
        min_words: Items shorter than this only match whole documents, to avoid chance matches.
        block_bytes: Bytes of benchmark text to search for in each pass over the documents.
    """
    if not 0 <= error_rate < 1:
        raise ValueError(
            f"the error rate must be at least 0 and below 1, not {error_rate}"
        )
    items = benchmark.select(
        col("item_id").cast("long"), corpus.text_or_empty().alias("text")
    )
    items, size = materialize_with_size(items.distinct(), "benchmark")
    num_blocks = max(1, math.ceil(size.bytes / block_bytes))
    texts_df = corpus.texts(docs, corpus.text_key())

    def search_block(block_id: int) -> DataFrame:
        table = items.where(
            pmod(xxhash64("item_id", "text"), num_blocks) == block_id
        ).toArrow()
        matcher = WorkerLocal(
            docs.sparkSession, lambda: _BenchmarkMatcher(table, error_rate, min_words)
        )
        leaks = map_slices(
            texts_df, lambda batch: matcher.get().leaks(batch), _LEAKS_SCHEMA
        )
        return materialize(leaks, "leaks")

    return reduce(DataFrame.union, map(search_block, range(num_blocks)))


def flag_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``contaminated``, ``n_items``, and the closest item and its distance for each row."""
    closest = F.min(struct("distance", "item_id"))
    leak_stats = leaks.groupBy("text_key").agg(
        count_distinct(struct("item_id")).alias("n_items"), closest.alias("closest")
    )
    doc_keys = corpus.texts(docs, corpus.text_key()).drop("text")
    return corpus.join_materialized(
        doc_keys, leak_stats, "text_key", how="left"
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "closest.item_id",
        "closest.distance",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows of ``docs`` matched by :func:`find_leaks`, preserving all columns."""
    return corpus.exclude_texts(docs, find_leaks(docs, benchmark, **options))


def find_best_match_end(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``text``.

    Each column of the distance matrix is stored as two bit vectors, marking the rows with positive
    and negative vertical deltas.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    distance = len(pattern)
    full_mask = (1 << distance) - 1
    high_bit = 1 << distance - 1
    vert_pos = full_mask
    vert_neg = 0
    best = (distance, 0)
    for end, symbol in enumerate(text, start=1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best


class _BenchmarkMatcher:
    """Matches documents against one benchmark block using an index of segment fingerprints."""

    def __init__(self, items: pa.Table, error_rate: float, min_words: int):
        self._ids = items["item_id"].combine_chunks()
        self._words = WordBatch.plain(items["text"].combine_chunks())
        self._sizes = np.diff(self._words.bounds)
        self._is_short = self._sizes < min_words
        rate = Fraction(error_rate).limit_denominator()
        self._budgets = self._sizes * rate.numerator // rate.denominator

        item, segment = expand_group_indices(np.minimum(self._budgets + 1, self._sizes))
        size = self._sizes[item]
        num_segments = self._budgets[item] + 1
        offsets = segment * size // num_segments
        widths = np.minimum(
            (segment + 1) * size // num_segments - offsets, _MAX_PROBE_LENGTH
        )
        probes = self._words.fingerprints(self._words.bounds[item] + offsets, widths)
        order = np.argsort(probes)
        self._widths = np.unique(widths).tolist()
        self._piece_items = item[order]
        self._piece_offsets = offsets[order]
        self._probe_bounds = find_run_offsets(probes[order])
        self._probes = pd.Index(probes[order][self._probe_bounds[:-1]])

    def leaks(self, batch: pa.RecordBatch) -> dict:
        words, best = WordBatch.plain(batch["text"]), {}
        for row, item, low, high in self._places(words):
            start, end = self._words.bounds[item : item + 2]
            pattern = self._words.hashes[start:end].tolist()
            text = words.hashes[low:high].tolist()
            distance, end = find_best_match_end(pattern, text)
            if distance <= self._budgets[item]:
                _, length = find_best_match_end(pattern[::-1], text[:end][::-1])
                end += low - words.bounds[row]
                match = (distance, end - length, end)
                best[row, item] = min(match, best.get((row, item), match))
        table = np.array(
            [pair + match for pair, match in best.items()], np.int64
        ).reshape(-1, 5)
        row, item, distance, first_word, end_word = table.T
        return {
            "doc_id": batch["doc_id"].take(row),
            "text_key": batch["text_key"].take(row),
            "item_id": self._ids.take(item),
            "item_words": self._sizes[item],
            "distance": distance,
            "first_word": first_word,
            "end_word": end_word,
        }

    def _places(self, words: WordBatch) -> list[list[int]]:
        """Return candidate word spans as ``[row, item, low, high]``, merging overlaps."""
        positions, segment = self._hits(words)
        row = words.text_of(positions)
        item = self._piece_items[segment]
        doc_start = words.bounds[row]
        doc_end = words.bounds[row + 1]
        size = self._sizes[item]
        max_edits = self._budgets[item]
        start = positions - self._piece_offsets[segment]
        low = np.maximum(start - max_edits, doc_start)
        high = np.minimum(start + size + max_edits, doc_end)
        may_match = ~self._is_short[item] | (doc_end - doc_start == size)
        merged = []
        for span in sorted(
            np.stack([row, item, low, high], axis=1)[may_match].tolist()
        ):
            if merged and span[:2] == merged[-1][:2] and span[2] < merged[-1][3]:
                merged[-1][3] = span[3]
            else:
                merged.append(span)
        return merged

    def _hits(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the word position and segment index of every fingerprint match."""
        probe_ids = np.full((len(self._widths), len(words.hashes)), -1)
        for matches, width in zip(probe_ids, self._widths):
            starts = np.arange(len(words.hashes) - width + 1)
            matches[: len(starts)] = self._probes.get_indexer(
                words.fingerprints(starts, width)
            )
        width_idx, positions = np.nonzero(probe_ids >= 0)
        start, end = (
            self._probe_bounds[probe_ids[width_idx, positions] + step]
            for step in (0, 1)
        )
        hit_idx, offset = expand_group_indices(end - start)
        return positions[hit_idx], start[hit_idx] + offset
