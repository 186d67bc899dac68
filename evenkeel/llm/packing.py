"""Pack documents into training sequences by best-two-fit (Friesen and Langston, 1991).

Each sequence is filled greedily, longest chunk first. Its shortest chunk is then replaced by the
pair of unpacked chunks that best fits the resulting space, if that leaves less capacity unused.

Chunks of equal length are interchangeable, so the algorithm only needs a length histogram. Its
size is bounded by the sequence capacity, which allows global packing at any corpus size. Each
chunk is then joined to the plan by its rank among chunks of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    transform,
)

from evenkeel.llm import corpus
from evenkeel.llm.batches import (
    to_binary_array,
    counts_to_offsets,
    expand_group_indices,
    map_slices,
)
from evenkeel.llm.encoding import distribute_encoder
from evenkeel.operators.windows import row_number, with_windows
from evenkeel.sources.workspace import materialize

_PLAN_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
]


class PackingPattern(NamedTuple):
    """The chunk lengths in a sequence and the number of sequences that use this layout."""

    lengths: list[int]
    repeats: int


def split_into_chunks(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and split into chunks of at most ``capacity`` tokens.

    Only a row's first chunk can be partial. ``start`` is the chunk's token offset within the row,
    and ``ids`` holds little-endian uint32 values. Null or empty text yields one chunk containing
    only the EOS id. Duplicate rows each yield their own chunks. Other columns are dropped.
    """
    if capacity < 1:
        raise ValueError(f"a sequence must hold at least one token, not {capacity}")
    encoder = distribute_encoder(docs.sparkSession, tokenizer_path)

    def chunk_batch(batch: pa.RecordBatch) -> dict:
        ids, doc_offsets = encoder.get().encode(batch["text"], eos_id)
        extra_chunks, remainders = np.divmod(np.diff(doc_offsets) - 1, capacity)
        row_idx, chunk_idx = expand_group_indices(extra_chunks + 1)
        lengths = np.where(chunk_idx == 0, remainders[row_idx] + 1, capacity)
        chunk_offsets = counts_to_offsets(lengths)
        return {
            "doc_id": batch["doc_id"].take(row_idx),
            "piece": chunk_idx,
            "start": chunk_offsets[:-1] - doc_offsets[row_idx],
            "length": lengths,
            "ids": to_binary_array(ids, chunk_offsets),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(corpus.texts(docs), chunk_batch, schema)


def assign_chunks_to_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of :func:`split_into_chunks`.

    Both start at 0 and leave no gaps. Only ``doc_id``, ``piece`` and ``length`` are required.
    Omit ``ids`` to plan the packing without shuffling any tokens.
    """
    spark = chunks.sparkSession
    nested = materialize(chunks, "pieces").select(
        "length", "doc_id", "piece", struct("*").alias("row")
    )
    patterns = best_two_fit(dict(nested.groupBy("length").count().collect()), capacity)
    # Each pattern nearly exhausts one chunk length, so the plan size grows only with the capacity.
    rank_ranges = np.array(list(_iter_rank_ranges(patterns)), np.int64).reshape(
        -1, len(_PLAN_COLUMNS)
    )
    plan = spark.createDataFrame(pa.table(dict(zip(_PLAN_COLUMNS, rank_ranges.T))))
    ranked = with_windows(
        nested,
        ["length"],
        ["doc_id", "piece"],
        {"rank": row_number()},
        from_parquet=True,
    )
    assigned_row = (
        col("row")
        .withField(
            "sequence_id", expr("first_sequence + (rank - first_rank) div copies")
        )
        .withField(
            "offset", expr("first_offset + (rank - first_rank) % copies * length")
        )
    )
    return (
        ranked.join(broadcast(plan), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .select(assigned_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence, with unpadded ``ids`` and chunk metadata in ``pieces``."""
    chunk = struct("offset", "length", "doc_id", "piece", "ids")
    grouped = assigned_chunks.groupBy("sequence_id").agg(
        sort_array(collect_list(chunk)).alias("all")
    )
    return grouped.select(
        "sequence_id",
        aggregate("all.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias("ids"),
        transform("all", lambda x: x.dropFields("ids")).alias("pieces"),
    )


def best_two_fit(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack a histogram of chunk lengths and return the candidate plan with the fewest sequences.

    The published algorithm never swaps in chunks shorter than a sixth of the capacity, reserving
    them for later gaps. The benefit depends on the length distribution, so other minimum lengths
    are tried too.
    """
    if not all(1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    counts = np.array([histogram.get(length, 0) for length in range(capacity + 1)])
    min_swap_lengths = (capacity // 6, 0, capacity // 3)
    plans = [
        list(_generate_patterns(counts.copy(), min_length))
        for min_length in min_swap_lengths
    ]
    return min(plans, key=lambda plan: sum(pattern.repeats for pattern in plan))


def _generate_patterns(
    counts: np.ndarray, min_swap_length: int
) -> Iterator[PackingPattern]:
    """Yield packing patterns, each repeated as often as the remaining chunks allow."""
    capacity = len(counts) - 1
    while counts.any():
        remaining, lengths = counts.copy(), []
        while (
            candidates := np.flatnonzero(remaining[: capacity - sum(lengths) + 1])
        ).size:
            lengths.append(int(candidates[-1]))
            remaining[candidates[-1]] -= 1
        if len(lengths) > 1:
            pair = _find_best_fit_pair(
                remaining, capacity - sum(lengths[:-1]), min_swap_length
            )
            if sum(pair) > lengths[-1]:
                lengths[-1:] = pair
        pattern_counts = np.bincount(lengths, minlength=len(counts))
        repeats = int((counts[lengths] // pattern_counts[lengths]).min())
        counts -= repeats * pattern_counts
        yield PackingPattern(lengths, repeats)


def _find_best_fit_pair(
    counts: np.ndarray, free_space: int, min_length: int
) -> list[int]:
    """Return the two chunk lengths that best fill ``free_space``; ties go to the most even pair."""
    lengths = min_length + np.flatnonzero(counts[min_length:])
    shorter = lengths[2 * lengths <= free_space]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, side="right") - 1]
    is_valid_pair = (shorter < longer) | (counts[shorter] > 1)
    shorter = shorter[is_valid_pair]
    longer = longer[is_valid_pair]
    if not shorter.size:
        return []
    best = np.lexsort((shorter, shorter + longer))[-1]
    return [int(longer[best]), int(shorter[best])]


def _iter_rank_ranges(patterns: Iterable[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a plan row with the assigned rank range for each distinct length in each pattern."""
    assigned_counts, sequence_id = Counter(), 0
    for lengths, repeats in patterns:
        offset = 0
        for length, copies in Counter(lengths).items():
            first_rank = assigned_counts[length] + 1
            yield length, first_rank, first_rank + copies * repeats, copies, sequence_id, offset
            assigned_counts[length] += copies * repeats
            offset += copies * length
        sequence_id += repeats
