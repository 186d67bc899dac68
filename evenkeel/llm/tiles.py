"""Exact Jaccard similarity matching of candidate texts, without materializing candidate pairs.

The caller assigns blocking keys such that similar texts share at least one. Texts with a common key
go into the same *block*, identified by its first member, so near-duplicates that share hundreds of
keys are still compared about once. Each block is sorted by shingle set size and split into *tiles*
of bounded weight, and a task never holds more than two tiles.

Within a task, only sets in adjacent size bands are compared. Each set has a bitmap in which every
shingle toggles one bit. Shared shingles cancel out, so the Hamming distance between two bitmaps
gives an upper bound on the overlap (Sandes, Teodoro and Melo, 2020). Sorted arrays are intersected
only if that bound meets the threshold.

Connected components need only a few of the pairs. Adjacent tiles are compared first, which connects
most of a large near-duplicate cluster. Only texts outside the block's largest component are then
compared with every tile of compatible size. The cost of a tight cluster is therefore linear in its
size, and no connection is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    struct,
    xxhash64,
)

from evenkeel.llm.batches import slices
from evenkeel.llm.corpus import join_materialized
from evenkeel.llm.words import WordBatch
from evenkeel.operators import windows
from evenkeel.operators.components import ComponentLabels, connected_components
from evenkeel.operators.joins import lookup_join, many_to_many_join
from evenkeel.sources.workspace import materialize

# A text's weight is its shingle count plus a fixed overhead, capping a tile at 16 MB or 4,096 texts.
TILE_WEIGHT = 2**21
_TEXT_WEIGHT = 512

_BITS_PER_SHINGLE = 3


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match texts whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"{self} needs a positive width and a threshold above 0 and up to 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so rounding errors cannot affect a match."""
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    def can_reach(self, smaller_size: str, larger_size: str) -> Column:
        numerator, denominator = self.ratio
        return denominator * col(smaller_size) >= numerator * col(larger_size)


@dataclass(frozen=True)
class CandidateBlocks:
    """The materialized ``members`` of all blocks, and their ``texts``."""

    members: DataFrame
    texts: DataFrame
    similarity: JaccardSimilarity
    tile_weight: int

    @classmethod
    def gather(
        cls,
        items: DataFrame,
        fetch_texts: Callable[[DataFrame], DataFrame],
        similarity: JaccardSimilarity,
        tile_weight: int = TILE_WEIGHT,
    ) -> CandidateBlocks:
        """Build the blocks and fetch the texts that have a size-compatible candidate in a block.

        Args:
            items: A materialized DataFrame with a unique binary ``node``, its shingle set ``size``,
                an array of blocking ``keys``, and ``least_shared``, the minimum number of those
                keys that a similar node must share.
            fetch_texts: Adds the ``text`` column to a DataFrame of distinct nodes.
        """
        adjacent_sizes = {"below": windows.lag("size"), "above": windows.lead("size")}
        tiled = _assign_tiles(
            materialize(_assign_blocks(items), "blocks"),
            ["block"],
            tile_weight,
            **adjacent_sizes,
        )
        has_candidate = similarity.can_reach("below", "size") | similarity.can_reach(
            "size", "above"
        )
        members = materialize(
            tiled.filter(has_candidate).drop(*adjacent_sizes), "tiles"
        )
        texts = materialize(
            fetch_texts(members.select("node").distinct()), "candidate-texts"
        )
        return cls(members, texts, similarity, tile_weight)

    def components(self) -> DataFrame:
        """Return each matched ``node`` with its component's representative node as ``label``."""
        first_pass = self._join_up(self._neighbouring_tiles())
        wide_members = self._wide_blocks()
        if wide_members.isEmpty():
            return first_pass.rows
        second_pass = self._join_up(
            self._all_tiles(first_pass.relabel(wide_members, "label"))
        )
        # The second pass identifies each first-pass component by its label, one of its own nodes.
        return (
            second_pass.relabel(first_pass.rows, "label")
            .union(second_pass.rows)
            .distinct()
        )

    def pairs(self) -> DataFrame:
        """Return all matching node pairs, with ``a`` < ``b``, and their ``similarity``."""
        similarity = self.similarity
        schema = "a binary, b binary, similarity double"
        tile_pair_rows = self._neighbouring_tiles().unionByName(
            self._all_tiles(self._wide_blocks())
        )
        grouped = tile_pair_rows.groupBy("block", "meeting")
        matches = grouped.applyInArrow(
            lambda rows: _TileComparison(rows, similarity).pairs(), schema
        )
        return matches.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b", "similarity"
        ).distinct()

    def _join_up(self, tile_pair_rows: DataFrame) -> ComponentLabels:
        similarity = self.similarity
        schema = "a binary, b binary"
        grouped = tile_pair_rows.groupBy("block", "meeting")
        edges = grouped.applyInArrow(
            lambda rows: _TileComparison(rows, similarity).stars(), schema
        )
        return connected_components(materialize(edges, "links"))

    def _neighbouring_tiles(self) -> DataFrame:
        """Pair each tile with the next one. This fully covers blocks of one or two tiles."""
        first_tile = explode(sequence(greatest(col("tile") - 1, lit(0)), "tile"))
        return (
            lookup_join(self.texts, self.members, ["node"])
            .withColumn("first_tile", first_tile)
            .selectExpr(
                "block", "array(first_tile) AS meeting", "node AS label", "size", "text"
            )
        )

    def _wide_blocks(self) -> DataFrame:
        """Return the members of blocks with three or more tiles, using ``node`` as ``label``."""
        blocks = self.members.filter("tile > 1").select("block").distinct()
        members = join_materialized(self.members, blocks, "block", how="left_semi")
        return members.select("block", "node", "size", col("node").alias("label"))

    def _all_tiles(self, members: DataFrame) -> DataFrame:
        """Pair all size-compatible tiles, except within a block's largest component."""
        component_sizes = members.groupBy("block", "label").count()
        largest = component_sizes.groupBy("block").agg(
            F.max(struct("count", "label")).label.alias("bulk")
        )
        flagged = join_materialized(members, largest, "block").withColumn(
            "in_bulk", expr("label = bulk")
        )
        tiled = _assign_tiles(
            materialize(flagged, "wide-blocks"), ["block", "in_bulk"], self.tile_weight
        )
        tiled = materialize(
            tiled.withColumn("tile", expr("if(in_bulk, ~tile, tile)")), "tiles"
        )

        tiles = tiled.groupBy("block", "tile").agg(F.min("size"), F.max("size"))
        remaining_tiles = tiles.filter("tile >= 0").toDF(
            "block", "tile", "least", "most"
        )
        other_tiles = tiles.toDF("block", "other", "other_least", "other_most")
        tile_pairs = (
            many_to_many_join(other_tiles, remaining_tiles, ["block"])
            .filter("other <= tile")
            .filter(self.similarity.can_reach("most", "other_least"))
            .filter(self.similarity.can_reach("other_most", "least"))
            .selectExpr("block", "array(tile, other) AS meeting")
            .withColumn("tile", explode(array_distinct("meeting")))
        )
        with_texts = lookup_join(self.texts, tiled, ["node"])
        tile_pair_rows = many_to_many_join(
            with_texts, materialize(tile_pairs, "meetings"), ["block", "tile"]
        )
        return tile_pair_rows.select("block", "meeting", "label", "size", "text")


def _assign_blocks(items: DataFrame) -> DataFrame:
    """Return ``block``, ``node`` and ``size`` such that any two similar nodes share a block."""
    # Use a hash as a compact node id. A collision would only add candidates.
    items = items.withColumn("tag", xxhash64("node"))
    postings = items.select(explode("keys").alias("key"), "tag")
    calculations = {"block": windows.first_value("tag"), "next": windows.lead("tag")}
    shares_enough_keys = F.sum("count").over(Window.partitionBy("tag")) >= col(
        "least_shared"
    )
    members = materialize(
        windows.with_windows(postings, ["key"], ["tag"], calculations)
        .filter("block != tag OR next IS NOT NULL")
        .groupBy("block", "tag")
        .count()
        .join(items.drop("keys"), "tag")
        .select(
            "block", "tag", "node", "size", shares_enough_keys.alias("shares_enough")
        ),
        "shared-keys",
    )
    # Merge each block into the first block its representative belongs to. Otherwise, every
    # near-duplicate missing a key of the first member would cause the group to be compared again.
    memberships = members.filter("block != tag").groupBy(col("tag").alias("block"))
    merge_targets = memberships.agg(F.min("block").alias("target"))
    with_targets = join_materialized(
        members.filter("shares_enough"), merge_targets, "block", how="left"
    )
    return with_targets.select(
        coalesce("target", "block").alias("block"), "node", "size"
    ).distinct()


def _assign_tiles(
    members: DataFrame,
    partition_cols: list[str],
    tile_weight: int,
    **extra_windows: windows.Calculation,
) -> DataFrame:
    """Add a zero-based ``tile`` column that splits members into consecutive ranges by size."""
    calculations = {
        "tile": windows.running_sum(col("size") + _TEXT_WEIGHT),
        **extra_windows,
    }
    with_running_weight = windows.with_windows(
        members, partition_cols, ["size", "node"], calculations
    )
    return with_running_weight.withColumn("tile", expr(f"tile div {tile_weight}"))


class _TileComparison:
    """Compare the texts of one or two tiles. Texts that share a label are already connected."""

    def __init__(self, rows: pa.Table, similarity: JaccardSimilarity):
        rows = rows.sort_by("size")
        self._part, self._whole = similarity.ratio
        self._sizes = rows["size"].to_numpy()
        self._names = rows["label"].combine_chunks()
        self._labels = (
            pc.rank(self._names, tiebreaker="dense").to_numpy().astype(np.int32) - 1
        )
        self._sets = [
            shingles
            for batch in slices(rows.to_batches())
            for shingles in WordBatch.of(batch["text"]).shingle_sets(similarity.width)
        ]

    def pairs(self) -> pa.Table:
        left, right, similarity = np.array(list(self._links())).reshape(-1, 3).T
        a, b = (self._names.take(indices.astype(np.int64)) for indices in (left, right))
        return pa.table({"a": a, "b": b, "similarity": similarity})

    def stars(self) -> pa.Table:
        """Return an edge from each merged label to the smallest label in its component."""
        initial_labels = self._labels.copy()
        for left, right, _ in self._links():
            min_label, max_label = sorted(self._labels[[left, right]])
            self._labels[self._labels == max_label] = min_label
        _, first_indices = np.unique(initial_labels, return_index=True)
        relabelled = first_indices[
            self._labels[first_indices] != initial_labels[first_indices]
        ]
        roots = first_indices[self._labels[relabelled]]
        return pa.table(
            {"a": self._names.take(relabelled), "b": self._names.take(roots)}
        )

    def _links(self) -> Iterator[tuple[int, int, float]]:
        """Yield similar pairs whose labels currently differ, one size band at a time."""
        sizes, labels = self._sizes, self._labels
        candidate_ends = np.searchsorted(
            self._part * sizes, self._whole * sizes, side="right"
        )
        band_start = 0
        while band_start < len(sizes):
            band_end = candidate_ends[band_start]
            bitmaps = _build_bitmaps(
                self._sets[band_start : candidate_ends[band_end - 1]]
            )
            for left in range(band_start, band_end):
                candidates = left + np.flatnonzero(
                    labels[left : candidate_ends[left]] != labels[left]
                )
                if not candidates.size:
                    continue
                differing_bits = np.bitwise_count(
                    bitmaps[candidates - band_start] ^ bitmaps[left - band_start]
                )
                total_sizes = sizes[left] + sizes[candidates]
                max_overlap = (
                    total_sizes - differing_bits.sum(axis=1, dtype=np.int64)
                ) // 2
                for right in candidates[
                    self._suffices(max_overlap, total_sizes)
                ].tolist():
                    if labels[right] != labels[left] and (
                        similarity := self._exact(left, right)
                    ):
                        yield left, right, similarity
            band_start = band_end

    def _exact(self, left: int, right: int) -> float:
        """Return the Jaccard similarity of two sets, or 0 if it is below the threshold."""
        smaller = self._sets[left]
        larger = self._sets[right]
        overlap = np.count_nonzero(
            larger.take(larger.searchsorted(smaller), mode="clip") == smaller
        )
        total_size = len(smaller) + len(larger)
        return (
            overlap / (total_size - overlap)
            if self._suffices(overlap, total_size)
            else 0
        )

    def _suffices(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        return self._whole * overlap >= self._part * (total_size - overlap)


def _build_bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """Build one bitmap of 64-bit words per set, sized for the last set, which is the largest."""
    width = _BITS_PER_SHINGLE * len(sets[-1]) // 64 + 1
    shingles = np.concatenate(sets)
    row_starts = np.repeat(
        np.arange(len(sets)) * width, [len(shingle_set) for shingle_set in sets]
    )
    words = np.zeros(len(sets) * width, np.uint64)
    bits = np.uint64(1) << (shingles & 63)
    np.bitwise_xor.at(words, row_starts + (shingles >> 6).view(np.int64) % width, bits)
    return words.reshape(len(sets), width)
