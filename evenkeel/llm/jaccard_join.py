"""Exact self-join of documents on the Jaccard similarity of their word shingles.

ASCII letters are lowercased and words are split on whitespace. A text shorter than the shingle
width forms a single shingle. A text that is null or has no words has no shingles and never matches.

:mod:`evenkeel.llm.tiles` compares texts using bitmaps over size-banded tiles. To avoid comparing
every pair of tiles in a size band, texts are first grouped by prefix filtering: under any fixed
global shingle ordering, the prefixes of two similar sets must overlap. The ordering only affects
performance. Frequent shingles, estimated from a corpus-wide sketch, sort last. Within a frequency
class, longer shingles sort first because texts rarely share them by chance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_sort

from evenkeel.llm import corpus
from evenkeel.llm.batches import counts_to_offsets, to_list_array, map_slices, slices
from evenkeel.llm.tiles import TILE_WEIGHT, CandidateBlocks, JaccardSimilarity
from evenkeel.llm.words import WordBatch, distinct, shingle_spans
from evenkeel.operators.windows import with_group_measures
from evenkeel.sources.workspace import materialize

_COUNTERS = 2**22
_STRIPES = 256

# Extending the prefix by n keys means similar sets share n more keys. This prunes pairs of long
# texts that only have one passage in common.
_SHINGLES_PER_EXTRA_KEY = 32

# Shingles are sorted by frequency class, then by descending length, then by hash.
_CLASS_BITS = 5
_MAX_FREQUENCY_CLASS = 2**_CLASS_BITS - 1


@dataclass(frozen=True)
class JaccardJoin:
    """A prepared similarity join. Identical texts are deduplicated to their smallest ``doc_id``."""

    docs: DataFrame
    texts: DataFrame
    candidates: CandidateBlocks

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        similarity: JaccardSimilarity = JaccardSimilarity(),
        tile_weight: int = TILE_WEIGHT,
    ) -> JaccardJoin:
        def fetch_node_texts(nodes: DataFrame) -> DataFrame:
            text_keys = texts.join(nodes, "node").selectExpr(
                "node AS text_key", "copies"
            )
            return corpus.fetch_texts(docs, text_keys).selectExpr(
                "text_key AS node", "text"
            )

        texts = materialize(
            corpus.deduplicate_by_text_key(_build_prefix_keys(docs, similarity)),
            "prefixes",
        )
        texts = texts.filter("size > 0").withColumnRenamed("text_key", "node")
        return cls(
            docs,
            texts,
            CandidateBlocks.gather(texts, fetch_node_texts, similarity, tile_weight),
        )

    def components(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``n_shingles`` and connected component.

        ``component_id`` is the smallest id in the component, including the row's own. ``text_id``
        is the smallest id with identical text. Null ids are ignored unless all ids are null.
        """
        texts = self.texts.selectExpr("node AS text_key", "size", "first_id")
        labeled_df = texts.join(self._groups(), "text_key", "left")
        doc_keys = corpus.texts(self.docs, corpus.text_key()).drop("text")
        return corpus.join_materialized(
            doc_keys, labeled_df.drop("group"), "text_key", how="left"
        ).selectExpr(
            "doc_id",
            "coalesce(size, 0) AS n_shingles",
            "coalesce(keep_id, doc_id) AS component_id",
            "coalesce(first_id, doc_id) AS text_id",
        )

    def links(self) -> DataFrame:
        """Return ``text_id``, ``other_id`` and ``similarity`` per similar pair of distinct texts.

        A group of n near-duplicates produces up to n * (n - 1) / 2 pairs.
        """
        pairs = materialize(self.candidates.pairs(), "pairs")
        for side in "ab":
            ids = self.texts.selectExpr(f"node AS {side}", f"first_id AS {side}_id")
            pairs = corpus.join_materialized(pairs, ids, side)
        sorted_ids = array_sort(array("a_id", "b_id"))
        return pairs.select(
            sorted_ids[0].alias("text_id"),
            sorted_ids[1].alias("other_id"),
            "similarity",
        )

    def representatives(self) -> DataFrame:
        """Return the first document of each connected component, preserving all columns."""
        return corpus.deduplicate_by_group(self.docs, self._groups())

    def _groups(self) -> DataFrame:
        """Return ``group`` and ``keep_id`` for each ``text_key`` in a multi-row component."""
        grouped = (
            self.texts.join(self.candidates.components(), "node", "left")
            .filter("label IS NOT NULL OR copies > 1")
            .selectExpr(
                "node AS text_key", "coalesce(label, node) AS group", "first_id"
            )
        )
        grouped = materialize(grouped, "grouped-texts")
        measures = {"keep_id": F.min("first_id")}
        return with_group_measures(grouped, ["group"], measures).drop("first_id")


def _build_prefix_keys(docs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Compute each row's shingle set ``size`` and prefix ``keys``.

    Any similar set shares at least ``least_shared`` of these keys.
    """
    freq_classes = docs.sparkSession.sparkContext.broadcast(
        _compute_frequency_classes(docs, similarity.width)
    )
    width, (numerator, denominator) = similarity.width, similarity.ratio

    def compute_prefixes(batch: pa.RecordBatch) -> dict:
        words = WordBatch.of(batch["text"])
        starts, widths, offsets = shingle_spans(
            words.bounds[:-1], words.bounds[1:], width
        )
        hashes = words.fingerprints(starts, widths)
        byte_offsets = counts_to_offsets(words.ends - words.starts)
        length_rank = np.maximum(
            _MAX_FREQUENCY_CLASS
            - (byte_offsets[starts + widths] - byte_offsets[starts]) // 2,
            0,
        )
        rank = (
            freq_classes.value[_counter_index(hashes)].astype(np.int64) << _CLASS_BITS
            | length_rank
        )
        sort_keys = (
            rank.view(np.uint64) << 64 - 2 * _CLASS_BITS | hashes >> 2 * _CLASS_BITS
        )
        shingle_sets = [
            distinct(sort_keys[start:end]) for start, end in pairwise(offsets)
        ]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        max_missing = sizes * (denominator - numerator) // denominator
        min_match_size = sizes * numerator // denominator
        prefix_lengths = np.minimum(
            max_missing + 1 + sizes // _SHINGLES_PER_EXTRA_KEY, sizes
        )
        keys = np.concatenate(
            [
                shingles[:length]
                for shingles, length in zip(shingle_sets, prefix_lengths)
            ]
        )
        return {
            "doc_id": batch["doc_id"],
            "text_key": batch["text_key"],
            "size": sizes,
            "least_shared": 1 + min_match_size // _SHINGLES_PER_EXTRA_KEY,
            "keys": to_list_array(
                keys.view(np.int64), counts_to_offsets(prefix_lengths)
            ),
        }

    schema = (
        "doc_id long, text_key binary, size long, least_shared long, keys array<long>"
    )
    return map_slices(corpus.texts(docs, corpus.text_key()), compute_prefixes, schema)


def _compute_frequency_classes(docs: DataFrame, width: int) -> np.ndarray:
    """Count shingles in a fixed-size sketch and classify counters by excess over the median."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(_COUNTERS, np.int32)
        for batch in slices(batches):
            words = WordBatch.of(batch["text"])
            hashes, _ = words.shingles(words.bounds[:-1], words.bounds[1:], width)
            np.add.at(counters, _counter_index(hashes), np.int32(1))
        stripes = [
            zstandard.compress(stripe.tobytes(), 1)
            for stripe in np.split(counters, _STRIPES)
        ]
        yield pa.record_batch({"stripe": np.arange(_STRIPES), "counts": stripes})

    def merge_and_classify(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(_COUNTERS // _STRIPES, np.int64))
        for row in (row for batch in batches for row in batch.to_pylist()):
            totals[row["stripe"]] += np.frombuffer(
                zstandard.decompress(row["counts"]), np.int32
            )
        for stripe, total in totals.items():
            yield pa.record_batch(
                {"stripe": [stripe], "counts": [_classify_counts(total).tobytes()]}
            )

    schema = "stripe long, counts binary"
    partial_counts = (
        corpus.texts(docs).select("text").mapInArrow(count_shingles, schema)
    )
    freq_classes = np.zeros((_STRIPES, _COUNTERS // _STRIPES), np.uint8)
    for stripe, classes in (
        partial_counts.repartition("stripe")
        .mapInArrow(merge_and_classify, schema)
        .collect()
    ):
        freq_classes[stripe] = np.frombuffer(classes, np.uint8)
    return freq_classes.ravel()


def _counter_index(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & _COUNTERS - 1


def _classify_counts(counts: np.ndarray) -> np.ndarray:
    excess = np.maximum(counts - np.median(counts), 1)
    return np.minimum(np.log2(excess), _MAX_FREQUENCY_CLASS).astype(np.uint8)
