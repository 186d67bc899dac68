"""Remove paragraphs and passages that also appear in a document with a smaller id.

Each line is a paragraph. Paragraph MinHash signatures are split into LSH bands tuned for recall.
Candidates that collide in a band are verified by exact Jaccard similarity, and each connected
component of matches is kept only in its earliest document.

A passage pasted into the middle of a paragraph, or across a line break, barely changes the
paragraph's signature, so every sliding window of the minimum length also gets a MinHash. Adjacent
windows usually share a value, which keeps the shuffle small. Only windows whose MinHash also occurs
in another text are compared in full. No verbatim passage is missed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    nvl,
    row_number,
    struct,
)

from evenkeel.llm import corpus
from evenkeel.llm.batches import (
    expand_group_indices,
    to_list_array,
    map_slices,
    find_run_offsets,
)
from evenkeel.llm.tiles import CandidateBlocks, JaccardSimilarity
from evenkeel.llm.words import WordBatch, mix64
from evenkeel.operators.windows import (
    first_value,
    lead,
    with_group_measures,
    with_windows,
)
from evenkeel.sources.workspace import materialize

MIN_WORDS = 50
RECALL = 0.99

_MAX_HASHES = 40
_NO_ID = 2**63 - 1
_SIGNATURES_SCHEMA = """doc_id long, text_key binary, window_keys array<long>, paragraphs array<struct<
    node binary, first_word long, end_word long, start long, length long, size long,
    keys array<long>>>"""
_RESULT_SCHEMA = """doc_id long, text string, n_words long, removed_words long,
    removed_spans array<struct<start long, end long>>, source_ids array<long>"""


@dataclass(frozen=True)
class LshBanding:
    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float) -> LshBanding:
        """Return the most selective banding that achieves ``recall`` for pairs at ``threshold``."""
        if not 0 < recall < 1:
            raise ValueError(f"the recall must lie between 0 and 1, not {recall}")
        for rows in range(_MAX_HASHES, 0, -1):
            collision_prob = min(threshold**rows, recall)
            bands = math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
            if bands * rows <= _MAX_HASHES:
                break
        return cls(bands, rows)

    def keys(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one LSH key per band for each shingle set. Sets must be non-empty."""
        low_bits = shingles.astype(np.uint32)
        factors = mix64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        ).astype(np.uint32)
        keys = np.zeros((self.bands, len(offsets) - 1), np.uint64)
        for key, band_factors in zip(
            keys, (factors | 1).reshape(self.bands, self.rows)
        ):
            for factor in band_factors:
                key[:] = mix64(key + factor) ^ np.minimum.reduceat(
                    low_bits * factor, offsets[:-1]
                )
        return keys.T


def remove_duplicate_passages(
    docs: DataFrame,
    *,
    min_words: int = MIN_WORDS,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    recall: float = RECALL,
) -> DataFrame:
    """Return one row per row of ``docs``, with duplicate passages removed from ``text``.

    ``removed_words`` counts the words removed from the original ``n_words``. ``removed_spans``
    gives their UTF-8 byte ranges in the original text, and ``source_ids`` lists the documents that
    retain them. Words are split on whitespace and compared after ASCII lowercasing. Null text is
    returned as empty. Matches with the same id are ignored, so repeats within a document and
    duplicate rows are kept. Rows with a null id lose any passage that also appears in a row with
    an id. Other columns are dropped.

    Args:
        min_words: Minimum length of a paragraph or passage eligible for removal.
        similarity: Criterion for treating two paragraphs as duplicates.
        recall: Probability that two paragraphs exactly at the threshold are compared.
    """
    if min_words < 1:
        raise ValueError(f"a passage has at least one word, not {min_words}")
    banding = LshBanding.tuned(similarity.threshold, recall)
    width = similarity.width
    keyed_docs = corpus.texts(docs, corpus.text_key())
    signatures = map_slices(
        keyed_docs,
        lambda batch: _compute_signatures(batch, min_words, width, banding),
        _SIGNATURES_SCHEMA,
    )
    # Use a compact surrogate key for the text in DataFrames that have one row per window.
    texts = corpus.deduplicate_by_text_key(signatures).withColumn(
        "text_no", monotonically_increasing_id()
    )
    texts = materialize(
        texts.withColumn("first_id", nvl("first_id", lit(_NO_ID))), "minhashes"
    )

    duplicate_paragraphs = _find_duplicate_paragraphs(docs, texts, similarity)
    duplicates = duplicate_paragraphs.unionByName(
        _find_duplicate_windows(docs, texts, min_words)
    )
    spans_agg = collect_list(struct("first_word", "end_word", "source_id")).alias(
        "repeats"
    )
    duplicates_by_text = (
        texts.join(duplicates.groupBy("text_no").agg(spans_agg), "text_no", "left")
        .filter("repeats IS NOT NULL OR copies > 1")
        .select("text_key", "first_id", "repeats")
    )
    annotated = corpus.join_materialized(
        keyed_docs, duplicates_by_text, "text_key", how="left"
    )
    return map_slices(
        annotated,
        lambda batch: _remove_duplicate_spans(batch, min_words),
        _RESULT_SCHEMA,
    )


def _find_duplicate_paragraphs(
    docs: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Find paragraphs whose component has a member in an earlier document (``source_id``)."""
    paragraphs = texts.select(
        "text_no", "text_key", "first_id", "copies", inline("paragraphs")
    )

    def fetch_paragraph_texts(nodes: DataFrame) -> DataFrame:
        spans = paragraphs.selectExpr(
            "node", "struct(text_key, copies, start, length) AS span"
        )
        matched_spans = corpus.join_materialized(spans, nodes, "node", how="left_semi")
        canonical_spans = (
            matched_spans.groupBy("node")
            .agg(F.min("span").alias("span"))
            .select("node", "span.*")
        )
        spans_agg = collect_list(struct("node", "start", "length")).alias("spans")
        source_texts = corpus.fetch_texts(
            docs, canonical_spans.groupBy("text_key", "copies").agg(spans_agg)
        )
        substring_expr = "string(substring(binary(text), int(span.start) + 1, int(span.length))) AS text"
        return source_texts.selectExpr(
            f"inline(transform(spans, span -> struct(span.node, {substring_expr})))"
        )

    unique_paragraphs = paragraphs.selectExpr(
        "node", "size", "keys", "1 AS least_shared"
    ).dropDuplicates(["node"])
    labels = CandidateBlocks.gather(
        materialize(unique_paragraphs, "paragraphs"), fetch_paragraph_texts, similarity
    ).components()
    spans = paragraphs.select("node", "text_no", "first_id", "first_word", "end_word")
    labelled = corpus.join_materialized(spans, labels, "node", how="left")
    labelled = labelled.withColumn("label", coalesce("label", "node"))
    with_source = with_group_measures(
        labelled, ["label"], {"source_id": F.min("first_id")}
    )
    duplicates = with_source.filter("source_id < first_id")
    return duplicates.select("text_no", "source_id", "first_word", "end_word")


def _find_duplicate_windows(
    docs: DataFrame, texts: DataFrame, min_words: int
) -> DataFrame:
    """Find runs of windows that appear verbatim in an earlier document (``source_id``)."""
    postings = texts.select(
        explode(array_distinct("window_keys")).alias("key"), "text_no"
    )
    window_functions = {"first": first_value("text_no"), "next": lead("text_no")}
    candidates = (
        with_windows(postings, ["key"], ["text_no"], window_functions)
        .filter("first != text_no OR next IS NOT NULL")
        .groupBy("text_no")
        .agg(collect_list("key").alias("keys"))
        .join(texts.select("text_no", "text_key", "first_id", "copies"), "text_no")
    )

    def fingerprint_windows(batch: pa.RecordBatch) -> dict:
        words = WordBatch.of(batch["text"])
        row_idx, first_word, keys = _compute_window_minhashes(words, min_words)
        candidate_idx = np.flatnonzero(
            np.isin(keys, batch["keys"].flatten().to_numpy())
        )
        row_idx = row_idx[candidate_idx]
        first_word = first_word[candidate_idx]
        return {
            "window": words.fingerprints(
                words.bounds[row_idx] + first_word, min_words
            ).view(np.int64),
            "check": keys[candidate_idx].astype(np.int32),
            "text_no": batch["text_no"].take(row_idx),
            "first_id": batch["first_id"].take(row_idx),
            "first_word": first_word,
        }

    schema = "window long, check int, text_no long, first_id long, first_word long"
    windows = map_slices(
        corpus.fetch_texts(docs, candidates), fingerprint_windows, schema
    )
    with_source = with_windows(
        materialize(windows, "windows"),
        ["window", "check"],
        ["first_id"],
        {"source_id": first_value("first_id")},
        from_parquet=True,
    )
    row_num = row_number().over(
        Window.partitionBy("text_no", "source_id").orderBy("first_word")
    )
    return (
        with_source.filter("source_id < first_id")
        .withColumn("stretch", col("first_word") - row_num)
        .groupBy("text_no", "source_id", "stretch")
        .agg(
            F.min("first_word").alias("first_word"),
            (F.max("first_word") + min_words).alias("end_word"),
        )
        .drop("stretch")
    )


def _compute_signatures(
    batch: pa.RecordBatch, min_words: int, width: int, banding: LshBanding
) -> dict:
    words = WordBatch.of(batch["text"])
    row_idx, first_word, keys = _compute_window_minhashes(words, min_words)
    is_run_start = (first_word == 0) | (keys != np.roll(keys, 1))
    return {
        "doc_id": batch["doc_id"],
        "text_key": batch["text_key"],
        "window_keys": to_list_array(
            keys[is_run_start],
            np.searchsorted(row_idx[is_run_start], range(len(batch) + 1)),
        ),
        "paragraphs": _extract_paragraphs(words, min_words, width, banding),
    }


def _extract_paragraphs(
    words: WordBatch, min_words: int, width: int, banding: LshBanding
) -> pa.Array:
    """Return each text's list of paragraphs that have at least ``min_words`` words."""
    line_feeds = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    line_offsets = np.concatenate([[0], np.searchsorted(words.starts, line_feeds)])
    has_min_words = np.diff(line_offsets) >= min_words
    start = line_offsets[:-1][has_min_words]
    end = line_offsets[1:][has_min_words]
    row_idx = words.text_of(start)
    shingles, offsets = words.shingles(start, end, width)
    keys = banding.keys(shingles, offsets).ravel().view(np.int64)
    fields = {
        "node": pa.array(
            [xxhash.xxh128_digest(words.hashes[a:b]) for a, b in zip(start, end)],
            pa.binary(),
        ),
        "first_word": start - words.bounds[row_idx],
        "end_word": end - words.bounds[row_idx],
        "start": words.starts[start] - words.offsets[row_idx],
        "length": words.ends[end - 1] - words.starts[start],
        "size": _count_distinct_shingles(shingles, offsets),
        "keys": to_list_array(keys, np.arange(len(offsets)) * banding.bands),
    }
    paragraphs = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return to_list_array(paragraphs, np.searchsorted(start, words.bounds))


def _count_distinct_shingles(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count distinct shingles per set in one sort by packing the set index into the high bits."""
    set_idx, _ = expand_group_indices(np.diff(offsets))
    index_bits = len(offsets).bit_length()
    sorted_keys = np.sort(
        set_idx.view(np.uint64) << 64 - index_bits | shingles >> index_bits
    )
    return np.bincount(
        set_idx[find_run_offsets(sorted_keys)[:-1]], minlength=len(offsets) - 1
    )


def _compute_window_minhashes(
    words: WordBatch, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's row index, word offset and MinHash, using half-window shingles."""
    width = (min_words + 1) // 2
    shingles_per_window = min_words - width + 1
    minhashes = words.fingerprints(np.arange(len(words.hashes) - width + 1), width)
    covered = 1
    while covered < shingles_per_window:
        step = min(covered, shingles_per_window - covered)
        minhashes = np.minimum(minhashes[:-step], minhashes[step:])
        covered = covered + step
    row_idx, first_word = expand_group_indices(
        np.maximum(np.diff(words.bounds) - min_words + 1, 0)
    )
    return (
        row_idx,
        first_word,
        minhashes[words.bounds[row_idx] + first_word].view(np.int64),
    )


def _remove_duplicate_spans(batch: pa.RecordBatch, min_words: int) -> dict:
    """Remove duplicate spans from each text, preserving the surrounding whitespace."""
    words, results = WordBatch.of(batch["text"]), []
    for row_idx, record in enumerate(
        batch.select(["doc_id", "first_id", "repeats"]).to_pylist()
    ):
        start, end = words.bounds[row_idx : row_idx + 2]
        duplicate_spans = [tuple(span.values()) for span in record["repeats"] or ()]
        is_duplicate_doc = record["first_id"] not in (None, _NO_ID, record["doc_id"])
        if is_duplicate_doc and end - start >= min_words:
            duplicate_spans.append((0, end - start, record["first_id"]))
        is_removed = np.zeros(end - start + 2, bool)
        for first_word, end_word, _ in duplicate_spans:
            is_removed[first_word + 1 : end_word + 1] = True
        boundaries = start + np.flatnonzero(is_removed[1:] != is_removed[:-1])
        text = words.data[words.offsets[row_idx] : words.offsets[row_idx + 1] - 1]
        byte_starts = (words.starts[boundaries[::2]] - words.offsets[row_idx]).tolist()
        byte_ends = (words.ends[boundaries[1::2] - 1] - words.offsets[row_idx]).tolist()
        results.append(
            {
                "text": b"".join(
                    text[a:b] for a, b in zip([0, *byte_ends], [*byte_starts, None])
                ),
                "n_words": end - start,
                "removed_words": np.count_nonzero(is_removed),
                "removed_spans": list(zip(byte_starts, byte_ends)),
                "source_ids": sorted(
                    {source_id for _, _, source_id in duplicate_spans}
                ),
            }
        )
    columns = {name: [result[name] for result in results] for name in results[0]}
    return {"doc_id": batch["doc_id"], **columns}
