"""Score documents with a context-tree weighting model and a unigram baseline.

Both models use the same preprocessing: lowercase ASCII letters, split on whitespace and append an
end-of-text marker. The tree encodes bytes, with one space after each word. The baseline models
words, identified by a 63-bit hash, with add-one smoothing.

Both models grow with the corpus, so neither is broadcast. Documents are partitioned into blocks,
each block's distinct n-grams and words are joined with the models, and the block is scored from the
join results. Even the most frequent word is therefore shuffled only once per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from evenkeel.functions.salts import row_salt
from evenkeel.llm import corpus
from evenkeel.llm.batches import flatten_bytes, find_run_offsets, slices
from evenkeel.llm.context_tree import DEPTHS, ContextTree
from evenkeel.llm.words import WHITESPACE_TRANSLATION, SPACE, WordBatch, sliding_uint64
from evenkeel.operators.sizing import measure_size
from evenkeel.settings import MIB
from evenkeel.sources.workspace import materialize

DEPTH = 4
BLOCK_BYTES = 32 * MIB

# Sentinel bytes that never occur in UTF-8: the end-of-text marker and left context padding.
_END, _PADDING = 0xFE, 0xFF

# N-grams and words share one key column; word keys are negative.
_END_WORD = -(2**63)
_MOST_TALLIED_KEYS = 1_600_000


@dataclass(frozen=True)
class LanguageModel:
    """A context tree plus materialized word counts, total token count and vocabulary size."""

    tree: ContextTree
    words: DataFrame
    train_tokens: int
    vocabulary: int

    @classmethod
    def train(cls, docs: DataFrame, depth: int = DEPTH) -> LanguageModel:
        """Train on all rows of ``docs``, including duplicates. Empty input gives 8 bits/byte."""
        if depth not in DEPTHS:
            raise ValueError(
                f"the depth must be {DEPTHS[0]} to {DEPTHS[-1]} bytes, not {depth}"
            )
        partial_counts = _count_keys_per_partition(
            corpus.texts(docs), lambda texts: _extract_word_and_ngram_keys(texts, depth)
        )
        counts = materialize(
            partial_counts.groupBy("key").agg(F.sum("count").alias("count")), "counts"
        )
        word_counts = counts.where("key < 0")
        num_tokens, vocab_size = word_counts.agg(F.sum("count"), count("*")).first()
        tree = ContextTree.weigh(counts.where("key >= 0"), depth)
        return cls(tree, word_counts, num_tokens or 0, vocab_size)

    def score(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Score each row of ``docs``. Null or empty text is scored as just the end-of-text marker.

        ``score`` is the text's log10 probability under the tree, and ``bits_per_byte`` is its code
        length per encoded byte. ``base_score`` is the baseline's log10 probability of the
        ``n_tokens`` tokens, of which ``n_known`` were seen in training. Input columns other than
        ``doc_id`` are dropped.
        """
        depth, rows = self.tree.depth, corpus.texts(docs)
        ngram_counts = _count_keys_per_partition(
            rows, lambda texts: _extract_ngrams(texts, depth)[0]
        )
        code_lengths = materialize(self.tree.code_lengths(ngram_counts), "code-lengths")
        model_df = code_lengths.union(self.words).toDF("key", "value")

        num_cores = docs.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(num_cores, math.ceil(measure_size(rows).bytes / block_bytes))
        salted_df = rows.withColumn("block", row_salt(rows.schema, num_blocks))
        blocks = salted_df.repartitionById(num_blocks, "block").groupBy("block")

        def extract_join_keys(block: pa.Table) -> pa.Table:
            key_counts = _count_keys(
                _extract_word_and_ngram_keys(batch["text"], depth)
                for batch in slices(block.to_batches())
            )
            keys = pc.unique(pa.chunked_array([counts["key"] for counts in key_counts]))
            return pa.table(
                {"asker": pa.repeat(block["block"][0], len(keys)), "key": keys}
            )

        lookup_df = blocks.applyInArrow(extract_join_keys, "asker int, key long").join(
            model_df, "key"
        )
        lookups_by_block = lookup_df.repartitionById(num_blocks, "asker").groupBy(
            "asker"
        )
        doc_totals = blocks.cogroup(lookups_by_block).applyInArrow(
            lambda block, lookup_table: _score_block(block, lookup_table, depth),
            "doc_id long, n_tokens long, n_known long, log_counts double, bits double, bytes long",
        )
        log_total = math.log10(self.train_tokens + self.vocabulary + 1)
        return doc_totals.select(
            "doc_id",
            "n_tokens",
            "n_known",
            lit(self.train_tokens).cast("long").alias("train_tokens"),
            (col("log_counts") - col("n_tokens") * log_total).alias("base_score"),
            (col("bits") * -math.log10(2)).alias("score"),
            (col("bits") / col("bytes")).alias("bits_per_byte"),
        )


def _score_block(block: pa.Table, lookup_table: pa.Table, depth: int) -> pa.Table:
    def build_lookup(
        table: pa.Table, default: float
    ) -> Callable[[np.ndarray], np.ndarray]:
        index = pd.Index(table["key"].to_numpy())
        values = np.append(table["value"].to_numpy(), default)
        return lambda keys: values[index.get_indexer(keys)]

    is_word = pc.field("key") < 0
    get_counts = build_lookup(lookup_table.filter(is_word), 0)
    get_bits = build_lookup(lookup_table.filter(~is_word), np.nan)
    scored_batches = []
    for batch in slices(block.to_batches()):
        words, word_offsets = _words(batch["text"])
        ngrams, ngram_offsets = _extract_ngrams(batch["text"], depth)
        counts, bits = get_counts(words), get_bits(ngrams)
        if np.isnan(bits).any():
            raise RuntimeError(
                "the documents changed between two reads; store them first"
            )
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(word_offsets),
            "n_known": np.add.reduceat(counts > 0, word_offsets[:-1], dtype=np.int64),
            "log_counts": np.add.reduceat(np.log10(counts + 1), word_offsets[:-1]),
            "bits": np.add.reduceat(bits, ngram_offsets[:-1]),
            "bytes": np.diff(ngram_offsets),
        }
        scored_batches.append(pa.record_batch(columns))
    return pa.Table.from_batches(scored_batches)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of all words and end-of-text markers, and per-text offsets."""
    words = WordBatch.of(texts)
    keys = np.insert(
        words.hashes.view(np.int64) | _END_WORD, words.bounds[1:], _END_WORD
    )
    return keys, words.bounds + np.arange(len(words.bounds))


def _extract_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each encoded byte, and per-text offsets."""
    prefix = bytes([_PADDING] * depth)
    suffix = bytes([SPACE, _END])
    data, _ = flatten_bytes(
        pc.binary_join_element_wise(prefix, texts.cast(pa.binary()), suffix, b"")
    )
    raw = np.frombuffer(data.translate(WHITESPACE_TRANSLATION), np.uint8)
    previous = np.roll(raw, 1)
    stream = raw[(raw != SPACE) | ((previous != SPACE) & (previous != _PADDING))]
    windows = sliding_uint64(stream.tobytes())[:-depth].view(np.int64)
    is_encoded = stream[depth:] != _PADDING
    ends = np.flatnonzero(stream[depth:][is_encoded] == _END) + 1
    return (windows & 256 ** (depth + 1) - 1)[is_encoded], np.concatenate([[0], ends])


def _extract_word_and_ngram_keys(texts: pa.Array, depth: int) -> np.ndarray:
    return np.concatenate([_words(texts)[0], _extract_ngrams(texts, depth)[0]])


def _count_keys_per_partition(
    rows: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return a partial ``count`` for each ``key`` extracted from each partition's texts."""
    return rows.select("text").mapInArrow(
        lambda batches: _count_keys(
            extract_keys(batch["text"]) for batch in slices(batches)
        ),
        "key long, count long",
    )


def _count_keys(key_arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Count keys in bounded memory. A key may appear in multiple output batches."""
    buffer = []
    for keys in key_arrays:
        sorted_keys = np.sort(keys)
        offsets = find_run_offsets(sorted_keys)
        buffer.append([sorted_keys[offsets[:-1]], np.diff(offsets)])
        if sum(len(counts) for _, counts in buffer) > _MOST_TALLIED_KEYS:
            buffer = [_merged(buffer)]
            if len(buffer[0][0]) > _MOST_TALLIED_KEYS // 2:
                yield pa.record_batch(buffer.pop(), ["key", "count"])
    if buffer:
        yield pa.record_batch(_merged(buffer), ["key", "count"])


def _merged(partial_counts: list[list[np.ndarray]]) -> list[np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    run_starts = find_run_offsets(keys[order])[:-1]
    return [keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)]
