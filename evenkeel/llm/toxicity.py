"""A toxicity classifier trained on confirmed toxic documents and unlabelled text (PU learning).

Unlabelled text is a mixture of clean and toxic documents in a known proportion, the class prior.
The loss on clean documents is estimated as the loss on the mixture minus its toxic share.
Overfitting would drive this estimate negative, so it is clamped at zero: the non-negative risk
estimator of Kiryo, Niu, du Plessis and Sugiyama (2017).

The model is linear in word stems, so inflected forms of an insult share features. Text is its only
input. Stems are selected by how overrepresented they are in confirmed documents relative to the
corpus. Training uses all unlabelled rows: they are randomly split into partitions of bounded size,
a task fits a classifier to each partition, and the weights are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, pmod, xxhash64

from evenkeel.functions.salts import row_salt
from evenkeel.llm import corpus
from evenkeel.llm.batches import (
    expand_group_indices,
    to_list_array,
    map_slices,
    find_run_offsets,
    slices,
)
from evenkeel.llm.words import WordBatch
from evenkeel.sources.workspace import materialize

THRESHOLD = 0.7
MAX_CONFIRMED = 10_000
MAX_STEMS = 1024

_STEM_LENGTHS = range(4, 9)
_CANDIDATE_STEMS = 2**16
_MIN_SIGNIFICANCE = 4
_STEMS_PER_EXAMPLE = 12
_ROWS_PER_PARTITION = 20_000

# A stem's feature value saturates once the stem occurs in about one in this many words.
_SATURATING_WORDS = 100

_STEPS = 300
_STEP_SIZE = 0.2
_WEIGHT_DECAY = 0.003


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier whose ``weights`` hold one weight per stem, followed by the bias."""

    stems: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_labels(
        cls, docs: DataFrame, labels: DataFrame, **options
    ) -> ToxicityModel:
        """Fit on ``docs``, using those marked ``toxic`` by any row of ``labels`` as positives.

        All of ``docs`` is used as the unlabelled set. Clean labels are only used to estimate the
        prior. Labels that are null, have no id or match no document are ignored.
        """
        valid_labels = labels.select(
            col("doc_id").cast("long"), col("toxic").cast("int")
        ).dropna()
        doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        labelled = corpus.join_materialized(corpus.texts(docs), doc_labels, "doc_id")
        prior = labelled.agg(avg("toxic")).first()[0] or 0.0
        return cls.fit(labelled.where("toxic = 1"), docs, prior, **options)

    @classmethod
    def fit(
        cls,
        confirmed: DataFrame,
        unlabelled: DataFrame,
        prior: float,
        *,
        max_confirmed: int = MAX_CONFIRMED,
        max_stems: int = MAX_STEMS,
    ) -> ToxicityModel:
        """Train the model. If no stem is discriminative, every score equals the prior.

        Args:
            prior: The fraction of ``unlabelled`` that is toxic.
            max_confirmed: The maximum number of confirmed rows to use, sampled by hash.
            max_stems: The maximum number of stems in the model.
        """
        if not 0 <= prior <= 1:
            raise ValueError(f"the prior must lie between 0 and 1, not {prior}")
        positives = _materialize_sample(corpus.texts(confirmed), max_confirmed)
        mixture = corpus.texts(unlabelled)
        mixture_count = mixture.count()
        stems = _select_discriminative_stems(positives, mixture, mixture_count)[
            :max_stems
        ]
        if not len(stems):
            return cls(stems, np.array([_log_odds(prior)]))

        toxic_features = _SparseFeatureMatrix.of(
            _extract_features(positives, stems).toArrow()
        )
        num_partitions = math.ceil(mixture_count / _ROWS_PER_PARTITION)

        def fit_partition(table: pa.Table) -> pa.Table:
            weights = _minimise_risk(
                toxic_features, _SparseFeatureMatrix.of(table), prior, len(stems)
            )
            row_fraction = len(table) / mixture_count
            return pa.table(
                {"number": np.arange(len(weights)), "weight": row_fraction * weights}
            )

        features = _extract_features(mixture, stems)
        grouped = features.withColumn(
            "part", row_salt(features.schema, num_partitions)
        ).groupBy("part")
        partial_weights = grouped.applyInArrow(
            fit_partition, "number long, weight double"
        )
        averaged = sorted(partial_weights.groupBy("number").sum("weight").collect())
        return cls(stems, np.array([weight for _, weight in averaged]))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``text_key`` and a ``score`` from 0 to 1 for each row of ``docs``.

        Stem weights are non-negative, so a null or empty text gets the minimum score.
        """
        stem_index = pd.Index(self.stems)
        weights = self.weights

        def score_batch(batch: pa.RecordBatch) -> dict:
            scores = _SparseFeatureMatrix.find(batch["text"], stem_index).scores(
                weights
            )
            return {
                "doc_id": batch["doc_id"],
                "text_key": batch["text_key"],
                "score": scores,
            }

        schema = "doc_id long, text_key binary, score double"
        return map_slices(corpus.texts(docs, corpus.text_key()), score_batch, schema)

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, keeping all columns."""
        return corpus.exclude_texts(
            docs, self.score(docs).where(col("score") >= threshold)
        )


@dataclass(frozen=True)
class _SparseFeatureMatrix:
    """A COO matrix of (``row``, ``stem``, ``strength``) entries. ``rows`` is the row count."""

    rows: int
    row: np.ndarray
    stem: np.ndarray
    strength: np.ndarray

    @classmethod
    def find(cls, texts: pa.Array, stem_index: pd.Index) -> _SparseFeatureMatrix:
        words = WordBatch.plain(texts)
        word_counts = np.diff(words.bounds)
        prefix_ids, prefixes = pd.factorize(words.beginnings())
        word_rows = np.repeat(np.arange(len(texts)), word_counts)
        packed_coords = []
        for stem_ids in map(stem_index.get_indexer, _extract_stems(prefixes)):
            hits = np.flatnonzero((stem_ids >= 0)[prefix_ids])
            packed_coords.append(word_rows[hits] << 32 | stem_ids[prefix_ids[hits]])
        packed_coords = np.sort(np.concatenate(packed_coords))
        offsets = find_run_offsets(packed_coords)
        row, stem = np.divmod(packed_coords[offsets[:-1]], 2**32)
        density = (
            np.diff(offsets)
            * _SATURATING_WORDS
            / (word_counts[row] + _SATURATING_WORDS)
        )
        return cls(len(texts), row, stem, np.tanh(density))

    @classmethod
    def of(cls, table: pa.Table) -> _SparseFeatureMatrix:
        """Build from :func:`_extract_features` output, sorted to make training reproducible."""
        table = table.sort_by("text_hash")
        stems, strengths = (
            table[name].combine_chunks() for name in ("stems", "strengths")
        )
        columns = stems.value_parent_indices(), stems.flatten(), strengths.flatten()
        return cls(len(table), *(column.to_numpy() for column in columns))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        logits = (
            np.bincount(self.row, weights[self.stem] * self.strength, self.rows)
            + weights[-1]
        )
        return (1 + np.tanh(logits / 2)) / 2

    def mean_score(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score and its gradient with respect to ``weights``."""
        scores = self.scores(weights)
        logit_grads = scores * (1 - scores) / self.rows
        stem_grads = np.bincount(
            self.stem, logit_grads[self.row] * self.strength, len(weights) - 1
        )
        return scores.mean(), np.append(stem_grads, logit_grads.sum())


def _materialize_sample(docs: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by hash, prefiltering so few others reach a single task."""
    row_hash = xxhash64("doc_id", "text")
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    candidates = docs.where(pmod(row_hash, max(1, docs.count())) < 2 * max_rows)
    return materialize(
        candidates.orderBy(row_hash).limit(max_rows).repartition(parallelism, row_hash),
        "confirmed",
    )


def _minimise_risk(
    toxic: _SparseFeatureMatrix,
    mixture: _SparseFeatureMatrix,
    prior: float,
    num_stems: int,
) -> np.ndarray:
    """Minimise the non-negative risk with Adam and sigmoid loss (a clean text's loss is its score)."""
    weights = np.append(np.zeros(num_stems), _log_odds(prior))
    decay = np.append(np.full(num_stems, _WEIGHT_DECAY * prior / toxic.rows), 0)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        toxic_score, toxic_grad = toxic.mean_score(weights)
        mixture_score, mixture_grad = mixture.mean_score(weights)
        # The risk is prior * (1 - toxic_score) + max(0, mixture_score - prior * toxic_score).
        grad = decay * weights - prior * toxic_grad
        if mixture_score > prior * toxic_score:
            grad += mixture_grad - prior * toxic_grad
        first_moment += (grad - first_moment) / min(step, 10)
        second_moment += (grad**2 - second_moment) / min(step, 30)
        weights -= _STEP_SIZE * first_moment / (np.sqrt(second_moment) + 1e-12)
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def _select_discriminative_stems(
    positives: DataFrame, mixture: DataFrame, mixture_count: int
) -> np.ndarray:
    """Return the stems significantly overrepresented in ``positives``, most significant first."""

    def count_stems(batch: pa.RecordBatch) -> dict:
        stems = np.concatenate(
            _extract_stems(WordBatch.plain(batch["text"]).beginnings())
        )
        stem, count = np.unique(stems[stems != 0], return_counts=True)
        return {"stem": stem, "count": count}

    stem_counts = (
        map_slices(positives, count_stems, "stem long, count long")
        .groupBy("stem")
        .sum("count")
    )
    top_stems = stem_counts.orderBy(desc("sum(count)"), "stem").limit(_CANDIDATE_STEMS)
    candidates = top_stems.toArrow()["stem"].to_numpy()
    observed = _document_frequencies(positives, candidates)
    expected = (
        (_document_frequencies(mixture, candidates) + 1)
        / (mixture_count + 1)
        * positives.count()
    )
    # Poisson log-likelihood ratio.
    significance = np.where(
        observed > expected,
        observed * np.log(observed / expected) - observed + expected,
        0,
    )
    order = np.argsort(-significance, kind="stable")
    ranked = candidates[order[significance[order] > _MIN_SIGNIFICANCE]]
    # Every word of a heavily duplicated toxic text looks significant, so each example contributes
    # only its top-ranked stems.
    return ranked[_document_frequencies(positives, ranked, _STEMS_PER_EXAMPLE) > 0]


def _document_frequencies(
    docs: DataFrame, stems: np.ndarray, max_per_row: float = math.inf
) -> np.ndarray:
    """Count the rows containing each stem, using a row's first ``max_per_row`` matches in ``stems``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stem_index = pd.Index(stems)
        counts = np.zeros(len(stems), np.int64)
        for batch in slices(batches):
            features = _SparseFeatureMatrix.find(batch["text"], stem_index)
            _, rank_in_row = expand_group_indices(np.bincount(features.row))
            counts += np.bincount(
                features.stem[rank_in_row < max_per_row], minlength=len(stems)
            )
        yield pa.record_batch(
            {"number": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "number long, count long"
    )
    stem_ids, counts = partial_counts.groupBy("number").sum("count").toArrow().columns
    return np.bincount(stem_ids.to_numpy(), counts.to_numpy(), len(stems))


def _extract_features(docs: DataFrame, stems: np.ndarray) -> DataFrame:
    stem_index = pd.Index(stems)

    def featurize_batch(batch: pa.RecordBatch) -> dict:
        features = _SparseFeatureMatrix.find(batch["text"], stem_index)
        offsets = np.searchsorted(features.row, np.arange(len(batch) + 1))
        return {
            "text_hash": batch["text_hash"],
            "stems": to_list_array(features.stem, offsets),
            "strengths": to_list_array(features.strength, offsets),
        }

    hashed = docs.select("text", xxhash64("text").alias("text_hash"))
    return map_slices(
        hashed,
        featurize_batch,
        "text_hash long, stems array<long>, strengths array<double>",
    )


def _extract_stems(prefixes: np.ndarray) -> list[np.ndarray]:
    """Return each word's stem at each length, or 0 if too short. Stems may end with a space."""
    truncated = [prefixes & np.uint64(256**length - 1) for length in _STEM_LENGTHS]
    return [
        np.where(stems >> 8 * (length - 1), stems, 0).view(np.int64)
        for length, stems in zip(_STEM_LENGTHS, truncated)
    ]


def _log_odds(probability: float) -> float:
    return math.log(max(probability, 1e-9) / max(1 - probability, 1e-9))
