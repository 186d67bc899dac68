"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

A byte is encoded as eight binary decisions. Each decision, conditioned on the preceding bits, has
a context tree over the preceding bytes with a Krichevsky-Trofimov (KT) estimator in every node. A
node's weighted probability is the mean of its KT estimate and the product over its children, which
mixes all depths according to how well they fit the training data.

The model depends only on n-gram counts, not on the order of the training data. An n-gram is a byte
and its context, packed into an integer with the byte in the most significant position, followed by
the most recent context byte. N-grams are partitioned by their two most recent context bytes, so
each task holds complete subtrees. The two fixed-size top levels above those subtrees are
represented by the ``crown_*`` fields.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, shiftright, xxhash64

# With a deeper tree, a subtree would no longer be limited to 256**3 n-grams.
DEPTHS = range(2, 5)

_TOP_LEVELS = 2
_GRAMS_PER_TASK = 500_000


@dataclass(frozen=True)
class ContextTree:
    """A trained context-tree weighting model.

    Attributes:
        grams: The materialized ``count`` for each n-gram ``key``.
        tasks: The number of groups that the subtrees are hash-partitioned into.
        crown_part: The probability contributed by the top levels, indexed by previous byte,
            decision and bit.
        crown_rest: The remaining mixture weight given to the subtree, indexed by previous byte
            and decision.
    """

    grams: DataFrame
    depth: int
    tasks: int
    crown_part: np.ndarray
    crown_rest: np.ndarray

    @classmethod
    def weigh(cls, ngrams: DataFrame, depth: int) -> ContextTree:
        parallelism = ngrams.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(parallelism, ngrams.count() // _GRAMS_PER_TASK)
        schema = "node long, zeros double, ones double, weighted double"
        subtrees = _group_by_subtree(ngrams, depth, num_tasks)
        roots = subtrees.applyInArrow(
            lambda table: _compute_subtree_roots(table, depth), schema
        )
        sums = roots.groupBy("node").sum("zeros", "ones", "weighted").toArrow()
        subtree_totals = np.zeros((256 * 256, 3))
        subtree_totals[sums["node"].to_numpy()] = np.column_stack(sums.columns[1:])
        subtree_totals = subtree_totals.reshape(256, 256, 3)

        counts = subtree_totals[..., :2]
        log_prob, kt_weight = _weighted_log_probability(counts, subtree_totals[..., 2])
        _, root_weight = _weighted_log_probability(
            counts.sum(axis=0), log_prob.sum(axis=0)
        )
        root_prob = root_weight[:, None] * _kt_bit_probabilities(counts.sum(axis=0))
        top_prob = root_prob + ((1 - root_weight) * kt_weight)[
            ..., None
        ] * _kt_bit_probabilities(counts)
        return cls(
            ngrams, depth, num_tasks, top_prob, (1 - root_weight) * (1 - kt_weight)
        )

    def code_lengths(self, keys_df: DataFrame) -> DataFrame:
        """Return the code length in ``bits`` of each n-gram's byte, given its context.

        The result has one row per distinct ``key`` in ``keys_df`` or the training data.
        """
        depth = self.depth
        top_prob = self.crown_part
        subtree_weight = self.crown_rest

        def compute_code_lengths(table: pa.Table) -> pa.Table:
            bits = np.zeros(len(table))
            for result in _evaluate_subtrees(table, depth):
                prev_byte, decision = np.divmod(
                    result.crown_nodes[result.root_of_gram], 256
                )
                subtree_prob = subtree_weight[prev_byte, decision] * result.probability
                bits -= np.log2(
                    top_prob[prev_byte, decision, result.bit] + subtree_prob
                )
            return pa.table({"key": table["key"], "bits": bits})

        zero_counts = keys_df.select("key", lit(0).alias("count"))
        ngrams = (
            self.grams.union(zero_counts)
            .groupBy("key")
            .agg(F.sum("count").alias("count"))
        )
        return _group_by_subtree(ngrams, depth, self.tasks).applyInArrow(
            compute_code_lengths, "key long, bits double"
        )


@dataclass(frozen=True)
class _SubtreeResult:
    """The result of evaluating the subtrees bottom-up for one bit position.

    Per n-gram: the ``bit``, its ``probability`` within the subtree, and the index of the subtree
    root (``root_of_gram``).
    Per root: its parent in the top levels (``crown_nodes``), its ``counts`` of zeros and ones, and
    its weighted log probability (``weighted``).
    """

    bit: np.ndarray
    probability: np.ndarray
    root_of_gram: np.ndarray
    crown_nodes: np.ndarray
    counts: np.ndarray
    weighted: np.ndarray


def _group_by_subtree(ngrams: DataFrame, depth: int, num_tasks: int) -> GroupedData:
    subtree_key = shiftright("key", 8 * (depth - _TOP_LEVELS)).bitwiseAND(
        256**_TOP_LEVELS - 1
    )
    return ngrams.withColumn("task", pmod(xxhash64(subtree_key), num_tasks)).groupBy(
        "task"
    )


def _compute_subtree_roots(table: pa.Table, depth: int) -> pa.Table:
    column_names = ["node", "zeros", "ones", "weighted"]
    return pa.concat_tables(
        pa.table([result.crown_nodes, *result.counts.T, result.weighted], column_names)
        for result in _evaluate_subtrees(table, depth)
    )


def _evaluate_subtrees(table: pa.Table, depth: int) -> Iterator[_SubtreeResult]:
    """Evaluate the subtrees bottom-up, yielding one result per bit position.

    A node id is its context followed by the decision, encoded as a 1 bit and the preceding bits.
    """
    byte, context = np.divmod(table["key"].to_numpy(), 256**depth)
    ngram_counts = table["count"].to_numpy()
    for position in range(8):
        bit = byte >> 7 - position & 1
        nodes, node_idx = np.unique(
            context << 8 | (byte + 256) >> 8 - position, return_inverse=True
        )
        counts = np.bincount(2 * node_idx + bit, ngram_counts, 2 * len(nodes)).reshape(
            -1, 2
        )
        log_prob = _kt_log_probability(counts)
        bit_prob = _kt_bit_probabilities(counts)[node_idx, bit]
        for _ in range(depth - _TOP_LEVELS):
            nodes, parent_idx = np.unique(_parent_node_ids(nodes), return_inverse=True)
            node_idx = parent_idx[node_idx]
            counts = np.bincount(
                2 * node_idx + bit, ngram_counts, 2 * len(nodes)
            ).reshape(-1, 2)
            log_prob, kt_weight = _weighted_log_probability(
                counts, np.bincount(parent_idx, log_prob)
            )
            bit_prob += kt_weight[node_idx] * (
                _kt_bit_probabilities(counts)[node_idx, bit] - bit_prob
            )
        yield _SubtreeResult(
            bit, bit_prob, node_idx, _parent_node_ids(nodes), counts, log_prob
        )


def _parent_node_ids(nodes: np.ndarray) -> np.ndarray:
    return nodes >> 16 << 8 | nodes & 255


def _kt_bit_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return the KT probabilities of the next bit, given the counts of zeros and ones."""
    return (counts + 0.5) / (counts.sum(axis=-1, keepdims=True) + 1)


def _kt_log_probability(counts: np.ndarray) -> np.ndarray:
    """Return the KT log probability of a sequence with the given counts of zeros and ones."""
    log_numerator = _log_gamma(counts + 0.5).sum(axis=-1)
    return log_numerator - _log_gamma(counts.sum(axis=-1) + 1) - math.log(math.pi)


def _weighted_log_probability(
    counts: np.ndarray, children_log_prob: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a node's weighted log probability and the posterior weight of its KT estimator."""
    kt_log_prob = _kt_log_probability(counts)
    log_total = np.logaddexp(kt_log_prob, children_log_prob)
    return log_total - math.log(2), np.exp(kt_log_prob - log_total)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in unique_values])[inverse].reshape(
        values.shape
    )
