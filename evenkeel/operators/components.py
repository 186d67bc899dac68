"""Connected components by randomised contraction.

Each iteration merges every node into the node with the smallest hash among itself and its
neighbours. This shrinks any graph by a constant factor on average, so a chain of n nodes takes
about log n iterations and the total cost is a small multiple of the first. The algorithm is from
Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from evenkeel.operators.joins import lookup_join
from evenkeel.operators.sizing import Size, materialize_with_size


@dataclass(frozen=True)
class ComponentLabels:
    """A materialized mapping from each ``node`` to a representative node, its ``label``."""

    rows: DataFrame
    size: Size

    @classmethod
    def stored(cls, df: DataFrame) -> ComponentLabels:
        return cls(*materialize_with_size(df, "node-labels"))

    def relabel(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the nodes in ``columns`` with their labels. Unlabelled nodes are unchanged."""
        result = df
        for column in columns:
            lookup = self.rows.toDF(column, "_label")
            result = lookup_join(
                result, lookup, [column], "left", lookup_size=self.size, key_source=df
            )
            result = result.withColumn(column, coalesce("_label", column)).drop(
                "_label"
            )
        return result


def connected_components(edges: DataFrame) -> ComponentLabels:
    """Label every non-isolated node with the representative node of its component.

    ``edges`` has columns ``a`` and ``b`` and is scanned several times. Direction, duplicate edges,
    self-loops and null endpoints are ignored. High-degree nodes are handled like any hot join key.
    """
    edges = edges.select("a", "b").filter("a != b")
    contractions: list[ComponentLabels] = []
    has_edges = True
    while has_edges:
        contraction = ComponentLabels.stored(
            _find_min_hash_neighbours(edges, seed=len(contractions))
        )
        contractions.append(contraction)
        relabelled = contraction.relabel(edges, "a", "b").filter("a != b")
        contracted = relabelled.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges, size = materialize_with_size(contracted.distinct(), "contracted-edges")
        has_edges = size.rows > 0

    # Propagate labels from the final, smallest graph back to the original nodes.
    labels = contractions.pop()
    for contraction in reversed(contractions):
        labels = ComponentLabels.stored(labels.relabel(contraction.rows, "label"))
    return labels


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours.

    The first iteration (seed 0) compares node IDs instead of hashes. Edges often form a star around
    a group's smallest ID, which then contracts in a single iteration.
    """

    def build_sort_key(endpoint: str) -> Column:
        node_hash = xxhash64(lit(str(seed)), endpoint) if seed else lit(0)
        return struct(node_hash.alias("hash"), col(endpoint).alias("id"))

    min_endpoint = least(build_sort_key("a"), build_sort_key("b")).alias("smaller")
    return (
        edges.select(explode(array("a", "b")).alias("node"), min_endpoint)
        .groupBy("node")
        .agg(F.min("smaller").id.alias("label"))
    )
