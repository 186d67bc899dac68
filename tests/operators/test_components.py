"""Tests that connected components match a reference implementation that merges sets edge by edge."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from evenkeel.operators.components import connected_components
from tests.comparing import collect_rows

RNG = random.Random(3)

GRAPHS = {
    "chain": list(pairwise(RNG.sample(range(300), 300))),
    "star": [(0, node) for node in range(1, 300)],
    "sparse": [(RNG.randrange(400), RNG.randrange(400)) for _ in range(220)],
    "loops and nulls": [(1, 1), (2, None), (None, None), (3, 4), (4, 3), (3, 4)],
    "empty": [],
}


def expected_components(edges):
    components = set()
    for endpoints in map(frozenset, edges):
        if len(endpoints - {None}) == 2:
            overlapping = {
                component for component in components if component & endpoints
            }
            components = components - overlapping | {endpoints.union(*overlapping)}
    return components


@pytest.mark.parametrize("graph", GRAPHS)
def test_connected_nodes_share_label_from_their_component(spark, graph):
    labels = connected_components(spark.createDataFrame(GRAPHS[graph], "a int, b int"))
    nodes_by_label = defaultdict(set)
    for node, label in collect_rows(labels.rows):
        nodes_by_label[label].add(node)
    assert set(map(frozenset, nodes_by_label.values())) == expected_components(
        GRAPHS[graph]
    )
    assert all(label in nodes for label, nodes in nodes_by_label.items())
