import random

import numpy as np

from starmart.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    spanning_forest_edges,
)
from starmart.session import create_local_df
from tests.helpers import collect_as_dict
from tests.llm.corpus import find_connected_components


def test_labels_chains_stars_and_cycles_with_min_id(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-30, 30), 60)
    edges = [*zip(chain, chain[1:]), *((leaf, 999) for leaf in range(100, 200))]
    edges += [rng.sample(range(300, 400), 2) for _ in range(60)] * 2
    edges_df = create_local_df(
        spark, [sorted(edge, reverse=True) for edge in edges], EDGE_SCHEMA
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = collect_as_dict(connected_components(edges_df), "id", "component_id")
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_spanning_forest_edges_point_directly_to_min_id():
    left, right = np.random.default_rng(1).integers(200, size=(2, 150))
    expected = find_connected_components(range(200), zip(left, right))
    edges = dict(spanning_forest_edges(np.arange(200) * 10, left, right))
    assert edges == {
        node * 10: root * 10 for node, root in expected.items() if node != root
    }
