import random
from collections import defaultdict

import pytest

from starmart.operators import hierarchy
from starmart.scratch import materialize
from starmart.session import create_local_df
from tests.helpers import rows


def generate_random_parent_map(seed: int) -> dict:
    rng = random.Random(seed)
    return {
        node: rng.choice([None, 999, *[node // 20 * 20 + n for n in range(20)] * 2])
        for node in range(200)
    }


HIERARCHY_CASES = {
    "random": generate_random_parent_map(1),
    "long line": {node: node - 1 or None for node in range(1, 70)},
    "long loop with a tail": {node: node + 1 for node in range(50)} | {50: 13},
    "eight steps beside a loop": {n: n - 1 or None for n in range(1, 10)}
    | {20: 21, 21: 20},
    "short loops": {1: 1, 2: 1, 3: 4, 4: 3, 5: 4, 6: 5},
}


def get_ancestor_path(node: int, parents: dict) -> list[int]:
    """Return the node followed by its ancestors, stopping before any node repeats."""
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


@pytest.mark.parametrize("shape", HIERARCHY_CASES)
def test_roots_match_reference_traversal(spark, shape):
    parents, expected = HIERARCHY_CASES[shape], []
    for node in sorted(parents):
        *path, root = get_ancestor_path(node, parents)
        if parents[root] in parents:
            expected.append((node, "loop", None, None))
        else:
            expected.append(
                (node, "rooted" if parents[root] is None else "broken", root, len(path))
            )
    edges_df = create_local_df(spark, parents.items(), "node bigint, parent bigint")
    assert rows(hierarchy.trace_to_top(edges_df)) == expected


@pytest.mark.parametrize("shape", HIERARCHY_CASES)
def test_descendant_metrics_match_reference_traversal(spark, shape):
    parents = HIERARCHY_CASES[shape]
    depths_by_node = defaultdict(list)
    for node in parents:
        for depth, ancestor in enumerate(get_ancestor_path(node, parents)[1:], 1):
            depths_by_node[ancestor].append(depth)
    expected = [
        (node, depths.count(1), len(depths), max(depths))
        for node, depths in depths_by_node.items()
    ]
    edges_df = create_local_df(spark, parents.items(), "node bigint, parent bigint")
    assert rows(hierarchy.measure_descendants(edges_df)) == sorted(expected)


def test_traversal_terminates_on_large_cycle(spark):
    size = 30_000
    edges_df = materialize(
        spark.range(size).selectExpr("id AS node", f"(id + 1) % {size} AS parent")
    )
    grouped = hierarchy.measure_descendants(edges_df).groupBy(
        "children", "descendants", "height"
    )
    assert rows(grouped.count()) == [(1, size - 1, size - 1, size)]
