"""Test connected components against a naive set-union implementation."""

import random

from starforge.operators.components import label_components
from tests.support import create_df


def components(spark, n_nodes: int, edges: list[tuple]) -> set[frozenset]:
    labelled_df = label_components(
        spark.range(n_nodes), "id", create_df(spark, "a bigint, b bigint", edges)
    )
    groups = {}
    for node, label in labelled_df.collect():
        groups.setdefault(label, set()).add(node)
    return set(map(frozenset, groups.values()))


def test_finds_components_of_chain_hub_and_random_edges(spark):
    rng = random.Random(0)
    chain_edges = [(node, node + 1) for node in range(300)]
    hub_edges = [(400, node) for node in range(1000, 4000)]
    random_edges = [
        (rng.randrange(700, 1000), rng.randrange(700, 1000)) for _ in range(120)
    ]
    edges = chain_edges + hub_edges + random_edges + random_edges

    expected = {node: frozenset([node]) for node in range(4000)}
    for src, dst in edges:
        merged = expected[src] | expected[dst]
        expected |= dict.fromkeys(merged, merged)
    assert components(spark, 4000, edges) == set(expected.values())


def test_ignores_self_loops_and_null_endpoints(spark):
    actual = components(spark, 3, [(0, 0), (1, None), (None, 2)])
    assert actual == {frozenset([node]) for node in range(3)}
