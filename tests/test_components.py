import random
from itertools import pairwise

import pytest

from sirenlake.operators.components import connected_components
from sirenlake.schemas import LONG, schema
from sirenlake.sources.literals import create_literal_df


def compute_component_roots(
    spark, edges: list[tuple[int, int]], broadcast_bytes: int = 10**6
) -> dict[int, int]:
    symmetric_edges = edges + [(b, a) for a, b in edges]
    edges_df = create_literal_df(
        spark, symmetric_edges, schema(node=LONG, neighbour=LONG)
    )
    return dict(connected_components(edges_df, broadcast_bytes).collect())


def test_long_randomly_ordered_chains_converge_to_min_node_id(spark):
    nodes = random.Random(4).sample(range(10_000), 900)
    chains = [nodes[:600], nodes[600:898], nodes[898:]]
    edges = [edge for chain in chains for edge in pairwise(chain)]
    assert compute_component_roots(spark, edges) == {
        node: min(chain) for chain in chains for node in chain
    }


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0], ids=["broadcast", "shuffled"])
def test_cycles_stars_and_isolated_nodes(spark, broadcast_bytes):
    edges = [(3, 2), (2, 1), (1, 3), (9, 6), (9, 7), (9, 8), (5, 5)]
    roots = compute_component_roots(spark, edges, broadcast_bytes)
    assert roots == {1: 1, 2: 1, 3: 1, 5: 5, 6: 6, 7: 6, 8: 6, 9: 6}


def test_empty_graph_has_no_components(spark):
    assert compute_component_roots(spark, []) == {}
