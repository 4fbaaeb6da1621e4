"""Test connected components against a union-find reference implementation."""

import random
from itertools import pairwise

import pytest

from tests.llm.support import collect_by_id, reference_connected_components, table
from tickloom.llm.components import EDGE_SCHEMA, connected_components


@pytest.mark.usefixtures("strained")
def test_paths_hubs_and_cycles_spanning_tasks_match_reference(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(range(60)),
        *pairwise(rng.sample(range(100, 140), 40)),
        *((399, leaf) for leaf in range(200, 399)),
        *((rng.randrange(-80, 0), rng.randrange(-80, 0)) for _ in range(70)),
        (500, 500),
        (501, 502),
        (502, 501),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = collect_by_id(
        connected_components(table(spark, EDGE_SCHEMA, edges), chunk_links=16), "node"
    )
    assert {node: row["root"] for node, row in actual.items()} == {
        n: r for n, r in expected.items() if n != r
    }


def test_empty_edges_return_no_rows(spark):
    assert connected_components(table(spark, EDGE_SCHEMA, [])).count() == 0
