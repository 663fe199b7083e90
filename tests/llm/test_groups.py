"""Tests for connected components against a union-find reference."""

import random

import pytest

from sirenlake.llm import groups
from sirenlake.operators.frames import create_literal_df
from tests.compare import collect_rows
from tests.llm.corpora import smallest_reachable


@pytest.mark.parametrize("links_per_slice", [groups.LINKS_PER_SLICE, 150])
def test_matches_union_find_on_chain_star_and_random_graphs(
    spark, monkeypatch, links_per_slice
):
    monkeypatch.setattr(groups, "LINKS_PER_SLICE", links_per_slice)
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(-50, 50)] + [
        (999, n) for n in range(500, 700)
    ] * 2
    edges += [tuple(rng.sample(range(1000, 1300), 2)) for _ in range(140)]
    components = groups.connected_components(
        create_literal_df(spark, edges, "src long, dst long")
    )
    nodes = {node for edge in edges for node in edge}
    assert dict(collect_rows(components.table)) == smallest_reachable(nodes, edges)
