"""Tests for distributed union-find."""

from __future__ import annotations

import random

from listpanel.llm.union_find import union_find
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import reference_component_ids


def test_finds_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = (
        {(n, n + 1) for n in range(40)} | {(99, n) for n in range(50, 99)} | {(45, 45)}
    )
    edges |= {(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(70)}
    component_ids = reference_component_ids(
        range(200), lambda a, b: (a, b) in edges or (b, a) in edges
    )
    expected = [(node, root) for node, root in enumerate(component_ids) if node != root]
    assert_same_rows(
        union_find(make_df(spark, "a LONG, b LONG", [*edges, *edges])), expected
    )
