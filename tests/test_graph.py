"""Test graph algorithms against Python references on graphs that break naive implementations."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from listpanel.operators import graph, links
from listpanel.plans import networks
from listpanel.plans.definitions import get_sql_definition
from tests.building import make_feeds, make_df
from tests.comparing import assert_same_rows, collect_rows, run_sql


def make_graph_dfs(spark, nodes, edges):
    return make_df(spark, "node LONG", zip(nodes)), make_df(
        spark, "src LONG, dst LONG", edges
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return [(node, min(members), len(members)) for node, members in components.items()]


def modularity(edges, community_by_node):
    degrees = Counter(community_by_node[node] for edge in edges for node in edge)
    internal_edge_count = sum(
        community_by_node[src] == community_by_node[dst] for src, dst in edges
    )
    return internal_edge_count / len(edges) - sum(
        (d / (2 * len(edges))) ** 2 for d in degrees.values()
    )


def assert_valid_pagerank(result_df, edges):
    rows = sorted(collect_rows(result_df))
    node_index = {row[0]: i for i, row in enumerate(rows)}
    adjacency = np.zeros((len(rows), len(rows)))
    for src, dst in edges:
        adjacency[node_index[dst], node_index[src]] = 1
    in_degree = adjacency.sum(axis=1)
    out_degree = adjacency.sum(axis=0)
    transition = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / len(rows)
    )
    expected = np.linalg.solve(
        np.eye(len(rows)) - 0.85 * transition, np.full(len(rows), 0.15 / len(rows))
    )
    assert [row[1:3] for row in rows] == list(zip(in_degree, out_degree))
    assert [row[3] for row in rows] == pytest.approx(list(expected), rel=1e-3)
    assert sum(row[3] for row in rows) == pytest.approx(1)


def test_connected_components_on_long_sorted_chain(spark):
    nodes = range(-5, 1000)
    edges = [(n, n + 1) for n in range(999)]
    result_df = graph.connected_components(*make_graph_dfs(spark, nodes, edges))
    assert_same_rows(result_df, reference_components(nodes, edges))


def test_connected_components_with_hubs_self_loops_and_duplicate_edges(
    spark, tiny_cells
):
    rng = random.Random(3)
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(30)]
    edges += [(99, n) for n in range(60, 99)] + [(5, 5), *edges[:4]]
    result_df = graph.connected_components(*make_graph_dfs(spark, range(100), edges))
    assert_same_rows(result_df, reference_components(range(100), edges))


@pytest.mark.parametrize(
    "grouping", [graph.connected_components, graph.modularity_communities]
)
def test_graph_without_edges_yields_singletons(spark, grouping):
    assert_same_rows(
        grouping(*make_graph_dfs(spark, [7, 8], [])), [(7, 7, 1), (8, 8, 1)]
    )


def test_communities_match_cliques_in_ring_of_cliques(spark):
    cliques = [range(start, start + 6) for start in range(0, 48, 6)]
    edges = [edge for clique in cliques for edge in itertools.combinations(clique, 2)]
    edges += [(clique[-1], (clique[-1] + 1) % 48) for clique in cliques]
    result_df = graph.modularity_communities(*make_graph_dfs(spark, range(48), edges))
    assert_same_rows(
        result_df, [(n, clique[0], 6) for clique in cliques for n in clique]
    )


def test_large_network_splits_into_connected_communities(spark, large_data):
    query = f"""
        SELECT ent_num, target_num FROM ({get_sql_definition("entity_links")}) WHERE target_num NOTNULL
        UNION
        SELECT a.ent_num, b.ent_num FROM ({get_sql_definition("latest_places")}) a
        JOIN ({get_sql_definition("latest_places")}) b USING (address, locality, country)
        WHERE a.ent_num < b.ent_num"""
    edges = run_sql(large_data, query)[1]
    rows = collect_rows(networks.link_communities(spark, large_data))
    community_by_node = {node: label for node, label, _ in rows}
    component_by_node = {
        node: label for node, label, _ in reference_components(community_by_node, edges)
    }
    assert modularity(edges, community_by_node) > max(
        0.85, modularity(edges, component_by_node)
    )
    assert (
        max(size for *_, size in rows)
        < max(Counter(component_by_node.values()).values()) / 2
    )
    internal_edges = [
        (src, dst)
        for src, dst in edges
        if community_by_node[src] == community_by_node[dst]
    ]
    assert_same_rows(rows, reference_components(community_by_node, internal_edges))


def test_pagerank_with_duplicate_names_and_self_references(spark, unruly_data):
    link_rows = run_sql(unruly_data, get_sql_definition("entity_links"))[1]
    edges = [(src, dst) for src, _, dst in link_rows if dst is not None]
    assert_valid_pagerank(networks.link_centrality(spark, unruly_data), edges)


def test_pagerank_without_links_is_uniform(spark):
    feeds = make_feeds(
        spark, entities=[{"ent_num": n, "sdn_name": "SAME"} for n in range(4)]
    )
    assert_valid_pagerank(
        links.compute_centrality(links.find_links(feeds.entities, feeds.comments)), []
    )


def test_steady_state_inflow_handles_path_explosion_at_hub(spark, tiny_cells):
    spokes = range(1, 31)
    edges = [(n, 0, 0.2) for n in spokes] + [(0, n, 0.2 / 30) for n in spokes]
    inflows = defaultdict(float)
    for _ in range(50):
        previous_inflows, inflows = inflows, defaultdict(float)
        for src, dst, weight in edges:
            inflows[dst] += weight * (1 + previous_inflows[src])
    result_df = graph.compute_steady_state_inflow(
        make_df(spark, "src LONG, dst LONG, weight DOUBLE", edges), 0.001
    )
    actual = {node: 1 + inflow for node, inflow in collect_rows(result_df)}
    assert actual == pytest.approx(
        {node: 1 + inflow for node, inflow in inflows.items()}, rel=0.001
    )


def test_nearest_source_search_traverses_long_chain_from_both_ends(spark, tiny_cells):
    junction_edges = [
        (n + side, f"name {n}", bool(side)) for n in range(24) for side in (0, 1)
    ]
    result_df = graph.find_nearest_sources(
        make_df(spark, "node LONG", [(0,), (24,), (99,)]),
        make_df(spark, "node LONG, junction STRING, side BOOLEAN", junction_edges),
    )
    expected = [(n, min(n, 24 - n), 0 if n <= 12 else 24) for n in range(25)]
    assert_same_rows(result_df, [*expected, (99, 0, 99)])


def test_link_exposure_is_empty_for_unknown_country(spark, unruly_data):
    assert collect_rows(networks.link_exposure(spark, unruly_data, "Atlantis")) == []
