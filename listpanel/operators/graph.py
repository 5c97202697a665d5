"""Graph algorithms on edge tables.

Each iteration is materialized in the shared scratch directory, which truncates lineage and limits
the cost of losing an executor to one iteration. No algorithm caps iteration count or node degree.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from listpanel.operators.feeds import stack
from listpanel.operators.skew import HotKeys, skew_join, cell_rows, find_hot_keys
from listpanel.sources.scratch import materialize_counted, materialize_with_metric
from listpanel.sources.store import Store

_MAX_PATHS_PER_EDGE = 4
_MAX_TIE_BUCKETS = 64


class _ContractionLevel(NamedTuple):
    """One contraction step: the ``node`` to ``parent`` mapping and the edge count before it."""

    parents: DataFrame
    edge_count: int


def build_star_edges(node_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build an edge from each ``node`` to the smallest node that shares its key.

    This gives the same connectivity as linking all pairs, with only one edge per node and key.
    """
    node_keys, row_count = materialize_counted(
        node_keys.select("node", *keys).distinct()
    )
    centres = (
        node_keys.groupBy(*keys)
        .agg(F.min("node").alias("dst"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = find_hot_keys(node_keys, keys, row_count).lookup(node_keys, centres)
    return edges.selectExpr("node AS src", "dst").filter("src != dst")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its component's ``group_id`` (smallest node) and ``group_size``.

    Each iteration relabels every node with the smallest label in its neighbourhood and merges equal
    labels. Alternate iterations first permute the labels by hashing, which is one-to-one on 64-bit
    integers, so even a sorted chain shrinks by a constant factor (randomised contraction,
    Boegeholz et al. 2020).
    """
    levels = []
    edges, edge_count = materialize_counted(
        edges.selectExpr("src", "dst", "1L AS weight")
    )
    while edge_count:
        adjacency = _symmetrize_edges(edges)
        relabel = xxhash64 if len(levels) % 2 else col
        min_label = F.min(least(relabel("node"), relabel("neighbour")))
        parents = adjacency.groupBy("node").agg(min_label.alias("parent"))
        levels.append(_ContractionLevel(parents, edge_count))
        hot_keys = find_hot_keys(adjacency, ["node"], edge_count)
        edges, edge_count = materialize_counted(
            _contract_edges(edges, parents, hot_keys).filter("src != dst")
        )
    return _resolve_root_ancestors(nodes, levels)


def modularity_communities(
    nodes: DataFrame, edges: DataFrame, resolution: float = 1.0
) -> DataFrame:
    """Detect communities by modularity, with the same schema as :func:`connected_components`.

    Each node starts as its own community. In every iteration, each community finds the neighbour
    with the highest modularity gain, proposes a merge if that neighbour is larger, and merges
    unless it is itself the target of a proposal. This keeps communities connected and terminates
    when no merge improves modularity. A higher ``resolution`` gives smaller communities. Duplicate
    edges add to the edge weight.
    """
    levels = []
    edges, total_weight = materialize_counted(
        edges.selectExpr("src", "dst", "1L AS weight")
    )
    edge_count = total_weight
    while edge_count:
        adjacency = _symmetrize_edges(edges)
        hot_keys = find_hot_keys(adjacency, ["node"], edge_count)
        parents, merge_count = materialize_with_metric(
            _select_parents_by_modularity(
                adjacency, hot_keys, resolution / (2 * total_weight)
            ),
            count_if(col("node") != col("parent")),
        )
        if not merge_count:
            break
        levels.append(_ContractionLevel(parents, edge_count))
        edges, edge_count = materialize_counted(
            _contract_edges(edges, parents, hot_keys)
        )
    return _resolve_root_ancestors(nodes, levels)


def find_nearest_sources(sources: DataFrame, ties: DataFrame) -> DataFrame:
    """Find each reachable node's nearest source with a multi-source breadth-first search.

    Returns ``node``, its distance in ``hops`` and ``source``, the smallest of its nearest sources.

    ``ties`` assigns nodes to a boolean ``side`` of a ``junction``. Nodes on opposite sides are
    neighbours. The search traverses the junction without enumerating those pairs.

    Ties are written twice, bucketed by node and by junction, and each hop reads only the buckets
    it needs. This avoids a full graph scan for each of the many small hops along a chain.
    """
    ties, tie_count = materialize_counted(ties)
    spark = ties.sparkSession
    hot_keys = find_hot_keys(ties, ["junction", "side"], tie_count)
    bucket_count = min(tie_count // cell_rows(spark) + 1, _MAX_TIE_BUCKETS)
    bucket_exprs = {
        key: pmod(xxhash64(key), bucket_count) for key in ("node", "junction")
    }
    bucket_store = Store.temporary(spark).draft()
    for key, bucket in bucket_exprs.items():
        rebalanced = ties.withColumn("bucket", bucket).hint("rebalance", "bucket")
        bucket_store.replace_parts(key, rebalanced.drop("bucket"), bucket)

    def materialize_and_read_ties(
        df: DataFrame, key: str
    ) -> tuple[DataFrame, DataFrame | None]:
        df, bucket_ids = materialize_with_metric(
            df, collect_set(bucket_exprs[key].cast("string"))
        )
        return df, bucket_store.read(key, bucket_ids) if bucket_ids else None

    sources = sources.selectExpr("node", "0 AS hops", "node AS source").distinct()
    frontier, outgoing_ties = materialize_and_read_ties(sources, "node")
    frontiers = [frontier]
    while outgoing_ties is not None:
        reached_junctions, incoming_ties = materialize_and_read_ties(
            outgoing_ties.join(frontier, "node")
            .groupBy("junction", (~col("side")).alias("side"))
            .agg(F.min("source").alias("source")),
            "junction",
        )
        if incoming_ties is None:
            break
        neighbours = hot_keys.lookup(incoming_ties, reached_junctions).withColumn(
            "hops", lit(len(frontiers))
        )
        # A neighbour of the frontier is either unvisited or in one of the last two frontiers.
        frontier, outgoing_ties = materialize_and_read_ties(
            stack([neighbours, *frontiers[-2:]])
            .groupBy("node")
            .agg(F.min("hops").alias("hops"), F.min("source").alias("source"))
            .filter(col("hops") == len(frontiers)),
            "node",
        )
        frontiers.append(frontier)
    files = [file for df in frontiers for file in df.inputFiles()]
    return spark.read.schema(frontier.schema).parquet(*files)


def compute_steady_state_inflow(edges: DataFrame, tolerance: float) -> DataFrame:
    """Compute the total ``inflow`` per ``node`` when every node emits 1 and forwards its inflow.

    Each edge propagates its ``weight`` times the outflow of ``src``; the weights must make the flow
    decay to zero. Once no node receives more than ``tolerance`` in the last step, one plus the
    inflow is within that relative error for every node.

    While the graph stays sparse, each iteration replaces the edges with two-hop paths (repeated
    squaring), doubling the steps covered. If that would produce too many paths, the iterations
    continue at a fixed stride.
    """
    walks, metrics = _aggregate_walk_weights(
        edges.selectExpr(
            "stack(3, 'edge', src, 'inflow', NULL, 'last_step', NULL) AS (kind, origin)",
            "dst AS node",
            "weight",
        )
    )
    max_paths = max(_MAX_PATHS_PER_EDGE * metrics.edges, cell_rows(edges.sparkSession))
    is_doubling = True
    while metrics.last_step > tolerance:
        if is_doubling:
            stride_edges = walks.filter("kind = 'edge'").selectExpr(
                "origin AS node", "node AS dst", "weight AS carried"
            )
            stride_inflow = walks.filter("kind = 'inflow'")
            path_count = (
                metrics.edges**2
                if metrics.edges**2 <= max_paths
                else _count_paths(stride_edges)
            )
            is_doubling = path_count <= max_paths
            max_rows = 2 * metrics.edges + (path_count if is_doubling else 0)
        extended_walks = skew_join(
            walks if is_doubling else walks.filter("kind != 'edge'"),
            stride_edges,
            ["node"],
            max_rows,
        ).selectExpr("kind", "origin", "dst AS node", "weight * carried AS weight")
        walks, metrics = _aggregate_walk_weights(extended_walks.union(stride_inflow))
    return walks.filter("kind = 'inflow'").selectExpr("node", "weight AS inflow")


def _aggregate_walk_weights(walks: DataFrame) -> tuple[DataFrame, Row]:
    """Sum and materialize walk weights by ``kind``, ``origin`` and end ``node``.

    The kinds are ``edge``, cumulative ``inflow`` and that inflow's ``last_step``. Also returns the
    edge count and the maximum last-step weight.
    """
    metrics = struct(
        expr("count_if(kind = 'edge') AS edges"),
        expr("coalesce(max(if(kind = 'last_step', weight, 0D)), 0D) AS last_step"),
    )
    totals = walks.groupBy("kind", "origin", "node").agg(
        F.sum("weight").alias("weight")
    )
    return materialize_with_metric(totals, metrics)


def _count_paths(edges: DataFrame) -> int:
    endpoints = edges.selectExpr(
        "stack(2, node, 1D, 0D, dst, 0D, 1D) AS (node, leaving, entering)"
    )
    paths_per_node = endpoints.groupBy("node").agg(
        (F.sum("leaving") * F.sum("entering")).alias("paths")
    )
    return int(paths_per_node.select(F.sum("paths")).first()[0])


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (node, neighbour)", "weight"
    )


def _contract_edges(
    edges: DataFrame, parents: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Map both endpoints of each edge to their parents and sum the weights of parallel edges."""
    src_mapped = hot_keys.lookup(
        edges.selectExpr("src AS node", "dst", "weight"), parents
    )
    both_mapped = hot_keys.lookup(
        src_mapped.selectExpr("dst AS node", "parent AS other", "weight"), parents
    )
    return (
        both_mapped.selectExpr(
            "least(parent, other) AS src", "greatest(parent, other) AS dst", "weight"
        )
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )


def _select_parents_by_modularity(
    adjacency: DataFrame, hot_keys: HotKeys, null_model_scale: float
) -> DataFrame:
    """Assign each node a ``parent``: its merge target, or itself if it does not merge.

    The expected weight between two communities is ``null_model_scale`` times both their degrees.
    """
    degrees = adjacency.groupBy("node").agg(F.sum("weight").alias("degree"))
    candidates = hot_keys.lookup(adjacency, degrees).selectExpr(
        "neighbour AS node", "node AS target", "degree AS target_degree", "weight"
    )
    is_larger = expr(
        "array(target_degree, xxhash64(target)) > array(degree, xxhash64(node))"
    )
    gain = (
        col("weight")
        - col("degree").cast("double") * col("target_degree") * null_model_scale
    )
    proposals = (
        hot_keys.lookup(candidates, degrees)
        .withColumns({"gain": gain, "is_larger": is_larger})
        .filter("gain > 0 AND node != target")
        .groupBy("node")
        .agg(F.max(struct("gain", "is_larger", "target")).alias("best"))
        .filter("best.is_larger")
        .select("node", "best.target")
    )
    proposal_endpoints = proposals.selectExpr(
        "stack(2, node, target, false, target, NULL, true)"
    )
    return (
        proposal_endpoints.toDF("node", "target", "is_wanted")
        .unionByName(degrees.select("node"), allowMissingColumns=True)
        .groupBy("node")
        .agg(expr("if(NOT bool_or(is_wanted), max(target), node) AS parent"))
    )


def _resolve_root_ancestors(
    nodes: DataFrame, levels: Sequence[_ContractionLevel]
) -> DataFrame:
    """Group nodes by their root ancestor, resolving from the most contracted level down."""
    if not levels:
        return nodes.selectExpr("node", "node AS group_id", "1L AS group_size")
    roots = None
    for depth, (parents, edge_count) in reversed(list(enumerate(levels))):
        root = struct(lit(depth).alias("depth"), "parent")
        if roots is not None:
            parent_roots = roots.withColumnRenamed("node", "parent")
            parents = find_hot_keys(parents, ["parent"], edge_count).lookup(
                parents, parent_roots, "left"
            )
            root = coalesce("root", root)
        roots = parents.select("node", root.alias("root"))
    roots, node_count = materialize_counted(roots.select("node", "root.*"))
    groups = roots.groupBy("depth", "parent").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    node_groups = find_hot_keys(roots, ["depth", "parent"], node_count).lookup(
        roots, groups
    )
    return nodes.join(node_groups, "node", "left").selectExpr(
        "node",
        "coalesce(group_id, node) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
