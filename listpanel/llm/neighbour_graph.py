"""Build an approximate k-nearest-neighbour graph with NN-descent (Dong et al. 2011).

A neighbour of a neighbour is likely a neighbour. Each iteration joins every node's forward and
reverse neighbours to their vectors, compares them pairwise, and keeps each node's nearest
candidates. Nodes are hash-partitioned into shards of bounded size; no task loads the whole graph.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    first,
    get,
    inline,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from listpanel.llm.tables import saved
from listpanel.llm.vectors import to_padded_matrices, flatten_lists, rank_within_groups
from listpanel.llm.words import build_list_array
from listpanel.operators.skew import find_hot_keys
from listpanel.sources.scratch import materialize_with_metric

_ADJACENCY_SCHEMA = "node long, near array<long>, gaps array<double>"
_CANDIDATE_EDGES_SCHEMA = (
    "shard long, owners array<long>, near array<long>, gaps array<double>"
)
_RANDOM_GROUPINGS = 4
_RANDOM_GROUP_SIZE = 32
_CANDIDATES_PER_LOCAL_JOIN = 6
_LONG_RANGE_LINKS = 2
_LOCAL_JOIN_BATCH_SIZE = 128

# Parallel arrays of nodes, their neighbours, and the squared distances between them.
Edges = tuple[np.ndarray, np.ndarray, np.ndarray]


@saved
def neighbour_links(
    points: DataFrame, point_count: int, shards: int, degree: int, min_gain: float
) -> DataFrame:
    """Return each ``node`` with its ``embedding`` and its outgoing ``links`` for graph search.

    ``points`` is a materialized table of distinct vectors whose ``node`` ids are hashes. Iteration
    stops when the mean squared distance to the ``degree`` neighbours improves by no more than the
    fraction ``min_gain``. A few initial random links are kept so distant clusters stay connected.
    """

    def run_iteration(
        memberships: DataFrame, vectors: DataFrame, current: DataFrame | None
    ) -> tuple:
        members = (
            find_hot_keys(memberships, ["node"], point_count)
            .lookup(memberships, vectors)
            .groupBy("node", pmod("host", lit(shards)).alias("shard"))
            .agg(
                collect_set("host").alias("hosts"),
                *(first(name).alias(name) for name in ("embedding", "bound")),
            )
        )
        candidates = members.groupBy("shard").applyInArrow(
            lambda table: _pack_edges_by_shard(*_local_join(table, degree), shards),
            _CANDIDATE_EDGES_SCHEMA,
        )
        if current is not None:
            sources = array_repeat("node", size("near"))
            shard = pmod("node", lit(shards))
            candidates = candidates.union(
                current.select(shard, sources, "near", "gaps")
            )
        adjacency = candidates.groupBy("shard").applyInArrow(
            lambda table: _merge_candidate_edges(table, degree), _ADJACENCY_SCHEMA
        )
        total_distance = F.sum(aggregate("gaps", lit(0.0), lambda acc, x: acc + x))
        return materialize_with_metric(
            adjacency, coalesce(total_distance / F.sum(size("gaps")), lit(0.0))
        )

    points = points.select("node", "embedding")
    group_count = math.ceil(max(point_count, 1) / _RANDOM_GROUP_SIZE)
    group_ids = [
        pmod(xxhash64("node", lit(i)), group_count) + i * group_count
        for i in range(_RANDOM_GROUPINGS)
    ]
    unbounded = lit(math.inf)
    initial_adjacency, mean_distance = run_iteration(
        points.select("node", explode(array(*group_ids)).alias("host")),
        points.withColumn("bound", unbounded),
        None,
    )
    adjacency, previous_distance = initial_adjacency, math.inf
    while mean_distance < previous_distance * (1 - min_gain):
        kth_distance = coalesce(get("gaps", degree - 1), unbounded)
        bounds = adjacency.select("node", kth_distance.alias("bound"))
        previous_distance = mean_distance
        adjacency, mean_distance = run_iteration(
            _build_neighbourhoods(adjacency, degree),
            points.join(bounds, "node"),
            adjacency,
        )

    long_range_links = initial_adjacency.select(
        "node", explode(F.slice("near", 1, _LONG_RANGE_LINKS))
    )
    edges = _build_neighbourhoods(adjacency, degree).union(long_range_links)
    links = edges.groupBy("host").agg(collect_set("node")).toDF("node", "links")
    return points.join(links, "node", "left").withColumn(
        "links", coalesce("links", array())
    )


def _build_neighbourhoods(adjacency: DataFrame, degree: int) -> DataFrame:
    """Pair each ``host`` with its forward neighbours and ``degree`` nearest reverse neighbours."""
    edges = adjacency.select("node", inline(arrays_zip("near", "gaps")))
    nearest_first = Window.partitionBy("near").orderBy("gaps", "node")
    reverse_edges = edges.withColumn("place", row_number().over(nearest_first))
    return edges.selectExpr("node AS host", "near AS node").union(
        reverse_edges.filter(col("place") <= degree).select("near", "node")
    )


def _local_join(members: pa.Table, degree: int) -> Edges:
    """Find each node's nearest candidates in a shard's neighbourhoods, up to its distance bound."""
    members = members.sort_by("node")
    (vectors,) = to_padded_matrices(members["embedding"], dtype=np.float64)
    bounds = members["bound"].to_numpy()
    member_indices, group_ids = flatten_lists(members["hosts"])
    order = np.argsort(group_ids, kind="stable")
    ranks = rank_within_groups(group_ids[order])
    padded_groups = np.full((np.count_nonzero(ranks == 0), ranks.max() + 1), -1)
    padded_groups[np.cumsum(ranks == 0) - 1, ranks] = member_indices[order]

    candidates = []
    k = min(_CANDIDATES_PER_LOCAL_JOIN, padded_groups.shape[1])
    for batch in np.array_split(
        padded_groups, math.ceil(len(padded_groups) / _LOCAL_JOIN_BATCH_SIZE)
    ):
        centred = vectors[batch] - vectors[batch[:, :1]]
        dot_products = centred @ centred.transpose(0, 2, 1)
        squared_norms = np.where(batch >= 0, np.einsum("hii->hi", dot_products), np.inf)
        distances = (
            squared_norms[:, :, None] + squared_norms[:, None, :] - 2 * dot_products
        )
        np.einsum("hii->hi", distances)[:] = np.inf
        thresholds = np.minimum(
            np.partition(distances, k - 1)[:, :, k - 1], bounds[batch]
        )
        group, i, j = np.nonzero(distances <= np.nan_to_num(thresholds)[:, :, None])
        candidates.append((batch[group, i], batch[group, j], distances[group, i, j]))
    return _select_nearest_edges(
        members["node"].to_numpy(), *map(np.concatenate, zip(*candidates)), degree
    )


def _pack_edges_by_shard(
    sources: np.ndarray, neighbours: np.ndarray, distances: np.ndarray, shards: int
) -> pa.Table:
    """Partition edges by source node and pack them into one row per non-empty shard."""
    order = np.argsort(sources % shards, kind="stable")
    shard_ids, counts = np.unique(sources % shards, return_counts=True)
    packed = (
        build_list_array(values[order], counts)
        for values in (sources, neighbours, distances)
    )
    return pa.table([shard_ids, *packed], ["shard", "owners", "near", "gaps"])


def _merge_candidate_edges(candidates: pa.Table, degree: int) -> pa.Table:
    """Merge a shard's existing and candidate edges into one nearest-neighbour list per node."""
    sources, neighbours, distances = (
        flatten_lists(candidates[name])[1] for name in ("owners", "near", "gaps")
    )
    nodes, node_indices = np.unique(
        np.concatenate([sources, neighbours]), return_inverse=True
    )
    sources, neighbours, distances = _select_nearest_edges(
        nodes, *np.split(node_indices, 2), distances, degree
    )
    unique_sources, counts = np.unique(sources, return_counts=True)
    adjacency = {
        "node": unique_sources,
        "near": build_list_array(neighbours, counts),
        "gaps": build_list_array(distances, counts),
    }
    return pa.table(adjacency)


def _select_nearest_edges(
    nodes: np.ndarray,
    sources: np.ndarray,
    neighbours: np.ndarray,
    distances: np.ndarray,
    degree: int,
) -> Edges:
    """Deduplicate edges and keep the ``degree`` shortest per source node, ordered by distance.

    ``sources`` and ``neighbours`` are indices into the sorted ``nodes``; the result holds node ids.
    """
    pairs, pair_indices = np.unique(
        sources * len(nodes) + neighbours, return_inverse=True
    )
    min_distances = np.full(len(pairs), np.inf)
    np.minimum.at(min_distances, pair_indices, distances)
    sources, neighbours = np.divmod(pairs, len(nodes))
    order = np.lexsort((min_distances, sources))
    order = order[rank_within_groups(sources[order]) < degree]
    return nodes[sources[order]], nodes[neighbours[order]], min_distances[order]
