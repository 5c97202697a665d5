"""Approximate nearest neighbours by greedy search in a sharded neighbour graph.

All queries traverse the graph together. Each keeps a beam of the nearest nodes it has visited. In
each hop it requests from the shards the distances to the neighbours of the nodes newly added to its
beam. It stops when a hop adds nothing to the leading part of the beam. Nothing large is broadcast.

Larger collections need wider beams, so recall is measured against brute force on a sample of
queries, and the search is repeated with twice the beam width while recall is below the target. If
the widest beam still misses the target, all queries fall back to exact brute-force search.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    get,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    transform,
    xxhash64,
    zip_with,
)

from listpanel.llm.neighbour_graph import neighbour_links
from listpanel.llm.tables import saved
from listpanel.llm.vectors import (
    to_padded_matrices,
    top_k_per_query,
    filter_valid_vectors,
)
from listpanel.llm.words import build_list_array
from listpanel.operators.skew import find_hot_keys
from listpanel.session import get_shuffle_partitions
from listpanel.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_with_metric,
)

logger = logging.getLogger(__name__)

_ENTRY_POINTS = 64
_LEADING_SHARE = 1 / 4

# A request includes its query vector, so it costs as much as this many ordinary rows.
_REQUEST_COST = 20

_SEARCH_STATE_SCHEMA = (
    "query_id long, query array<double>, beam array<long>, gaps array<double>, "
    "requests array<array<long>>"
)


@dataclass(frozen=True)
class GraphSearchConfig:
    """The graph's ``degree``, the ``min_gain`` of a further pass over it, and the ``beam`` width.

    The beam is widened until a sample of ``audited_queries`` queries reaches ``min_recall``. If
    ``max_beam`` is not enough, a warning is logged and all queries fall back to exact search.
    ``shard_rows`` nodes or ``block_rows`` queries are processed at a time.
    """

    degree: int = 24
    min_gain: float = 0.03
    beam: int = 256
    max_beam: int = 16_384
    min_recall: float = 0.91
    audited_queries: int = 128
    shard_rows: int = 4_096
    block_rows: int = 64


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    search: GraphSearchConfig = GraphSearchConfig(),
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    Both inputs have ``vec_id`` and ``embedding``; the result has ``query_id``, ``rank``, ``vec_id``
    and ``score``. The score is the exact Euclidean distance, ties go to the smaller id, and a query
    never matches its own id. Vectors that are null or zero, contain a null or non-finite value or
    have no id are excluded. Shorter vectors are zero-padded, and duplicate ids keep the smallest
    vector. Other columns are ignored. If either input is empty, so is the result.
    """
    is_nonzero = exists("embedding", lambda x: x != 0)
    points, point_count = materialize_counted(
        _points(filter_valid_vectors(vectors, is_nonzero), k)
    )
    shards = max(math.ceil(point_count / search.shard_rows), 1)
    graph = neighbour_links(points, point_count, shards, search.degree, search.min_gain)
    valid_queries, query_count = materialize_counted(
        filter_valid_vectors(queries, is_nonzero)
    )
    # Deduplicate queries by vector: duplicates share one search, keyed by their smallest id.
    min_query_id = F.min("vec_id").cast("long").alias("query_id")
    unique_queries = materialize(valid_queries.groupBy("embedding").agg(min_query_id))
    walks = _init_searches(unique_queries, points, point_count)
    valid_queries = find_hot_keys(valid_queries, ["embedding"], query_count).lookup(
        valid_queries, unique_queries
    )
    width = max(search.beam, 4 * (k + 1))
    while True:
        beams = _walk(walks, graph, shards, width, search.block_rows)
        recall = _estimate_recall(beams, points, k, search.audited_queries)
        if recall >= search.min_recall:
            break
        if width >= min(point_count, search.max_beam):
            logger.warning(
                "recall of %.3f with a beam of %d; searching exactly", recall, width
            )
            query_vectors = valid_queries.selectExpr(
                "bigint(vec_id) AS query_id", "embedding AS query"
            )
            return _find_exact_neighbours(
                query_vectors, points, k, shards, search.shard_rows
            )
        width *= 2
    logger.info("recall of %.3f with a beam of %d", recall, width)
    candidates = (
        beams.select(
            "query_id", "query", explode(F.slice("beam", 1, 2 * k + 2)).alias("node")
        )
        .join(points, "node")
        .withColumn("score", _euclidean_distance(col("query"), col("embedding")))
        .select("query_id", "ids", "score")
    )
    neighbours = (
        find_hot_keys(valid_queries, ["query_id"], query_count, cost=_REQUEST_COST)
        .lookup(valid_queries.drop("embedding"), candidates)
        .selectExpr("bigint(vec_id) AS query_id", "explode(ids) AS vec_id", "score")
    )
    return top_k_per_query(neighbours.filter("vec_id != query_id"), col("score"), k)


def _euclidean_distance(a: Column, b: Column) -> Column:
    zero = lit(0.0)
    diffs = zip_with(a, b, lambda x, y: coalesce(x, zero) - coalesce(y, zero))
    return sqrt(aggregate(diffs, zero, lambda acc, diff: acc + diff * diff))


def _points(vectors: DataFrame, k: int) -> DataFrame:
    """Deduplicate vectors into nodes. Ties break by id, so only the smallest ids can be results."""
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    vec_id = col("vec_id").cast("long")
    return (
        vectors.withColumn("place", row_number)
        .filter(col("place") <= k + 1)
        .groupBy("embedding")
        .agg(xxhash64(F.min(vec_id)).alias("node"), collect_list(vec_id).alias("ids"))
    )


def _init_searches(
    queries: DataFrame, points: DataFrame, point_count: int
) -> DataFrame:
    """Start each search at random entry points, plus the query's own vector if it is indexed."""
    bucket_count = lit(max(point_count // _ENTRY_POINTS, 1))
    entries = points.groupBy(pmod(xxhash64("node"), bucket_count).alias("draw"))
    entries = entries.agg(collect_list("node").alias("entries"))
    seeded = queries.withColumn("draw", pmod(xxhash64("query_id"), bucket_count)).join(
        entries, "draw"
    )
    start_nodes = array_distinct(array_compact(array_append("entries", col("node"))))
    return seeded.join(points, "embedding", "left").select(
        "query_id",
        col("embedding").cast("array<double>").alias("query"),
        array().cast("array<long>").alias("beam"),
        array().cast("array<double>").alias("gaps"),
        transform(start_nodes, lambda node: array(node)).alias("requests"),
    )


@saved
def _walk(
    walks: DataFrame, graph: DataFrame, shards: int, width: int, block_rows: int
) -> DataFrame:
    """Return each query's final beam. A request is an array of nodes in the same shard.

    To handle skew, hot shards are replicated and their requests are salted across the replicas.
    """
    is_active = size("requests") > 0
    walks, active_count = materialize_with_metric(walks, count_if(is_active))
    finished = [walks.filter(~is_active)]
    # Sharding is random, so the nodes that can enter a beam are spread about evenly across shards.
    results_per_shard = 2 * math.ceil(width / shards) + 4
    while active_count:
        active = walks.filter(is_active)
        bound = coalesce(get("gaps", width - 1), lit(math.inf)).alias("bound")
        requests = active.select(
            "query_id", "query", bound, explode("requests").alias("nodes")
        )
        requests = requests.withColumn("shard", pmod(col("nodes")[0], lit(shards)))
        hot_shards = find_hot_keys(
            requests, ["shard"], active_count, cost=_REQUEST_COST
        )
        replicated_graph = hot_shards.spread(
            graph.withColumn("shard", pmod("node", lit(shards)))
        )
        salted_requests = hot_shards.spread(requests, "rows", salt=F.hash("query_id"))
        responses = (
            replicated_graph.groupBy("shard", *hot_shards.pieces)
            .cogroup(salted_requests.groupBy("shard", *hot_shards.pieces))
            .applyInArrow(
                lambda shard, batch: _answer_shard_requests(
                    shard, batch, results_per_shard
                ),
                "asker long, node long, gap double, links array<long>",
            )
        )
        block_count = lit(math.ceil(active_count / block_rows))
        updated = (
            active.drop("requests")
            .groupBy(pmod(F.hash("query_id"), block_count))
            .cogroup(responses.groupBy(pmod(F.hash("asker"), block_count)))
            .applyInArrow(
                lambda block, batch: _advance_beams(block, batch, shards, width),
                _SEARCH_STATE_SCHEMA,
            )
        )
        walks, active_count = materialize_with_metric(updated, count_if(is_active))
        finished.append(walks.filter(~is_active))
    return reduce(DataFrame.union, finished).select("query_id", "query", "beam", "gaps")


def _estimate_recall(
    beams: DataFrame, points: DataFrame, k: int, sample_size: int
) -> float:
    """Estimate recall@k against brute force on a sample of queries.

    A result is a hit if fewer than ``k`` points are strictly nearer. A query's own vector is a
    trivial match, so it is excluded from both the results and the ground truth.
    """
    top_sq_distances = F.slice(F.filter("gaps", lambda x: x > 0), 1, k).alias("gaps")
    sample = (
        beams.orderBy(xxhash64("query_id"))
        .limit(sample_size)
        .select("query", top_sq_distances)
    )
    sample = sample.toArrow()

    def count_nearer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, queries = to_padded_matrices(
                batch["embedding"], sample["query"], dtype=np.float64
            )
            nearer = [np.empty(0, np.int64)]
            for query, result_sq_distances in zip(queries, sample["gaps"].to_pylist()):
                sq_distances = np.square(vectors - query).sum(axis=1)
                nearer.append(
                    np.searchsorted(
                        np.sort(sq_distances[sq_distances > 0]), result_sq_distances
                    )
                )
            counts = np.concatenate(nearer)
            yield pa.record_batch({"find": np.arange(len(counts)), "nearer": counts})

    partial_counts = points.select("embedding").mapInArrow(
        count_nearer, "find long, nearer long"
    )
    hits = partial_counts.groupBy("find").agg(
        (F.sum("nearer") < k).cast("double").alias("hit")
    )
    return hits.select(coalesce(avg("hit"), lit(1.0))).first()[0]


def _find_exact_neighbours(
    queries: DataFrame, points: DataFrame, k: int, shards: int, block_rows: int
) -> DataFrame:
    """Return the exact ``k`` nearest neighbours by comparing every query block with every shard."""
    block_count = max(math.ceil(queries.count() / block_rows), 1)

    def partition_and_replicate(
        df: DataFrame,
        key: str,
        partition_col: str,
        partitions: int,
        replica_col: str,
        replicas: int,
    ):
        return (
            df.withColumn(partition_col, pmod(F.hash(key), lit(partitions)))
            .withColumn(replica_col, explode(sequence(lit(0), lit(replicas - 1))))
            .repartition(get_shuffle_partitions(df.sparkSession), "shard", "block")
            .groupBy("shard", "block")
        )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        vectors, query_matrix = to_padded_matrices(
            shard["embedding"], block["query"], dtype=np.float64
        )
        ids = shard["vec_id"].to_numpy()
        query_ids = block["query_id"].to_numpy()
        neighbour_ids = [np.empty(0, np.int64)]
        scores = [np.empty(0)]
        for query_id, query in zip(query_ids, query_matrix):
            # Sum left to right to round like ``_euclidean_distance``, so the same scores tie.
            distances = np.sqrt(np.square(vectors - query).cumsum(axis=1)[:, -1])
            order = np.lexsort((ids, distances))
            nearest = order[ids[order] != query_id][:k]
            neighbour_ids.append(ids[nearest])
            scores.append(distances[nearest])
        repeated_query_ids = np.repeat(
            query_ids, [len(part) for part in neighbour_ids[1:]]
        )
        columns = [
            repeated_query_ids,
            np.concatenate(neighbour_ids),
            np.concatenate(scores),
        ]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    indexed_vectors = points.select(explode("ids").alias("vec_id"), "embedding")
    query_vectors = queries.select("query_id", "query")
    candidates = (
        partition_and_replicate(
            indexed_vectors, "vec_id", "shard", shards, "block", block_count
        )
        .cogroup(
            partition_and_replicate(
                query_vectors, "query_id", "block", block_count, "shard", shards
            )
        )
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
    )
    return top_k_per_query(candidates, col("score"), k)


def _answer_shard_requests(
    shard: pa.Table, requests: pa.Table, max_results: int
) -> pa.Table:
    """Return each request's nearest nodes within its bound, with squared distances and links."""
    shard = shard.sort_by("node")
    nodes = shard["node"].to_numpy()
    vectors, queries = to_padded_matrices(
        shard["embedding"], requests["query"], dtype=np.float64
    )
    result_rows = [np.empty(0, np.int64)]
    result_sq_distances = [np.empty(0)]
    for query, bound, requested in zip(
        queries, requests["bound"].to_numpy(), requests["nodes"]
    ):
        indices = np.searchsorted(nodes, requested.values.to_numpy())
        sq_distances = np.square(vectors[indices] - query).sum(axis=1)
        nearest = np.argsort(sq_distances, kind="stable")[
            : min(max_results, np.count_nonzero(sq_distances < bound))
        ]
        result_rows.append(indices[nearest])
        result_sq_distances.append(sq_distances[nearest])
    query_ids = np.repeat(
        requests["query_id"].to_numpy(), [len(part) for part in result_rows[1:]]
    )
    results = shard.select(["node", "links"]).take(np.concatenate(result_rows))
    return results.append_column("asker", [query_ids]).append_column(
        "gap", [np.concatenate(result_sq_distances)]
    )


def _advance_beams(
    walks: pa.Table, responses: pa.Table, shards: int, width: int
) -> pa.Table:
    """Merge shard responses into the beams and request the neighbours of newly added nodes."""
    responses = responses.sort_by("asker")
    query_ids, nodes, sq_distances = (
        responses[name].to_numpy() for name in ("asker", "node", "gap")
    )
    links = responses["links"].combine_chunks()
    beams, beam_sq_distances, requests = [], [], []
    for walk in walks.select(["query_id", "beam", "gaps"]).to_pylist():
        start = np.searchsorted(query_ids, walk["query_id"])
        end = np.searchsorted(query_ids, walk["query_id"], side="right")
        seen = np.concatenate([nodes[start:end], np.array(walk["beam"], np.int64)])
        seen_sq_distances = np.concatenate([sq_distances[start:end], walk["gaps"]])
        nearest = np.lexsort((seen, seen_sq_distances))[:width]
        is_new = nearest < end - start
        if not is_new[: math.ceil(width * _LEADING_SHARE)].any():
            is_new[:] = False
        frontier = np.setdiff1d(
            links.take(start + nearest[is_new]).flatten().to_numpy(), seen
        )
        _, per_shard = np.unique(frontier % shards, return_counts=True)
        requests.append(
            build_list_array(
                frontier[np.argsort(frontier % shards, kind="stable")], per_shard
            )
        )
        beams.append(seen[nearest])
        beam_sq_distances.append(seen_sq_distances[nearest])
    sizes = [len(beam) for beam in beams]
    return (
        walks.select(["query_id", "query"])
        .append_column("beam", build_list_array(np.concatenate(beams), sizes))
        .append_column(
            "gaps", build_list_array(np.concatenate(beam_sq_distances), sizes)
        )
        .append_column(
            "requests",
            build_list_array(pa.concat_arrays(requests), list(map(len, requests))),
        )
    )
