"""Tests comparing exact and approximate vector search with brute-force results."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from listpanel.llm import queries
from listpanel.llm.definitions import TOP_INNER_PRODUCTS_SQL
from listpanel.llm.graph_search import GraphSearchConfig, find_nearest_neighbours
from listpanel.llm.impact_search import ImpactIndex, quantize, top_inner_products
from listpanel.operators.skew import CELL_ROWS_SETTING
from listpanel.session import settings
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import query_duckdb

INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan]),
    (93, [-math.inf]),
    (None, [1.0, 0.0]),
]


def make_vectors_df(spark, rows, element_type: str = "DOUBLE"):
    df = make_df(spark, f"vec_id LONG, embedding ARRAY<{element_type}>", rows)
    return df.withColumns(
        {name: lit("x") for name in ("score", "shard", "node", "query")}
    )


@pytest.mark.parametrize("largest", [2, 500, 10**8])
def test_index_is_exact_with_mixed_signs_ties_and_outliers(largest):
    rng = np.random.default_rng(largest)
    matrix = rng.integers(-largest, largest + 1, (2_000, 12))
    matrix[5, 3] *= 20
    index = ImpactIndex(np.arange(len(matrix)), matrix)
    for query_id in range(40):
        scores = matrix @ matrix[query_id]
        expected = [n for n in np.argsort(-scores, kind="stable") if n != query_id][:10]
        ids, actual_scores = index.top(matrix[query_id], 10, query_id)
        assert (
            ids.tolist() == expected
            and actual_scores.tolist() == scores[expected].tolist()
        )


def test_pruning_leaves_few_candidates_to_rescore():
    matrix = np.random.default_rng(0).normal(0, 128, (4_000, 32)).astype(np.int64)
    index = ImpactIndex(np.arange(len(matrix)), matrix)
    assert len(index.possible_members(matrix[0], 10, np.arange(4_000) != 0)) <= 250


def test_cross_shard_threshold_excludes_only_lower_scores():
    matrix = np.random.default_rng(2).integers(-4, 5, (2_000, 8))
    index = ImpactIndex(np.arange(len(matrix)), matrix)
    for query_id in range(20):
        ids, scores = index.top(matrix[query_id], 10, query_id)
        for threshold in (scores[-1] - 1, scores[4], scores[0], scores[0] + 1):
            assert (
                index.top(matrix[query_id], 10, query_id, threshold)[0].tolist()
                == ids[scores >= threshold].tolist()
            )


def test_ties_are_broken_by_id_across_search_passes(spark):
    vectors = make_vectors_df(spark, [(n, [2, 1]) for n in range(100)], "LONG")
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        result = top_inner_products(
            vectors, vectors.filter("vec_id = 99"), k=3, shard_rows=5
        )
    assert_same_rows(result, [(99, 1, 0, 5), (99, 2, 1, 5), (99, 3, 2, 5)])


def test_top_products_are_exact_across_shards_and_blocks(spark):
    matrix = np.random.default_rng(1).integers(-3, 4, (200, 5))
    vectors = make_vectors_df(spark, enumerate(matrix.tolist()), "LONG")
    expected = []
    for query_id in range(0, 200, 10):
        scores = (matrix @ matrix[query_id]).tolist()
        top_ids = sorted(set(range(200)) - {query_id}, key=lambda n: (-scores[n], n))[
            :4
        ]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, start=1)
        ]
    query_vectors = vectors.filter("vec_id % 10 = 0")
    assert_same_rows(
        top_inner_products(vectors, query_vectors, 4, shard_rows=30, block_rows=2),
        expected,
    )


def test_top_products_handle_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.1]),
        (1, [0.0, 0.0]),
        (2, []),
        *[(3, [2.0])] * 2,
        (4, [0.0, 1.0, 5.0]),
    ]
    raw_vectors = make_vectors_df(
        spark, [*rows, (94, [1e30, math.nan]), (95, [1e12]), *INVALID_VECTORS]
    )
    vectors = raw_vectors.withColumn("embedding", quantize(col("embedding"), 4))
    result = top_inner_products(vectors, vectors.filter("vec_id = 0 OR vec_id >= 90"))
    top_hits = {
        0: [(95, 16 * 10**12), (3, 32), (1, 0), (2, 0), (4, -4)],
        95: [(3, 32 * 10**12), (0, 16 * 10**12), (1, 0), (2, 0), (4, 0)],
    }
    expected = [
        (query_id, rank, *hit)
        for query_id in top_hits
        for rank, hit in enumerate(top_hits[query_id], start=1)
    ]
    assert_same_rows(result, expected)
    assert top_inner_products(vectors.limit(0), vectors).collect() == []


@pytest.mark.parametrize("shard_rows", [1, 100])
def test_large_magnitude_vectors_are_scored_exactly_when_top_products_fit_int64(
    spark, shard_rows
):
    rows = [
        (0, [2**62, 2**62 - 1]),
        (1, [1, 1]),
        (2, [2**62, -(2**62)]),
        (3, [-(2**63)]),
    ]
    vectors = make_vectors_df(spark, rows, "LONG")
    result = top_inner_products(vectors, vectors.filter("vec_id = 0"), 2, shard_rows)
    assert sorted(collect_rows(result)) == [(0, 1, 1, 2**63 - 1), (0, 2, 2, 2**62)]


@pytest.mark.parametrize("other", [1e12, -1e12, 1e30])
def test_raises_on_int64_overflow(spark, other):
    raw_vectors = make_vectors_df(spark, [(0, [1e12]), (1, [other]), (2, [1.0])])
    vectors = raw_vectors.withColumn("embedding", quantize(col("embedding"), 4))
    with pytest.raises(PySparkException, match="does not fit a 64-bit integer"):
        top_inner_products(vectors, vectors.filter("vec_id = 0")).collect()


def test_top_products_query_matches_sql_definition(spark, large_data):
    expected = query_duckdb(large_data, "embeddings", TOP_INNER_PRODUCTS_SQL)
    assert_same_rows(queries.exact_top_products(spark, large_data), expected)


def test_graph_search_recall_with_clusters_and_many_duplicates(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(3_000, 24)) + 10 * rng.integers(3, size=(3_000, 1))
    matrix[::3] = matrix[0]
    vectors = make_vectors_df(spark, enumerate(matrix.tolist()))
    config = GraphSearchConfig(beam=48, shard_rows=700, block_rows=16)
    rows = collect_rows(
        find_nearest_neighbours(
            vectors, vectors.filter("vec_id % 50 = 0"), search=config
        )
    )
    distances = {
        query_id: np.linalg.norm(matrix - matrix[query_id], axis=1)
        for query_id in range(0, 3_000, 50)
    }
    nearest_ids = {
        query_id: [
            n for n in np.argsort(query_distances, kind="stable")[:11] if n != query_id
        ][:10]
        for query_id, query_distances in distances.items()
    }
    assert sorted(row[:2] for row in rows) == [
        (query_id, n) for query_id in nearest_ids for n in range(1, 11)
    ]
    assert all(
        score == pytest.approx(distances[query_id][n]) for query_id, _, n, score in rows
    )
    assert np.mean([n in nearest_ids[query_id] for query_id, _, n, _ in rows]) >= 0.95


def test_graph_search_handles_skewed_shards_and_duplicate_query_vectors(spark):
    matrix = np.random.default_rng(5).normal(size=(300, 4))
    matrix[::3] = matrix[0]
    vectors = make_vectors_df(spark, enumerate(matrix.tolist()))
    expected = []
    for query_id in range(300):
        distances = np.linalg.norm(matrix - matrix[query_id], axis=1).tolist()
        nearest_ids = sorted(
            set(range(300)) - {query_id}, key=lambda n: (distances[n], n)
        )[:3]
        expected += [
            (query_id, rank, n, distances[n])
            for rank, n in enumerate(nearest_ids, start=1)
        ]
    with settings(
        spark, {CELL_ROWS_SETTING: "800", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        result = find_nearest_neighbours(
            vectors, vectors, 3, GraphSearchConfig(min_recall=0, shard_rows=80)
        )
        assert_same_rows(result, expected)


def test_beam_width_increases_until_min_recall_is_met(spark, caplog):
    matrix = np.random.default_rng(3).normal(size=(1_000, 48))
    vectors = make_vectors_df(spark, enumerate(matrix.tolist()))
    with caplog.at_level("INFO", logger="listpanel.llm.graph_search"):
        config = GraphSearchConfig(degree=6, beam=44)
        rows = collect_rows(
            find_nearest_neighbours(
                vectors, vectors.filter("vec_id < 40"), search=config
            )
        )
    nearest_ids = [
        np.argsort(np.linalg.norm(matrix - query, axis=1))[1:11]
        for query in matrix[:40]
    ]
    recall, beam_width = caplog.records[-1].args
    assert beam_width > 44 and recall >= config.min_recall
    assert recall == pytest.approx(
        np.mean([n in nearest_ids[query_id] for query_id, _, n, _ in rows])
    )


def test_falls_back_to_exact_search_when_max_beam_misses_min_recall(spark, caplog):
    matrix = np.random.default_rng(4).integers(-2, 3, (600, 48)).astype(float)
    matrix[100:130] = matrix[0]
    vectors = make_vectors_df(spark, enumerate(matrix.tolist()))
    config = GraphSearchConfig(degree=2, beam=44, max_beam=44, shard_rows=100)
    result = find_nearest_neighbours(
        vectors, vectors.filter("vec_id < 140"), search=config
    )
    expected = []
    for query_id in range(140):
        distances = np.linalg.norm(matrix - matrix[query_id], axis=1).tolist()
        nearest_ids = sorted(
            set(range(600)) - {query_id}, key=lambda n: (distances[n], n)
        )[:10]
        expected += [
            (query_id, rank, n, distances[n])
            for rank, n in enumerate(nearest_ids, start=1)
        ]
    recall, beam_width = caplog.records[-1].args
    assert beam_width == 44 and recall < config.min_recall
    assert_same_rows(result, expected)


def test_graph_search_handles_edge_case_vectors(spark):
    rows = [
        (0, [3.0, 0.0]),
        (1, [3.0, 4.0]),
        (1, [3.0, 4.0]),
        (2, [3.0]),
        (3, [3.0, -4.0]),
    ]
    vectors = make_vectors_df(
        spark, [*rows, (94, [0.0, -0.0]), (95, []), *INVALID_VECTORS], "FLOAT"
    )
    result = find_nearest_neighbours(
        vectors, vectors.filter("vec_id = 0 OR vec_id >= 90")
    )
    assert_same_rows(result, [(0, 1, 2, 0.0), (0, 2, 1, 4.0), (0, 3, 3, 4.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_for_fewer_than_two_vectors(spark, rows):
    vectors = make_vectors_df(spark, rows)
    assert find_nearest_neighbours(vectors, vectors).collect() == []
