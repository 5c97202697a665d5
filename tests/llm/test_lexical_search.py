"""Test ranked retrieval against exhaustive document scoring. All texts are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import lit

from listpanel.llm import queries
from listpanel.llm.definitions import BENCHMARK_MATCHES_SQL
from listpanel.llm.lexical_search import build_index, search
from listpanel.llm.range_search import TopKCollector, RangeMaxTable, search_shard
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, random_words, query_duckdb

ITEMS_SCHEMA = "item_id LONG, text STRING"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_search(docs: list[tuple], items: list[tuple], k: int = 10) -> list[tuple]:
    doc_terms = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    total_tokens = sum(doc_tf.total() for _, doc_tf in doc_terms)
    doc_freqs = Counter(term for _, doc_tf in doc_terms for term in doc_tf)

    def score(doc_tf: Counter, query_tf: Counter) -> int:
        length_norm = 25 + 75 * doc_tf.total() * len(doc_terms) // total_tokens
        return sum(
            query_tf[term]
            * math.floor(
                1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * doc_tf[term] // (1000 * doc_tf[term] + 8 * length_norm))
            for term in query_tf.keys() & doc_tf.keys()
        )

    result = []
    for item_id, text in items:
        query_tf = Counter(tokenize(text))
        ranked = sorted(
            (-score(doc_tf, query_tf), doc_id is None, doc_id)
            for doc_id, doc_tf in doc_terms
        )[:k]
        result += [
            (item_id, rank, row[2], -row[0])
            for rank, row in enumerate(ranked, 1)
            if row[0]
        ]
    return result


def test_sparse_table_returns_first_max_impact_posting_for_every_range():
    sizes = np.array([1, 37, 8])
    doc_indices = np.concatenate([3 * np.arange(size) for size in sizes])
    impacts = np.random.default_rng(1).integers(999_990, 1_000_000, len(doc_indices))
    table = RangeMaxTable(sizes, doc_indices, impacts)
    for start, stop in zip(table.starts, table.stops):
        starts, stops = (
            start + offsets for offsets in np.triu_indices(stop - start + 1, 1)
        )
        argmaxes = [lo + np.argmax(impacts[lo:hi]) for lo, hi in zip(starts, stops)]
        assert np.array_equal(
            table.best(starts, stops), (impacts[argmaxes], doc_indices[argmaxes])
        )


def test_score_bounds_prune_most_documents_even_with_ties():
    common = np.arange(4096)
    rare = np.arange(5, 4096, 400)
    sizes = np.array([len(common), len(rare)])
    doc_ids = 10 * common
    table = RangeMaxTable(sizes, np.append(common, rare), np.full(sizes.sum(), 1_000))
    top_k = TopKCollector(2, 3)
    query_terms = np.array([0, 0, 1]), np.array([0, 1, 0]), np.array([1, 50, 1])
    assert search_shard(table, doc_ids, *query_terms, top_k) < 30
    assert top_k.doc_ids.tolist() == [50, 4050, 8050, 0, 10, 20]


def test_many_shards_and_blocks_with_frequent_terms_and_duplicates(spark, tiny_cells):
    rng = random.Random(11)
    words = random_words(rng, 150, "abC7é𠮷")

    def make_text(max_words: int) -> str:
        sampled = rng.choices(
            words, [1 / n for n in range(1, 151)], k=rng.randint(1, max_words)
        )
        return rng.choice([" ", ", ", "_"]).join(sampled)

    texts = [make_text(60) for _ in range(400)] + [make_text(9)] * 200
    docs = list(zip(rng.sample(range(-300, 900), 600), texts))
    items = [(n, make_text(12)) for n in range(25)] + [(25, texts[-1])]
    index = build_index(documents(spark, docs), shard_bytes=8_000)
    assert index.shard_count > 12
    actual = search(make_df(spark, ITEMS_SCHEMA, items), index, k=7, block_terms=50)
    assert_same_rows(actual, reference_search(docs, items, k=7))


def test_edge_case_rows(spark):
    long_text = " ".join(random_words(random.Random(14), 50_000))
    docs = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Élan VITAL"),
        (4, "Élan VITAL"),
        (5, "élan vital"),
    ]
    docs += [(None, "Élan vital"), (6, f"{long_text} coda")]
    items = [
        (1, None),
        (2, ""),
        (3, "unheard"),
        (4, "Élan vital vital"),
        (None, "CODA"),
        (5, long_text),
    ]
    conflicting_cols = {
        name: lit(0) for name in ("term", "shard", "block", "score", "rank")
    }
    index = build_index(documents(spark, docs).withColumns(conflicting_cols))
    items_df = make_df(
        spark, ITEMS_SCHEMA, [*items, items[3], (6, "élan"), (6, "coda")]
    ).withColumns(conflicting_cols)
    assert_same_rows(
        search(items_df, index), reference_search(docs, [*items, (6, "élan coda")])
    )


def test_empty_corpus_or_items(spark):
    assert not search(
        make_df(spark, ITEMS_SCHEMA, [(1, "a")]), build_index(documents(spark, []))
    ).collect()
    assert not search(
        make_df(spark, ITEMS_SCHEMA, []), build_index(documents(spark, [(1, "a")]))
    ).collect()


def test_query_matches_reference_sql(spark, small_data):
    expected = query_duckdb(small_data, "documents benchmark", BENCHMARK_MATCHES_SQL)
    assert_same_rows(queries.benchmark_matches(spark, small_data), expected)
