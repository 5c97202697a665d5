"""Test source divergence against a dense-matrix reference. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from listpanel.llm import queries
from listpanel.llm.definitions import SOURCE_DIVERGENCES_SQL
from listpanel.llm.divergence import source_divergence
from listpanel.llm.k2_tree import K2Tree
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, random_words, query_duckdb

GROUP_COLUMNS = ", lang STRING, source STRING"


def reference_divergence(rows: list[tuple], top_terms: int = 200) -> list[tuple]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    result = []
    for lang, sources in term_counts.items():
        vocab = [term for term, doc_freq in doc_freqs[lang].items() if doc_freq >= 3]
        overall = smoothed_probabilities(sum(sources.values(), Counter()), vocab)
        probs = {
            source: smoothed_probabilities(counts, vocab)
            for source, counts in sources.items()
        }
        for source, p in probs.items():
            pairs = [
                (
                    -sum((p[term] - q[term]) ** 2 // q[term] for term in vocab),
                    other.encode(),
                )
                for other, q in probs.items()
                if other != source
            ]
            terms = [
                (-((p[term] - overall[term]) ** 2 // overall[term]), term)
                for term in vocab
                if sources[source][term] and p[term] > overall[term]
            ]
            for part, ranked in [
                ("pair", sorted(pairs)),
                ("term", sorted(terms)[:top_terms]),
            ]:
                for rank, (value, item) in enumerate(ranked, 1):
                    result.append((lang, source, part, item.decode(), -value, rank))
    return result


def smoothed_probabilities(
    term_counts: Counter, vocab: list[bytes]
) -> dict[bytes, int]:
    total = sum(term_counts[term] + 1 for term in vocab)
    return {term: 1 + 10**9 * (term_counts[term] + 1) // total for term in vocab}


@pytest.mark.parametrize(
    "shape", [(1, 1), (2, 0), (3, 1), (21, 5), (5, 1_000), (32, 256)]
)
@pytest.mark.parametrize("density", [0, 0.05, 1])
def test_k2_tree_pair_sums_match_dense_matrix(shape, density):
    rng = np.random.default_rng(2)
    matrix = rng.integers(1, 99, shape) * (rng.random(shape) < density)
    fill_values = rng.integers(1, 9, shape[0])
    tree = K2Tree(*np.nonzero(matrix), matrix[matrix > 0], shape)
    dense = np.where(matrix, matrix, fill_values[:, None])
    expected = ((dense[:, None] - dense) ** 2 // dense).sum(axis=2)
    assert np.array_equal(
        tree.pair_sums(fill_values, lambda p, q: (p - q) ** 2 // q), expected
    )


def test_empty_quadrants_are_summed_without_traversal():
    evaluation_counts = []

    def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        evaluation_counts.append((p - q).size)
        return p - q

    tree = K2Tree(np.array([0]), np.array([77]), np.array([10]), (2, 10**9))
    assert tree.pair_sums(np.array([3, 1]), difference)[0, 1] == 2 * 10**9 + 7
    assert sum(evaluation_counts) < 10


@pytest.mark.parametrize("tile_shape", [(3, 16), (64, 8_192)])
def test_skewed_sources_match_reference_across_tile_shapes(
    spark, tiny_cells, tile_shape
):
    rng = random.Random(15)
    words = random_words(rng, 200, "abCé𠮷￮")
    rows = [
        (
            n,
            rng.choice([" ", "7", "-"]).join(
                rng.choices(words[n % 9 * 20 :][:60], k=12)
            ),
            rng.choice(["en", "fr"]),
            rng.choice(["hot"] * 4 + [f"s{n % 9}"] * 8),
        )
        for n in range(300)
    ]
    actual = source_divergence(
        documents(spark, rows, GROUP_COLUMNS), 3, 5, tile_shape=tile_shape
    )
    assert_same_rows(actual, reference_divergence(rows, top_terms=5))


def test_edge_case_rows(spark):
    long_text = " ".join(random_words(random.Random(16), 100_000))
    rows = [
        (1, None, None, None),
        (2, "", "", "a"),
        (None, "x y", None, ""),
        (3, "X", "", "b"),
    ]
    rows += [(4, "y x z", "", "b")] * 2 + [(5, f"{long_text} z", None, "c")]
    rows += [
        (6, "few", "de", "a"),
        (7, "words", "de", "b"),
        *[(8, "alone", "fr", "a")] * 3,
    ]
    conflicting_cols = {
        name: lit(0) for name in ("term", "p", "value", "item", "rank", "band")
    }
    docs = documents(spark, rows, GROUP_COLUMNS).withColumns(conflicting_cols)
    assert_same_rows(source_divergence(docs), reference_divergence(rows))


def test_empty_corpus(spark):
    assert source_divergence(documents(spark, [], GROUP_COLUMNS)).collect() == []


def test_query_matches_reference_sql(spark, small_data):
    expected = query_duckdb(small_data, "documents", SOURCE_DIVERGENCES_SQL)
    assert_same_rows(queries.source_divergences(spark, small_data), expected)
