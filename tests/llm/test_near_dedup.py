"""Test near-duplicate document detection against an all-pairs comparison."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from listpanel.llm import queries
from listpanel.llm.definitions import NEAR_DUPLICATE_COMPONENTS_SQL
from listpanel.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    compute_shingle_sets,
    compute_similarity_sketches,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    replace_random_words,
    reference_component_ids,
    random_words,
    query_duckdb,
)


@pytest.mark.parametrize("size", [5, 50, 5_000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(size):
    rng, estimates = np.random.default_rng(size), []
    for _ in range(30):
        hashes = rng.integers(2**63, size=size).astype(np.uint64)
        sketches = compute_similarity_sketches(
            [hashes, hashes[: size * 4 // 5]], bins=256
        )
        assert sketches.max() < np.iinfo(np.uint64).max
        estimates.append(np.mean(sketches[0] == sketches[1]))
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.015)
    assert np.std(estimates) < 1.3 * np.sqrt(0.8 * 0.2 / 256)


def test_shingles_normalize_only_ascii_case_and_whitespace():
    texts = ["A b\x0bc a b c", " a  B\nC ", "a b", "É\u00a0x", "é\u00a0x", " ", ""]
    sets = [set(hashes) for hashes in compute_shingle_sets(pa.array(texts), width=3)]
    assert [len(hashes) for hashes in sets] == [3, 1, 1, 1, 1, 0, 0]
    assert sets[1] < sets[0] and not sets[2] & sets[0] and sets[3] != sets[4]


def test_components_near_similarity_threshold_with_large_group(spark, tiny_cells):
    rng, texts = random.Random(8), []
    for size in [150, 30, 4, 2, 2, 1, 1]:
        variants = [random_words(rng, rng.randint(60, 120))]
        for _ in range(size - 1):
            variants.append(
                replace_random_words(rng, rng.choice(variants), rng.randrange(4))
            )
        texts += variants
    rng.shuffle(texts)
    shingle_sets = [
        {tuple(words[n : n + 5]) for n in range(len(words) - 4)} for words in texts
    ]
    component_ids = reference_component_ids(shingle_sets)
    docs = documents(spark, enumerate(map(" ".join, texts)))
    expected = [
        (n, len(shingle_sets[n]), root, n == root)
        for n, root in enumerate(component_ids)
    ]
    assert_same_rows(find_near_duplicates(docs), expected)


def test_edge_case_rows(spark):
    long_text = " ".join(random_words(random.Random(9), 50_000))
    cases = [
        (1, None, 0, 1),
        (2, None, 0, 2),
        (3, " ", 0, 3),
        (4, "a b", 1, 4),
        (4, "a b", 1, 4),
    ]
    cases += [
        (5, "A  b", 1, 4),
        (None, "a b", 1, 4),
        (None, "c", 1, None),
        (5, "d", 1, 5),
    ]
    cases += [(7, long_text, 49_996, 6), (6, f"{long_text} more", 49_997, 6)]
    docs = documents(spark, [case[:2] for case in cases])
    expected = [(doc_id, size, root, doc_id == root) for doc_id, _, size, root in cases]
    assert_same_rows(find_near_duplicates(docs), expected)
    deduped = drop_near_duplicates(docs)
    assert_same_rows(deduped.select("doc_id"), zip([1, 2, 3, 4, 5, 6, None]))
    assert_extra_columns_preserved(deduped)


def test_empty_corpus(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, small_data):
    expected = query_duckdb(small_data, "documents", NEAR_DUPLICATE_COMPONENTS_SQL)
    assert_same_rows(queries.near_duplicate_components(spark, small_data), expected)
