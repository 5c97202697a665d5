"""Test source mixing by systematic sampling."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from listpanel.llm import queries
from listpanel.llm.mixing import mix_sources, plan_mix
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import assert_extra_columns_preserved, documents, query_duckdb


def make_corpus(spark, rows):
    return documents(spark, rows, ", source STRING")


def reference_mixture_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    targets = {}
    while remaining := [source for source in sizes if source not in targets]:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        caps = {source: max_epochs * sizes[source] for source in remaining}
        capped = {
            source: cap for source, cap in caps.items() if scale * weights[source] > cap
        }
        targets |= capped or {source: scale * weights[source] for source in remaining}
    return targets


def test_query_redistributes_excess_budget_and_approximates_targets(spark, small_data):
    sql = r"SELECT doc_id, source, len(regexp_extract_all(text, '\S+')) FROM documents"
    docs = {
        doc_id: rest for doc_id, *rest in query_duckdb(small_data, "documents", sql)
    }
    sizes, sampled_sizes = Counter(), Counter()
    for source, size in docs.values():
        sizes[source] += size
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted(sizes))}
    targets = reference_mixture_targets(sizes, weights, 1.5 * sizes.total(), 2)
    rows = queries.source_mix(spark, small_data).collect()
    assert len(rows) == len(docs)
    for row in rows:
        source, size = docs[row.doc_id]
        assert row[1:4] == (size, sizes[source], pytest.approx(targets[source]))
        assert row.taken in (0, size, 2 * size)
        sampled_sizes[source] += row.taken
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max(
            n for s, n in docs.values() if s == source
        )


@pytest.mark.parametrize("broadcast_cells", [0, 10**6])
def test_sampling_across_cells_is_exact_and_deterministic(
    spark, tiny_cells, monkeypatch, broadcast_cells
):
    monkeypatch.setattr("listpanel.llm.mixing._MAX_BROADCAST_CELLS", broadcast_cells)
    rows = [(n, "w " * 10, "hot" if n < 400 else None) for n in range(500)]
    plans = []
    for input_rows in (rows, random.Random(0).sample(rows, len(rows))):
        plan = plan_mix(
            make_corpus(spark, input_rows), {"hot": 1, None: 1}, 0.6, 2, cell_docs=16
        )
        plans.append(sorted(collect_rows(plan, "doc_id", "copies")))
    assert plans[0] == plans[1]
    assert Counter(copies for _, copies in plans[0][:400]) == {0: 250, 1: 150}
    assert Counter(copies for _, copies in plans[0][400:]) == {1: 50, 2: 50}


def test_copy_counts_match_prefix_sum_integer_crossings(spark):
    rng = random.Random(1)
    rows = [(n, "w " * rng.randint(1, 300), rng.choice("aabc")) for n in range(600)]
    hashes = {
        "draw": xxhash64(lit(7), "doc_id", "text"),
        "at": xxhash64(lit(7), "source"),
    }
    plan = (
        plan_mix(make_corpus(spark, rows), (3, 1, 2), 1.1, 2, seed=7)
        .withColumns(hashes)
        .collect()
    )
    for source in "abc":
        source_rows = sorted(
            (r for r in plan if r.source == source), key=lambda r: (r.size, r.draw)
        )
        prefix_sum = source_rows[0].at % 2**16 / 2**16
        for row in source_rows:
            previous_sum = prefix_sum
            prefix_sum = prefix_sum + row.target / row.source_size
            assert row.copies == math.floor(prefix_sum) - math.floor(previous_sum)


def test_edge_case_rows(spark):
    rows = [
        (None, "a b", None),
        (None, "a b", None),
        (1, None, "empty"),
        (2, " \n", "empty"),
    ]
    rows += [(3, "w\x0b" * 50_000, "long"), (4, "not wanted", "other")]
    docs = make_corpus(spark, rows)
    weights = {None: 1, "empty": 1, "long": 1}
    expected = [(None, 2, 4, 8.0, 2)] * 2 + [(1, 0, 0, 0.0, 0), (2, 0, 0, 0.0, 0)]
    expected += [(3, 50_000, 50_000, 100_000.0, 2), (4, 2, 2, 0.0, 0)]
    plan = plan_mix(docs, weights, budget=5, max_epochs=2)
    assert_same_rows(
        plan.select("doc_id", "size", "source_size", "target", "copies"), expected
    )
    mixed = mix_sources(docs, weights, budget=5, max_epochs=2)
    assert mixed.columns == docs.columns
    assert_same_rows(mixed.select("doc_id"), [(None,)] * 4 + [(3,)] * 2)
    assert_extra_columns_preserved(mixed)


def test_empty_corpus(spark):
    assert mix_sources(make_corpus(spark, []), (3, 1, 2)).collect() == []
