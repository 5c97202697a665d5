"""Test PII detection. All addresses, numbers and keys are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from listpanel.llm import queries
from listpanel.llm.pii import (
    PII_KINDS,
    BootstrapConfig,
    detect_pii,
    select_trusted_patterns,
)
from listpanel.llm.tables import read_table
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import assert_extra_columns_preserved, documents


def digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    luhn_terms = (
        sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits(value)))
    )
    return 12 <= len(digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_rules_match_reference_regexes_on_edge_case_texts(spark):
    rng = random.Random(3)
    fragments = [
        *"0129.. -+@()_𠮷\n",
        "a",
        "256",
        "1.2.3.4",
        "x@y.z",
        "+1 555 010",
        "4242 " * 4,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1 " * 50_000,
        "x@y" + ".z" * 20_000,
        "𠮷 9.9.9.9" * 2_000,
    ]
    docs = documents(spark, [(None, text) for text in texts + texts[:3]])
    result = detect_pii(docs, bootstrap=BootstrapConfig(iterations=0))
    rows = result.select("text", "spans").collect()
    assert len(rows) == len(texts) + 3
    for text, spans in rows:
        assert [span[:3] for span in spans] == reference_spans(text)
    assert_extra_columns_preserved(result)


def test_bootstrapping_discovers_new_identifiers_and_contexts_from_seeds(
    spark, tiny_cells
):
    texts = [f"please ring {'ab'[n % 2]} on +1 555 010 {1000 + n}." for n in range(40)]
    texts += [f"ring a on 030/55501{n:02}" for n in range(15)]
    texts += [f"Fax: 030/55501{n:02}" for n in range(15)]
    texts += [f"patient no. PX-{n}-77" for n in range(12)]
    unseen = [
        "𠮷 fax 040/1234567!",
        "Patient no PX-555-1",
        "sold 12345678 units",
        "ring a on time",
    ]
    seeds = make_df(
        spark, "kind STRING, value STRING", [("id", f"PX-{n}-77") for n in range(12)]
    )
    docs = documents(spark, enumerate(unseen + texts))
    spans_by_id = dict(detect_pii(docs, seeds).select("doc_id", "spans").collect())
    assert spans_by_id[0] == [("likely_phone", 6, 17, True)]
    assert spans_by_id[1] == [("likely_id", 11, 19, True)]
    assert spans_by_id[2] == spans_by_id[3] == []
    assert spans_by_id[4] == [("phone", 17, 32, False)]


def test_bootstrapping_from_api_key_seeds_propagates_through_five_contexts(spark):
    secrets_by_step = [[f"ghp_{n:024}" for n in range(14)]]
    secrets_by_step += [
        [f"pw{step}-{n:03}" for n in range(20)] for step in range(4)
    ] + [["last-1"]]
    secrets_by_step[0] += [f"AKIA{n:016}" for n in range(5)] + ["a1" * 16]
    contexts = ["token", "password", "passphrase", "login", "credential"]
    texts = [
        f"{context} = {value}"
        for step, context in enumerate(contexts)
        for value in secrets_by_step[step] + secrets_by_step[step + 1]
    ]
    docs = documents(spark, enumerate([*texts, "model = abc-123", "x" * 40]))
    spans_by_text = dict(detect_pii(docs).select("text", "spans").collect())
    assert spans_by_text["credential = last-1"] == [("likely_secret", 13, 19, True)]
    assert all(spans_by_text[text] for text in texts)
    assert spans_by_text["model = abc-123"] == spans_by_text["x" * 40] == []


def test_pattern_scores_match_reference_counts(spark):
    rng = random.Random(4)
    bootstrap = BootstrapConfig(min_confidence=0.5)
    labels = [(None, None), ("ip", 0.9), *[("phone", 1.0), ("phone", 0.85)] * 2]
    edges = [(f"p{rng.randrange(40)}", *rng.choice(labels)) for _ in range(400)]
    expected = []
    for pattern in {edge[0] for edge in edges}:
        support = Counter()
        for _, kind, confidence in filter(lambda edge: edge[0] == pattern, edges):
            support[kind] += confidence or bootstrap.unknown_weight
        kind = max(("phone", "ip"), key=lambda kind: support[kind])
        if (confidence := support[kind] / (support.total() + bootstrap.prior)) >= 0.5:
            expected.append((pattern, kind, confidence))
    assert 5 < len(expected) < 35
    labeled_edges = make_df(spark, "pattern STRING, kind STRING, trust DOUBLE", edges)
    assert_same_rows(select_trusted_patterns(labeled_edges, bootstrap), expected)


def test_empty_corpus(spark):
    assert detect_pii(documents(spark, [])).collect() == []


def test_query_returns_span_counts_hashes_and_listings(spark, small_data):
    expected = []
    for doc_id, text in collect_rows(
        read_table(spark, small_data, "documents"), "doc_id", "text"
    ):
        spans = reference_spans(text)
        listing = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        expected.append(
            (doc_id, *counts, hashlib.sha256(listing.encode()).hexdigest(), listing)
        )
    actual = [
        (
            *fields,
            ",".join(span for span in spans.split(",") if "likely_secret" not in span),
        )
        for *fields, spans in collect_rows(queries.pii_spans(spark, small_data))
    ]
    assert_same_rows(actual, expected)
