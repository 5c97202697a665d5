"""Test fuzzy line deduplication against an all-pairs comparison."""

from __future__ import annotations

import random
import re

from pyspark.sql.functions import col, explode

from listpanel.llm import line_dedup
from listpanel.llm.columns import document_key
from listpanel.llm.line_dedup import LineSimilarity, dedup_lines
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    replace_random_words,
    reference_component_ids,
    random_words,
)


def shingles(line: str) -> set[str]:
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def make_near_duplicate_lines(rng: random.Random, group_sizes: list[int]) -> list[str]:
    """Generate lines by editing earlier ones, so many pairs are near the similarity threshold."""
    lines = []
    for size in group_sizes:
        variants = [random_words(rng, rng.randint(20, 50), "abcdeé𠮷")]
        for _ in range(size - 1):
            variants.append(
                replace_random_words(rng, rng.choice(variants), rng.randrange(4))
            )
        lines += map(" ".join, variants)
    return rng.sample(lines, len(lines))


def test_keeps_first_line_of_each_component(spark, tiny_cells):
    lines = make_near_duplicate_lines(
        random.Random(5), [80, 20, 5, 3, 2, 2, 1, 1, 1, 1]
    )
    component_ids = reference_component_ids([shingles(line) for line in lines])
    docs, expected = [], []
    for start in range(0, len(lines), 4):
        retained_lines = [
            lines[n] for n in range(start, start + 4) if component_ids[n] == n
        ]
        docs.append((start, "\n".join(lines[start : start + 4])))
        expected.append((start, "\n".join(retained_lines), 4, 4 - len(retained_lines)))
    result = dedup_lines(documents(spark, docs))
    assert_same_rows(result.select("doc_id", "text", "n_lines", "n_removed"), expected)


def test_shingle_hashes_are_independent_of_line_character_width(spark):
    bmp_text = (
        "\ufeffmarks of \ufffe byte order, é and 漢字 are characters like any other"
    )
    lines = [bmp_text, f"{bmp_text}😀", f"𠮷{bmp_text}", "short", "short😀", "😀" * 9]
    docs = documents(spark, list(enumerate(lines)))
    hashes = dict(
        docs.select("doc_id", LineSimilarity().prepare(col("text"))).collect()
    )
    for n, line in enumerate(lines):
        overlaps = [len(set(hashes[n]) & set(hashes[m])) for m in range(len(lines))]
        assert overlaps == [len(shingles(line) & shingles(other)) for other in lines]
    removed = dedup_lines(docs).filter("n_removed > 0")
    assert_same_rows(removed.select("doc_id"), [(1,), (2,)])


def test_signatures_use_few_grouping_keys_and_preserve_line_positions(spark, capsys):
    lines = [" ".join(random_words(random.Random(size), size)) for size in (1, 200)]
    docs = documents(spark, [(7, "\n\n".join(lines)), (9, lines[1])])
    distinct = line_dedup._get_distinct_lines(
        docs.select(document_key().alias("key"), "text")
    )
    signatures = line_dedup._compute_signatures(distinct, LineSimilarity())
    signatures.explain()
    plan = capsys.readouterr().out
    grouping_keys = re.findall(r"HashAggregate\(keys=\[(.*?)\], functions", plan)
    assert max(key_list.count("#") for key_list in grouping_keys) == 3
    assert plan.count("Exchange hashpartitioning") == 1
    assert_same_rows(signatures.select("doc_id", "line"), [(7, 0), (7, 2)])


def test_batched_shingle_hashes_match_unbatched(spark):
    letters = "abcdéfghijklmnopqrstuvwxyz漢字0123456789"
    lines = [
        prefix + letters[:size]
        for prefix in ("", "😀")
        for size in range(1, len(letters) + 1)
    ]
    docs = documents(spark, list(enumerate(lines)))
    distinct = line_dedup._get_distinct_lines(
        docs.select(document_key().alias("key"), "text")
    )
    batched = line_dedup._hash_shingles(distinct, LineSimilarity())
    unbatched = docs.select(
        "doc_id", explode(LineSimilarity().prepare(col("text")))
    ).collect()
    assert len(unbatched) == sum(len(shingles(line)) for line in lines)
    assert set(batched.select("doc_id", "shingle").collect()) == set(unbatched)
    assert (
        batched.filter(col("text") == letters).select("offset").distinct().count() == 4
    )


def test_edge_case_rows(spark):
    long_text = " ".join(random_words(random.Random(7), 20_000))
    cases = [
        (1, None, None, 0, 0),
        (2, "", "", 0, 0),
        (3, "a\n\n a \n\t\nb\n", "a\n\n\t\nb\n", 6, 1),
        (4, "twice\nb", "twice", 2, 1),
        (4, "twice\nb", "twice", 2, 1),
        (4, "same id", "same id", 1, 0),
        (5, long_text, long_text, 1, 0),
        (6, f"{long_text} and more", "", 1, 1),
        (None, "a\nno id", "no id", 2, 1),
    ]
    result = dedup_lines(documents(spark, [case[:2] for case in cases]))
    expected = [(doc_id, *rest) for doc_id, _, *rest in cases]
    assert_same_rows(result.select("doc_id", "text", "n_lines", "n_removed"), expected)
    assert_extra_columns_preserved(result)


def test_deduplicates_lines_with_invalid_utf8(spark):
    malformed = "string(concat(binary('deliberately broken '), X'FFC3', binary(repeat('!', id))))"
    docs = spark.range(2).selectExpr("id AS doc_id", f"{malformed} AS text")
    assert_same_rows(dedup_lines(docs).select("doc_id", "n_removed"), [(0, 0), (1, 1)])


def test_empty_corpus(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
