"""Test the edit-distance join against a brute-force comparison of all names."""

from __future__ import annotations

import itertools
import random
import re
import string

import pytest

from listpanel.functions.scripts import transliterate_to_latin
from listpanel.operators.names import fuzzy_match_names
from tests.building import make_df
from tests.comparing import assert_same_rows, plan_of, collect_rows

ALPHABET = "ab é𠮷"


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.fixture(scope="module")
def names():
    """Return synthetic names of varying lengths, each within three edits of a base string."""
    rng, variants = random.Random(5), set()
    for length in [1, 3, 7, 8, 9, 12, 15, 16, 17, 25, 40, 70]:
        base = "".join(rng.choices(ALPHABET, k=length))
        for _ in range(16):
            name = base
            for _ in range(rng.randrange(4)):
                pos = rng.choice([0, len(name), *[rng.randrange(len(name) + 1)] * 4])
                name = (
                    name[:pos]
                    + rng.choice(["", *ALPHABET])
                    + name[pos + rng.randrange(2) :]
                )
            variants.add(name)
    return sorted(variants)


def find_similar_pairs(pairs):
    candidates = [(a, b) for a, b in pairs if abs(len(a) - len(b)) <= 2]
    return [
        (a, b, distance)
        for a, b in candidates
        if (distance := edit_distance(a, b)) <= 2
    ]


def test_two_table_join_matches_brute_force(spark, names):
    left_df, right_df = (
        make_df(spark, "name STRING", zip(side)) for side in (names[::2] * 2, names)
    )
    assert_same_rows(
        fuzzy_match_names(left_df, right_df),
        find_similar_pairs(itertools.product(names[::2], names)),
    )


def test_refining_skewed_signatures_preserves_all_matches(spark, names, monkeypatch):
    monkeypatch.setattr("listpanel.operators.names._CROWDED", 1)
    df = make_df(spark, "name STRING", zip(names))
    assert_same_rows(
        fuzzy_match_names(df, df), find_similar_pairs(itertools.product(names, names))
    )


def test_self_join_returns_each_pair_once(spark, names):
    matches = collect_rows(fuzzy_match_names(make_df(spark, "name STRING", zip(names))))
    sorted_pairs = [(*sorted(pair), distance) for *pair, distance in matches]
    assert_same_rows(sorted_pairs, find_similar_pairs(itertools.combinations(names, 2)))


def test_pairs_sharing_only_a_suffix_are_not_shuffled(spark):
    # Synthetic company names, in groups of 60 that differ only in their first two blocks.
    rng = random.Random(3)

    def make_word(length: int) -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=length))

    companies = [
        f"{make_word(10)} {suffix}"
        for suffix in map(make_word, [29] * 10)
        for _ in range(60)
    ]
    matches_df = fuzzy_match_names(
        make_df(spark, "name STRING", zip([*companies, companies[0][1:]]))
    )
    assert list(map(tuple, matches_df.collect())) == [
        (companies[0], companies[0][1:], 1)
    ]
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([^)]+)", plan_of(matches_df)
    )
    # The index is shuffled once but appears in the plan for each of its three uses.
    assert 0 < sum(map(float, shuffle_row_counts)) < 200 * len(companies)


def test_self_join_with_refined_signatures_preserves_all_matches(
    spark, names, monkeypatch
):
    monkeypatch.setattr("listpanel.operators.names._CROWDED", 1)
    matches = collect_rows(fuzzy_match_names(make_df(spark, "name STRING", zip(names))))
    longest_first = sorted(names, key=lambda name: (len(name), name), reverse=True)
    assert_same_rows(
        matches, find_similar_pairs(itertools.combinations(longest_first, 2))
    )


def test_transliteration_normalises_spelling_variants(spark):
    spellings = ["ЩУКА-Жир, Ltd.", "Shchüka Zhír LTD", "Shchüka  zhir ltd"]
    result = make_df(spark, "name STRING", zip(spellings)).select(
        transliterate_to_latin("name")
    )
    assert collect_rows(result) == [("shchuka zhir ltd",)] * 3
