"""Test link detection within one pivot's neighbourhood against an all-pairs comparison."""

from __future__ import annotations

import itertools
import random
from fractions import Fraction

import pytest

from listpanel.llm import strays
from listpanel.operators.skew import CELL_ROWS_SETTING, HotKeys
from listpanel.session import settings
from tests.building import make_df
from tests.comparing import collect_rows

CONTRASTS_SCHEMA = "pivot LONG, node LONG, name LONG, size LONG, extra ARRAY<LONG>, missing ARRAY<LONG>"


def random_shingle_hashes(rng: random.Random, count: int) -> list[int]:
    return [rng.randrange(-(2**63), 2**63) for _ in range(count)]


def links(
    spark, pivot: set, shingle_sets: list[set], roots: dict[int, int]
) -> set[frozenset]:
    rows = [
        (7, n, n, len(s), [*s - pivot], [*pivot - s])
        for n, s in enumerate(shingle_sets)
    ]
    input_dfs = make_df(spark, CONTRASTS_SCHEMA, rows), make_df(
        spark, "name LONG, root LONG", roots.items()
    )
    missed_links = strays.find_missed_links(
        *input_dfs, HotKeys(["pivot"]), Fraction(4, 5)
    )
    return set(map(frozenset, collect_rows(missed_links)))


@pytest.mark.parametrize("cell_rows", [30, 100_000])
def test_finds_all_links_regardless_of_partitioning(spark, cell_rows):
    rng = random.Random(17)
    pivot = set(random_shingle_hashes(rng, 45))
    hash_pool = random_shingle_hashes(rng, 3_000)
    shingle_sets = [pivot]
    for _ in range(500):
        parent = sorted(rng.choice(shingle_sets))
        retained = rng.sample(parent, len(parent) - rng.randrange(7))
        shingle_sets.append({*retained, *rng.sample(hash_pool, rng.randrange(7))})
    roots = dict.fromkeys(range(1, 150), 0) | dict.fromkeys(range(151, 160), 150)
    expected = {
        frozenset({roots.get(i, i), roots.get(j, j)})
        for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2)
        if 5 * len(a & b) >= 4 * len(a | b) and roots.get(i, i) != roots.get(j, j)
    }
    with settings(spark, {CELL_ROWS_SETTING: str(cell_rows)}):
        assert (
            links(spark, pivot, shingle_sets, roots) == expected and len(expected) > 300
        )


def test_prunes_template_only_matches_but_links_near_duplicates(spark, monkeypatch):
    rng = random.Random(18)
    template = random_shingle_hashes(rng, 85)
    pivot, *shingle_sets = (
        {*template, *random_shingle_hashes(rng, 15)} for _ in range(5_001)
    )
    shingle_sets.append(shingle_sets[123] | set(random_shingle_hashes(rng, 20)))
    captured, original_grids = [], strays._grids
    monkeypatch.setattr(
        strays, "_grids", lambda df: captured.append(original_grids(df)) or captured[-1]
    )
    assert links(spark, pivot, shingle_sets, {}) == {frozenset({123, 5_000})}
    assert sum(entries for (entries,) in collect_rows(captured[0], "entries")) < 50
