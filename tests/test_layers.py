"""Test delta-based table updates against an in-memory reference."""

from __future__ import annotations

import math
import random

import pytest

from listpanel import expire
from listpanel.sources import layers
from tests.building import make_df
from tests.comparing import assert_same_rows, plan_of

ROW_SCHEMA = "version INT, ent_num LONG"


@pytest.mark.parametrize("listed", [0, 10_000])
def test_minor_and_major_compaction_preserve_upserts_and_deletes(
    spark, store, monkeypatch, listed
):
    monkeypatch.setattr(layers, "MAX_DELTAS", 2)
    monkeypatch.setattr(layers, "_MAX_LISTED", listed)
    rng, rows, delta_counts = random.Random(6), [(0, n) for n in range(30)], []
    draft = store.draft()
    draft.replace_entities("rows", make_df(spark, ROW_SCHEMA, rows))
    for version, size in enumerate([4, 4, 4, 30], 1):
        changed_keys = rng.sample(range(27 - size, 33), size)
        new_rows = [(version, n) for n in changed_keys[: size // 2] for _ in range(2)]
        entities = layers.EntityKeys.of(
            make_df(spark, "ent_num LONG", zip([*changed_keys, None]))
        )
        draft.replace_entities("rows", make_df(spark, ROW_SCHEMA, new_rows), entities)
        release = draft.publish()
        expire(spark, store.root, keep=1)
        rows = [row for row in rows if row[1] not in changed_keys] + new_rows
        assert_same_rows(release.read("rows"), rows)
        assert_same_rows(release.read_entities("rows", entities), new_rows)
        delta_counts.append(len(store.path("rows").names()) // 2)
        draft = store.draft()
    assert delta_counts == [1, 2, 1, 0]


def test_repeated_appends_keep_folder_count_bounded(spark, store, monkeypatch):
    monkeypatch.setattr(layers, "MAX_DELTAS", 2)
    draft = store.draft()
    for ent_num in range(7):
        draft.append_parts("log", make_df(spark, ROW_SCHEMA, [(0, ent_num)]), "version")
    assert len(draft.folders("log")) <= 3
    assert_same_rows(
        draft.publish().read("log", ["0"]), [(0, ent_num) for ent_num in range(7)]
    )


def test_small_key_lookup_pushes_down_filter_without_shuffle(spark, store):
    draft = store.draft()
    entities = layers.EntityKeys.of(make_df(spark, ROW_SCHEMA, [(1, 7), (1, 8)]))
    draft.replace_entities(
        "rows", make_df(spark, ROW_SCHEMA, [(0, n) for n in range(30)])
    )
    draft.replace_entities("rows", make_df(spark, ROW_SCHEMA, [(1, 7)]), entities)
    plan = plan_of(draft.read_entities("rows", entities))
    assert plan.count("In(ent_num, [7,8])") >= 2 and "hashpartitioning" not in plan


def test_compaction_write_amplification_is_logarithmic():
    sizes = [10**6]
    rows_rewritten = 0
    num_batches = 5_000
    for _ in range(num_batches):
        sizes.append(1_000)
        if (start := layers.find_compaction_start(sizes)) is not None:
            sizes[start:] = [sum(sizes[start:])]
            rows_rewritten += sizes[-1]
        assert len(sizes) <= math.log2(num_batches) + 1
    assert rows_rewritten < 1_000 * num_batches * math.log2(num_batches)
