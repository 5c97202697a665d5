"""Test detection of texts that share a bucket against exact bucket counts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from listpanel.llm import linking
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("block_members", [100, 50_000])
def test_keeps_shared_buckets_and_drops_singletons(spark, monkeypatch, block_members):
    monkeypatch.setattr(linking, "_BLOCK_MEMBERS", block_members)
    rng = random.Random(3)
    buckets = [rng.randrange(-(2**63), 2**63) for _ in range(3_000)]
    buckets += rng.choices(buckets[:100], k=200) + [-(2**63), -1, 0, 2**63 - 1] * 2
    rng.shuffle(buckets)
    members = [(bucket, node) for node, bucket in enumerate(buckets)]
    sizes = Counter(buckets)
    members_df = spark.createDataFrame(members, "bucket long, node long")
    expected = [(bucket, node) for bucket, node in members if sizes[bucket] > 1]
    assert_same_rows(
        linking._filter_singleton_buckets(members_df, len(members)), expected
    )


def test_buckets_differing_only_in_low_bits_are_not_merged(spark):
    rows = [(1, [5, None]), (2, [6, 7]), (3, [8, 5]), (4, [None, None])]
    signatures = spark.createDataFrame(rows, "node long, bands array<long>")
    assert_same_rows(linking._neighbourhoods(signatures, 2), [(3, 1, False)])
