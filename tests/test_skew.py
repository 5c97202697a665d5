"""Tests that salting hot keys balances a skewed join without changing its result."""

from __future__ import annotations

import datetime
import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import desc, spark_partition_id

from listpanel import Calendar, build_snapshots
from listpanel.operators import skew
from listpanel.operators.snapshot import count_payloads
from listpanel.session import settings
from tests.building import RUN_DATE, make_feeds, make_df
from tests.comparing import assert_same_rows, collect_rows


def make_keyed_df(spark, value_column, counts_by_key):
    rows = [(key, n % 5) for key, count in counts_by_key.items() for n in range(count)]
    return make_df(spark, f"key INT, {value_column} INT", rows)


@given(st.lists(st.integers(1, 10**12), min_size=1, max_size=4), st.integers(1, 10**6))
def test_salt_counts_meet_target_cell_size_unless_capped(row_counts, target_rows):
    num_cells = math.prod(skew.compute_salt_counts(row_counts, target_rows))
    assert num_cells <= skew.MAX_CELLS_PER_KEY
    assert (
        num_cells == skew.MAX_CELLS_PER_KEY
        or math.prod(row_counts) <= num_cells * target_rows
    )


def test_only_large_side_is_salted():
    assert skew.compute_salt_counts([1, 1_000_000, 3], 100_000) == [1, 32, 1]


def test_skew_join_matches_plain_join(spark, tiny_cells):
    left = make_keyed_df(spark, "a", {1: 40, 2: 1, 3: 30, 4: 9, None: 9})
    right = make_keyed_df(spark, "b", {1: 25, 2: 30, 3: 1, 5: 9, None: 9})
    assert_same_rows(
        skew.skew_join(left, right, ["key"]), collect_rows(left.join(right, "key"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, tiny_cells, how):
    df = make_keyed_df(spark, "a", {1: 40, 2: 1, 3: 30, None: 9})
    lookup_df = make_keyed_df(spark, "b", {1: 2, 2: 1, 5: 1, None: 1})
    expected = collect_rows(df.join(lookup_df, "key", how))
    assert_same_rows(skew.lookup_join(df, lookup_df, ["key"], how), expected)


def test_hot_keys_beyond_broadcast_limit_are_still_joined(
    spark, tiny_cells, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    left, right = (
        make_keyed_df(spark, name, dict.fromkeys(range(6), 7)) for name in "ab"
    )
    assert skew.find_hot_keys(left, ["key"]).table.count() == 2
    assert_same_rows(
        skew.skew_join(left, right, ["key"]), collect_rows(left.join(right, "key"))
    )


def test_task_retry_assigns_same_salts_regardless_of_row_order(spark, tiny_cells):
    df = make_df(spark, "key INT, n INT", [(1, n) for n in range(200)]).coalesce(1)
    hot_keys = skew.find_hot_keys(df, ["key"])
    first_attempt = collect_rows(hot_keys.spread(df, "rows"))
    assert len({salt for *_, salt in first_attempt}) > 20
    assert_same_rows(
        hot_keys.spread(df.sortWithinPartitions(desc("n")), "rows"), first_attempt
    )


def test_skewed_entity_snapshot_rows_are_distributed_across_tasks(spark):
    feeds = make_feeds(
        spark,
        entities=[{"ent_num": 1, "sdn_name": "BANK"}],
        addresses=[{"ent_num": 1, "add_num": n} for n in range(4000)],
        aliases=[{"ent_num": 1, "alt_num": n} for n in range(50)],
    )
    shuffle_conf = {
        skew.CELL_ROWS_SETTING: "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, shuffle_conf):
        tasks_df = build_snapshots(feeds).select(spark_partition_id().alias("task"))
        partition_sizes = [
            size for _, size in collect_rows(tasks_df.groupBy("task").count())
        ]
    assert sum(partition_sizes) == 4000 * 50
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_skewed_entity_payload_counts_over_48_runs_are_distributed_across_tasks(spark):
    calendar = Calendar(RUN_DATE + datetime.timedelta(days=30 * n) for n in range(48))
    record = {"ent_num": 1, "sdn_name": "BANK", "country": "A"}
    rows = [{**record, "run_date": run_date} for run_date in calendar.dates]
    feeds = make_feeds(
        spark,
        entities=rows,
        addresses=[
            {**r, "add_num": n} for n in range(400) for r in rows[n % 20 : 28 + n // 20]
        ],
        aliases=[{**row, "alt_num": n} for n in range(20) for row in rows[n:]],
    )
    shuffle_conf = {
        skew.CELL_ROWS_SETTING: "100",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, shuffle_conf):
        tasks_df = count_payloads(feeds, calendar).select(
            spark_partition_id().alias("task")
        )
        partition_sizes = [
            size for _, size in collect_rows(tasks_df.groupBy("task").count())
        ]
    assert sum(partition_sizes) == 400 * 20
    assert max(partition_sizes) < sum(partition_sizes) / 4
