"""Test that batch jobs produce the same tables when resumed, rerun or run out of order."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from listpanel import (
    Calendar,
    DataFolder,
    Delivery,
    DeliveryRefused,
    MissingState,
    Store,
    adopt_history,
    backfill,
    expire,
    saved_history,
    saved_panel,
)
from listpanel.jobs import archive
from listpanel.jobs.backfill import merge_run
from listpanel.jobs.master import MASTER, upsert_master
from listpanel.jobs.state import first_load
from listpanel.plans.definitions import get_sql_definition
from listpanel.schemas import ENTITIES
from tests.building import (
    RUN_DATE,
    parse_date,
    make_feeds,
    write_delivery,
    write_listing_delivery,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, run_sql

LATER_RUN_DATE = parse_date("2024-02-29")


def test_backfill_resumes_after_last_saved_run(spark, store, unruly_data):
    data = DataFolder(spark, unruly_data)
    adopt_history(store, data.history_path, panel=False)
    backfill(store, data.feeds(), data.runs[:3], panel=False)
    release = backfill(store, data.feeds(), data.runs, panel=False)
    assert_matches_sql(
        saved_history(release), unruly_data, get_sql_definition("history_backfill")
    )
    assert (
        backfill(store, data.feeds(), data.runs, panel=False).number == release.number
    )


def test_skipped_low_volume_runs_are_recorded_across_releases(spark, store, small_data):
    data = DataFolder(spark, small_data)
    adopt_history(store, data.history_path, panel=False)
    release = backfill(
        store, data.feeds(), data.runs, min_share=0.8, runs_per_release=4
    )
    assert_matches_sql(
        saved_panel(release), small_data, get_sql_definition("guarded_backfill")
    )
    low_volume_query = f"""SELECT DISTINCT run_date::VARCHAR FROM ({get_sql_definition("feed_volume_check")})
        WHERE suspect AND feed IN ('entities', 'addresses') ORDER BY 1"""
    expected = [run_date for (run_date,) in run_sql(small_data, low_volume_query)[1]]
    assert expected and release.facts["held_back"] == expected


def test_per_run_releases_match_monthly_merges_and_reuse_unchanged_rows(
    spark, store, tmp_path
):
    # Synthetic entities: 0-49 are in every run, 50 is removed, 51 is added then removed,
    # and 52 is added in the last run.
    extra_entities = {
        parse_date("2023-12-31"): [50],
        RUN_DATE: [50],
        LATER_RUN_DATE: [51],
        parse_date("2024-03-31"): [52],
    }
    rows = [
        {
            "ent_num": n,
            "sdn_name": "X",
            "add_num": n,
            "country": "A",
            "run_date": run_date,
        }
        for run_date, entity_ids in extra_entities.items()
        for n in [*range(50), *entity_ids]
    ]
    feeds = make_feeds(spark, entities=rows, addresses=rows)
    runs = Calendar(extra_entities)
    monthly_store = Store(spark, str(tmp_path / "monthly"))
    adopt_history(
        store,
        first_load(monthly_store, feeds, runs.dates[0], panel=False).folder("history"),
    )
    backfill(store, feeds, runs[1:], runs_per_release=1)
    for run_date in runs.dates[1:]:
        expected = merge_run(monthly_store, feeds, run_date)
        for read_table in (saved_history, saved_panel):
            assert_same_rows(
                read_table(store.release(expected.number)),
                collect_rows(read_table(expected)),
            )

    def count_stored_rows() -> int:
        files = Path(store.root, "history").rglob("*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    assert count_stored_rows() == 53 + 2
    expire(spark, store.root, keep=1)
    assert count_stored_rows() == saved_history(store.current()).count() == 53


def test_merge_requires_saved_history(spark, store):
    with pytest.raises(MissingState):
        merge_run(store, make_feeds(spark), RUN_DATE)


def test_master_upsert_is_idempotent_and_order_independent(spark, store, unruly_data):
    data = DataFolder(spark, unruly_data)
    for runs in (data.runs[5:], data.runs[:2], data.runs[1:6]):
        master_df = upsert_master(store, data.clean(ENTITIES), runs).read(MASTER)
    assert_matches_sql(
        master_df, unruly_data, get_sql_definition("entity_master_upsert")
    )


def test_reloaded_delivery_overwrites_only_its_run_date(spark, store, tmp_path):
    assert not archive.read_loaded_feeds(store)[1]
    delivery_dir = write_listing_delivery(tmp_path / "a", {1: "Arcadia"})
    archive.load_delivery(store, Delivery(spark, delivery_dir, RUN_DATE))
    archive.load_delivery(store, Delivery(spark, delivery_dir, LATER_RUN_DATE))
    archive.load_delivery(
        store,
        Delivery(spark, write_delivery(tmp_path / "b", {"sdn.csv": b"2,B"}), RUN_DATE),
    )
    # The malformed record is synthetic test data.
    malformed_dir = write_delivery(tmp_path / "c", {"add.csv": b"1,x"})
    with pytest.raises(DeliveryRefused):
        archive.load_delivery(store, Delivery(spark, malformed_dir, RUN_DATE))
    feeds, runs = archive.read_loaded_feeds(store)
    assert runs.dates == (RUN_DATE, LATER_RUN_DATE)
    assert_same_rows(
        feeds.entities.select("run_date", "ent_num"),
        [(RUN_DATE, 2), (LATER_RUN_DATE, 1)],
    )
    assert_same_rows(
        feeds.addresses.select("run_date", "add_num"), [(LATER_RUN_DATE, 10)]
    )


def test_overwriting_one_snapshot_preserves_others(spark, store):
    def make_feeds_with_name(name):
        rows = [
            {"ent_num": 1, "sdn_name": name, "run_date": run_date}
            for run_date in (RUN_DATE, LATER_RUN_DATE)
        ]
        return make_feeds(spark, entities=rows)

    archive.archive_snapshots(store, make_feeds_with_name("OLD"))
    release = archive.archive_snapshots(
        store, make_feeds_with_name("NEW"), Calendar([LATER_RUN_DATE])
    )
    snapshots_df = archive.read_snapshots(release).select("rep_date", "sdn_name")
    assert_same_rows(snapshots_df, [(RUN_DATE, "OLD"), (LATER_RUN_DATE, "NEW")])
    assert_same_rows(
        archive.read_snapshots(release, RUN_DATE).select("sdn_name"), [("OLD",)]
    )
