"""Tests that streaming results are independent of batch boundaries, arrival order and restarts."""

from __future__ import annotations

import datetime
import re
import shutil
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from listpanel import DataFolder, adopt_history, saved_history, saved_panel
from listpanel.jobs import state
from listpanel.plans.definitions import get_sql_definition
from listpanel.schemas import (
    ADDRESSES,
    ARRIVAL_COLUMNS,
    ENTITIES,
    FEEDS,
    HISTORY_COLUMNS,
)
from listpanel.session import settings
from listpanel.sources.store import Draft
from listpanel.streaming import addresses, alerts, entity_addresses, readiness, refresh
from listpanel.streaming.runtime import KEEP_RELEASES_CONF
from tests.building import RUN_DATE, make_feed_rows, make_arrow_table
from tests.comparing import assert_matches_sql, assert_same_rows, plan_of

# Each cutoff splits a run whose rows land a day apart, and precedes late rows from other runs.
BATCH_CUTOFFS = (datetime.datetime(2023, 10, 13, 20), datetime.datetime(2024, 1, 31, 5))

JOBS = {
    "stream_address_ingest": (
        lambda data, store: addresses.start_ingest(data.stream(ADDRESSES), store),
        addresses.ADDRESS_RECORDS_TABLE,
    ),
    "stream_new_listings": (
        lambda data, store: addresses.start_new_listings(
            data.stream(ADDRESSES), data.history(), store
        ),
        addresses.NEW_LISTINGS_TABLE,
    ),
    "stream_monthly_counts": (
        lambda data, store: addresses.start_monthly_counts(
            data.stream(ADDRESSES), store
        ),
        addresses.MONTHLY_COUNTS_TABLE,
    ),
    "stream_delisting_alerts": (
        lambda data, store: alerts.start_alerts(data.stream(ENTITIES), store),
        alerts.ALERTS_TABLE,
    ),
    "stream_run_readiness": (
        lambda data, store: readiness.start_readiness(data.streams(), store),
        readiness.RUN_STATUS,
    ),
}


@pytest.fixture
def deliver(spark, unruly_data, tmp_path):
    """Return a function that adds batch 0, 1 or 2 of each feed to the stream source directory."""
    source_dir = tmp_path / "arriving"
    source_dir.mkdir()
    shutil.copy(Path(unruly_data, "prior_history.parquet"), source_dir)
    bounds = [
        datetime.datetime(2000, 1, 1),
        *BATCH_CUTOFFS,
        datetime.datetime(2100, 1, 1),
    ]

    def write_batch(n: int) -> DataFolder:
        in_batch = (pc.field("landed_at") >= bounds[n]) & (
            pc.field("landed_at") < bounds[n + 1]
        )
        for name in (f"feed_{feed.name}.parquet" for feed in FEEDS):
            (source_dir / name).mkdir(exist_ok=True)
            table = pq.read_table(Path(unruly_data, name)).filter(in_batch)
            pq.write_table(table, source_dir / name / f"{n}.parquet")
        return DataFolder(spark, str(source_dir))

    return write_batch


def run_and_stop_before_commit(start_query, monkeypatch):
    """Fail a query after it publishes its tables but before Spark commits the batch."""
    original_publish = Draft.publish

    def publish_and_fail(draft, **metadata):
        original_publish(draft, **metadata)
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by"
    ):
        patch.setattr(Draft, "publish", publish_and_fail)
        start_query().awaitTermination()


@pytest.mark.parametrize("name", JOBS)
def test_handles_out_of_order_and_replayed_batches(
    store, deliver, unruly_data, monkeypatch, name
):
    start_query, table = JOBS[name]
    start_query(deliver(2), store).awaitTermination()
    run_and_stop_before_commit(lambda: start_query(deliver(0), store), monkeypatch)
    start_query(deliver(1), store).awaitTermination()
    assert store.current().number == 3
    assert_matches_sql(
        store.current().read(table), unruly_data, get_sql_definition(name)
    )


def test_partial_runs_do_not_affect_final_result(
    store, deliver, unruly_data, monkeypatch
):
    def start_query(batch_index):
        return refresh.start_refresh(deliver(batch_index).streams(), store)

    adopt_history(store, f"{unruly_data}/prior_history.parquet", panel=False)
    run_and_stop_before_commit(lambda: start_query(0), monkeypatch)
    start_query(1).awaitTermination()
    start_query(2).awaitTermination()
    release = store.current()
    assert len(release.facts["settled"]) > 1
    assert_matches_sql(
        saved_history(release), unruly_data, get_sql_definition("history_backfill")
    )
    assert_matches_sql(
        saved_panel(release), unruly_data, get_sql_definition("stream_refresh")
    )


def test_join_loses_no_rows_with_out_of_order_batches_and_restarts(
    store, deliver, unruly_data, tiny_cells, monkeypatch
):
    def start_query(batch_index):
        data = deliver(batch_index)
        return entity_addresses.start_join(
            data.stream(ENTITIES), data.stream(ADDRESSES), store
        )

    start_query(2).awaitTermination()
    run_and_stop_before_commit(lambda: start_query(0), monkeypatch)
    start_query(1).awaitTermination()
    expected_sql = get_sql_definition("stream_entity_addresses")
    assert_matches_sql(
        entity_addresses.read_joined_rows(store), unruly_data, expected_sql
    )


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that writes a single-run batch of synthetic entities, one address each."""
    pq.write_table(
        make_arrow_table(HISTORY_COLUMNS, []), tmp_path / "prior_history.parquet"
    )

    def write_entities(*ent_nums: int) -> DataFolder:
        rows = [
            {"ent_num": n, "sdn_name": "X", "add_num": n, "country": "A"}
            for n in ent_nums
        ]
        for feed in FEEDS:
            feed_dir = tmp_path / f"feed_{feed.name}.parquet"
            feed_dir.mkdir(exist_ok=True)
            feed_rows = make_feed_rows(rows if feed in (ENTITIES, ADDRESSES) else [])
            path = feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet"
            pq.write_table(
                make_arrow_table((*feed.columns, *ARRIVAL_COLUMNS), feed_rows), path
            )
        return DataFolder(spark, str(tmp_path))

    return write_entities


def count_latest_release_rows(store) -> int:
    """Count the rows in all Parquet files written by the latest release."""
    files = Path(store.root).glob(f"*/{store.current().number:08d}-*/**/*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)


def test_late_entities_are_written_incrementally_and_duplicates_skipped(
    spark, store, arrive
):
    adopt_history(store, arrive(*range(50_000)).history_path, panel=False)
    row_counts = []
    for ent_nums in [(), range(1_000), range(49_990, 51_000)]:
        refresh.start_refresh(arrive(*ent_nums).streams(), store).awaitTermination()
        row_counts.append(count_latest_release_rows(store))
    # Each late entity writes two ingested rows, a history row and a key. The panel counts add two
    # more rows.
    assert row_counts[1:] == [0, 4 * 1_000 + 2]
    history_df = saved_history(store.current()).select("ent_num", "add_date")
    assert_same_rows(history_df, [(n, RUN_DATE) for n in range(51_000)])
    assert_same_rows(saved_panel(store.current()).select("levels"), [(51_000,)])


def test_only_one_table_has_a_row_per_record_and_run(
    spark, store, tmp_path, monkeypatch
):
    # Each synthetic entity appears twice in each of ten runs.
    rows = [
        {
            "ent_num": n,
            "sdn_name": "X",
            "add_num": n,
            "country": "A",
            "run_date": run_date,
        }
        for run_date in (RUN_DATE.replace(day=day) for day in range(1, 11))
        for n in range(100)
    ]
    pq.write_table(
        make_arrow_table(HISTORY_COLUMNS, []), tmp_path / "prior_history.parquet"
    )
    for feed in FEEDS:
        feed_rows = make_feed_rows(rows * 2 if feed in (ENTITIES, ADDRESSES) else [])
        feed_path = tmp_path / f"feed_{feed.name}.parquet"
        pq.write_table(
            make_arrow_table((*feed.columns, *ARRIVAL_COLUMNS), feed_rows), feed_path
        )
    original_write = DataFrameWriter.parquet
    row_counts = []

    def write_and_count(writer, path):
        original_write(writer, path)
        files = Path(path.removeprefix("file:")).rglob("*.parquet")
        row_counts.append(sum(pq.read_metadata(file).num_rows for file in files))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    data = DataFolder(spark, str(tmp_path))
    adopt_history(store, data.history_path, panel=False)
    refresh.start_refresh(data.streams(), store).awaitTermination()
    assert [count for count in row_counts if count > 2 * 100] == [2 * len(rows)]
    history_df = saved_history(store.current()).select(
        "ent_num", "add_date", "removal_date"
    )
    assert_same_rows(
        history_df, [(n, RUN_DATE.replace(day=1), None) for n in range(100)]
    )


def test_merge_prunes_partitions_by_feed(spark, store, unruly_data, monkeypatch):
    original_merge = state.merge_feeds
    scanned_feeds = []

    def capture_filters_and_merge(history, feeds, runs):
        for plan in map(plan_of, feeds):
            scanned_feeds.extend(
                re.findall(r"PartitionFilters: .*feed#\d+ = (\w+)", plan)
            )
        return original_merge(history, feeds, runs)

    monkeypatch.setattr(state, "merge_feeds", capture_filters_and_merge)
    data = DataFolder(spark, unruly_data)
    adopt_history(store, data.history_path, panel=False)
    refresh.start_refresh(data.streams(), store).awaitTermination()
    assert scanned_feeds == [feed.name for feed in FEEDS]
    history_df = saved_history(store.current())
    assert_matches_sql(history_df, unruly_data, get_sql_definition("history_backfill"))


def test_initial_history_is_copied_only_when_late_rows_require_it(spark, store, arrive):
    prior_date = RUN_DATE.replace(day=1)
    initial_table = "history_through_0001-01-01"
    row = {"sdn_name": "X", "country": "A", "program_cat": "SDN"}
    dates = {"rep_date": prior_date, "add_date": prior_date}
    history_rows = [
        {"ent_num": n, "add_num": n, **row, **dates} for n in (1, 2, 2, 4, None)
    ]
    store.save(
        state.HISTORY,
        spark.createDataFrame(make_arrow_table(HISTORY_COLUMNS, history_rows)),
    )
    original_folders = store.current().folders(state.HISTORY)
    folders_by_batch = []
    for ent_nums in [(1, 1, None), (None,), (2,), (3,)]:
        with settings(spark, {KEEP_RELEASES_CONF: "1"}):
            refresh.start_refresh(arrive(*ent_nums).streams(), store).awaitTermination()
        folders_by_batch.append(store.current().folders(initial_table))
    assert folders_by_batch[:2] == [original_folders, original_folders]
    assert original_folders != folders_by_batch[2] == folders_by_batch[3]
    history_df = saved_history(store.current()).select(
        "ent_num", "add_date", "removal_date"
    )
    expected = [
        (1, prior_date, None),
        (2, prior_date, None),
        (3, RUN_DATE, None),
        (4, prior_date, RUN_DATE),
    ]
    assert_same_rows(history_df, expected)


def test_deltas_for_scattered_late_rows_converge_to_monthly_batch_result(
    spark, store, unruly_data, tmp_path
):
    adopt_history(store, f"{unruly_data}/prior_history.parquet", panel=False)
    late_entities = [(2, 3, 4, 5, 6, 7), (1, 2, 8, 9)]

    def assign_batch(row_index: int, ent_num: int | None) -> int:
        return (
            row_index % 3
            if row_index % 3 and ent_num in late_entities[row_index % 3 - 1]
            else 0
        )

    for batch_index in range(3):
        for name in (f"feed_{feed.name}.parquet" for feed in FEEDS):
            table = pq.read_table(Path(unruly_data, name))
            in_batch = [
                assign_batch(*row) == batch_index
                for row in enumerate(table["ent_num"].to_pylist())
            ]
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                table.filter(in_batch), tmp_path / name / f"{batch_index}.parquet"
            )
        with settings(spark, {KEEP_RELEASES_CONF: "1"}):
            feeds = DataFolder(spark, str(tmp_path)).streams()
            refresh.start_refresh(feeds, store).awaitTermination()
    (release,) = store.releases()
    assert len(release.folders("history")) == 5
    assert_matches_sql(
        saved_history(release), unruly_data, get_sql_definition("history_backfill")
    )
    assert_matches_sql(
        saved_panel(release), unruly_data, get_sql_definition("stream_refresh")
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_new_listings", addresses.NEW_LISTINGS_TABLE),
        ("stream_delisting_alerts", "listed_runs"),
    ],
)
def test_rows_written_are_proportional_to_batch_size(store, arrive, name, table):
    start_query, _ = JOBS[name]
    start_query(arrive(*range(50_000)), store).awaitTermination()
    start_query(arrive(*range(50_000, 51_000)), store).awaitTermination()
    assert count_latest_release_rows(store) <= 3 * 1_000
    assert store.current().read(table).count() == 51_000
