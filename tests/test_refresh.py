"""Test the month-end refresh: initial load, rejected deliveries, recovery and idempotency."""

from __future__ import annotations

import shutil

import pytest

from listpanel import (
    DataFolder,
    Delivery,
    DeliveryRefused,
    MissingState,
    StateConflict,
    Store,
    adopt_history,
    refresh,
    saved_history,
    saved_panel,
)
from listpanel.jobs import state
from listpanel.plans import deliveries
from listpanel.plans.definitions import get_sql_definition
from listpanel.sources import csv_tables
from tests.building import parse_date, write_delivery, write_listing_delivery
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows

JAN = parse_date("2024-01-31")
FEB = parse_date("2024-02-29")
JANUARY_LEVELS = [("Arcadia", JAN, 2)]
FEBRUARY_LEVELS = [
    *JANUARY_LEVELS,
    ("Arcadia", FEB, 1),
    ("Dovia", JAN, 0),
    ("Dovia", FEB, 1),
]


def read_levels(store):
    return saved_panel(store.current()).select("country", "date", "levels")


@pytest.fixture(scope="module")
def january(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("january")
    feed_dir = write_listing_delivery(folder / "feeds", {1: "Arcadia", 2: "Arcadia"})
    refresh(spark, feed_dir, str(folder / "state"), JAN, first_load=True)
    return folder / "state"


@pytest.fixture
def store(spark, january, tmp_path):
    return Store(spark, str(shutil.copytree(january, tmp_path / "state")))


@pytest.fixture
def february(tmp_path):
    return write_listing_delivery(tmp_path / "february", {1: "Arcadia", 3: "Dovia"})


def test_new_history_requires_first_load_flag(spark, february, tmp_path):
    with pytest.raises(MissingState):
        refresh(spark, february, str(tmp_path / "mistyped"), FEB)


def test_adopt_history_does_not_overwrite_existing_history(store):
    with pytest.raises(StateConflict):
        adopt_history(store, store.current().folder(state.HISTORY))


def test_rejected_deliveries_leave_state_unchanged(spark, store, february, tmp_path):
    # The error page is synthetic.
    corrupt_dir = write_delivery(
        tmp_path / "damaged", {"sdn.csv": b"<p>Sorry, try again</p>"}
    )
    with pytest.raises(DeliveryRefused, match="bad_ent_num"):
        refresh(spark, corrupt_dir, store.root, FEB)
    with pytest.raises(DeliveryRefused, match="already reaches 2024-01-31"):
        refresh(spark, february, store.root, parse_date("2024-01-30"))
    assert store.current().number == 1
    assert_same_rows(read_levels(store), JANUARY_LEVELS)


def test_interrupted_refresh_resumes_from_saved_history(
    spark, store, february, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(csv_tables, "write_panel_csv", interrupt)
        refresh(spark, february, store.root, FEB)
    assert_same_rows(read_levels(store), JANUARY_LEVELS)
    assert saved_history(store.current()).count() == 2

    monkeypatch.setattr(Delivery, "read", interrupt)
    release = refresh(spark, february, store.root, FEB)
    assert_same_rows(read_levels(store), FEBRUARY_LEVELS)
    published_df = csv_tables.read_history_csv(spark, release.folder(state.HISTORY_CSV))
    assert_same_rows(published_df, collect_rows(saved_history(release)))
    assert refresh(spark, february, store.root, FEB).number == release.number == 2


def test_refresh_is_idempotent_for_duplicate_deliveries(
    spark, store, february, tmp_path
):
    first = refresh(spark, february, store.root, FEB)
    second = refresh(
        spark, str(shutil.copytree(february, tmp_path / "again")), store.root, FEB
    )
    assert_same_rows(saved_history(second), collect_rows(saved_history(first)))
    assert_same_rows(read_levels(store), FEBRUARY_LEVELS)


def test_prior_panel_is_kept_when_all_deliveries_are_rejected(
    spark, small_data, tmp_path
):
    data = DataFolder(spark, small_data)
    incomplete_df = data.records().filter("file_name != 'alt.csv'")
    incomplete_df.write.parquet(str(tmp_path / "feed_records.parquet"))
    data.history().write.parquet(str(tmp_path / "prior_history.parquet"))
    panel = deliveries.monthly_refresh(spark, str(tmp_path))
    assert_matches_sql(panel, small_data, get_sql_definition("country_panel"))
    assert_same_rows(
        deliveries.refresh_restart(spark, str(tmp_path)), collect_rows(data.history())
    )
    assert collect_rows(deliveries.snapshot_from_files(spark, str(tmp_path))) == []
