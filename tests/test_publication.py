"""Test replacing the published history and panel at their fixed output paths."""

from __future__ import annotations

import re
from pathlib import Path

import pandas as pd
import pytest

from listpanel import DeliveryRefused, Publication, StateConflict, refresh
from listpanel.jobs import state
from listpanel.schemas import HISTORY_COLUMNS
from listpanel.sources import csv_tables
from listpanel.sources.paths import SharedPath
from tests.building import RUN_DATE, write_listing_delivery, table
from tests.comparing import assert_same_rows, plan_of

PANEL_HEADER = "Country,Date,yrqtr,yrmon,levels,additions,removals,change"


@pytest.fixture
def public(tmp_path) -> Path:
    return tmp_path / "public"


@pytest.fixture
def publication(public) -> Publication:
    return Publication(str(public / "history"), str(public / "panel.csv"))


@pytest.fixture
def listing(spark, store):
    """Return a factory that saves a release with one entity per given fictional country."""

    def save_release(*countries: str):
        dates = {"rep_date": RUN_DATE, "add_date": RUN_DATE}
        rows = [
            {"ent_num": n, "country": name, **dates} for n, name in enumerate(countries)
        ]
        store.save(state.HISTORY, table(spark, HISTORY_COLUMNS, rows))
        return store.current()

    return save_release


def read_folder_contents(folder: Path) -> dict[Path, bytes | None]:
    return {
        path: path.read_bytes() if path.is_file() else None
        for path in folder.rglob("*")
    }


def test_publish_replaces_all_previous_output_files(
    spark, listing, publication, public, monkeypatch
):
    monkeypatch.setattr(csv_tables, "RECORDS_PER_FILE", 1)
    publication.publish(listing("Old", "Older", "Oldest", "Oldest"))
    old_files = set((public / "history").glob("*.csv"))
    assert publication.publish(listing("b", 'C, "D"\nE', "A")) == []

    new_files = set((public / "history").glob("*.csv"))
    assert len(new_files) == 3 and not new_files & old_files
    assert {path.name for path in public.iterdir()} <= {
        "history",
        "panel.csv",
        ".panel.csv.crc",
    }
    assert sorted(pd.concat(map(pd.read_csv, new_files))["Ent_num"]) == [0, 1, 2]
    row_suffix = ",2024-01-31,2024Q1,2024-01,1,0,0,0"
    panel_rows = [
        PANEL_HEADER,
        f"A{row_suffix}",
        f'"C, ""D""\nE"{row_suffix}',
        f"b{row_suffix}",
    ]
    assert (public / "panel.csv").read_text() == "\n".join([*panel_rows, ""])
    records = publication.records(spark)
    assert_same_rows(
        records.where("dataset = 'panel'").drop("dataset"), enumerate(panel_rows)
    )
    history = records.where("dataset = 'history'")
    assert_same_rows(history.select("record_no"), zip([0, None, None, None]))


def test_header_requires_no_extra_scan_even_for_empty_output(
    spark, listing, publication
):
    publication.publish(listing())
    records = publication.records(spark)
    # Each scan reads a disjoint set of lines: two scans for the history and three for the panel.
    assert len(re.findall(r"ReadSchema: .*value:string", plan_of(records))) == 2 + 3
    assert_same_rows(
        records.select("dataset", "record_no"), [("history", 0), ("panel", 0)]
    )


def test_refresh_gets_report_dates_without_scanning_history(spark, store, tmp_path):
    landing_dir = write_listing_delivery(tmp_path / "landed", {1: "Arcadia"})
    release = refresh(spark, landing_dir, store.root, RUN_DATE, first_load=True)
    assert state.read_report_dates(release).inputFiles() == []
    with pytest.raises(DeliveryRefused, match=f"already reaches {RUN_DATE}"):
        refresh(spark, landing_dir, store.root, RUN_DATE.replace(day=1))


@pytest.mark.parametrize("failing", ["panel write", "last rename"])
def test_failed_publish_leaves_previous_output_unchanged(
    listing, publication, public, monkeypatch, failing
):
    write_csv = csv_tables.write_csv
    move_to = SharedPath.move_to

    def write_and_fail(df, path, **options):
        write_csv(df, path, **options)
        if ".panel.csv.staged" in path:
            raise InterruptedError

    def move_or_fail(source, target):
        if source.name.startswith("part-") and target.name == "panel.csv":
            raise InterruptedError
        move_to(source, target)

    publication.publish(listing("Old"))
    original_contents = read_folder_contents(public)
    release = listing("New")
    if failing == "panel write":
        monkeypatch.setattr(csv_tables, "write_csv", write_and_fail)
    else:
        monkeypatch.setattr(SharedPath, "move_to", move_or_fail)
    with pytest.raises(InterruptedError):
        publication.publish(release)
    assert read_folder_contents(public) == original_contents


def test_publish_backs_up_unmanaged_files(listing, publication, public):
    public.mkdir()
    (public / "panel.csv").write_text("from an earlier program")
    (backup_uri,) = publication.publish(listing())
    assert (
        Path(backup_uri.removeprefix("file:")).read_text() == "from an earlier program"
    )
    assert (public / "panel.csv").read_text() == PANEL_HEADER + "\n"

    (public / "history" / "by_hand.csv").write_text("added later")
    (backup_uri,) = publication.publish(listing("A"))
    assert (
        Path(backup_uri.removeprefix("file:"), "by_hand.csv").read_text()
        == "added later"
    )


def test_publish_rejects_non_dataset_or_nested_paths(listing, publication, public):
    (public / "history" / "photos").mkdir(parents=True)
    with pytest.raises(StateConflict, match="other than a data set"):
        publication.publish(release := listing("A"))
    with pytest.raises(ValueError, match="separate paths"):
        Publication(str(public / "both"), str(public / "both" / "panel.csv")).publish(
            release
        )
