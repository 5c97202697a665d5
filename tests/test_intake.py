"""Tests for automated ingestion. All deliveries, including the malformed ones, are synthetic."""

from __future__ import annotations

import pytest

from listpanel import (
    MissingState,
    Publication,
    intake,
    intake_log,
    saved_history,
    saved_panel,
)
from listpanel.jobs import state
from listpanel.schemas import HISTORY_COLUMNS
from listpanel.sources import csv_tables
from tests.building import parse_date, write_delivery, write_listing_delivery, table
from tests.comparing import assert_same_rows

JAN, FEB, MAR, APR = map(
    parse_date, ["2024-01-31", "2024-02-29", "2024-03-31", "2024-04-30"]
)


@pytest.fixture
def january(spark, store):
    """Return a store where entities 1 and 2 are open and entity 9 is open only in a duplicate row."""
    common_fields = {
        "address": "Street",
        "locality": "Town",
        "country": "Arcadia",
        "program_cat": "SDN",
    }
    rows = [
        {
            "ent_num": n,
            "sdn_name": f"NAME {n}",
            "add_num": 10 * n,
            "removal_date": removal_date,
        }
        for n, removal_date in [(1, None), (2, None), (9, None), (9, JAN)]
    ]
    rows = [{**row, **common_fields, "rep_date": JAN, "add_date": JAN} for row in rows]
    store.save(state.HISTORY, table(spark, HISTORY_COLUMNS, rows))
    return store


def stop(*_):
    raise InterruptedError


def test_logs_each_delivery_once_regardless_of_outcome(spark, january, tmp_path):
    landing_dir = tmp_path / "landing"
    write_listing_delivery(landing_dir / "2024-01-15", {1: "Arcadia"})
    write_delivery(
        landing_dir / str(FEB),
        {"sdn.csv": b"1,A\r\nx,B\r\n", "alt.csv": None, "add.csv": b""},
    )
    entities_csv = b"1,RENAMED\n3,NAME 3\n\x1a"
    addresses_csv = b"1,10,,,Arcadia\r\n3,30,,,Dovia\r\n3,31,,,Dovia\r\n"
    write_delivery(
        landing_dir / str(MAR), {"sdn.csv": entities_csv, "add.csv": addresses_csv}
    )
    write_delivery(landing_dir / str(APR), {"sdn.csv": b"<p>Sorry, try again</p>"})
    release = intake(spark, str(landing_dir), january.root)
    assert_same_rows(
        intake_log(release),
        [
            (parse_date("2024-01-15"), "backdated", 0, 0, 2, 0, 0, 0, 4),
            (FEB, "missing_file", 2, 1, 1, 0, 0, 0, 4),
            (MAR, "merged", 0, 0, 5, 3, 1, 1, 6),
            (APR, "bad_record", 0, 1, 0, 0, 0, 0, 6),
        ],
    )
    assert saved_history(release).columns == list(HISTORY_COLUMNS)
    assert (
        saved_panel(release).filter("country = 'Dovia' AND additions = 1").first().date
        == MAR
    )
    previous_release = january.release(release.number - 1)
    assert all(
        release.folders(name) == previous_release.folders(name)
        for name in ("history", "panel_csv")
    )
    assert intake(spark, str(landing_dir), january.root).number == release.number


def test_retries_repaired_delivery_and_recovers_from_interruptions(
    spark, january, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    panel_path = tmp_path / "public" / "panel.csv"
    publication = Publication(str(tmp_path / "public" / "history"), str(panel_path))

    def run_intake(**options):
        return intake(spark, str(landing_dir), january.root, **options)

    write_delivery(landing_dir / str(FEB), {"add.csv": None})
    assert_same_rows(intake_log(run_intake()).select("outcome"), [("missing_file",)])
    write_listing_delivery(
        landing_dir / str(FEB), {1: "Arcadia", 2: "Arcadia", 3: "Dovia"}
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(csv_tables, "write_panel_csv", stop)
        run_intake()
    assert_same_rows(
        intake_log(january.current()).select("outcome"), [("missing_file",)]
    )
    assert_same_rows(
        intake_log(run_intake(keep=1)), [(FEB, "merged", 0, 0, 6, 1, 1, 0, 4)]
    )
    assert len(list(january.releases())) == len(january.path("history").names()) == 1

    run_intake(publication=publication)
    panel_path.unlink()
    run_intake(publication=publication)
    assert "Dovia,2024-02-29" in panel_path.read_text()
    monkeypatch.setattr(Publication, "publish", stop)
    run_intake(publication=publication)


def test_empty_landing_dir_logs_nothing_and_missing_state_raises(
    spark, january, tmp_path
):
    assert_same_rows(
        intake_log(intake(spark, str(tmp_path / "landing"), january.root)), []
    )
    with pytest.raises(MissingState):
        intake(spark, str(tmp_path / "landing"), str(tmp_path / "mistyped"))
