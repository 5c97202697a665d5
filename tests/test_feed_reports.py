"""Test feed reports against hand-computed results for three synthetic downloads.

Entity 1 is in every run, has a duplicate row, and ends up on both lists. Entity 2 is removed and
relisted unchanged. Vessel 3 changes country and then reverts. Entities 4, 5 and 6 appear once, and
each lacks a panel country for a different reason.
"""

from __future__ import annotations

import datetime

import pyarrow.parquet as pq
import pytest

from listpanel.plans.catalog import QUERIES
from listpanel.schemas import ARRIVAL_COLUMNS, FEEDS, HISTORY_COLUMNS
from tests.building import make_feed_rows, make_arrow_table, parse_date
from tests.comparing import Expected

NOV = parse_date("2023-11-30")
DEC = parse_date("2023-12-31")
JAN = parse_date("2024-01-31")
FEB = parse_date("2024-02-29")
MAR = parse_date("2024-03-31")
GAZA = "West Bank and Gaza"
NORTH = "Region: North"


def rows(ent_num: int | None, *runs: datetime.date, **fields) -> list[dict]:
    return [{"ent_num": ent_num, "run_date": run_date, **fields} for run_date in runs]


ONE = {"program": "P] [Q", "remarks": "DOB 1970; Linked To: TW"}
SHIP = {"sdn_name": "SHIP", "sdn_type": "vessel"}
FEED_ROWS = {
    "entities": [
        *rows(1, JAN, FEB, sdn_name="ONE", **ONE),
        *rows(1, FEB, sdn_name="ONE", title="N/A", **ONE),
        *rows(1, MAR, sdn_name="One", **ONE),
        *rows(1, MAR, sdn_name="ONE LTD", program="R", program_cat="NSDN"),
        *rows(2, JAN, MAR, sdn_name="TWO"),
        *rows(3, JAN, vess_flag="X", grt="1,200", **SHIP),
        *rows(3, FEB, vess_flag="Y", grt="n/k", **SHIP),
        *rows(3, MAR, vess_flag="-0- ", grt="1,200", **SHIP),
        *rows(4, MAR, sdn_name="FOUR"),
        *rows(5, JAN, sdn_name="FIVE"),
        *rows(6, FEB, sdn_name="SIX"),
    ],
    "addresses": [
        *rows(1, JAN, FEB, MAR, add_num=10, address="1 Main St", country="A"),
        *rows(
            1,
            MAR,
            add_num=11,
            country="West Bank",
            landed_at=datetime.datetime(2024, 4, 2),
        ),
        *rows(1, MAR, add_num=12, country="Palestinian"),
        *rows(2, JAN, FEB, MAR, add_num=20, address="1, MAIN st.", country="A"),
        *rows(3, JAN, MAR, add_num=30, address="1 Maín St", country="A"),
        *rows(3, FEB, add_num=30, country="B"),
        *rows(5, JAN, add_num=50, country=NORTH),
        *rows(6, FEB, add_num=60, country="NA"),
        *rows(None, JAN, add_num=99, country="A"),
    ],
    "aliases": [
        *rows(1, MAR, alt_num=100, alt_name="UNO"),
        *rows(1, MAR, alt_num=101, alt_name="-0- "),
        *rows(9, MAR, alt_num=900),
    ],
    "comments": [
        *rows(1, MAR, remarks_cont="O; dob x."),
        *rows(1, MAR, remarks_cont="O."),
        *rows(8, MAR, remarks_cont="y"),
        *rows(9, MAR, remarks_cont="x"),
    ],
}
PRIOR_HISTORY = [{"ent_num": 7, "country": "A", "rep_date": NOV, "add_date": NOV}]

EXPECTED = {
    "pair_changes": Expected(
        (FEB, 2, "A", "removed", 0, 1),
        (FEB, 3, "A", "removed", 0, 1),
        (FEB, 3, "B", "added", 1, 0),
        (FEB, 5, NORTH, "removed", 0, 1),
        (MAR, 1, "A", "amended", 4, 1),
        (MAR, 1, "West Bank", "added", 4, 0),
        (MAR, 1, "Palestinian", "added", 4, 0),
        (MAR, 2, "A", "added", 1, 0),
        (MAR, 3, "A", "added", 1, 0),
        (MAR, 3, "B", "removed", 0, 1),
    ),
    "listing_spells": Expected(
        (1, "A", 1, JAN, MAR, 3, None, True),
        *((n, "A", 1, JAN, JAN, 1, FEB, True) for n in (2, 3)),
        *((n, "A", 2, MAR, MAR, 1, None, False) for n in (2, 3)),
        (3, "B", 1, FEB, FEB, 1, MAR, False),
        where="country IN ('A', 'B')",
    ),
    "relistings": Expected((2, "A", MAR, FEB, 31, False), (3, "A", MAR, FEB, 31, True)),
    "country_moves": Expected(("A", "B", 1, 1, FEB, FEB), ("B", "A", 1, 1, MAR, MAR)),
    "entity_master_upsert": Expected(
        (1, "One", "SDN", JAN, MAR, True),
        (2, "TWO", "SDN", JAN, MAR, True),
        (6, "SIX", "SDN", FEB, FEB, False),
        where="ent_num IN (1, 2, 6)",
        columns="ent_num sdn_name program_cat first_run last_run is_listed",
    ),
    "entity_profiles": Expected(
        (1, "One", None, ["NSDN", "SDN"], ["P", "Q", "R"], ["A", GAZA], ["UNO"], 3),
        (2, "TWO", None, ["SDN"], [], ["A"], [], 1),
        (3, "SHIP", "vessel", ["SDN"], [], ["A"], [], 1),
        (4, "FOUR", None, ["SDN"], [], [], [], 0),
    ),
    "entity_versions": Expected(
        (1, 1, JAN, MAR, "ONE"),
        (1, 2, MAR, None, "One"),
        (2, 1, JAN, FEB, "TWO"),
        (2, 2, MAR, None, "TWO"),
        where="ent_num <= 2",
        columns="ent_num version_no valid_from valid_to sdn_name",
    ),
    "entity_field_changes": Expected(
        (1, MAR, "sdn_name", "ONE", "One"),
        (3, FEB, "grt", "1,200", "n/k"),
        (3, FEB, "vess_flag", "X", "Y"),
        (3, MAR, "grt", "n/k", "1,200"),
        (3, MAR, "vess_flag", "Y", "-0- "),
    ),
    "list_transfers": Expected((1, MAR, "SDN", "both", "One")),
    "vessel_fleets": Expected(
        (JAN, "X", 1, 1, 1200, 0), (FEB, "Y", 1, 0, 0, 1), (MAR, None, 1, 1, 1200, 0)
    ),
    "feed_volume_check": Expected(
        (JAN, "SDN", "entities", 4, None, False),
        (FEB, "SDN", "entities", 3, 4, True),
        (JAN, "SDN", "addresses", 5, None, False),
        (FEB, "SDN", "addresses", 4, 5, False),
        (JAN, "SDN", "aliases", 0, None, False),
        (FEB, "SDN", "aliases", 0, 0, False),
        where=f"program_cat = 'SDN' AND feed != 'comments' AND run_date < '{MAR}'",
    ),
    "feed_orphans": Expected(
        ("addresses", JAN, "SDN", None, 1, False),
        ("addresses", FEB, "SDN", 2, 1, False),
        ("aliases", MAR, "SDN", 9, 1, True),
        ("comments", MAR, "SDN", 8, 1, False),
        ("comments", MAR, "SDN", 9, 1, True),
    ),
    "feed_key_repeats": Expected(
        ("entities", FEB, "SDN", 1, 2, 1), ("comments", MAR, "SDN", 1, 2, 2)
    ),
    "feed_column_profile": Expected(
        ("entities", FEB, "title", 4, 3, 1, 0, 1, 3),
        ("entities", FEB, "vess_flag", 4, 3, 0, 0, 1, 1),
        ("entities", MAR, "title", 5, 5, 0, 0, 0, None),
        ("entities", MAR, "vess_flag", 5, 4, 0, 1, 1, 4),
        where=f"column_name IN ('title', 'vess_flag') AND run_date > '{JAN}'",
    ),
    "snapshot_fanout": Expected(
        (MAR, "SDN", 1, 1, 1, 3, 2, 2, 12),
        (MAR, "NSDN", 1, 2, 1, 0, 0, 0, 1),
        (MAR, "SDN", 2, 3, 1, 1, 0, 0, 1),
        (MAR, "SDN", 3, 4, 1, 1, 0, 0, 1),
        (MAR, "SDN", 4, 5, 1, 0, 0, 0, 1),
        where=f"run_date = '{MAR}'",
    ),
    "uncounted_entities": Expected(
        (JAN, 5, "FIVE", "excluded_country"),
        (FEB, 6, "SIX", "no_country"),
        (MAR, 4, "FOUR", "no_address"),
    ),
    "arrival_delays": Expected(
        (JAN, 0, 4, 0), (FEB, 0, 2, 0), (MAR, 0, 4, 1), (MAR, 2, 1, 0)
    ),
    "remark_items": Expected(
        (1, 1, "DOB", "1970"), (1, 2, "Linked To:", "TWO"), (1, 3, "other", "dob x")
    ),
    "shared_addresses": Expected(("1 main st", "", "a", 2, 2, 1)),
    "address_networks": Expected((1, 1, 2), (2, 1, 2), (3, 3, 1), (4, 4, 1)),
    "observed_panel": Expected(
        ("A", JAN, "2024Q1", "2024-01", 3, 0, 0, 0),
        ("A", FEB, "2024Q1", "2024-02", 1, 0, 2, -2),
        ("A", MAR, "2024Q1", "2024-03", 3, 2, 0, 2),
        (GAZA, JAN, "2024Q1", "2024-01", 0, 0, 0, 0),
        (GAZA, FEB, "2024Q1", "2024-02", 0, 0, 0, 0),
        (GAZA, MAR, "2024Q1", "2024-03", 1, 1, 0, 1),
        where="country != 'B'",
    ),
    "country_co_listing": Expected((MAR, "A", GAZA, 1, 1 / 3)),
    "removal_backdating": Expected(
        (7, "A", JAN, DEC, 1, 31, False),
        (2, "A", FEB, FEB, 1, 0, True),
        (3, "A", FEB, FEB, 1, 0, True),
        (5, NORTH, FEB, FEB, 1, 0, True),
        (3, "B", MAR, MAR, 1, 0, True),
    ),
    "false_removals": Expected((2, "A", FEB, MAR)),
    "panel_vintages": Expected(
        *((vintage, "A", NOV, 1, 0, 0, 0, 0) for vintage in (JAN, FEB, MAR)),
        (JAN, "A", JAN, 4, 3, 0, 3, None),
        (FEB, "A", JAN, 4, 3, 0, 3, 0),
        (FEB, "A", FEB, 2, 0, 2, -2, None),
        (MAR, "A", JAN, 5, 4, 0, 4, 1),
        (MAR, "A", FEB, 3, 0, 2, -2, 1),
        (MAR, "A", MAR, 3, 0, 0, 0, None),
        where="country = 'A'",
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("downloads")
    pq.write_table(
        make_arrow_table(HISTORY_COLUMNS, PRIOR_HISTORY),
        folder / "prior_history.parquet",
    )
    for feed in FEEDS:
        table = make_arrow_table(
            (*feed.columns, *ARRIVAL_COLUMNS), make_feed_rows(FEED_ROWS[feed.name])
        )
        pq.write_table(table, folder / f"feed_{feed.name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, data_dir, name):
    EXPECTED[name].check(QUERIES[name](spark, data_dir))
