"""Test history reports against hand-computed results for a synthetic history.

The panel has four dates, one of them mid-month. The levels are 2, 2, 1, 4 for country A;
0, 2, 2, 2 for the recoded labels, whose only removal is not on a panel date; and 0, 1, 1, 0 for
country ``a``.
"""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from listpanel.plans.catalog import QUERIES
from listpanel.schemas import (
    HISTORY_COLUMNS,
    INDICATOR_COLUMNS,
    PAIR_KEY,
    TRACKING_DATE_COLUMNS,
)
from tests.building import make_arrow_table, parse_date
from tests.comparing import Expected

JAN, FEB, JUNE, LAST = map(
    parse_date, ("2022-01-31", "2022-02-28", "2022-06-15", "2023-02-28")
)
MAR = parse_date("2022-03-31")
APR = parse_date("2022-04-30")
GAZA = "West Bank and Gaza"
NORTH = "Region: North"


def make_history_row(*values, **fields) -> dict:
    return dict(
        zip((*PAIR_KEY, *TRACKING_DATE_COLUMNS), values, strict=True),
        program_cat="SDN",
        **fields,
    )


HISTORY = [
    *[
        make_history_row(
            1, "A", JAN, None, JAN, sdn_name="B", program="P] [Q", add_num=1
        )
    ]
    * 2,
    make_history_row(1, "A", JUNE, None, JAN, sdn_name="Z", program="P] [Q", add_num=1),
    make_history_row(1, "A", JUNE, None, JAN, sdn_name="B", program="P] [Q", add_num=2),
    make_history_row(2, "A", JAN, JUNE, JAN, program="Q] [P", sdn_type="individual"),
    make_history_row(3, "West Bank", FEB, MAR, FEB, program="P"),
    make_history_row(3, "Palestinian", FEB, None, FEB, program="P"),
    make_history_row(4, NORTH, FEB, FEB, JUNE, program="R"),
    make_history_row(4, NORTH, FEB, FEB, FEB),
    make_history_row(5, "A", LAST, None, LAST, program="S"),
    make_history_row(6, "A", LAST, None, LAST, program="R"),
    make_history_row(7, "A", LAST, None, LAST),
    make_history_row(8, "a", FEB, LAST, FEB),
]
INDICATORS = [
    ("A", 2021, "East", 2_000_000, 4e9),
    ("A", 2023, None, None, 0.0),
    (GAZA, 2023, None, 1_000_000, 1e9),
]

EXPECTED = {
    "history_audit": Expected(
        (1, "A", "repeated_payload", 1),
        (1, "A", "not_month_end", 2),
        (2, "A", "not_month_end", 1),
        (4, NORTH, "several_add_dates", 1),
        (4, NORTH, "added_after_report", 1),
        (4, NORTH, "removed_too_early", 2),
        (4, NORTH, "not_month_end", 1),
    ),
    "country_label_audit": Expected(
        ("A", "A", "kept", 5, True, None),
        ("a", "a", "kept", 1, False, "A"),
        ("West Bank", GAZA, "recoded", 1, True, None),
        ("Palestinian", GAZA, "recoded", 1, True, None),
        (NORTH, None, "excluded", 1, False, None),
    ),
    "history_amendments": Expected(
        (1, "A", JUNE, 2, True, False, True, False, False, False)
    ),
    "list_as_of": Expected(
        (1, "A", JAN, JUNE, "B", "P] [Q", 2, 0),
        (3, "Palestinian", FEB, FEB, None, "P", 0, 0),
        (8, "a", FEB, FEB, None, None, 0, 0),
    ),
    "listing_lifetimes": Expected(
        (1, "A", JAN, None, "A", None),
        (2, "A", JAN, JUNE, "A", 135),
        (3, "West Bank", FEB, MAR, GAZA, 31),
        (3, "Palestinian", FEB, None, GAZA, None),
        where="ent_num <= 4",
    ),
    "panel_reconciliation": Expected(
        ("A", 4, 4, 4, 0, 0), (GAZA, 2, 1, 1, 0, 1), ("a", 0, 0, 0, 0, 0)
    ),
    "quarterly_panel": Expected(
        ("a", "2022Q1", 2, FEB, 1, 0.5, 1, 0, 1),
        ("a", "2022Q2", 1, JUNE, 1, 1.0, 0, 0, 0),
        ("a", "2023Q1", 1, LAST, 0, 0.0, 0, 1, -1),
        where="country = 'a'",
    ),
    "panel_with_indicators": Expected(
        ("A", JUNE, 1, 2021, 2_000_000, 4e9, 0.5, 0.25),
        ("A", LAST, 4, 2023, None, 0.0, None, None),
        (GAZA, JUNE, 2, None, None, None, None, None),
        (GAZA, LAST, 2, 2023, 1_000_000, 1e9, 2.0, 2.0),
        ("a", JUNE, 1, None, None, None, None, None),
        ("a", LAST, 0, None, None, None, None, None),
        where=f"date >= '{JUNE}'",
    ),
    "region_panel": Expected(
        (JAN, "East", 2, 1, 1.0),
        (FEB, "East", 2, 1, 0.5),
        (FEB, "unassigned", 2, 2, 0.5),
        (JUNE, "East", 1, 1, 1 / 3),
        (JUNE, "unassigned", 2, 2, 2 / 3),
        (LAST, "East", 4, 1, 0.8),
        (LAST, "unassigned", 1, 1, 0.2),
    ),
    "country_ranking": Expected(
        (JAN, "A", 1, 2, 1.0, None),
        (FEB, "A", 1, 2, 0.4, 1),
        (FEB, GAZA, 1, 2, 0.4, None),
        (FEB, "a", 3, 1, 0.2, None),
        (JUNE, GAZA, 1, 2, 0.5, 1),
        (JUNE, "A", 2, 1, 0.25, 1),
        (JUNE, "a", 2, 1, 0.25, 3),
        (LAST, "A", 1, 4, 2 / 3, 2),
        (LAST, GAZA, 2, 2, 1 / 3, 1),
    ),
    "panel_trends": Expected(
        ("A", FEB, 2, 0, 0, None, None),
        (GAZA, FEB, 2, 2, 0, None, None),
        ("a", FEB, 1, 1, 0, None, None),
        ("A", LAST, 4, 3, 1, 2, 1.0),
        (GAZA, LAST, 2, 0, 0, 2, 0.0),
        ("a", LAST, 0, 0, 1, 1, -1.0),
        where="month(date) = 2",
    ),
    "listing_waves": Expected(
        (GAZA, FEB, 2, None, False, "P"),
        ("a", FEB, 1, None, False, None),
        ("A", LAST, 3, 0.0, True, "R"),
    ),
    "calendar_panel": Expected(
        (GAZA, JAN, "2022Q1", "2022-01", 0, 0, 0, 0),
        (GAZA, FEB, "2022Q1", "2022-02", 2, 2, 0, 2),
        (GAZA, MAR, "2022Q1", "2022-03", 1, 0, 1, -1),
        (GAZA, APR, "2022Q2", "2022-04", 1, 0, 0, 0),
        where=f"country = '{GAZA}' AND date <= '{APR}'",
    ),
    "program_panel": Expected(
        ("P", JAN, 2, 0, 0, 0),
        ("P", FEB, 3, 1, 0, 1),
        ("P", JUNE, 2, 0, 1, -1),
        ("P", LAST, 2, 0, 0, 0),
        *(("R", date, 0, 0, 0, 0) for date in (JAN, FEB, JUNE)),
        ("R", LAST, 1, 1, 0, 1),
        where="program_code IN ('P', 'R')",
    ),
    "entity_month_panel": Expected(
        *((2, date, True, 1, 2, False, False) for date in (JAN, FEB)),
        (2, JUNE, False, 0, 0, False, True),
        (2, LAST, False, 0, 0, False, False),
        *((3, date, True, 1, 1, date == FEB, False) for date in (FEB, JUNE, LAST)),
        *((4, date, False, 0, 0, False, False) for date in (FEB, JUNE, LAST)),
        where="ent_num BETWEEN 2 AND 4",
    ),
    "entity_totals_cube": Expected(
        *(
            (JAN, list_name, entity_type, country, entity_count)
            for list_name in (None, "SDN")
            for entity_type, entity_count in [
                (None, 2),
                ("individual", 1),
                ("organisation", 1),
            ]
            for country in (None, "A")
        ),
        where=f"date = '{JAN}'",
    ),
    "program_combinations": Expected((["P", "Q"], 2, 1 / 3, 2.0)),
    "cohort_retention": Expected(
        *(("opening", age, 2, 2, 1.0) for age in (0, 4)),
        *(("opening", age, 2, 1, 0.5) for age in (5, 12, 13)),
        ("2022Q1", 0, 3, 3, 1.0),
        *(("2022Q1", age, 3, 2, 2 / 3) for age in (4, 5)),
        ("2022Q1", 12, 3, 1, 1 / 3),
        ("2023Q1", 0, 3, 3, 1.0),
        where="age_months IN (0, 4, 5) OR age_months >= 12",
    ),
    "listing_survival": Expected(
        (GAZA, 31, 2, 1, 0.5),
        ("a", 365, 1, 1, 0.0),
        (None, 31, 3, 1, 2 / 3),
        (None, 365, 2, 1, 1 / 3),
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("history")
    indicators = [dict(zip(INDICATOR_COLUMNS, row)) for row in INDICATORS]
    pq.write_table(
        make_arrow_table(HISTORY_COLUMNS, HISTORY), folder / "prior_history.parquet"
    )
    pq.write_table(
        make_arrow_table(INDICATOR_COLUMNS, indicators),
        folder / "country_years.parquet",
    )
    return str(folder)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, data_dir, name):
    EXPECTED[name].check(QUERIES[name](spark, data_dir))
