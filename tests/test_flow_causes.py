"""Test the breakdown of panel additions and removals by cause against hand-computed results."""

from __future__ import annotations

from listpanel.operators.flow_causes import compute_flow_causes
from tests.building import parse_date, make_df
from tests.comparing import assert_same_rows

JAN = parse_date("2024-01-31")
FEB = parse_date("2024-02-29")
MAR = parse_date("2024-03-31")
HISTORY_SCHEMA = (
    "ent_num LONG, country STRING, add_date DATE, rep_date DATE, removal_date DATE"
)
MERGED_COUNTRY = "West Bank and Gaza"


def test_counts_flows_by_cause(spark):
    rows = [
        *[(1, "West Bank", MAR, MAR, None)] * 2,
        (1, "Region: Gaza", MAR, MAR, None),
        (2, "undetermined", JAN, JAN, None),
        (2, "West Bank", FEB, FEB, MAR),
        (3, "West Bank", JAN, JAN, FEB),
        (3, "Region: Gaza", JAN, JAN, FEB),
        (3, MERGED_COUNTRY, MAR, MAR, None),
        (4, "West Bank", JAN, JAN, MAR),
        (4, "Region: Gaza", JAN, JAN, None),
        (5, "West Bank", parse_date("2024-02-01"), FEB, parse_date("2024-03-01")),
    ]
    assert_same_rows(
        compute_flow_causes(make_df(spark, HISTORY_SCHEMA, rows)),
        [
            (MERGED_COUNTRY, JAN, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
            (MERGED_COUNTRY, FEB, 1, 0, 1, 0, 0, 2, 1, 0, 0, 1),
            (MERGED_COUNTRY, MAR, 3, 1, 0, 1, 1, 2, 0, 1, 1, 0),
        ],
    )


def test_empty_history_returns_no_rows(spark):
    assert_same_rows(compute_flow_causes(make_df(spark, HISTORY_SCHEMA, [])), [])
