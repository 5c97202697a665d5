"""Test normalising the history into record tables and denormalising it again."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from listpanel import ListPanelError, MissingState
from listpanel.jobs.normal_form import save_normal_form, read_normal_form
from listpanel.operators import normalisation
from listpanel.schemas import ALIASES, HISTORY_COLUMNS
from tests.building import parse_date, table
from tests.comparing import assert_same_rows, collect_rows

JAN = parse_date("2024-01-31")
FEB = parse_date("2024-02-29")
MAR = parse_date("2024-03-31")


@pytest.fixture
def history(spark):
    fanout_rows = [
        {
            "sdn_name": "ACME",
            "add_num": 1,
            "country": country,
            "alt_name": alias,
            **dates,
        }
        for country, dates in [("A", {"removal_date": FEB}), ("B", {"rep_date": FEB})]
        for alias in ("X", "", "X")
    ]
    edge_case_rows = [
        {"sdn_name": "ACME", "add_num": 1, "country": "A", "removal_date": MAR},
        {"sdn_name": "ACME", "program_cat": "NSDN", "remarks_cont": "more"},
        {"ent_num": 2, "address": "a,", "locality": "b"},
        {"ent_num": 2, "address": "a", "locality": ",b"},
        {"ent_num": 3},
    ]
    defaults = {"ent_num": 1, "program_cat": "SDN", "rep_date": JAN, "add_date": JAN}
    df = table(
        spark, HISTORY_COLUMNS, [defaults | row for row in fanout_rows + edge_case_rows]
    )
    return df.withColumn("own.note", lit("checked"))


def test_normal_form_deduplicates_records_and_round_trips(store, history, tiny_cells):
    normal_form = read_normal_form(save_normal_form(store, history))
    text_expr = "coalesce(sdn_name, country, address, alt_name, remarks_cont)"
    assert_same_rows(
        normal_form.all_records().selectExpr(
            "feed", text_expr, "program_cat", *normalisation.RECORD_STAT_COLUMNS
        ),
        [
            ("entities", "ACME", "SDN", JAN, None, 7),
            ("entities", "ACME", "NSDN", JAN, None, 1),
            ("addresses", "A", "SDN", JAN, MAR, 4),
            ("addresses", "B", "SDN", FEB, None, 3),
            ("addresses", "a,", "SDN", JAN, None, 1),
            ("addresses", "a", "SDN", JAN, None, 1),
            ("aliases", "X", "SDN", JAN, None, 4),
            ("aliases", "", "SDN", JAN, None, 2),
            ("comments", "more", "NSDN", JAN, None, 1),
        ],
    )
    alias_columns = set(normal_form.records.aliases.columns) & set(HISTORY_COLUMNS)
    assert alias_columns == {*ALIASES.columns, "program_cat"}
    assert normal_form.flatten().dtypes == history.dtypes
    assert_same_rows(normal_form.flatten(), collect_rows(history))


def test_failed_round_trip_check_prevents_publishing(store, history, monkeypatch):
    monkeypatch.setattr(
        normalisation, "_digest", lambda _: lit(b"one key for everything")
    )
    with pytest.raises(ListPanelError, match="rows differ"):
        save_normal_form(store, history)
    with pytest.raises(MissingState):
        store.current()


def test_empty_history_produces_no_records(store, history):
    assert_same_rows(
        read_normal_form(save_normal_form(store, history.limit(0))).all_records(), []
    )
