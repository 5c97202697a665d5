"""Test history merge rules against a worked example and a sequential Python reference merge."""

from __future__ import annotations

import calendar
import datetime
import random

import pytest
from pyspark.sql.functions import col

from listpanel import Calendar, CountryRules, build_panel, merge_snapshot
from listpanel.jobs.state import merge_feeds
from listpanel.operators.history import (
    apply_changes,
    deduplicate_payloads,
    removal_date,
)
from listpanel.schemas import HISTORY_COLUMNS, METRICS, TRACKING_DATE_COLUMNS
from listpanel.sources.tables import DataFolder
from tests.building import parse_date, make_feeds, make_df, table
from tests.comparing import assert_same_rows, collect_rows

RUNS = [
    parse_date(f"2024-{end}")
    for end in ("01-31", "02-29", "03-31", "04-30", "05-31", "06-30")
]
JAN, FEB, MAR, APR, MAY, JUN = RUNS
PAYLOAD = ("ent_num", "country", "address")
COLUMNS = (*PAYLOAD, *TRACKING_DATE_COLUMNS)

# One character per month: the (entity, country) pair's address, or a dot if the pair is absent.
TIMELINES = {
    (1, "Arcadia"): "aaaaaa",
    (2, "Arcadia"): "abbaaa",
    (3, "Arcadia"): ".a....",
    (4, "Borduria"): "aaa...",
    (5, "Carpania"): "a.aaaa",
    (6, "Dovia"): "a.bbbb",
    (7, "Elbonia"): "...a..",
    (8, "West Bank"): "aaaaaa",
    (8, "Region: Gaza"): "aaaaaa",
    (9, "-0-"): ".....a",
    (10, "Region: North"): "aaaaaa",
    (11, "undetermined"): "aaaaaa",
    (12, None): "aaaaaa",
}
EXPECTED_HISTORY = [
    (1, "Arcadia", "a", JAN, None, JAN),
    (2, "Arcadia", "a", JAN, None, JAN),
    (2, "Arcadia", "b", FEB, None, JAN),
    (3, "Arcadia", "a", FEB, MAR, FEB),
    (4, "Borduria", "a", JAN, FEB, JAN),
    (5, "Carpania", "a", JAN, FEB, JAN),
    (6, "Dovia", "a", JAN, FEB, JAN),
    (6, "Dovia", "b", MAR, None, JAN),
    (7, "Elbonia", "a", APR, MAY, APR),
    (8, "West Bank", "a", JAN, None, JAN),
    (8, "Region: Gaza", "a", JAN, None, JAN),
    (9, "-0-", "a", JUN, None, JUN),
    (10, "Region: North", "a", JAN, None, JAN),
    (11, "undetermined", "a", JAN, None, JAN),
]
# Each entry is levels/additions/removals/change. May is omitted because it has no new version.
EXPECTED_PANEL = {
    "Arcadia": "2/0/0/0 3/1/0/1 2/0/1/-1 2/0/0/0 2/0/0/0",
    "Borduria": "1/0/0/0 0/0/1/-1 0/0/0/0 0/0/0/0 0/0/0/0",
    "Carpania": "1/0/0/0 0/0/1/-1 0/0/0/0 0/0/0/0 0/0/0/0",
    "Dovia": "2/0/0/0 1/0/1/-1 1/0/0/0 1/0/0/0 1/0/0/0",
    "Elbonia": "0/0/0/0 0/0/0/0 0/0/0/0 1/1/0/1 1/0/0/0",
    "West Bank and Gaza": "2/0/0/0 2/0/0/0 2/0/0/0 2/0/0/0 2/0/0/0",
}


def make_table_from_tuples(spark, columns, rows):
    return table(spark, columns, [dict(zip(columns, row)) for row in rows])


def make_month_snapshot(spark, month: int):
    rows = [
        (*pair, timeline[month])
        for pair, timeline in TIMELINES.items()
        if timeline[month] != "."
    ]
    return make_table_from_tuples(spark, PAYLOAD, rows * 2)


def test_monthly_merges_produce_expected_history(spark):
    history_df = None
    for month, run_date in enumerate(RUNS):
        history_df = merge_snapshot(
            history_df, make_month_snapshot(spark, month), run_date
        )
    assert_same_rows(history_df.select(*COLUMNS), EXPECTED_HISTORY)


def test_merge_snapshot_is_idempotent(spark):
    merged_df = merge_snapshot(
        make_table_from_tuples(spark, COLUMNS, EXPECTED_HISTORY),
        make_month_snapshot(spark, 5),
        JUN,
    )
    assert_same_rows(merged_df.select(*COLUMNS), EXPECTED_HISTORY)


def test_builds_expected_panel_from_history(spark):
    dates = [JAN, FEB, MAR, APR, JUN]
    expected = [
        (
            country,
            date,
            f"2024Q{1 + (date > MAR)}",
            f"{date:%Y-%m}",
            *map(int, cell.split("/")),
        )
        for country, cells in EXPECTED_PANEL.items()
        for date, cell in zip(dates, cells.split())
    ]
    assert_same_rows(
        build_panel(make_table_from_tuples(spark, COLUMNS, EXPECTED_HISTORY)), expected
    )


def test_removal_on_first_date_does_not_affect_levels(spark):
    rows = [(1, "Arcadia", "a", JAN, JAN, JAN), (2, "-", "a", FEB, None, FEB)]
    panel_df = build_panel(make_table_from_tuples(spark, COLUMNS, rows)).select(
        "date", *METRICS
    )
    assert_same_rows(panel_df, [(JAN, 1, 0, 1, -1), (FEB, 1, 0, 0, 0)])


def test_panel_applies_custom_country_rules(spark):
    rules = CountryRules(
        {"Union": ("Arcadia", "Borduria")}, ("C", "D", "E", "Region"), ("-0-",)
    )
    panel_df = build_panel(
        make_table_from_tuples(spark, COLUMNS, EXPECTED_HISTORY), rules
    ).filter(col("date") == JAN)
    expected = [("Union", 3), ("West Bank", 1), ("undetermined", 1)]
    assert_same_rows(panel_df.select("country", "levels"), expected)


def test_compute_removal_date(spark):
    cases = [
        ("2024-01-31", "2024-01-31", None),
        ("2024-01-31", "2024-02-29", "2024-02-29"),
        ("2024-01-31", "2024-02-15", "2024-02-15"),
        ("2024-01-31", "2024-04-30", "2024-02-29"),
        ("2024-01-30", "2024-02-29", "2024-01-31"),
        ("2023-12-31", "2024-01-31", "2024-01-31"),
        ("2023-02-28", "2023-06-30", "2023-03-31"),
    ]
    expected = [tuple(text and parse_date(text) for text in case) for case in cases]
    dates_df = make_df(spark, "reported DATE, run DATE", expected)
    assert_same_rows(
        dates_df.select("*", removal_date(col("reported"), col("run"))), expected
    )


def test_payload_includes_columns_from_history_and_snapshot(spark):
    history_columns = ("ent_num", "country", "desk. note", *TRACKING_DATE_COLUMNS)
    history_rows = [(1, "A", None, JAN, None, JAN), (2, "A", "checked", JAN, None, JAN)]
    snapshot_df = make_table_from_tuples(
        spark, PAYLOAD, [(1, "A", None), (1, "A", "x"), (2, "A", None)]
    )
    merged_df = merge_snapshot(
        make_table_from_tuples(spark, history_columns, history_rows), snapshot_df, FEB
    )
    assert merged_df.columns == [
        "ent_num",
        "address",
        "country",
        *TRACKING_DATE_COLUMNS,
        "desk. note",
    ]
    expected = [
        (1, None, "A", JAN, None, JAN, None),
        (1, "x", "A", FEB, None, JAN, None),
        (2, None, "A", JAN, None, JAN, "checked"),
        (2, None, "A", FEB, None, JAN, None),
    ]
    assert_same_rows(merged_df, expected)


def reference_merge(
    history: list[tuple], snapshot: list[tuple], run_date: datetime.date
) -> list[tuple]:
    def dedup_sort_key(row):
        return row[5] is None, row[3], row[4] or datetime.date.max

    rows = history + [(*payload, run_date, None, None) for payload in snapshot]
    merged = {}
    for *payload, report_date, removal_date, _ in sorted(rows, key=dedup_sort_key):
        pair_rows = [row for row in rows if list(row[:2]) == payload[:2]]
        last_report_date = max(row[3] for row in pair_rows)
        if removal_date is None and last_report_date < run_date:
            next_day = last_report_date + datetime.timedelta(days=1)
            removal_date = min(
                run_date,
                next_day.replace(
                    day=calendar.monthrange(next_day.year, next_day.month)[1]
                ),
            )
        add_date = min((row[5] for row in pair_rows if row[5]), default=run_date)
        merged.setdefault(
            tuple(payload), (*payload, report_date, removal_date, add_date)
        )
    return list(merged.values())


@pytest.mark.parametrize("run_count", [3, 70])
def test_batch_merge_matches_sequential_merges(spark, run_count):
    rng = random.Random(run_count)

    def random_date(min_offset: int, max_offset: int) -> datetime.date:
        return JAN + datetime.timedelta(days=rng.randint(min_offset, max_offset))

    runs = Calendar(random_date(20 * n, 20 * n + 19) for n in range(run_count))
    pairs = [(entity, country) for entity in range(20) for country in "AB"]
    history_rows = [
        (
            *rng.choice(pairs),
            rng.choice("ab"),
            random_date(-200, 40),
            rng.choice([None, None, random_date(-200, 0)]),
            random_date(-300, 0),
        )
        for _ in range(80)
    ]
    expected = history_rows
    entities = []
    addresses = []
    for run_index, run_date in enumerate(runs.dates):
        listed_pairs = [
            pair for pair in pairs if rng.random() > (0.4 if pair[0] % 2 else 0.02)
        ]
        snapshot = [
            (*pair, rng.choice(["a", "a", "b", f"new {run_index // 9}"]))
            for pair in listed_pairs
        ]
        expected = reference_merge(expected, snapshot, run_date)
        entities += [
            {"ent_num": n, "sdn_name": "X", "run_date": run_date}
            for n, _ in listed_pairs
        ]
        addresses += [
            dict(zip(PAYLOAD, row), add_num=1, run_date=run_date) for row in snapshot
        ]

    common_fields = {"sdn_name": "X", "add_num": 1, "program_cat": "SDN"}
    history_df = table(
        spark,
        HISTORY_COLUMNS,
        [dict(zip(COLUMNS, row), **common_fields) for row in history_rows],
    )
    merge_result = merge_feeds(
        history_df, make_feeds(spark, entities=entities, addresses=addresses), runs
    )
    assert_same_rows(merge_result.history.select(*COLUMNS), expected)


def test_upserting_changes_matches_merged_history(spark, unruly_data):
    data = DataFolder(spark, unruly_data)
    merge_result = merge_feeds(data.history(), data.feeds(), data.runs[:1])
    upserted_df = apply_changes(
        deduplicate_payloads(data.history()), merge_result.changes
    )
    expected = collect_rows(merge_result.history)
    assert_same_rows(upserted_df, expected)
    assert_same_rows(apply_changes(upserted_df, merge_result.changes), expected)
