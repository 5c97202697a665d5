"""Tests that date bitsets behave like Python sets, including across word boundaries."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql.functions import col, expr

from listpanel import Calendar
from listpanel.functions.dates import min_date_struct
from listpanel.operators.presence import explode_spells
from tests.building import parse_date, make_df
from tests.comparing import assert_same_rows, collect_rows


def make_weekly_calendar(length: int) -> Calendar:
    return Calendar(
        parse_date("2020-01-01") + datetime.timedelta(weeks=n) for n in range(length)
    )


def make_sample_sets(spark, calendar):
    rng = random.Random(len(calendar))
    size = len(calendar)
    sets = [set(range(size)), {0}, {size - 1}]
    sets += [set(rng.sample(range(size), rng.randint(1, size))) for _ in range(12)]
    members = make_df(
        spark,
        "id INT, n INT",
        [(i, n) for i, positions in enumerate(sets) for n in positions],
    )
    return sets, members.groupBy("id").agg(
        calendar.only(col("n")).union_agg().alias("seen")
    )


@pytest.mark.parametrize("length", [1, 62, 63, 130])
def test_set_operations(spark, length):
    calendar = make_weekly_calendar(length)
    sets, df = make_sample_sets(spark, calendar)
    seen = calendar.unpack("seen")
    position = col("at")
    on_or_after = calendar.since(position)
    exprs = (
        seen.has(position),
        (seen & on_or_after).first(),
        (seen - on_or_after).last(),
        (seen | on_or_after).size(),
    )
    probes = df.withColumn("at", expr(f"explode(sequence(-1, {length}))"))
    result = probes.select("id", "at", *exprs)
    expected = [
        (
            i,
            n,
            n in positions,
            min((m for m in positions if m >= n), default=None),
            max((m for m in positions if m < n), default=None),
            len(positions | set(range(max(n, 0), length))),
        )
        for i, positions in enumerate(sets)
        for n in range(-1, length + 1)
    ]
    assert_same_rows(result, expected)


def test_spells_span_bitset_word_boundaries(spark):
    calendar = make_weekly_calendar(130)
    sets, df = make_sample_sets(spark, calendar)
    expected = []
    for i, positions in enumerate(sets):
        starts = sorted(n for n in positions if n - 1 not in positions)
        stops = sorted(n + 1 for n in positions if n + 1 not in positions)
        expected += [
            (i, spell_no, *spell)
            for spell_no, spell in enumerate(zip(starts, stops), start=1)
        ]
    assert_same_rows(
        explode_spells(df, calendar).select("id", "spell_no", "start", "stop"), expected
    )


@pytest.mark.parametrize("kept", [slice(0, 5), slice(0, 62), slice(1, 130, 2)])
def test_bitsets_from_smaller_calendar_are_remapped_by_date(spark, kept):
    calendar = make_weekly_calendar(130)
    sets, df = make_sample_sets(spark, calendar[kept])
    remapped = df.select(
        "id", calendar.take_over("seen", calendar[kept]).pack().alias("seen")
    )
    is_member = calendar.unpack("seen").has(col("position"))
    members = remapped.select("*", calendar.each()).filter(is_member)
    expected = [
        (i, range(130)[kept][n]) for i, positions in enumerate(sets) for n in positions
    ]
    assert_same_rows(members.select("id", "position"), expected)


def test_position_rounds_up_to_next_calendar_date(spark):
    days = [
        parse_date("2019-01-01"),
        parse_date("2020-01-01"),
        parse_date("2020-01-02"),
        parse_date("2021-01-01"),
        None,
    ]
    df = make_df(spark, "day DATE", [(value,) for value in days])
    assert collect_rows(df.select(make_weekly_calendar(3).position("day"))) == [
        (0,),
        (0,),
        (1,),
        (3,),
        (3,),
    ]


def test_min_date_struct_orders_nulls_last_and_preserves_extreme_dates(spark):
    min_date = datetime.date.min
    max_date = datetime.date.max
    rows = [
        (1, max_date, None, min_date),
        (1, max_date, max_date, None),
        (1, None, min_date, min_date),
    ]
    rows += [
        (2, None, None, None),
        (3, min_date, None, max_date),
        (3, min_date, None, None),
    ]
    grouped = make_df(spark, "id INT, a DATE, b DATE, c DATE", rows).groupBy("id")
    result = grouped.agg(min_date_struct("a", "b", "c").alias("row")).select(
        "id", "row.*"
    )
    assert_same_rows(
        result,
        [
            (1, max_date, max_date, None),
            (2, None, None, None),
            (3, min_date, None, max_date),
        ],
    )


@pytest.mark.parametrize(
    ("size", "gap"), [(3, 0), (3, 2), (63, 5), (63, 62), (130, 61), (130, 62)]
)
def test_removing_calendar_date_preserves_other_bitset_members(spark, size, gap):
    full_calendar = Calendar(
        datetime.date(2024, 1, 1) + datetime.timedelta(n) for n in range(size)
    )
    reduced_calendar = Calendar(set(full_calendar.dates) - {full_calendar.dates[gap]})
    remapped = reduced_calendar.close_gap(
        full_calendar.only(col("position")).pack(), full_calendar
    )
    df = (
        spark.range(1)
        .select(full_calendar.each())
        .withColumn("closed", remapped.pack())
    )
    members = reduced_calendar.unpack("closed")
    result = df.select(
        "date", reduced_calendar.date_at(members.first()), members.size()
    ).collect()
    assert result == [
        (day, day, 1) if day in reduced_calendar.dates else (day, None, 0)
        for day in full_calendar.dates
    ]
