"""Tests that sketch estimates stay within their error bounds of the exact results."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from listpanel.jobs import summaries
from listpanel.operators import sketches
from listpanel.plans import estimates
from listpanel.plans.definitions import get_sql_definition
from listpanel.schemas import ADDRESSES
from tests.building import parse_date, make_feed_df
from tests.comparing import assert_same_rows, collect_rows, run_sql

MARCH = parse_date("2024-03-31")
APRIL = parse_date("2024-04-30")
NUMBERED_ADDRESSES_SQL = f"(SELECT * FROM ({get_sql_definition('clean_addresses')}) WHERE ent_num IS NOT NULL)"


@pytest.fixture(params=["unruly_data", "large_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def generate_addresses(spark, run_date, start, end):
    addresses_df = spark.range(start, end).selectExpr(
        "id AS ent_num", "'Arcadia' AS country"
    )
    return addresses_df.withColumn("run_date", lit(run_date))


def test_approx_entity_counts_by_country_and_quarter_are_within_tolerance(
    spark, data_dir
):
    query = f"""
        SELECT panel_country, year(run_date) || 'Q' || quarter(run_date) AS yrqtr,
            count(DISTINCT ent_num)
        FROM {NUMBERED_ADDRESSES_SQL} JOIN ({get_sql_definition("panel_countries")}) USING (country)
        GROUP BY CUBE (panel_country, yrqtr)"""
    exact = {row[:2]: row[2] for row in run_sql(data_dir, query)[1]}
    estimated = {
        row[:2]: row[2]
        for row in collect_rows(estimates.approx_country_entities(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.03)


def test_approx_run_overlap_is_close_to_exact_jaccard_similarity(spark, data_dir):
    pairs_by_run = defaultdict(set)
    query = f"SELECT run_date, ent_num, country FROM {NUMBERED_ADDRESSES_SQL} WHERE country IS NOT NULL"
    for run_date, *pair in run_sql(data_dir, query)[1]:
        pairs_by_run[run_date].add(tuple(pair))
    exact = {
        (a, b): len(pairs_by_run[a] & pairs_by_run[b])
        / len(pairs_by_run[a] | pairs_by_run[b])
        for a, b in itertools.combinations(sorted(pairs_by_run), 2)
    }
    estimated = {
        row[:2]: row[2]
        for row in collect_rows(estimates.approx_run_overlap(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, abs=0.03)


def test_approx_duration_percentiles_are_within_rank_error(spark, data_dir):
    durations = defaultdict(list)
    lifetimes_sql = (
        f"SELECT country, days_listed FROM ({get_sql_definition('listing_lifetimes')})"
    )
    for country, days in run_sql(
        data_dir, f"{lifetimes_sql} WHERE days_listed >= 0 ORDER BY 2"
    )[1]:
        durations[country].append(days)
        durations[None].append(days)
    rows = collect_rows(estimates.approx_listing_durations(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in rows],
        itertools.product(durations, (10, 25, 50, 75, 90, 99)),
    )
    for country, percentile, size, days in rows:
        assert size == len(durations[country])
        min_rank = (percentile - 1) * size // 100
        max_rank = math.ceil((percentile + 1) * size / 100)
        assert days in durations[country][max(min_rank - 1, 0) : max_rank]


def test_heavy_hitter_counts_are_within_error_bounds(spark, data_dir):
    exact = dict(
        run_sql(
            data_dir,
            f"SELECT ent_num, count(*) FROM {NUMBERED_ADDRESSES_SQL} GROUP BY 1",
        )[1]
    )
    total = sum(exact.values())
    rows = collect_rows(estimates.approx_heavy_entities(spark, data_dir))
    assert {n for n, count in exact.items() if count >= total * 0.002} <= {
        row[0] for row in rows
    }
    for ent_num, estimate, reported_total in rows:
        assert reported_total == total
        assert exact[ent_num] >= total * 0.001 >= abs(estimate - exact[ent_num])


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    ent_num_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 450 = 1 THEN -2 ELSE id END AS ent_num"
    )
    rows = collect_rows(
        sketches.find_heavy_hitters(spark.range(900_000).selectExpr(ent_num_expr))
    )
    assert {row[0]: row[1] for row in rows} == pytest.approx(
        {-1: 300_000, -2: 2000}, abs=900
    )


def test_saturated_sketches_have_bounded_size_and_merge_with_stored_runs(spark, store):
    march_df = generate_addresses(spark, MARCH, 0, 300_000)
    april_df = generate_addresses(spark, APRIL, 100_000, 400_000)
    for update in (summaries.update_entity_estimates, summaries.update_run_overlaps):
        update(store, march_df)
    totals_df = summaries.update_entity_estimates(store, april_df).filter(
        "country IS NULL"
    )
    expected = {"2024Q1": 300_000, "2024Q2": 300_000, None: 400_000}
    assert dict(collect_rows(totals_df, "yrqtr", "entities")) == pytest.approx(
        expected, rel=0.03
    )
    overlaps_df = summaries.update_run_overlaps(store, april_df)
    assert collect_rows(overlaps_df) == [(MARCH, APRIL, pytest.approx(0.5, abs=0.03))]
    for table in (summaries.ENTITY_SKETCHES, summaries.PAIR_SKETCHES):
        assert store.current().read(table).filter("length(sketch) > 300000").isEmpty()


def test_empty_input_returns_no_estimates(spark, store):
    empty_df = make_feed_df(spark, ADDRESSES, [])
    assert collect_rows(summaries.update_entity_estimates(store, empty_df)) == []
    assert collect_rows(summaries.update_run_overlaps(store, empty_df)) == []
    assert collect_rows(sketches.find_heavy_hitters(empty_df)) == []
