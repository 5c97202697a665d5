"""Test that physical plans use scans, shuffles and joins that scale to large data."""

from __future__ import annotations

import re

import pytest

from listpanel import DataFolder, build_panel, build_snapshots
from listpanel.operators.history import deduplicate_payloads
from listpanel.plans.catalog import QUERIES
from listpanel.session import settings
from tests.comparing import plan_of


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


def get_shuffled_columns(plan: str) -> list[set[str]]:
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@pytest.fixture
def data(spark, small_data):
    """Yield the sample data with automatic broadcast joins disabled."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield DataFolder(spark, small_data)


def test_panel_scans_four_columns_without_joins(data):
    plan = plan_of(build_panel(data.history()))
    assert get_scanned_columns(plan) == {
        "ent_num",
        "country",
        "add_date",
        "removal_date",
    }
    assert "Join" not in plan


def test_snapshot_is_not_shuffled_after_fanout(data, tiny_cells):
    shuffles = get_shuffled_columns(plan_of(build_snapshots(data.feeds())))
    feed_marker_columns = {"sdn_name", "address", "alt_name", "remarks_cont"}
    assert max(len(columns & feed_marker_columns) for columns in shuffles) == 1


def test_deduplication_uses_partial_aggregation_without_sort(data):
    plan = plan_of(deduplicate_payloads(data.history()))
    assert "partial_min" in plan and "Sort" not in plan


def test_fanout_ranking_prunes_columns_and_uses_partial_window_limit(data):
    plan = plan_of(QUERIES["snapshot_fanout"](data.spark, data.root))
    assert not get_scanned_columns(plan) & {"remarks", "address", "alt_name"}
    assert re.search(r"row_number\(\), 100, Partial", plan)


@pytest.mark.parametrize("name", ["remark_items", "shared_addresses"])
def test_latest_run_filter_is_pushed_down_to_every_scan(data, name):
    filters = re.findall(
        r"PushedFilters: (.*)", plan_of(QUERIES[name](data.spark, data.root))
    )
    assert len(filters) == 2
    assert all(
        f"EqualTo(run_date,{data.runs.labels[-1]})" in pushed for pushed in filters
    )


@pytest.mark.parametrize(
    "name",
    [
        "approx_run_overlap",
        "calendar_panel",
        "country_co_listing",
        "country_moves",
        "delivery_validation",
        "entity_month_panel",
        "entity_totals_cube",
        "feed_volume_check",
        "observed_panel",
        "panel_with_indicators",
        "program_panel",
        "region_panel",
    ],
)
def test_grid_and_range_queries_avoid_cross_joins(data, name):
    plan = plan_of(QUERIES[name](data.spark, data.root))
    assert not re.search("CartesianProduct|NestedLoop|BroadcastExchange|Python", plan)
