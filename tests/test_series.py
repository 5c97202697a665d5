"""Test selecting a time series from the panel by country and metric."""

from __future__ import annotations

import pytest

from listpanel import checked_series, country_choices, lookup_series
from listpanel.plans.panels import country_series
from listpanel.schemas import METRICS
from tests.building import parse_date, make_df
from tests.comparing import collect_rows

JAN = parse_date("2024-01-31")
FEB = parse_date("2024-02-29")


@pytest.fixture
def panel(spark):
    ddl = "country STRING, date DATE, " + ", ".join(f"{name} INT" for name in METRICS)
    rows = [
        ("China", FEB, 0, 1, 5, -4),
        ("China", JAN, 4, 0, 0, 0),
        ("arcadia", JAN, 1, 0, 0, 0),
    ]
    return make_df(spark, ddl, rows)


def test_checked_series_is_sorted_by_date(panel):
    assert collect_rows(checked_series(panel, "China")) == [(JAN, 4), (FEB, 0)]
    assert collect_rows(checked_series(panel, "China", "change")) == [
        (JAN, 0),
        (FEB, -4),
    ]


def test_country_is_validated_before_metric(panel):
    with pytest.raises(ValueError, match="unknown country 'china'.*China, arcadia"):
        checked_series(panel, "china", "removals")
    with pytest.raises(ValueError, match="unknown metric 'removals'.*levels, change"):
        checked_series(panel, "China", "removals")


def test_country_series_logs_unknown_country_and_returns_no_rows(
    spark, small_data, caplog
):
    assert collect_rows(country_series(spark, small_data, "Atlantis")) == []
    assert "unknown country 'Atlantis'" in caplog.text and "Russia" in caplog.text


def test_lookup_series_uses_defaults_and_tolerates_unknown_countries(panel):
    assert collect_rows(lookup_series(panel), "date", "metric_value") == [
        (JAN, 4),
        (FEB, 0),
    ]
    assert collect_rows(lookup_series(panel, metric="removals"), "metric_value") == [
        (0,),
        (5,),
    ]
    assert collect_rows(lookup_series(panel, "Atlantis")) == []


def test_countries_are_numbered_in_code_point_order(panel):
    assert collect_rows(country_choices(panel)) == [("China", 1), ("arcadia", 2)]
