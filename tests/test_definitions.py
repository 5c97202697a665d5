"""Tests that each query with a SQL definition returns the same rows as that SQL."""

from __future__ import annotations

from importlib import resources

import pytest

from listpanel.plans.catalog import QUERIES
from listpanel.plans.definitions import get_sql_definition
from listpanel.session import settings
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if (resources.files("listpanel.plans") / "sql" / f"{name}.sql").is_file()
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, small_data, name):
    assert_matches_sql(
        QUERIES[name](spark, small_data), small_data, get_sql_definition(name)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_dirty_data_with_hot_keys_and_dst_time_zone(
    spark, unruly_data, tiny_cells, name
):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_matches_sql(
            QUERIES[name](spark, unruly_data), unruly_data, get_sql_definition(name)
        )
