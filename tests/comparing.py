"""Helpers for comparing Spark results with DuckDB results or hand-written expected rows."""

from __future__ import annotations

import contextlib
import io
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "feed_entities",
    "feed_addresses",
    "feed_aliases",
    "feed_comments",
    "feed_records",
    "prior_history",
    "country_years",
)


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, in the order Spark returns them."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def plan_of(rows: DataFrame) -> str:
    """Return the formatted physical plan."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, counting duplicates and using a tolerance for floats."""
    actual_rows = _sort_rows(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row), f"{row} instead of {expected_row}"
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} instead of {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``actual`` has the same columns, column order and rows as a DuckDB query."""
    columns, expected = run_sql(data_dir, query)
    assert actual.columns == columns, f"{actual.columns} instead of {columns}"
    assert_same_rows(actual, expected)


class Expected:
    """Expected rows for a result, optionally limited to a subset of its rows and columns."""

    def __init__(
        self, *rows: Sequence, where: str = "true", columns: str = "*"
    ) -> None:
        self._rows = rows
        self._where = where
        self._columns = columns.split()

    def check(self, result: DataFrame) -> None:
        """Assert that the filtered and projected result contains exactly the expected rows."""
        assert_same_rows(result.filter(self._where).select(*self._columns), self._rows)


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def floats_last_key(row: tuple) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return repr([value for value in row if not isinstance(value, float)]), floats

    return sorted(map(tuple, rows), key=floats_last_key)


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
