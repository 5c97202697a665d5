"""Date arithmetic and period labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_add, date_format, expr, last_day, month, year

# With this offset, every epoch day in the years 1 to 9999 has exactly seven digits, as does the
# null sentinel, which sorts after them.
_DAY_OFFSET = 2_000_000
_NULL_DAY = 7_999_999


def next_month_end(date_col: Column | str) -> Column:
    """Return the first month-end strictly after the date."""
    return last_day(date_add(date_col, 1))


def quarter_label(date_col: Column | str) -> Column:
    """Format the date as a quarter label, e.g. ``2024Q1``."""
    return date_format(date_col, "yyyy'Q'Q")


def month_label(date_col: Column | str) -> Column:
    """Format the date as a month label, e.g. ``2024-01``."""
    return date_format(date_col, "yyyy-MM")


def month_number(date_col: Column | str) -> Column:
    """Return a month index that increases by one per calendar month."""
    return year(date_col) * 12 + month(date_col)


def min_date_struct(*col_names: str) -> Column:
    """Aggregate up to four date columns to their lexicographic minimum (nulls last) as a struct.

    The dates are packed into a single decimal sort key. Taking ``min`` of a struct is equivalent,
    but forces a sort-based aggregation, whereas a numeric key allows hash aggregation.
    """
    sort_key = "0BD"
    for name in col_names:
        encoded_day = f"coalesce(unix_date({name}), {_NULL_DAY}) + {_DAY_OFFSET}"
        sort_key = f"({sort_key}) * 10000000BD + CAST({encoded_day} AS DECIMAL(7))"
    day_exprs = [
        f"int(substr(string(min({sort_key})), {7 * i + 1}, 7))"
        for i in range(len(col_names))
    ]
    date_exprs = [
        f"date_from_unix_date(nullif({day_expr} - {_DAY_OFFSET}, {_NULL_DAY})) AS {name}"
        for name, day_expr in zip(col_names, day_exprs)
    ]
    return expr(f"struct({', '.join(date_exprs)})")
