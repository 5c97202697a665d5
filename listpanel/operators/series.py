"""Panel time series for charts and the interactive explorer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from listpanel.errors import UnknownSeries
from listpanel.functions.countries import map_panel_country
from listpanel.schemas import METRICS

CHART_METRICS = ("levels", "change")


def checked_series(
    panel: DataFrame,
    country: str,
    metric: str = "levels",
    allowed: Sequence[str] = CHART_METRICS,
) -> DataFrame:
    """Validate the country and metric, and return their series in date order.

    Raises :class:`UnknownSeries`, a ``ValueError`` listing the valid choices, if the country is not
    in the panel or the metric is not allowed. The country is checked first.
    """
    rows = panel.filter(col("country") == country)
    if rows.isEmpty():
        countries = sorted(
            name for (name,) in panel.select("country").distinct().collect()
        )
        raise UnknownSeries(
            f"unknown country {country!r}; the panel has: {', '.join(countries)}"
        )
    if metric not in allowed:
        raise UnknownSeries(
            f"unknown metric {metric!r}; choose from: {', '.join(allowed)}"
        )
    return rows.select("date", metric).orderBy("date")


def unpivot_panel(panel: DataFrame) -> DataFrame:
    """Unpivot the panel to long form: one row per country, metric and date."""
    long_form = panel.unpivot(
        ["country", "date"], list(METRICS), "metric", "metric_value"
    )
    return long_form.select("country", "metric", "date", "metric_value")


def lookup_series(
    panel: DataFrame, country: str = "China", metric: str = "levels"
) -> DataFrame:
    """Return one series from :func:`unpivot_panel` in date order, or no rows if it is unknown."""
    series_filter = (col("country") == country) & (col("metric") == metric)
    return unpivot_panel(panel).filter(series_filter).orderBy("date")


def country_choices(rows: DataFrame) -> DataFrame:
    """Return the distinct panel countries of a history or panel, numbered in code point order.

    The unpartitioned window only processes the distinct countries, a few hundred rows.
    """
    countries = rows.select(map_panel_country().alias("country")).dropna().distinct()
    return countries.withColumn("sort_no", row_number().over(Window.orderBy("country")))
