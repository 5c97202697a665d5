"""Forecast each country's levels as the last observed level plus a damped drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    first,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    try_divide,
    when,
)

from listpanel.sources.scratch import materialize


def backtest_levels(
    panel: DataFrame, horizons: int = 3, lookback: int = 12
) -> DataFrame:
    """Hold out the panel's last dates and return their forecasts with the actual ``levels``.

    Returns no rows if the panel has fewer than ``2 * horizons`` dates.
    """
    country_window = Window.partitionBy("country")
    date_count = count("*").over(country_window)
    horizon = row_number().over(country_window.orderBy("date")) - date_count + horizons
    indexed_panel = panel.withColumns(
        {"horizon": horizon.cast("int"), "dates": date_count}
    )
    indexed_panel = materialize(indexed_panel.filter(col("dates") >= 2 * horizons))
    forecasts = forecast_levels(
        indexed_panel.filter("horizon <= 0"), horizons, lookback
    )
    return indexed_panel.join(forecasts, ["country", "horizon"]).select(
        "country", "date", "horizon", "levels", "forecast"
    )


def forecast_levels(
    panel: DataFrame, horizons: int = 3, lookback: int = 12
) -> DataFrame:
    """Return each country's ``forecast`` for the ``horizons`` dates after the end of the panel.

    A country's drift is its mean change over ``lookback`` dates. The damping factor for each
    horizon is fitted by least squares over all countries and dates, and clipped to [0, 1].
    """
    country_window = Window.partitionBy("country").orderBy("date")
    lookback_window = country_window.rowsBetween(-lookback, 0)
    future_changes = [
        lead("levels", n).over(country_window) - col("levels")
        for n in range(1, horizons + 1)
    ]
    examples = panel.select(
        "country",
        "levels",
        (col("levels") - first("levels").over(lookback_window))
        .cast("decimal(12, 0)")
        .alias("rise"),
        lead("date").over(country_window).isNull().alias("is_last"),
        array(*future_changes).alias("gains"),
    ).select("*", posexplode("gains").alias("step", "gain"))

    horizon_window = Window.partitionBy("step")
    past_change = col("rise")
    future_change = col("gain")
    horizon = col("step") + 1
    slope = try_divide(
        F.sum(past_change * future_change).over(horizon_window).cast("double"),
        F.sum(when(future_change.isNotNull(), past_change * past_change))
        .over(horizon_window)
        .cast("double"),
    )
    clipped_slope = least(greatest(slope, lit(0.0)), horizon / lookback)
    return (
        examples.withColumn("forecast", col("levels") + clipped_slope * past_change)
        .filter("is_last")
        .select("country", horizon.alias("horizon"), "forecast")
    )
