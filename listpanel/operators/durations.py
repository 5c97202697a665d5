"""Listing duration metrics. Lifetimes are pre-aggregated by date before any window or explode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
    product,
    when,
)

from listpanel.functions.dates import month_number, quarter_label
from listpanel.operators.panel import build_lifetimes, get_panel_dates


def cohort_retention(history: DataFrame) -> DataFrame:
    """Compute the retention rate of each quarterly cohort of new listings by age in months."""
    dates = get_panel_dates(history)
    is_opening = col("add_date") <= dates.date_at(0)
    add_month = month_number("add_date")
    grouped_lifetimes = build_lifetimes(history).groupBy(
        when(is_opening, "opening")
        .otherwise(quarter_label("add_date"))
        .alias("cohort"),
        (month_number(dates.date_at(len(dates) - 1)) - add_month).alias("oldest_age"),
        (month_number("removal_date") - add_month).alias("removed_at_age"),
    )
    return (
        grouped_lifetimes.count()
        .filter("oldest_age >= 0")
        .selectExpr("*", "explode(sequence(0, oldest_age)) AS age_months")
        .groupBy("cohort", "age_months")
        .agg(
            F.sum("count").alias("observed"),
            expr("sum(if(removed_at_age <= age_months, 0, count)) AS retained"),
        )
        .withColumn("retention", col("retained") / col("observed"))
    )


def estimate_survival_curves(history: DataFrame) -> DataFrame:
    """Estimate Kaplan-Meier survival curves per country and overall (null country).

    Open listings are right-censored on the last panel date. Listings added on or before the first
    panel date are excluded because their true start is unknown.
    """
    dates = get_panel_dates(history)
    end_date = coalesce("removal_date", dates.date_at(len(dates) - 1))
    duration_counts = (
        build_lifetimes(history.filter(col("add_date") > dates.date_at(0)))
        .withColumn("duration_days", datediff(end_date, "add_date"))
        .filter("duration_days >= 0")
        .groupingSets(
            [["country", "duration_days"], ["duration_days"]],
            "country",
            "duration_days",
        )
        .agg(count("*").alias("ended"), count("removal_date").alias("removed"))
    )
    country_window = Window.partitionBy("country")
    at_risk = F.sum("ended").over(country_window.orderBy(desc("duration_days")))
    conditional_survival = 1 - col("removed") / col("at_risk")
    return (
        duration_counts.select(
            "country", "duration_days", at_risk.alias("at_risk"), "removed"
        )
        .filter("removed > 0")
        .withColumn(
            "survival",
            product(conditional_survival).over(country_window.orderBy("duration_days")),
        )
    )


def estimate_duration_percentiles(
    history: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate percentiles of closed listings' days listed, per country and overall (null country).

    The rank error of a reported duration is at most the group size divided by ``accuracy``.
    """
    estimates = percentile_approx(
        "days_listed", [p / 100 for p in percentiles], accuracy
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        build_lifetimes(history.filter("removal_date >= add_date"))
        .rollup("country")
        .agg(count("*").alias("lifetimes"), estimates.alias("estimates"))
        .select("*", explode(percentile_map).alias("percent", "duration_days"))
        .select("country", "percent", "lifetimes", "duration_days")
    )
