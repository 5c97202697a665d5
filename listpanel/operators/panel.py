"""The published panel: levels, additions, removals and net change by country and date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    map_from_entries,
    posexplode,
    struct,
    when,
)

from listpanel.functions.calendar import Calendar
from listpanel.functions.countries import (
    PUBLISHED_RULES,
    CountryRules,
    map_panel_country,
)
from listpanel.functions.dates import month_label, quarter_label
from listpanel.schemas import METRICS


def get_panel_dates(history: DataFrame) -> Calendar:
    """Return the history's distinct report dates across all countries."""
    return Calendar.of(history, "rep_date")


def build_lifetimes(
    history: DataFrame, rules: CountryRules = PUBLISHED_RULES
) -> DataFrame:
    """Build the listing periods the panel counts, keeping the source label in ``raw_country``.

    Periods are deduplicated before labels are mapped, so an entity with two labels for the same
    country is counted twice there. So is a pair that was relisted with a new version.
    """
    return (
        history.selectExpr(
            "ent_num", "country AS raw_country", "add_date", "removal_date"
        )
        .distinct()
        .withColumn("country", map_panel_country("raw_country", rules))
        .filter("country IS NOT NULL")
        .withColumn("days_listed", datediff("removal_date", "add_date"))
    )


def build_panel(
    history: DataFrame,
    rules: CountryRules = PUBLISHED_RULES,
    dates: Calendar | None = None,
) -> DataFrame:
    """Build the panel, with one row per country and date. Pass ``dates`` if already computed.

    Listings added on the first date are opening stock rather than additions. Additions and
    removals that do not fall on a panel date are not counted.
    """
    if dates is None:
        dates = get_panel_dates(history)
    flows = count_flows_by_date(
        build_lifetimes(history, rules), ["country"], dates.array
    )
    return with_period_labels(compute_stocks_and_flows(flows, ["country"]))


def compute_panel_counts(history: DataFrame) -> DataFrame:
    """Pre-aggregate a history into the counts the panel needs, which are additive across entities.

    Some rows count lifetimes by country, add date and removal date, and the others count versions
    by ``rep_date``. The output size does not grow with the number of entities.
    """
    period_counts = (
        build_lifetimes(history).groupBy("country", "add_date", "removal_date").count()
    )
    return period_counts.unionByName(
        history.groupBy("rep_date").count(), allowMissingColumns=True
    )


def update_panel_counts(
    counts: DataFrame, old_rows: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Update panel counts incrementally from the changed entities' old and new history rows."""
    retractions = compute_panel_counts(old_rows).withColumn("count", -col("count"))
    combined = counts.unionByName(retractions).unionByName(
        compute_panel_counts(new_rows)
    )
    keys = [name for name in counts.columns if name != "count"]
    return (
        combined.groupBy(*keys).agg(F.sum("count").alias("count")).filter("count > 0")
    )


def build_panel_from_counts(counts: DataFrame) -> DataFrame:
    """Build the same panel as :func:`build_panel` from pre-aggregated counts."""
    periods = counts.filter("country IS NOT NULL")
    flows = count_flows_by_date(
        periods, ["country"], get_panel_dates(counts).array, weight="count"
    )
    return with_period_labels(compute_stocks_and_flows(flows, ["country"]))


def count_flows_by_date(
    periods: DataFrame, keys: Sequence[str], dates: Column, weight: str = "1"
) -> DataFrame:
    """Count the periods ``added`` and ``removed`` per key on each date of an array, zeros included.

    Counts are collected into a map only after aggregation, when a key has at most one row per day.
    ``weight`` may name a column holding the number of periods that each row represents.
    """
    weight_sql = f"bigint({weight})"
    events = periods.selectExpr(
        *keys,
        f"stack(2, add_date, {weight_sql}, 0L, removal_date, 0L, {weight_sql}) AS (day, added, removed)",
    )
    counts = struct(F.sum("added").alias("added"), F.sum("removed").alias("removed"))
    return (
        events.filter("day IS NOT NULL")
        .groupBy(*keys, "day")
        .agg(counts.alias("counts"))
        .groupBy(*keys)
        .agg(map_from_entries(collect_list(struct("day", "counts"))).alias("by_day"))
        .select("*", posexplode(dates).alias("position", "date"))
        .selectExpr(
            *keys,
            "position",
            "date",
            "coalesce(by_day[date].added, 0) AS added",
            "coalesce(by_day[date].removed, 0) AS removed",
        )
    )


def compute_stocks_and_flows(
    flows: DataFrame, keys: Sequence[str], opening_stock: Column | None = None
) -> DataFrame:
    """Compute levels, additions, removals and net change from :func:`count_flows_by_date` output.

    ``opening_stock`` is the level on the first date, and defaults to that date's ``added`` count.
    """
    is_first = col("position") == 0
    additions = when(is_first, 0).otherwise(col("added"))
    change = additions - col("removed")
    opening_level = when(
        is_first, col("added") if opening_stock is None else opening_stock
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    values = (
        F.sum(opening_level.otherwise(change)).over(running_window),
        additions,
        col("removed"),
        change,
    )
    return flows.select(
        *keys,
        "date",
        *(value.cast("int").alias(name) for name, value in zip(METRICS, values)),
    )


def with_period_labels(metrics: DataFrame) -> DataFrame:
    """Add quarter and month labels and select the panel's eight output columns."""
    labels = quarter_label("date").alias("yrqtr"), month_label("date").alias("yrmon")
    return metrics.select("country", "date", *labels, *METRICS)
