"""Breakdown of the panel's additions and removals by cause.

The panel counts an entity's validity intervals under each country label. Many of these do not
represent a listing or delisting of the entity itself, which may only have gained or lost a label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count_if, when

from listpanel.functions.calendar import Calendar, DateSet
from listpanel.functions.countries import map_panel_country
from listpanel.operators.panel import build_panel, get_panel_dates
from listpanel.operators.presence import merge_dates, with_active_dates
from listpanel.schemas import PAIR_KEY

ADDITION_CAUSES = ("first_listings", "extensions", "comebacks")
REMOVAL_CAUSES = ("delistings", "departures", "still_listed")


def compute_flow_causes(history: DataFrame) -> DataFrame:
    """Break down each panel row's ``additions`` and ``removals`` into four categories each.

    An added entity counts under ``first_listings`` if it has no earlier add date, ``extensions``
    if it was active on the previous panel date, and ``comebacks`` otherwise. A removed entity
    counts under ``delistings`` if it is no longer active anywhere, ``departures`` if it is active
    only in other countries, and ``still_listed`` otherwise. These checks include country labels
    that the panel excludes. Additional intervals for the same entity count as ``double_additions``
    and ``double_removals``.
    """
    dates = get_panel_dates(history)
    aggregates: dict[str, Column] = {}
    for flow, causes in [("additions", ADDITION_CAUSES), ("removals", REMOVAL_CAUSES)]:
        interval_count = when(col("cause").isin(*causes), col("count"))
        aggregates[flow] = F.sum(interval_count)
        aggregates |= {cause: count_if(col("cause") == cause) for cause in causes}
        aggregates[f"double_{flow}"] = F.sum(interval_count - 1)
    cause_counts = (
        _classify_flow_events(history, dates)
        .groupBy(*PAIR_KEY, "date", "cause")
        .count()
        .groupBy("country", "date")
        .agg(*(expr.cast("int").alias(name) for name, expr in aggregates.items()))
    )
    panel_keys = build_panel(history, dates=dates).select("country", "date")
    return panel_keys.join(cause_counts, ["country", "date"], "left").fillna(0)


def _classify_flow_events(history: DataFrame, dates: Calendar) -> DataFrame:
    """Return each addition and removal counted by the panel, with its ``cause``.

    Versions are collapsed into validity intervals first, so window partitions stay small even for
    an entity with many versions.
    """
    interval_key = [*PAIR_KEY, "add_date", "removal_date"]
    intervals = merge_dates(with_active_dates(history, dates), interval_key, dates)

    def union_active_dates(*keys: str) -> Column:
        words = dates.unpack("seen").words
        return DateSet(
            [bit_or(word).over(Window.partitionBy(*keys)) for word in words]
        ).pack()

    activity_columns = {
        "first_added": F.min("add_date").over(Window.partitionBy("ent_num")),
        "anywhere": union_active_dates("ent_num"),
        "here": union_active_dates(*PAIR_KEY),
    }
    entity_dates = dates.unpack("anywhere")
    pair_dates = dates.unpack("here")
    position = col("position")
    addition_cause = (
        when(col("first_added") == col("date"), "first_listings")
        .when(entity_dates.has(position - 1), "extensions")
        .otherwise("comebacks")
    )
    removal_cause = (
        when(~entity_dates.has(position), "delistings")
        .when(~pair_dates.has(position), "departures")
        .otherwise("still_listed")
    )
    return (
        intervals.withColumn("country", map_panel_country())
        .withColumns(activity_columns)
        .filter("country IS NOT NULL")
        .selectExpr(
            "*", "stack(2, true, add_date, false, removal_date) AS (is_added, date)"
        )
        .withColumn("position", dates.position("date"))
        .filter(dates.contains("date") & ((position > 0) | ~col("is_added")))
        .withColumn(
            "cause", when(col("is_added"), addition_cause).otherwise(removal_cause)
        )
    )
