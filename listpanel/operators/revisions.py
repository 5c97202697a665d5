"""Retroactive changes made by merges: backdated removals and successive panel vintages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    datediff,
    isnotnull,
    lag,
    lit,
    struct,
    when,
)

from listpanel.functions.calendar import Calendar
from listpanel.functions.countries import map_panel_country
from listpanel.operators.feeds import stack
from listpanel.operators.history import MergeResult, build_payload_struct
from listpanel.operators.panel import count_flows_by_date, compute_stocks_and_flows
from listpanel.operators.presence import merge_dates
from listpanel.schemas import METRICS, PAIR_KEY, TRACKING_DATE_COLUMNS


def removal_backdating(merge: MergeResult) -> DataFrame:
    """Return each pair closed by a run, its days backdated, and whether the panel counts it."""
    dates = Calendar(merge.report_dates())
    return (
        merge.versions.filter("closed_in IS NOT NULL")
        .groupBy(
            *PAIR_KEY,
            merge.runs.date_at(col("closed_in")).alias("run_date"),
            "removal_date",
        )
        .agg(count("*").alias("rows_closed"))
        .withColumn("backdated_days", datediff("run_date", "removal_date"))
        .withColumn("on_panel_date", dates.contains("removal_date"))
    )


def false_removals(merge: MergeResult) -> DataFrame:
    """Find pairs that are listed in the last merged run but have only closed rows in the history.

    The panel does not count them. ``listed_since`` is the start of their current streak of runs.
    """
    runs, seen = merge.runs, merge.runs.unpack("seen")
    last_absence = coalesce((runs.everything() - seen).last(), lit(-1))
    return (
        merge.versions.groupBy(*PAIR_KEY)
        .agg(
            F.max("removal_date").alias("removal_date"),
            bool_and(isnotnull("removal_date")).alias("is_closed"),
            seen.union_agg().alias("seen"),
        )
        .filter(col("is_closed") & seen.has(lit(len(runs) - 1)))
        .select(
            *PAIR_KEY,
            "removal_date",
            runs.date_at(last_absence + 1).alias("listed_since"),
        )
    )


def find_corrections(old_history: DataFrame, corrected_history: DataFrame) -> DataFrame:
    """Find the payloads that were ``dropped`` or ``redated`` in the corrected history.

    Each row has the corrected dates (null if dropped) and the previous dates, prefixed ``old_``.
    """
    payload = build_payload_struct(old_history.columns)
    dates = struct(*TRACKING_DATE_COLUMNS)
    aligned = stack([old_history.filter("false"), corrected_history])
    return (
        old_history.select(payload, dates.alias("old"))
        .join(aligned.select(payload, dates.alias("new")), "payload", "left")
        .filter("NOT old <=> new")
        .selectExpr(
            "payload.*",
            "if(new IS NULL, 'dropped', 'redated') AS correction",
            "new.*",
            *(f"old.{name} AS old_{name}" for name in TRACKING_DATE_COLUMNS),
        )
    )


def panel_vintages(merge: MergeResult, baseline_panel: DataFrame) -> DataFrame:
    """Build the panel as of each merged run, with its ``revision`` from the previous vintage.

    ``baseline_panel`` is the panel of the history before the first run. No intermediate history is
    built: a version's past states are derived from the runs that inserted and closed it.
    """
    first_vintages = merge.report_dates()
    dates = Calendar(first_vintages)
    known_from = lit([first_vintages[day] for day in dates.dates]).cast("array<int>")
    known_dates = F.filter(dates.array, lambda _, i: known_from[i] <= col("vintage_no"))
    keys = ["vintage_no", "country"]
    flows = count_flows_by_date(
        _count_lifetimes_by_vintage(merge), keys, known_dates, weight="count"
    )
    panels = compute_stocks_and_flows(flows, keys)

    baseline = baseline_panel.selectExpr(
        "-1 AS vintage_no", "country", "date", "levels"
    )
    vintage_window = Window.partitionBy("country", "date").orderBy("vintage_no")
    in_previous_vintage = (
        lag("vintage_no").over(vintage_window) == col("vintage_no") - 1
    )
    revision = when(
        in_previous_vintage, col("levels") - lag("levels").over(vintage_window)
    )
    return (
        stack([panels, baseline])
        .withColumn("revision", revision)
        .filter("vintage_no >= 0")
        .withColumn("vintage", merge.runs.date_at(col("vintage_no")))
        .select("vintage", "country", "date", *METRICS, "revision")
    )


def _count_lifetimes_by_vintage(merge: MergeResult) -> DataFrame:
    """Count lifetimes per vintage, treating each version as open until the run that closes it."""
    runs = merge.runs
    closed_from = when(isnotnull("removal_date"), coalesce("closed_in", lit(0)))
    closed_runs = runs.since(closed_from)
    open_runs = runs.since(coalesce("inserted_in", lit(0))) - closed_runs
    seen = runs.unpack("seen")
    states = (
        merge.versions.withColumns(
            {"open_in": open_runs.pack(), "shut_in": closed_runs.pack()}
        )
        .selectExpr(
            *PAIR_KEY,
            "add_date",
            "stack(2, removal_date, shut_in, NULL, open_in) AS (removal_date, seen)",
        )
        .filter(seen.any())
    )
    return (
        merge_dates(states, [*PAIR_KEY, "add_date", "removal_date"], runs)
        .withColumn("country", map_panel_country())
        .filter("country IS NOT NULL")
        .groupBy("country", "add_date", "removal_date", "seen")
        .count()
        .select("*", runs.each("vintage"))
        .filter(seen.has(col("position")))
        .withColumnRenamed("position", "vintage_no")
    )
