"""Variants of the published panel with different counting rules or grouping dimensions."""

from __future__ import annotations

import calendar
import datetime
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    greatest,
    isnotnull,
    isnull,
    last_day,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from listpanel.functions.calendar import Calendar
from listpanel.functions.countries import map_panel_country
from listpanel.functions.text import nullify_blank, parse_program_codes
from listpanel.operators import panel
from listpanel.operators.feeds import country_members
from listpanel.operators.presence import count_members, merge_dates, with_active_dates
from listpanel.operators.skew import lookup_join
from listpanel.schemas import METRICS


def calendar_panel(history: DataFrame) -> DataFrame:
    """Build a country panel covering every month, with events counted at their month-end.

    Unlike the published panel, it loses no events to months without reports or off-schedule dates.
    Events before the first month are counted on the first date.
    """
    month_ends = _get_month_ends(panel.get_panel_dates(history))

    def to_month_end(name: str) -> Column:
        return when(isnotnull(name), greatest(last_day(name), month_ends.date_at(0)))

    lifetimes = panel.build_lifetimes(history).withColumns(
        {name: to_month_end(name) for name in ("add_date", "removal_date")}
    )
    flows = panel.count_flows_by_date(lifetimes, ["country"], month_ends.array)
    opening_stock = col("added") - col("removed")
    return panel.with_period_labels(
        panel.compute_stocks_and_flows(flows, ["country"], opening_stock)
    )


def observed_panel(
    entities: DataFrame, addresses: DataFrame, runs: Calendar
) -> DataFrame:
    """Build a country panel of the distinct entities actually listed in each download."""
    members = country_members(entities, addresses, runs)
    return panel.with_period_labels(_build_membership_panel(members, "country", runs))


def build_resolved_panel(
    entities: DataFrame, addresses: DataFrame, runs: Calendar, resolved_ids: DataFrame
) -> DataFrame:
    """Build the panel of :func:`observed_panel`, deduplicating entities by ``resolved_id``."""
    members = country_members(entities, addresses, runs).join(
        resolved_ids, "ent_num", "left"
    )
    resolved_members = members.withColumn("ent_num", coalesce("resolved_id", "ent_num"))
    merged = merge_dates(resolved_members, ["ent_num", "country"], runs)
    return panel.with_period_labels(_build_membership_panel(merged, "country", runs))


def program_panel(history: DataFrame) -> DataFrame:
    """Compute levels and flows of distinct active entities per program code."""
    dates = panel.get_panel_dates(history)
    active_rows = with_active_dates(history, dates)
    program_rows = active_rows.withColumn(
        "program_code", explode(parse_program_codes())
    )
    members = merge_dates(program_rows, ["ent_num", "program_code"], dates)
    return _build_membership_panel(members, "program_code", dates)


def build_entity_panel(history: DataFrame) -> DataFrame:
    """Return one row per entity and panel date since its first report, even after its removal."""
    dates = panel.get_panel_dates(history)
    seen = dates.unpack("seen")
    position = col("position")
    dimension_dates = (
        with_active_dates(history, dates)
        .withColumn("country", map_panel_country())
        .withColumn("code", explode_outer(parse_program_codes()))
        .groupingSets(
            [["ent_num", "country"], ["ent_num", "code"]], "ent_num", "country", "code"
        )
        .agg(seen.union_agg().alias("seen"), F.min("rep_date").alias("first_reported"))
    )
    # Each entity collects one date set per country and one per program, regardless of row count.
    entities = dimension_dates.groupBy("ent_num").agg(
        seen.union_agg().alias("seen"),
        F.min("first_reported").alias("first_reported"),
        collect_list(when(isnotnull("country"), col("seen"))).alias("countries"),
        collect_list(when(isnotnull("code"), col("seen"))).alias("programs"),
    )

    def count_active(name: str) -> Column:
        return size(
            F.filter(name, lambda date_set: dates.unpack(date_set).has(position))
        ).alias(name)

    is_listed = seen.has(position)
    was_listed = seen.has(greatest(position - 1, lit(0)))
    return (
        entities.select("*", dates.each())
        .filter("date >= first_reported")
        .select(
            "ent_num",
            "date",
            is_listed.alias("listed"),
            count_active("countries"),
            count_active("programs"),
            (is_listed & ~was_listed).alias("entered"),
            (was_listed & ~is_listed).alias("exited"),
        )
    )


def compute_entity_totals(history: DataFrame) -> DataFrame:
    """Count distinct active entities by every subset of list, type and country; null means all."""
    dates = panel.get_panel_dates(history)
    dimensions = ("program_cat", "entity_type", "country")
    grouping_sets = [
        ["ent_num", *subset] for n in range(4) for subset in combinations(dimensions, n)
    ]
    rows = _filter_to_panel_countries(history, dates).withColumn(
        "entity_type", coalesce(nullify_blank("sdn_type"), lit("organisation"))
    )
    members = (
        merge_dates(rows, ["ent_num", *dimensions], dates)
        .groupingSets(grouping_sets, "ent_num", *dimensions)
        .agg(dates.unpack("seen").union_agg().alias("seen"))
    )
    counts = count_members(members, dimensions, dates).filter("levels > 0")
    return counts.selectExpr("date", *dimensions, "levels AS entities")


def region_panel(history: DataFrame, indicators: DataFrame) -> DataFrame:
    """Count distinct active entities and countries per region, with its share of all entities."""
    dates = panel.get_panel_dates(history)
    regions = (
        indicators.filter("world_region IS NOT NULL")
        .groupBy("country")
        .agg(max_by("world_region", "data_year").alias("world_region"))
    )
    country_rows = _filter_to_panel_countries(history, dates).select(
        "ent_num", "country", "seen"
    )
    grouping_sets = [
        ["world_region", "ent_num"],
        ["world_region", "country"],
        ["ent_num"],
    ]
    members = (
        lookup_join(country_rows, regions, ["country"], "left")
        .fillna({"world_region": "unassigned"})
        .groupingSets(grouping_sets, "world_region", "ent_num", "country")
        .agg(dates.unpack("seen").union_agg().alias("seen"))
        .withColumn("is_entity", isnotnull("ent_num"))
    )
    world_total = F.max(when(isnull("world_region"), col("entities"))).over(
        Window.partitionBy("date")
    )
    return (
        count_members(members, ["world_region", "is_entity"], dates)
        .filter("levels > 0")
        .groupBy("date", "world_region")
        .agg(
            expr("sum(levels) FILTER (WHERE is_entity) AS entities"),
            expr("sum(levels) FILTER (WHERE NOT is_entity) AS countries"),
        )
        .withColumn("world_share", col("entities") / world_total)
        .filter("world_region IS NOT NULL")
    )


def compute_co_listing(
    entities: DataFrame, addresses: DataFrame, runs: Calendar
) -> DataFrame:
    """Compute the shared entity count and Jaccard similarity per country pair and run.

    Entities with the same countries in the same runs are pre-aggregated. Pairs are generated from
    countries rather than rows, and the number of countries does not grow with the data.
    """
    country_set_counts = (
        country_members(entities, addresses, runs)
        .groupBy("ent_num")
        .agg(sort_array(collect_list(struct("country", "seen"))).alias("footprint"))
        .groupBy("footprint")
        .count()
    )
    pair_counts = (
        country_set_counts.selectExpr("*", "posexplode(footprint) AS (n, a)")
        .selectExpr(
            "count", "a", "explode(slice(footprint, n + 1, size(footprint))) AS b"
        )
        .select("*", runs.each("run_date"))
        .filter((runs.unpack("a.seen") & runs.unpack("b.seen")).has(col("position")))
        .selectExpr(
            "run_date", "a.country AS country_a", "b.country AS country_b", "count"
        )
        .groupBy("run_date", "country_a", "country_b")
        .agg(F.sum("count").alias("shared"))
    )

    def get_entity_count(country_col: str) -> Column:
        self_pair_count = when(col("country_a") == col("country_b"), col("shared"))
        return F.max(self_pair_count).over(Window.partitionBy("run_date", country_col))

    union_size = (
        get_entity_count("country_a") + get_entity_count("country_b") - col("shared")
    )
    return pair_counts.withColumn("jaccard", col("shared") / union_size).filter(
        "country_a < country_b"
    )


def _filter_to_panel_countries(history: DataFrame, dates: Calendar) -> DataFrame:
    rows = with_active_dates(history, dates).withColumn("country", map_panel_country())
    return rows.filter("country IS NOT NULL")


def _build_membership_panel(members: DataFrame, key: str, dates: Calendar) -> DataFrame:
    counts = count_members(members, [key], dates).selectExpr(
        "*", "additions - removals AS change"
    )
    return counts.select(key, "date", *(col(name).cast("int") for name in METRICS))


def _get_month_ends(dates: Calendar) -> Calendar:
    """Return every month-end from the first date's month through the last date's month."""
    month_indices = [day.year * 12 + day.month - 1 for day in dates.dates]
    months = [
        divmod(n, 12)
        for n in range(
            min(month_indices, default=0), max(month_indices, default=-1) + 1
        )
    ]
    return Calendar(
        datetime.date(year, month + 1, calendar.monthrange(year, month + 1)[1])
        for year, month in months
    )
