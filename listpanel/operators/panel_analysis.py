"""Analyses of the published panel, whose size depends only on its countries and dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from listpanel.functions.countries import map_panel_country
from listpanel.functions.dates import month_number
from listpanel.functions.text import parse_program_codes


def aggregate_by_quarter(panel: DataFrame) -> DataFrame:
    """Aggregate the panel by country and quarter into closing level, mean level and total flows."""
    return panel.groupBy("country", "yrqtr").agg(
        count("*").cast("int").alias("dates"),
        F.max("date").alias("last_date"),
        max_by("levels", "date").alias("levels"),
        avg("levels").alias("mean_levels"),
        *(F.sum(flow).alias(flow) for flow in ("additions", "removals", "change")),
    )


def with_indicators(panel: DataFrame, indicators: DataFrame) -> DataFrame:
    """Scale levels by population and GDP, using the latest indicators as of each date's year."""
    next_year = lead("data_year").over(
        Window.partitionBy("country").orderBy("data_year")
    )
    indicator_periods = indicators.withColumn("next_year", next_year).withColumnRenamed(
        "country", "known"
    )
    year = F.year("date")
    join_condition = (
        (col("country") == col("known"))
        & (col("data_year") <= year)
        & (isnull("next_year") | (year < col("next_year")))
    )
    return panel.join(indicator_periods, join_condition, "left").select(
        "country",
        "date",
        "levels",
        "data_year",
        "population",
        "gdp",
        _safe_divide(col("levels") * 1e6, col("population")).alias("per_million"),
        _safe_divide(col("levels") * 1e9, col("gdp")).alias("per_billion_gdp"),
    )


def rank_top_countries(panel: DataFrame, top: int = 10) -> DataFrame:
    """Rank the most-listed countries on each date, with their share and previous rank."""
    date_window = Window.partitionBy("date")
    positive_levels = when(col("levels") > 0, col("levels"))
    rank = when(
        positive_levels.isNotNull(), F.rank().over(date_window.orderBy(desc("levels")))
    )
    previous_rank = lag("rank_no").over(Window.partitionBy("country").orderBy("date"))
    return (
        panel.withColumn("rank_no", rank)
        .withColumn(
            "level_share", positive_levels / F.sum(positive_levels).over(date_window)
        )
        .withColumn("previous_rank", previous_rank)
        .filter(col("rank_no") <= top)
        .select("date", "country", "rank_no", "levels", "level_share", "previous_rank")
    )


def compute_trends(panel: DataFrame) -> DataFrame:
    """Compute flows over the trailing twelve calendar months and year-over-year level growth."""
    country_window = Window.partitionBy("country")
    running_window = country_window.orderBy("date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    year_ago_window = country_window.orderBy(month_number("date")).rangeBetween(
        Window.unboundedPreceding, -12
    )

    def sum_trailing_year(flow: str) -> Column:
        year_ago_total = coalesce(F.sum(flow).over(year_ago_window), lit(0))
        return (F.sum(flow).over(running_window) - year_ago_total).alias(f"{flow}_12m")

    levels_year_ago = col("levels_year_ago")
    return panel.select(
        "country",
        "date",
        "levels",
        sum_trailing_year("additions"),
        sum_trailing_year("removals"),
        max_by("levels", "date").over(year_ago_window).alias("levels_year_ago"),
    ).withColumn(
        "growth", _safe_divide(col("levels") - levels_year_ago, levels_year_ago)
    )


def detect_listing_spikes(
    panel: DataFrame,
    history: DataFrame,
    lookback: int = 12,
    factor: float = 3,
    min_additions: int = 3,
) -> DataFrame:
    """Return dates with additions, flagging any above ``factor`` times the country's trailing mean.

    ``top_program`` is the most common program code among the entities added on that date.
    """
    country_window = Window.partitionBy("country").orderBy("date")
    lookback_window = country_window.rowsBetween(-lookback, -1)
    additions = col("additions")
    total = F.sum("after_opening").over(lookback_window)
    date_count = count("after_opening").over(lookback_window)
    is_spike = (
        (date_count > 0)
        & (additions >= min_additions)
        & (additions * date_count > total * factor)
    )
    return (
        panel.withColumn(
            "after_opening", when(row_number().over(country_window) > 1, additions)
        )
        .withColumns({"baseline": _safe_divide(total, date_count), "is_wave": is_spike})
        .filter(additions > 0)
        .select("country", "date", "additions", "baseline", "is_wave")
        .join(_find_top_programs(history), ["country", "date"], "left")
    )


def _find_top_programs(history: DataFrame) -> DataFrame:
    return (
        history.filter("add_date = rep_date")
        .withColumn("code", explode(parse_program_codes()))
        .groupBy(
            map_panel_country().alias("country"), col("rep_date").alias("date"), "code"
        )
        .agg(count_distinct("ent_num").alias("entities"))
        .groupBy("country", "date")
        .agg(min_by("code", struct(-col("entities"), "code")).alias("top_program"))
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return when(denominator > 0, numerator / denominator)
