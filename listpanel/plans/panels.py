"""Queries for the published panel, its time series, and derived research panels and analyses."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from listpanel.errors import UnknownSeries
from listpanel.jobs import state
from listpanel.models.growth import fit_growth_regression
from listpanel.operators import (
    durations,
    panel_analysis,
    programs,
    research_panels,
    series,
)
from listpanel.operators.flow_causes import compute_flow_causes
from listpanel.operators.panel import build_panel
from listpanel.schemas import ADDRESSES, ENTITIES
from listpanel.sources.store import Store
from listpanel.sources.tables import DataFolder

logger = logging.getLogger(__name__)


def country_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return levels, additions, removals and net change by country and date as published in CSV."""
    history_path = DataFolder(spark, data_dir).history_path
    return state.saved_panel(state.adopt_history(Store.temporary(spark), history_path))


def country_series(
    spark: SparkSession, data_dir: str, country: str = "Russia", metric: str = "levels"
) -> DataFrame:
    """Return the series for one country and metric, or no rows if the request fails validation."""
    panel = country_panel(spark, data_dir)
    try:
        return series.checked_series(panel, country, metric)
    except UnknownSeries as exc:
        logger.warning("refused series: %s", exc)
        return panel.select("date", "levels").filter("false")


def explorer_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the panel into the explorer's series: one per country for each of four metrics."""
    return series.unpivot_panel(country_panel(spark, data_dir))


def explorer_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries available in the explorer, numbered in sorted order."""
    return series.country_choices(DataFolder(spark, data_dir).history())


def calendar_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free monthly country panel that preserves every addition and removal."""
    return research_panels.calendar_panel(DataFolder(spark, data_dir).history())


def observed_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country panel from the entities observed in each download."""
    data = DataFolder(spark, data_dir)
    return research_panels.observed_panel(
        data.clean(ENTITIES), data.clean(ADDRESSES), data.runs
    )


def quarterly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the country panel by quarter, treating stocks and flows separately."""
    return panel_analysis.aggregate_by_quarter(
        build_panel(DataFolder(spark, data_dir).history())
    )


def program_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return levels and flows by listing program."""
    return research_panels.program_panel(DataFolder(spark, data_dir).history())


def entity_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's listing status on every panel date since it was first reported."""
    return research_panels.build_entity_panel(DataFolder(spark, data_dir).history())


def entity_totals_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct listed entities by list, type and country, with all subtotals."""
    return research_panels.compute_entity_totals(DataFolder(spark, data_dir).history())


def panel_with_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's levels per capita and per unit of GDP."""
    data = DataFolder(spark, data_dir)
    return panel_analysis.with_indicators(
        build_panel(data.history()), data.indicators()
    )


def listing_growth_regression(
    spark: SparkSession, data_dir: str, max_horizon: int = 2
) -> DataFrame:
    """Regress GDP growth on listings at each yearly horizon with country and year fixed effects."""
    data = DataFolder(spark, data_dir)
    return fit_growth_regression(
        build_panel(data.history()), data.indicators(), range(max_horizon + 1)
    )


def panel_flow_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the panel's additions and removals by underlying cause."""
    return compute_flow_causes(DataFolder(spark, data_dir).history())


def region_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct listed entities per world region, with its share of the global total."""
    data = DataFolder(spark, data_dir)
    return research_panels.region_panel(data.history(), data.indicators())


def country_ranking(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Rank the countries with the most listings on each date."""
    return panel_analysis.rank_top_countries(
        build_panel(DataFolder(spark, data_dir).history()), top
    )


def panel_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing twelve-month flows and year-on-year growth for each country."""
    return panel_analysis.compute_trends(
        build_panel(DataFolder(spark, data_dir).history())
    )


def listing_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates when a country's additions spike above baseline, and the program responsible."""
    history = DataFolder(spark, data_dir).history()
    return panel_analysis.detect_listing_spikes(build_panel(history), history)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each quarterly cohort of new listings."""
    return durations.cohort_retention(DataFolder(spark, data_dir).history())


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival curves for listings, per country and overall."""
    return durations.estimate_survival_curves(DataFolder(spark, data_dir).history())


def country_co_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the countries that share listed entities in each download."""
    data = DataFolder(spark, data_dir)
    return research_panels.compute_co_listing(
        data.clean(ENTITIES), data.clean(ADDRESSES), data.runs
    )


def program_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent combinations of programs under which entities are listed."""
    return programs.find_frequent_combinations(DataFolder(spark, data_dir).history())
