"""Queries that compute estimates from sketches and fitted models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listpanel.jobs import summaries
from listpanel.models import delisting, forecast, imputation, resolution, trajectories
from listpanel.operators import durations, research_panels, sketches
from listpanel.operators.panel import build_panel
from listpanel.schemas import ADDRESSES, ENTITIES
from listpanel.sources.store import Store
from listpanel.sources.tables import DataFolder


def approx_country_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct entities per country and quarter, with totals, from stored sketches."""
    addresses = DataFolder(spark, data_dir).clean(ADDRESSES)
    return summaries.update_entity_estimates(Store.temporary(spark), addresses)


def approx_run_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pairwise overlap between downloads from stored sketches."""
    addresses = DataFolder(spark, data_dir).clean(ADDRESSES)
    return summaries.update_run_overlaps(Store.temporary(spark), addresses)


def approx_listing_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration percentiles for ended listings, per country and overall."""
    return durations.estimate_duration_percentiles(
        DataFolder(spark, data_dir).history()
    )


def approx_heavy_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent entities (heavy hitters) in the address feed."""
    return sketches.find_heavy_hitters(DataFolder(spark, data_dir).clean(ADDRESSES))


def delisting_risk(
    spark: SparkSession, data_dir: str, horizon_days: int = delisting.HALF_YEAR_DAYS
) -> DataFrame:
    """Return each entity's delisting risk as of the middle download, with the actual outcome.

    The prediction covers ``horizon_days``. To avoid data leakage from later downloads, set it to
    the expected time between the middle download and the last.
    """
    data = DataFolder(spark, data_dir)
    return delisting.backtest_risk(
        data.history(), data.clean(ENTITIES), data.runs, horizon_days
    )


def country_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each entity's country from its own record in the latest download."""
    data = DataFolder(spark, data_dir)
    return imputation.impute_countries(
        data.clean(ENTITIES), data.clean(ADDRESSES), data.runs[-1:]
    )


def levels_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual levels for the panel's last three dates."""
    return forecast.backtest_levels(build_panel(DataFolder(spark, data_dir).history()))


def country_trajectory_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster countries by the shape of their listing trajectories."""
    panel = build_panel(DataFolder(spark, data_dir).history())
    return trajectories.cluster_trajectories(panel, clusters)


def entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entity numbers that refer to the same real-world entity."""
    data = DataFolder(spark, data_dir)
    return resolution.resolve_entities(data.feeds(), data.history())


def resolved_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the observed country panel, corrected for duplicate and changed entity numbers."""
    data = DataFolder(spark, data_dir)
    return research_panels.build_resolved_panel(
        data.clean(ENTITIES),
        data.clean(ADDRESSES),
        data.runs,
        entity_resolution(spark, data_dir),
    )
