"""Queries on relationships between entities: links, shared addresses and shared names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listpanel.operators import links, names, places
from listpanel.schemas import ADDRESSES, COMMENTS, ENTITIES
from listpanel.sources.tables import DataFolder


def entity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the 'Linked To' names in the latest download's remarks to listed entities."""
    return links.entity_links(_find_latest_links(DataFolder(spark, data_dir)))


def link_exposure(
    spark: SparkSession, data_dir: str, country: str = "Russia"
) -> DataFrame:
    """Find entities linked to a country directly or transitively."""
    data = DataFolder(spark, data_dir)
    entities = data.latest(ENTITIES)
    addresses = data.latest(ADDRESSES)
    return links.compute_country_exposure(
        _find_latest_links(data), entities, addresses, country
    )


def link_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each listed entity in the link graph."""
    return links.compute_centrality(_find_latest_links(DataFolder(spark, data_dir)))


def link_communities(
    spark: SparkSession, data_dir: str, resolution: float = 1.0
) -> DataFrame:
    """Detect communities (business groups) in the graph of links and shared addresses."""
    data = DataFolder(spark, data_dir)
    entities = data.latest(ENTITIES)
    addresses = data.latest(ADDRESSES)
    return links.detect_communities(
        _find_latest_links(data), entities, addresses, resolution
    )


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses shared by multiple entities in the latest download."""
    data = DataFolder(spark, data_dir)
    return places.shared_addresses(data.latest(ENTITIES), data.latest(ADDRESSES))


def address_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find networks of entities connected by shared addresses."""
    data = DataFolder(spark, data_dir)
    return places.address_networks(data.latest(ENTITIES), data.latest(ADDRESSES))


def shared_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group entity numbers connected by shared names or aliases."""
    return names.group_by_shared_names(DataFolder(spark, data_dir).history())


def renumbered_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find removed entities that were probably relisted under a new entity number."""
    return names.renumbered_entities(DataFolder(spark, data_dir).history())


def _find_latest_links(data: DataFolder) -> links.Links:
    return links.find_links(data.latest(ENTITIES), data.latest(COMMENTS))
