"""Queries that track individual entities across downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listpanel.jobs.master import MASTER, upsert_master
from listpanel.operators import changes, entities, remarks
from listpanel.schemas import ADDRESSES, ALIASES, COMMENTS, ENTITIES
from listpanel.sources.store import Store
from listpanel.sources.tables import DataFolder


def entity_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the master table from the earlier downloads, then upsert the latest one."""
    data = DataFolder(spark, data_dir)
    store = Store.temporary(spark)
    entities_df = data.clean(ENTITIES)
    upsert_master(store, entities_df, data.runs[:-1])
    return upsert_master(store, entities_df, data.runs[-1:]).read(MASTER)


def entity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a nested profile for each entity in the latest download."""
    data = DataFolder(spark, data_dir)
    profiles = entities.build_entity_profiles(
        *map(data.latest, (ENTITIES, ADDRESSES, ALIASES))
    )
    return Store.temporary(spark).save("entity_profiles", profiles)


def entity_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the versions of each entity's record, with their validity intervals."""
    data = DataFolder(spark, data_dir)
    versions = entities.versions(data.clean(ENTITIES), data.runs)
    return Store.temporary(spark).save("entity_versions", versions)


def entity_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level changes for each entity, with the old and new values."""
    data = DataFolder(spark, data_dir)
    return entities.detect_field_changes(data.clean(ENTITIES), data.runs)


def list_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities that moved between the main and consolidated lists."""
    data = DataFolder(spark, data_dir)
    return entities.list_transfers(data.clean(ENTITIES), data.runs)


def vessel_fleets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize listed vessels by flag for each download."""
    data = DataFolder(spark, data_dir)
    return entities.vessel_fleets(data.clean(ENTITIES), data.runs)


def remark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each entity's full remarks in the latest download into typed items."""
    data = DataFolder(spark, data_dir)
    records = remarks.with_full_remarks(data.latest(ENTITIES), data.latest(COMMENTS))
    return remarks.remark_items(records)


def pair_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entity-country pairs added, removed or amended by each download."""
    data = DataFolder(spark, data_dir)
    return changes.pair_changes(data.feeds(), data.runs)


def listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed spells (continuous listing periods) of each entity-country pair."""
    data = DataFolder(spark, data_dir)
    return changes.listing_spells(
        data.clean(ENTITIES), data.clean(ADDRESSES), data.runs
    )


def relistings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities that were removed from a country's list and later relisted."""
    data = DataFolder(spark, data_dir)
    return changes.find_relistings(data.feeds(), data.runs)


def country_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count relocations of listed entities between countries."""
    data = DataFolder(spark, data_dir)
    return changes.country_moves(data.clean(ENTITIES), data.clean(ADDRESSES), data.runs)
