"""Queries that run a streaming job over all available feed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listpanel.jobs import state
from listpanel.schemas import ADDRESSES, ENTITIES
from listpanel.sources.store import Store
from listpanel.sources.tables import DataFolder
from listpanel.streaming import addresses, alerts, entity_addresses, readiness, refresh


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all four feeds into the prior history and return the saved panel."""
    data = DataFolder(spark, data_dir)
    store = Store.temporary(spark)
    state.adopt_history(store, data.history_path, panel=False)
    refresh.start_refresh(data.streams(), store).awaitTermination()
    return state.saved_panel(store.current())


def stream_address_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each cleaned address record exactly once and return the resulting table."""
    data = DataFolder(spark, data_dir)
    store = Store.temporary(spark)
    addresses.start_ingest(data.stream(ADDRESSES), store).awaitTermination()
    return store.current().read(addresses.ADDRESS_RECORDS_TABLE)


def stream_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming entity-country pairs that never appear in the prior history."""
    data = DataFolder(spark, data_dir)
    store = Store.temporary(spark)
    addresses.start_new_listings(
        data.stream(ADDRESSES), data.history(), store
    ).awaitTermination()
    return store.current().read(addresses.NEW_LISTINGS_TABLE)


def stream_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct entities and addresses in the stream per month and country."""
    data = DataFolder(spark, data_dir)
    store = Store.temporary(spark)
    addresses.start_monthly_counts(data.stream(ADDRESSES), store).awaitTermination()
    return store.current().read(addresses.MONTHLY_COUNTS_TABLE)


def stream_delisting_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts still in effect for entities missing from a download."""
    data = DataFolder(spark, data_dir)
    store = Store.temporary(spark)
    alerts.start_alerts(data.stream(ENTITIES), store).awaitTermination()
    return store.current().read(alerts.ALERTS_TABLE)


def stream_entity_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join incoming entities to the addresses that arrive within one day of them."""
    data = DataFolder(spark, data_dir)
    store = Store.temporary(spark)
    query = entity_addresses.start_join(
        data.stream(ENTITIES), data.stream(ADDRESSES), store
    )
    query.awaitTermination()
    return entity_addresses.read_joined_rows(store)


def stream_run_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether all eight files of each download are complete, and how much arrived late."""
    data = DataFolder(spark, data_dir)
    store = Store.temporary(spark)
    readiness.start_readiness(data.streams(), store).awaitTermination()
    return store.current().read(readiness.RUN_STATUS)
