"""Data quality checks on the feed tables, the history and the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listpanel.operators import feed_quality, history_reports
from listpanel.schemas import ADDRESSES, ENTITIES
from listpanel.sources.tables import DataFolder


def feed_volume_check(
    spark: SparkSession,
    data_dir: str,
    min_share: float = feed_quality.DEFAULT_MIN_SHARE,
) -> DataFrame:
    """Compare each file's volume with the previous run to detect truncated files."""
    data = DataFolder(spark, data_dir)
    return feed_quality.check_file_volumes(data.feeds(), data.runs, min_share)


def feed_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses, aliases and comments with no matching entity."""
    return feed_quality.find_orphan_records(DataFolder(spark, data_dir).feeds())


def feed_key_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate record keys within each file."""
    return feed_quality.find_duplicate_keys(DataFolder(spark, data_dir).feeds())


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw text column per download to detect format drift."""
    return feed_quality.profile_columns(DataFolder(spark, data_dir).raw_feeds())


def snapshot_fanout(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Find the entities with the largest row fan-out in each snapshot."""
    return feed_quality.find_largest_fanouts(DataFolder(spark, data_dir).feeds(), top)


def uncounted_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed entities excluded from every country's count, with the reason."""
    data = DataFolder(spark, data_dir)
    return feed_quality.uncounted_entities(data.clean(ENTITIES), data.clean(ADDRESSES))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs a merge would miss after each day of waiting for late-arriving rows."""
    data = DataFolder(spark, data_dir)
    return feed_quality.arrival_delays(data.clean(ENTITIES), data.clean(ADDRESSES))


def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs that violate the history's integrity rules."""
    return history_reports.audit_history(DataFolder(spark, data_dir).history())


def country_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the panel handles each country label and whether it joins to external data."""
    data = DataFolder(spark, data_dir)
    return history_reports.audit_country_labels(data.history(), data.indicators())


def panel_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each country's latest panel level with its count of currently listed entities."""
    return history_reports.reconcile_panel(DataFolder(spark, data_dir).history())
