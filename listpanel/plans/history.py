"""Queries that build, replicate, export or analyze the history table."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from listpanel.jobs import (
    archive,
    expiry,
    journal,
    normal_form,
    replica,
    retraction,
    state,
)
from listpanel.jobs.backfill import (
    LookaheadMerger,
    backfill,
    merge_run,
    build_merged_draft,
)
from listpanel.operators import history_reports, panel, revisions
from listpanel.operators.feed_quality import DEFAULT_MIN_SHARE
from listpanel.operators.history import MergeResult
from listpanel.session import run_concurrently
from listpanel.sources import csv_tables
from listpanel.sources.scratch import materialize, scratch_scope
from listpanel.sources.store import Store
from listpanel.sources.tables import DataFolder


def snapshot_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the flattened snapshot of every download by run and return the archive."""
    feeds = DataFolder(spark, data_dir).feeds()
    return archive.read_snapshots(
        archive.archive_snapshots(Store.temporary(spark), feeds)
    )


def history_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved history after an initial load of the first download into an empty store."""
    data = DataFolder(spark, data_dir)
    release = state.first_load(
        Store.temporary(spark), data.feeds(), data.first_run, panel=False
    )
    return state.saved_history(release)


def history_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the first download into the prior history and return the saved result."""
    data = DataFolder(spark, data_dir)
    release = merge_run(
        _create_prior_state_store(data), data.feeds(), data.first_run, panel=False
    )
    return state.saved_history(release)


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every download into the prior history and return the saved result."""
    data = DataFolder(spark, data_dir)
    return state.saved_history(
        backfill(_create_prior_state_store(data), data.feeds(), data.runs, panel=False)
    )


def guarded_backfill(
    spark: SparkSession, data_dir: str, min_share: float = DEFAULT_MIN_SHARE
) -> DataFrame:
    """Backfill the history, skipping truncated downloads, and return the saved panel."""
    data = DataFolder(spark, data_dir)
    release = backfill(
        _create_prior_state_store(data), data.feeds(), data.runs, min_share=min_share
    )
    return state.saved_panel(release)


def release_expiry(spark: SparkSession, data_dir: str, keep: int = 1) -> DataFrame:
    """Return the size of each run's release and whether it is retained after expiry.

    Expiry happens during the last run, after it has saved its history but before its panel.
    """
    data = DataFolder(spark, data_dir)
    store = _create_prior_state_store(data)
    feeds = data.feeds()
    last_run = data.runs[-1:]
    lookahead = LookaheadMerger(data.runs)
    backfill(store, feeds, data.runs[:-1], runs_per_release=1, lookahead=lookahead)
    draft = build_merged_draft(store, feeds, last_run, lookahead)
    before_expiry = materialize(expiry.get_release_sizes(store))
    expiry.expire(spark, store.root, keep)
    state.publish_history(draft, merged=last_run)
    retained = materialize(expiry.get_release_sizes(store)).withColumn(
        "kept", lit(True)
    )
    expired = before_expiry.join(retained, "release", "left_anti").withColumn(
        "kept", lit(False)
    )
    run_releases = retained.unionByName(expired).filter("run_date IS NOT NULL")
    return run_releases.select(
        "run_date", "kept", "history_rows", "open_rows", "panel_rows"
    )


def run_retraction(
    spark: SparkSession,
    data_dir: str,
    run_date: datetime.date = datetime.date(2023, 11, 30),
) -> DataFrame:
    """Retract one download from the fully merged history and return the saved corrections."""
    data = DataFolder(spark, data_dir)
    store = _create_prior_state_store(data)
    merger = LookaheadMerger(data.runs, retractable=True)
    with scratch_scope(spark):
        backfill(store, data.feeds(), data.runs, lookahead=merger)
        release = retraction.retract_run(
            store, data.feeds(), data.runs, run_date, lookahead=merger
        )
    return retraction.read_corrections(release, run_date)


def history_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row present in the history after any download, from the compacted journal."""
    data = DataFolder(spark, data_dir)
    store = Store.temporary(spark)
    journal.record_runs(store, data.history(), data.feeds(), data.runs)
    return journal.read_journal(journal.compact(store))


def history_normalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the prior history as deduplicated entity, address, alias and comment records."""
    history = DataFolder(spark, data_dir).history()
    release = normal_form.save_normal_form(Store.temporary(spark), history)
    return normal_form.read_normal_form(release).all_records()


def history_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the first download's inserts and updates into a replica and return the change set."""
    data = DataFolder(spark, data_dir)
    store = Store.temporary(spark)
    merge_result, _ = run_concurrently(
        spark,
        lambda: state.merge_feeds(data.history(), data.feeds(), data.runs[:1]),
        lambda: replica.seed_replica(store, data.history()),
    )
    return replica.upsert_replica(store, merge_result.changes).read(replica.CHANGE_SET)


def history_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the prior history as a CSV dataset and return its records."""
    data = DataFolder(spark, data_dir)
    folder = state.export_history(_create_prior_state_store(data)).folder(
        state.HISTORY_CSV
    )
    records = csv_tables.read_records(spark, folder, data.history().schema)
    return records.select("ent_num", "record_text")


def removal_backdating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how far each removal is backdated from the download in which it was detected."""
    return revisions.removal_backdating(_merge_dates_only(DataFolder(spark, data_dir)))


def false_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs listed in the latest download but marked as removed in the merged history."""
    return revisions.false_removals(_merge_dates_only(DataFolder(spark, data_dir)))


def panel_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel as it would have been published after each download, stored by vintage."""
    data = DataFolder(spark, data_dir)
    vintages = revisions.panel_vintages(
        _merge_dates_only(data), panel.build_panel(data.history())
    )
    return (
        Store.temporary(spark)
        .save_parts("vintages", vintages, "vintage")
        .read("vintages")
    )


def history_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the new values introduced by each subsequent version of a pair."""
    return history_reports.summarize_amendments(DataFolder(spark, data_dir).history())


def list_as_of(
    spark: SparkSession, data_dir: str, day: datetime.date = datetime.date(2022, 6, 15)
) -> DataFrame:
    """Return the entities listed in each country as of ``day``."""
    return history_reports.get_listings_as_of(
        DataFolder(spark, data_dir).history(), day
    )


def listing_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing periods from which the panel's counts are derived."""
    return panel.build_lifetimes(DataFolder(spark, data_dir).history())


def _merge_dates_only(data: DataFolder) -> MergeResult:
    return state.merge_feeds(data.history(), data.feeds(), data.runs, dates_only=True)


def _create_prior_state_store(data: DataFolder) -> Store:
    store = Store.temporary(data.spark)
    state.adopt_history(store, data.history_path, panel=False)
    return store
