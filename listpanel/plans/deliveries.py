"""Queries on deliveries stored as raw CSV text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listpanel.functions.calendar import Calendar
from listpanel.jobs import archive, state
from listpanel.jobs.intake import intake, intake_log
from listpanel.jobs.publication import Publication
from listpanel.jobs.refresh import refresh, write_history
from listpanel.operators import records
from listpanel.operators.feed_quality import compute_control_totals
from listpanel.operators.snapshot import build_snapshots
from listpanel.session import run_concurrently
from listpanel.sources.deliveries import (
    Delivery,
    read_accepted,
    restore_deliveries,
    skipping_refusal,
)
from listpanel.sources.scratch import new_scratch_path
from listpanel.sources.store import Store
from listpanel.sources.tables import DataFolder

# Files written with LF line endings when simulating the intake; the others keep CRLF.
_LF_FILES = ("add.csv", "alt.csv", "cons_prim.csv", "cons_comments.csv")


def monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the month-end job on every delivery in date order and return the resulting panel."""
    store, deliveries = _prepare_store_and_deliveries(DataFolder(spark, data_dir))
    for delivery in deliveries:
        with skipping_refusal():
            refresh(spark, delivery.folder, store.root, delivery.run_date)
    return state.saved_panel(store.current())


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after a simulated crash recovery; it must match an uninterrupted run.

    The job for the last accepted delivery stops once its history is written. It is then restarted
    from the saved state alone, and finally rerun on the same delivery to exercise idempotency.
    """
    data = DataFolder(spark, data_dir)
    store, deliveries = _prepare_store_and_deliveries(data)
    validation_results = records.validate_deliveries(data.records())
    accepted_runs = Calendar.of(validation_results.filter("accepted"), "run_date")
    for delivery in deliveries:
        with skipping_refusal():
            if delivery.run_date in accepted_runs[-1:].dates:
                write_history(store, delivery)
                refresh(spark, delivery.folder, store.root, delivery.run_date)
            refresh(spark, delivery.folder, store.root, delivery.run_date)
    return state.saved_history(store.current())


def landing_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all deliveries with mixed line endings, run the intake job and return its saved log."""
    data = DataFolder(spark, data_dir)
    store = Store.temporary(spark)
    landing_dir = new_scratch_path(spark, "landing")
    run_concurrently(
        spark,
        lambda: state.adopt_history(store, data.history_path),
        lambda: restore_deliveries(data.records(), landing_dir, _LF_FILES),
    )
    return intake_log(intake(spark, landing_dir, store.root))


def dataset_publication(
    spark: SparkSession, data_dir: str, history_path: str = "", panel_path: str = ""
) -> DataFrame:
    """Publish the prior state and each merged delivery to two fixed paths; return their contents.

    An omitted path defaults to a location in the shared scratch folder.
    """
    public_dir = new_scratch_path(spark, "public")
    paths = (
        history_path or f"{public_dir}/history",
        panel_path or f"{public_dir}/panel.csv",
    )
    publication = Publication(*paths)
    store, deliveries = _prepare_store_and_deliveries(DataFolder(spark, data_dir))
    publication.publish(store.current())
    for delivery in deliveries:
        with skipping_refusal():
            publication.publish(
                refresh(spark, delivery.folder, store.root, delivery.run_date)
            )
    return publication.records(spark)


def snapshot_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the snapshot of every accepted delivery from its eight CSV files."""
    return build_snapshots(
        read_accepted(spark, _restore_to_landing(DataFolder(spark, data_dir)))
    )


def feed_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accepted deliveries into four typed feed tables and return control totals."""
    store = Store.temporary(spark)
    for delivery in _restore_to_landing(DataFolder(spark, data_dir)):
        with skipping_refusal():
            archive.load_delivery(store, delivery)
    return compute_control_totals(*archive.read_loaded_feeds(store))


def delivery_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts and a status for each file, and whether its delivery may be merged."""
    return records.validate_deliveries(DataFolder(spark, data_dir).records())


def bad_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the records that fail a delivery to a quarantine table and return it."""
    invalid_records = records.bad_records(DataFolder(spark, data_dir).records())
    return Store.temporary(spark).save("quarantine", invalid_records)


def _restore_to_landing(data: DataFolder) -> list[Delivery]:
    return restore_deliveries(data.records(), new_scratch_path(data.spark, "landing"))


def _prepare_store_and_deliveries(data: DataFolder) -> tuple[Store, list[Delivery]]:
    store = Store.temporary(data.spark)
    _, deliveries = run_concurrently(
        data.spark,
        lambda: state.adopt_history(store, data.history_path),
        lambda: _restore_to_landing(data),
    )
    return store, deliveries
