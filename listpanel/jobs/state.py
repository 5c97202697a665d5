"""State shared by the history jobs: the history table and the datasets derived from it."""

from __future__ import annotations

import datetime
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode

from listpanel.errors import StateConflict
from listpanel.functions.calendar import Calendar
from listpanel.operators.feeds import Feeds
from listpanel.operators.history import MergeResult, merge_runs, opening_history
from listpanel.operators.panel import build_panel, get_panel_dates
from listpanel.operators.snapshot import build_distinct_payloads
from listpanel.schemas import FEEDS
from listpanel.session import run_concurrently
from listpanel.sources import csv_tables
from listpanel.sources.paths import SharedPath
from listpanel.sources.store import Draft, Release, Store

HISTORY = "history"
HISTORY_CSV = "history_csv"
PANEL_CSV = "panel_csv"
HISTORY_LINKS = "history_links"
HISTORY_RECORDS = tuple(f"history_{feed.name}" for feed in FEEDS)

# Tables derived from the history. They become stale and must be dropped when it changes.
DERIVED_TABLES = (HISTORY_CSV, PANEL_CSV, HISTORY_LINKS, *HISTORY_RECORDS)


def saved_history(release: Release) -> DataFrame:
    """Read a release's history table."""
    return release.read(HISTORY)


def replace_history(draft: Draft, history: DataFrame) -> DataFrame:
    """Write a draft's history and record its report dates in one pass. Return the saved table."""
    observation = Observation()
    dates = collect_set("rep_date").cast("array<string>").alias("dates")
    saved_df = draft.write(HISTORY, history.observe(observation, dates))
    draft.tables[HISTORY]["reports"] = {
        "folders": draft.folders(HISTORY),
        **observation.get,
    }
    return saved_df


def read_report_dates(release: Release) -> DataFrame:
    """Return ``rep_date`` values from metadata, or from the history if that is missing or stale."""
    folders = release.folders(HISTORY)
    metadata = release.tables[HISTORY].get("reports", {})
    if metadata.get("folders") != folders:
        return saved_history(release).select("rep_date")
    dates = explode(Calendar.parse(metadata["dates"]).array)
    return release.store.spark.range(1, numPartitions=1).select(dates.alias("rep_date"))


def saved_panel(release: Release) -> DataFrame:
    """Read a release's panel from its published CSV."""
    return csv_tables.read_panel_csv(release.store.spark, release.folder(PANEL_CSV))


def get_latest_report_date(history: DataFrame) -> datetime.date:
    """Return the latest date a version was added to the history. Earlier runs are backdated."""
    (latest_date,) = history.select(F.max("rep_date")).first()
    return latest_date or datetime.date.min


def merge_feeds(
    history: DataFrame, feeds: Feeds, runs: Calendar, *, dates_only: bool = False
) -> MergeResult:
    """Merge the clean feed snapshots for the given runs into a history."""
    return merge_runs(
        history, build_distinct_payloads(feeds, runs), runs, dates_only=dates_only
    )


def build_initial_history(feeds: Feeds, run_date: datetime.date) -> DataFrame:
    """Build the initial history from one run of the clean feeds. All rows count as the baseline."""
    return opening_history(
        build_distinct_payloads(feeds, Calendar([run_date])), run_date
    )


def write_derived_datasets(
    draft: Draft, *, panel: bool = True, history_csv: bool = False
) -> None:
    """Write the CSV datasets derived from a draft's history.

    Any dataset that is not rebuilt is dropped from the release, since it would be stale.
    """
    history = saved_history(draft)

    def write_panel() -> None:
        dates = get_panel_dates(read_report_dates(draft))
        csv_tables.write_panel_csv(
            build_panel(history, dates=dates), draft.new_folder(PANEL_CSV)
        )

    def write_history_csv() -> None:
        csv_tables.write_csv(history, draft.new_folder(HISTORY_CSV))

    draft.leave_out(*DERIVED_TABLES)
    writers = {write_panel: panel, write_history_csv: history_csv}
    run_concurrently(
        draft.store.spark, *(writer for writer, enabled in writers.items() if enabled)
    )


def merged_runs(release: Release) -> list[str]:
    """Return the sorted dates of the runs merged into a release's history."""
    return release.facts.get("merged_runs", [])


def get_withdrawn_runs(release: Release) -> list[str]:
    """Return the dates of the runs that were withdrawn as faulty and must not be merged again."""
    return release.facts.get("withdrawn", [])


def publish_history(
    draft: Draft,
    *,
    panel: bool = True,
    history_csv: bool = False,
    merged: Calendar = Calendar([]),
    skipped: Calendar = Calendar([]),
    **facts: Any,
) -> Release:
    """Publish a draft's history and its derived datasets as the current release.

    Runs that were ``merged`` or intentionally ``skipped`` are tracked in the release metadata,
    because a run with no changes cannot be detected from the history itself.
    """
    if processed_labels := merged.labels + skipped.labels:
        facts["merged_through"] = max(
            draft.facts.get("merged_through", ""), *processed_labels
        )
        facts["merged_runs"] = sorted({*merged_runs(draft), *merged.labels})
    write_derived_datasets(draft, panel=panel, history_csv=history_csv)
    return draft.publish(**facts)


def adopt_history(store: Store, path: str, *, panel: bool = True) -> Release:
    """Initialize the store from a Parquet history, referenced in place and never modified."""
    draft = create_initial_draft(store)
    draft.adopt(HISTORY, path)
    return publish_history(draft, panel=panel)


def import_history(store: Store, csv_path: str, *, panel: bool = True) -> Release:
    """Initialize the store from a history in CSV format."""
    draft = create_initial_draft(store)
    draft.write(HISTORY, csv_tables.read_history_csv(store.spark, csv_path))
    return publish_history(draft, panel=panel)


def first_load(
    store: Store, feeds: Feeds, run_date: datetime.date, *, panel: bool = True
) -> Release:
    """Initialize the store from one run of the clean feeds."""
    draft = create_initial_draft(store)
    draft.write(HISTORY, build_initial_history(feeds, run_date))
    return publish_history(draft, panel=panel, merged=Calendar([run_date]))


def export_history(store: Store) -> Release:
    """Publish the current history as CSV, replacing any earlier export."""
    draft = store.draft()
    csv_tables.write_csv(saved_history(draft), draft.new_folder(HISTORY_CSV))
    return draft.publish()


def export_release(release: Release, output_dir: str) -> None:
    """Write ``history`` and ``panel`` as CSV datasets with legacy headers to a new directory."""
    if SharedPath(release.store.spark, output_dir).exists():
        raise StateConflict(f"{output_dir} already exists")
    history = csv_tables.with_legacy_headers(saved_history(release))
    panel = csv_tables.with_legacy_headers(saved_panel(release))
    csv_tables.write_csv(history, f"{output_dir}/history")
    csv_tables.write_panel_csv(panel, f"{output_dir}/panel")


def create_initial_draft(store: Store) -> Draft:
    """Create a draft for the initial history. Raises ``StateConflict`` if a history exists."""
    draft = store.draft()
    if HISTORY in draft.tables:
        raise StateConflict(f"{store.root} already holds a history")
    return draft
