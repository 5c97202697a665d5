"""A journal of per-run changes that supports point-in-time reads of the history.

The journal has two tables. ``journal_changes`` has one partition per run since the last compaction,
holding the rows that run inserted or updated. ``journal`` holds all earlier rows with their
``known_from``/``known_to`` interval: one partition for current rows, and one for each run that
superseded rows. Compaction moves the changes into ``journal`` and never rewrites a partition of
superseded rows.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from listpanel.errors import MissingState
from listpanel.functions.calendar import Calendar
from listpanel.jobs import state
from listpanel.operators.feeds import Feeds
from listpanel.operators.journal import (
    build_journal_entries,
    get_history_as_of,
    with_known_to,
)
from listpanel.sources.scratch import scratch_scope
from listpanel.sources.store import Release, Store

COMPACTED = "journal"
CHANGES = "journal_changes"

_CURRENT = "current"


def record_runs(
    store: Store, initial_history: DataFrame, feeds: Feeds, runs: Calendar
) -> Release:
    """Merge the runs after the last recorded run, and store each run's changes.

    A new journal starts from ``initial_history`` and stores a full snapshot for its first run.
    """
    draft = store.draft()
    recorded_runs = get_recorded_runs(draft)
    pending_runs = Calendar(
        day for day in runs.dates if not recorded_runs or day > recorded_runs.dates[-1]
    )
    if recorded_runs and not pending_runs:
        return store.current()
    with scratch_scope(store.spark):
        history = (
            read_history_as_of(draft, recorded_runs.dates[-1])
            if recorded_runs
            else initial_history
        )
        entries = build_journal_entries(
            state.merge_feeds(history, feeds, pending_runs), opening=not recorded_runs
        )
        if not recorded_runs:
            initial_entries = entries.filter(pending_runs[:1].contains("known_from"))
            initial_entries = initial_entries.withColumn(
                "known_to", lit(None).cast("date")
            )
            draft.replace_parts(COMPACTED, initial_entries, lit(_CURRENT))
            entries = entries.filter(pending_runs[1:].contains("known_from"))
        draft.replace_parts(CHANGES, entries, "known_from")
    return draft.publish(journal_runs=recorded_runs.labels + pending_runs.labels)


def compact(store: Store) -> Release:
    """Compact the stored changes so that reads need no join. All past states are preserved."""
    draft = store.draft()
    if not draft.parts(CHANGES):
        return store.current()
    partition_key = coalesce(col("known_to").cast("string"), lit(_CURRENT))
    draft.replace_parts(
        COMPACTED,
        _merge_uncompacted_changes(draft, draft.parts(CHANGES)),
        partition_key,
        [_CURRENT],
    )
    draft.clear(CHANGES)
    return draft.publish()


def get_recorded_runs(release: Release) -> Calendar:
    """Return the runs recorded in the journal."""
    return Calendar.parse(release.facts.get("journal_runs", []))


def read_journal(release: Release) -> DataFrame:
    """Return all row versions, with ``known_from`` (inclusive) and ``known_to`` (exclusive)."""
    superseded_parts = [part for part in release.parts(COMPACTED) if part != _CURRENT]
    return _merge_uncompacted_changes(release, release.parts(CHANGES)).unionByName(
        release.read(COMPACTED, superseded_parts)
    )


def read_history_as_of(release: Release, run_date: datetime.date) -> DataFrame:
    """Read the history as of the last run on or before ``run_date``, with partition pruning."""
    runs = get_recorded_runs(release)
    run_label = run_date.isoformat()
    if not runs or run_date < runs.dates[0]:
        raise MissingState(
            f"the journal in {release.store.root} has no run up to {run_date}"
        )
    superseded_parts = [
        part
        for part in release.parts(COMPACTED)
        if part != _CURRENT and part > run_label
    ]
    entries = _merge_uncompacted_changes(
        release, [part for part in release.parts(CHANGES) if part <= run_label]
    )
    return get_history_as_of(
        entries.unionByName(release.read(COMPACTED, superseded_parts)), run_date
    )


def _merge_uncompacted_changes(release: Release, change_parts: list[str]) -> DataFrame:
    """Merge the given change partitions into the rows that were current at the last compaction."""
    current_df = release.read(COMPACTED, [_CURRENT])
    return (
        with_known_to(current_df, release.read(CHANGES, change_parts))
        if change_parts
        else current_df
    )
