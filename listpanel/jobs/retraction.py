"""Withdraw a faulty run after it, and possibly later runs, have been merged.

A merge cannot be reverted in place: a closed row does not record which run closed it, and later
merges build on the bad data. The job therefore starts from the latest release without the run and
replays all other runs since then in a single pass.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from listpanel.errors import MissingState, StateConflict
from listpanel.functions.calendar import Calendar
from listpanel.jobs import state
from listpanel.jobs.backfill import LookaheadMerger
from listpanel.operators.feeds import Feeds
from listpanel.operators.revisions import find_corrections
from listpanel.session import run_concurrently
from listpanel.sources.scratch import scratch_scope
from listpanel.sources.store import Release, Store

CORRECTIONS = "corrections"


def retract_run(
    store: Store,
    feeds: Feeds,
    runs: Calendar,
    run_date: datetime.date,
    *,
    lookahead: LookaheadMerger | None = None,
) -> Release:
    """Rebuild and publish the history and panel without a run, plus the resulting corrections.

    ``feeds`` holds the clean rows of the archived ``runs``. The run is recorded as ``withdrawn``,
    so no later job merges it. Withdrawing it again, or a date with no run, is a no-op.
    Raises :class:`MissingState` if the releases before the run have expired or a later run is not
    archived. If a retractable ``lookahead`` merged these feeds, provide it to reuse its pass.
    """
    current = store.current()
    run_label = run_date.isoformat()
    merged_labels = state.merged_runs(current)
    withdrawn_labels = state.get_withdrawn_runs(current)
    if "batch" in current.facts:
        raise StateConflict(
            f"a stream maintains {store.root} from its own record of the runs"
        )
    if run_label in withdrawn_labels or run_label not in [*merged_labels, *runs.labels]:
        return current
    draft = store.draft()
    facts = {"withdrawn": sorted([*withdrawn_labels, run_label])}
    if run_label not in merged_labels:
        return draft.publish(**facts)

    remaining_labels = [label for label in merged_labels if label != run_label]
    base_release = _find_latest_release_with_run_prefix(store, remaining_labels)
    replay_runs = Calendar.parse(
        remaining_labels[len(state.merged_runs(base_release)) :]
    )
    if missing_labels := sorted(set(replay_runs.labels) - set(runs.labels)):
        raise MissingState(
            f"the feeds lack the merged runs of {', '.join(missing_labels)}"
        )
    with scratch_scope(store.spark):
        history = state.saved_history(base_release)
        if replay_runs:
            reused_merge = (
                lookahead.without(run_date, base_release, replay_runs)
                if lookahead
                else None
            )
            history = (
                reused_merge or state.merge_feeds(history, feeds, replay_runs)
            ).history
        corrected_df = state.replace_history(draft, history)
    corrections = find_corrections(
        state.saved_history(current), corrected_df
    ).withColumn("part", lit(run_label))
    run_concurrently(
        store.spark,
        lambda: draft.replace_parts(CORRECTIONS, corrections, "part", [run_label]),
        lambda: state.write_derived_datasets(
            draft, history_csv=state.HISTORY_CSV in current.tables
        ),
    )
    return draft.publish(merged_runs=remaining_labels, **facts)


def read_corrections(release: Release, run_date: datetime.date) -> DataFrame:
    """Return the versions dropped or redated by withdrawing a run; empty if not withdrawn."""
    if CORRECTIONS in release.tables:
        return release.read(CORRECTIONS, [run_date.isoformat()])
    empty_df = state.saved_history(release).filter("false")
    return find_corrections(empty_df, empty_df)


def _find_latest_release_with_run_prefix(
    store: Store, run_labels: list[str]
) -> Release:
    """Return the latest release whose merged runs are a prefix of ``run_labels``."""
    for release in store.releases():
        merged_labels = state.merged_runs(release)
        if (
            state.HISTORY in release.tables
            and merged_labels == run_labels[: len(merged_labels)]
        ):
            return release
    raise MissingState(f"{store.root} no longer has a release from before that run")
