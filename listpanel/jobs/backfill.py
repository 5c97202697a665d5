"""Backfill the saved history from runs that are already in the feed tables."""

from __future__ import annotations

import datetime
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame

from listpanel.errors import DeliveryRefused, MissingState
from listpanel.functions.calendar import Calendar
from listpanel.jobs import state
from listpanel.operators.feed_quality import find_truncated_runs
from listpanel.operators.feeds import Feeds
from listpanel.operators.history import (
    MergeResult,
    filter_changed_since,
    filter_finalized_before,
    filter_open_before,
)
from listpanel.session import run_concurrently
from listpanel.sources.scratch import materialize, new_scratch_path, scratch_scope
from listpanel.sources.store import Draft, Release, Store

# A bitmask of this many runs fits in a single long.
_RUNS_PER_PASS = 60

_CLOSED_LATER = "closed_later"


class LookaheadMerger:
    """Shares passes over the history across releases for the ``expected`` runs of the same feeds.

    A pass merges the requested runs together with the next expected runs, and writes the latter's
    changes to scratch storage. Their releases then write only those changes and reuse the files of
    all other rows. A new pass starts if different runs are requested or the history has changed in
    the meantime. Use an instance within a single scratch scope.

    If ``retractable`` is set, intermediate tables are retained for the lifetime of that scope, so a
    run from the latest pass can be withdrawn without rereading the feeds.
    """

    def __init__(self, expected: Calendar, *, retractable: bool = False) -> None:
        self._expected = expected
        self._retractable = retractable
        self._runs, self._position = Calendar([]), 0
        self._later: DataFrame | None = None
        self._folders: set[str] = set()
        self._latest: MergeResult | None = None
        self._start_folders: list[str] = []

    def merge(self, draft: Draft, feeds: Feeds, runs: Calendar) -> None:
        """Merge one or more runs into a draft's history."""
        is_next_batch = self._runs[self._position :][: len(runs)].dates == runs.dates
        if is_next_batch and set(draft.folders(state.HISTORY)) == self._folders:
            self._write_step(
                draft, filter_changed_since(self._later, self._position), runs
            )
        else:
            self._begin_pass(draft, feeds, runs)

    def without(
        self, run_date: datetime.date, base_release: Release, runs: Calendar
    ) -> MergeResult | None:
        """Return the latest pass's result excluding ``run_date``, or None if it cannot be reused.

        The pass must have merged exactly ``runs`` plus ``run_date`` into ``base_release``.
        """
        can_reuse = (
            self._start_folders == base_release.folders(state.HISTORY)
            and self._latest is not None
            and self._latest.runs.dates == Calendar([*runs.dates, run_date]).dates
            and len(runs) > 1
        )
        # Parquet null-count statistics answer this check without scanning any rows.
        if (
            not can_reuse
            or state.saved_history(base_release).filter("rep_date IS NULL").count()
        ):
            return None
        return self._latest.without(run_date)

    def _begin_pass(self, draft: Draft, feeds: Feeds, runs: Calendar) -> None:
        spark = draft.store.spark
        upcoming_dates = (day for day in self._expected.dates if day > runs.dates[-1])
        pass_runs = Calendar([*runs.dates, *upcoming_dates])[
            : max(_RUNS_PER_PASS, len(runs))
        ]
        scratch_path = new_scratch_path(spark, "later")
        with nullcontext() if self._retractable else scratch_scope(spark):
            merge_result = state.merge_feeds(
                state.saved_history(draft), feeds, pass_runs
            )
            if self._retractable:
                self._latest, self._start_folders = merge_result, draft.folders(
                    state.HISTORY
                )
            if len(pass_runs) == len(runs):
                state.replace_history(draft, merge_result.history)
                return
            traced_df = materialize(merge_result.traced)
            deferred_df = filter_changed_since(traced_df, len(runs))
            deferred_df.write.parquet(scratch_path)
            self._later = spark.read.schema(deferred_df.schema).parquet(scratch_path)
            self._runs, self._position = pass_runs, 0
            draft.clear(state.HISTORY)
            self._write_step(draft, traced_df, runs)

    def _write_step(self, draft: Draft, pending_df: DataFrame, runs: Calendar) -> None:
        stop = self._position + len(runs)
        finalized_df = filter_finalized_before(pending_df, stop)
        open_df = filter_open_before(self._later, stop)
        run_concurrently(
            draft.store.spark,
            partial(draft.replace_part, state.HISTORY, runs.labels[-1], finalized_df),
            partial(draft.replace_part, state.HISTORY, _CLOSED_LATER, open_df),
        )
        self._position, self._folders = stop, set(draft.folders(state.HISTORY))


def merge_run(
    store: Store, feeds: Feeds, run_date: datetime.date, *, panel: bool = True
) -> Release:
    """Merge one run of the clean feeds into the saved history. Withdrawn runs are rejected."""
    if run_date.isoformat() in state.get_withdrawn_runs(store.current()):
        raise DeliveryRefused(f"the run of {run_date} was withdrawn")
    run = Calendar([run_date])
    return state.publish_history(
        build_merged_draft(store, feeds, run), panel=panel, merged=run
    )


def backfill(
    store: Store,
    feeds: Feeds,
    runs: Calendar,
    *,
    min_share: float | None = None,
    runs_per_release: int = 60,
    panel: bool = True,
    lookahead: LookaheadMerger | None = None,
) -> Release:
    """Merge the runs after the ``merged_through`` high-water mark, as the monthly job would have.

    If ``min_share`` is set, a run is skipped when its entity or address count on either list drops
    below that fraction of the previous run's. These runs are recorded in the ``held_back`` fact.
    Withdrawn runs are also skipped. A release is published after every ``runs_per_release`` runs.
    Small batches share a pass over the history; provide ``lookahead`` to share it with later calls
    too.
    """
    release = store.current()
    processed_count = sum(
        label <= release.facts.get("merged_through", "") for label in runs.labels
    )
    truncated_runs = Calendar([])
    if min_share is not None and processed_count < len(runs):
        truncated_runs = find_truncated_runs(
            feeds, runs[max(processed_count - 1, 0) :], min_share
        )
    excluded_labels = {*truncated_runs.labels, *state.get_withdrawn_runs(release)}
    with nullcontext() if lookahead else scratch_scope(store.spark):
        lookahead = lookahead or LookaheadMerger(
            Calendar.parse(set(runs.labels) - excluded_labels)
        )
        for start in range(processed_count, len(runs), runs_per_release):
            batch_labels = set(runs[start : start + runs_per_release].labels)
            valid_runs = Calendar.parse(batch_labels - excluded_labels)
            truncated_labels = sorted(batch_labels.intersection(truncated_runs.labels))
            release = state.publish_history(
                build_merged_draft(store, feeds, valid_runs, lookahead),
                panel=panel,
                merged=valid_runs,
                skipped=Calendar.parse(batch_labels & excluded_labels),
                held_back=release.facts.get("held_back", []) + truncated_labels,
            )
    if panel and state.PANEL_CSV not in release.tables:
        release = state.publish_history(store.draft())
    return release


def build_merged_draft(
    store: Store, feeds: Feeds, runs: Calendar, lookahead: LookaheadMerger | None = None
) -> Draft:
    """Return a draft with the given runs merged into its history, without rebuilding the panel."""
    draft = store.draft()
    if state.HISTORY not in draft.tables:
        raise MissingState(f"no {state.HISTORY} has been saved in {store.root}")
    if runs:
        (lookahead or LookaheadMerger(runs)).merge(draft, feeds, runs)
    return draft
