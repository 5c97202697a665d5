"""Incrementally refresh the history and panel from feed rows that arrive in any order.

A partially delivered run produces false removals, and a merge cannot be undone. The job therefore
stores the deduplicated input rows along with history *checkpoints* as of earlier runs. Each batch
replays the merge from the latest checkpoint before the runs it affects. The provisional history is
published but never used as the base of a later merge.

Entities merge independently. A new run affects all of them, so the history is fully rewritten. New
rows for known runs affect only their own entities: those are re-merged and saved as a delta, and
the panel counts are adjusted by the difference. Duplicate rows cause no writes.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit
from pyspark.sql.streaming import StreamingQuery

from listpanel.errors import MissingState
from listpanel.functions.calendar import Calendar
from listpanel.jobs import state
from listpanel.operators.feeds import Feeds, clean, with_run_set
from listpanel.operators.panel import (
    build_panel_from_counts,
    compute_panel_counts,
    update_panel_counts,
)
from listpanel.schemas import ENTITIES
from listpanel.session import get_shuffle_partitions
from listpanel.sources.csv_tables import write_panel_csv
from listpanel.sources.layers import KEY_COLUMN, EntityKeys, cluster_by_entity
from listpanel.sources.scratch import materialize, materialize_partitioned
from listpanel.sources.store import Draft, Store
from listpanel.streaming.runtime import start_release_stream

_ARRIVED_ROWS = "arrived_rows"
_PANEL_COUNTS = "panel_tally"

# History checkpoints to retain in addition to the initial one. Rows too late for any of them are
# replayed from the initial checkpoint.
_MAX_RECENT_CHECKPOINTS = 3


def start_refresh(
    feeds: Feeds, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Merge incoming runs into the store's history, which must exist, and publish the panel."""
    if state.HISTORY not in store.current().tables:
        raise MissingState(f"there is no history to start from in {store.root}")
    return start_release_stream(
        feeds.stacked().drop("landed_at"), store, _process_batch, interval
    )


def _process_batch(batch: DataFrame, draft: Draft) -> None:
    known_runs = Calendar.parse(draft.facts.get("runs", []))
    withdrawn_runs = Calendar.parse(state.get_withdrawn_runs(draft))
    batch = batch.filter(~withdrawn_runs.contains("run_date"))
    has_entities = bool_or(col("feed") == ENTITIES.name)
    has_entities_by_date = dict(
        batch.groupBy("run_date").agg(has_entities).dropna().collect()
    )
    runs = Calendar(
        [*known_runs.dates, *filter(has_entities_by_date.get, has_entities_by_date)]
    )
    new_rows, new_row_dates = _store_new_rows(
        draft, batch, Calendar(has_entities_by_date)
    )
    affected_runs = Calendar(
        day for day in runs.dates if day in new_row_dates or day not in known_runs.dates
    )
    if not affected_runs:
        if state.PANEL_CSV not in draft.tables:
            state.write_derived_datasets(draft)
        return

    checkpoint_date = _get_latest_checkpoint(draft, before=affected_runs.dates[0])
    if len(runs) > len(known_runs):
        checkpoint_date = _advance_checkpoint(
            draft,
            new_rows,
            checkpoint_date,
            runs[: runs.dates.index(affected_runs.dates[0])],
        )
        draft.replace_entities(
            state.HISTORY, _merge_runs(draft, new_rows, checkpoint_date, runs)
        )
        counts = compute_panel_counts(state.saved_history(draft))
    else:
        _sort_initial_history_if_needed(draft, checkpoint_date)
        affected_keys = EntityKeys.of(new_rows.filter(runs.contains("run_date")))
        old_history = draft.read_entities(state.HISTORY, affected_keys)
        new_history = materialize(
            _merge_runs(draft, new_rows, checkpoint_date, runs, affected_keys)
        )
        draft.replace_entities(state.HISTORY, new_history, affected_keys)
        counts = update_panel_counts(
            draft.read(_PANEL_COUNTS), old_history, new_history
        )
    draft.leave_out(*state.DERIVED_TABLES)
    write_panel_csv(
        build_panel_from_counts(draft.write(_PANEL_COUNTS, counts)),
        draft.new_folder(state.PANEL_CSV),
    )
    draft.facts.update(runs=runs.labels, merged_through=runs.labels[-1])


def _store_new_rows(
    draft: Draft, batch: DataFrame, run_dates: Calendar
) -> tuple[DataFrame, tuple[datetime.date, ...]]:
    """Append the rows not yet stored for ``run_dates``, and return those rows and their dates.

    Most records repeat across runs, so each is shuffled once with its set of dates and exploded to
    one row per date only after the last shuffle. The records are materialized partitioned by feed,
    which is how the merge reads them.
    """

    def explode_run_dates(records: DataFrame) -> DataFrame:
        exploded = records.select("*", run_dates.each("run_date"))
        return exploded.filter(run_dates.unpack("seen").has(col("position"))).select(
            *batch.columns
        )

    records = materialize_partitioned(
        _find_new_records(draft, batch, run_dates), "feed"
    )
    sorted_rows = (
        explode_run_dates(
            cluster_by_entity(records, tasks=get_shuffle_partitions(batch.sparkSession))
        )
        .withColumn("part", col("run_date").cast("string"))
        .sortWithinPartitions("part", KEY_COLUMN)
    )
    return (
        explode_run_dates(records),
        Calendar.parse(draft.append_parts(_ARRIVED_ROWS, sorted_rows, "part")).dates,
    )


def _find_new_records(draft: Draft, batch: DataFrame, run_dates: Calendar) -> DataFrame:
    """Return distinct records with an entity number; ``seen`` holds their dates not yet stored."""
    combined = batch.withColumn("is_stored", lit(False))
    if _ARRIVED_ROWS in draft.tables:
        stored = draft.read_entities(
            _ARRIVED_ROWS, EntityKeys.of(batch), run_dates.labels
        )
        combined = combined.unionByName(stored.withColumn("is_stored", lit(True)))
    record_columns = batch.drop("run_date").columns
    seen = run_dates.unpack("seen")
    date_aggs = seen.union_agg().alias("seen"), seen.union_agg(col("is_stored")).alias(
        "stored"
    )
    grouped = with_run_set(combined, run_dates).groupBy(*record_columns).agg(*date_aggs)
    new_dates = seen - run_dates.unpack("stored")
    return grouped.filter(new_dates.any()).select(
        *record_columns, new_dates.pack().alias("seen")
    )


def _get_latest_checkpoint(draft: Draft, before: datetime.date) -> datetime.date:
    """Return the latest checkpoint date earlier than ``before``, dropping later, stale ones."""
    if "settled" not in draft.facts:
        draft.share(_checkpoint_table_name(datetime.date.min), state.HISTORY)
        draft.facts.update(
            settled=[datetime.date.min.isoformat()], start_is_shared=True
        )
    valid_dates = [
        day for day in Calendar.parse(draft.facts["settled"]).dates if day < before
    ]
    _retain_checkpoints(draft, valid_dates)
    return valid_dates[-1]


def _sort_initial_history_if_needed(
    draft: Draft, checkpoint_date: datetime.date
) -> None:
    """Rewrite the initial history sorted by entity the first time it is read by entity key."""
    if checkpoint_date == datetime.date.min and draft.facts.pop(
        "start_is_shared", False
    ):
        table_name = _checkpoint_table_name(checkpoint_date)
        draft.replace_entities(table_name, draft.read(table_name))


def _advance_checkpoint(
    draft: Draft,
    new_rows: DataFrame,
    checkpoint_date: datetime.date,
    unaffected_runs: Calendar,
) -> datetime.date:
    """Advance the history checkpoint through the unaffected runs and return its date."""
    if not unaffected_runs or unaffected_runs.dates[-1] == checkpoint_date:
        return checkpoint_date
    history = _merge_runs(draft, new_rows, checkpoint_date, unaffected_runs)
    last_run = unaffected_runs.dates[-1]
    draft.replace_entities(_checkpoint_table_name(last_run), history)
    initial, *recent = Calendar.parse(draft.facts["settled"]).dates
    _retain_checkpoints(
        draft, [initial, *[*recent, last_run][-_MAX_RECENT_CHECKPOINTS:]]
    )
    return last_run


def _retain_checkpoints(draft: Draft, retained_dates: list[datetime.date]) -> None:
    saved_dates = Calendar.parse(draft.facts["settled"]).dates
    draft.leave_out(
        *(
            _checkpoint_table_name(day)
            for day in saved_dates
            if day not in retained_dates
        )
    )
    draft.facts["settled"] = Calendar(retained_dates).labels


def _merge_runs(
    draft: Draft,
    new_rows: DataFrame,
    checkpoint_date: datetime.date,
    runs: Calendar,
    entity_keys: EntityKeys | None = None,
) -> DataFrame:
    """Merge the runs after a checkpoint into its history, optionally only for ``entity_keys``.

    Each run consists of the batch's ``new_rows`` plus the rows published by earlier batches.
    """
    pending_runs = Calendar(day for day in runs.dates if day > checkpoint_date)
    feed_rows = new_rows.filter(pending_runs.contains("run_date"))
    previous_release = draft.store.current()
    if _ARRIVED_ROWS in previous_release.tables:
        feed_rows = feed_rows.unionByName(
            previous_release.read(_ARRIVED_ROWS, pending_runs.labels)
        )
    feeds = Feeds.unstack(
        feed_rows if entity_keys is None else entity_keys.select(feed_rows)
    ).map(clean)
    history = draft.read_entities(_checkpoint_table_name(checkpoint_date), entity_keys)
    return state.merge_feeds(history, feeds, pending_runs).history


def _checkpoint_table_name(last_run: datetime.date) -> str:
    return f"history_through_{last_run.isoformat()}"
