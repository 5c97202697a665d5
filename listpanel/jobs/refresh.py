"""Month-end job that updates the history and panel from a landed delivery."""

from __future__ import annotations

import datetime

from pyspark.sql import SparkSession

from listpanel.functions.calendar import Calendar
from listpanel.jobs import state
from listpanel.sources.deliveries import Delivery
from listpanel.sources.scratch import scratch_scope
from listpanel.sources.store import Draft, Release, Store


def refresh(
    spark: SparkSession,
    feed_dir: str,
    state_dir: str,
    run_date: datetime.date,
    *,
    first_load: bool = False,
) -> Release:
    """Merge the delivery in ``feed_dir`` into the state, and publish the history and panel.

    The job is idempotent: a rerun resumes from an already written history, and a delivery that is
    already current is a no-op. Raises ``DeliveryRefused`` for a corrupt, backdated or withdrawn
    delivery, and ``MissingState`` if there is no history and ``first_load`` is not set.
    """
    store = Store(spark, state_dir)
    delivery = Delivery(spark, feed_dir, run_date)
    delivery.require_all_files()
    if store.draft().facts.get("delivery") == delivery.identity:
        return store.current()
    draft = write_history(store, delivery, first_load=first_load)
    return state.publish_history(draft, history_csv=True, merged=Calendar([run_date]))


def write_history(
    store: Store, delivery: Delivery, *, first_load: bool = False
) -> Draft:
    """Checkpoint the merged history in an unpublished draft: the job's expensive first step."""
    draft = store.draft(resume=delivery.identity)
    if draft.facts.get("delivery") == delivery.identity:
        return draft
    if delivery.run_date.isoformat() in state.get_withdrawn_runs(draft):
        raise delivery.refusal("its run was withdrawn")
    with scratch_scope(store.spark):
        if first_load and state.HISTORY not in draft.tables:
            merged_history = state.build_initial_history(
                delivery.read(), delivery.run_date
            )
        else:
            history = state.saved_history(draft)
            if delivery.run_date < (
                latest_date := state.get_latest_report_date(
                    state.read_report_dates(draft)
                )
            ):
                raise delivery.refusal(f"the history already reaches {latest_date}")
            runs = Calendar([delivery.run_date])
            merged_history = state.merge_feeds(history, delivery.read(), runs).history
        state.replace_history(draft, merged_history)
    draft.save_progress(delivery.identity, delivery=delivery.identity)
    return draft
