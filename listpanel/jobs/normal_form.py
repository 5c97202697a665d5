"""Save the history as five normalized tables without fan-out, validated by a round-trip check."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from listpanel.errors import ListPanelError
from listpanel.jobs.state import HISTORY_LINKS, HISTORY_RECORDS
from listpanel.operators.feeds import Feeds
from listpanel.operators.normalisation import NormalizedHistory, normalise, diff_rows
from listpanel.session import run_concurrently
from listpanel.sources.scratch import scratch_scope
from listpanel.sources.store import Release, Store


def save_normal_form(store: Store, history: DataFrame) -> Release:
    """Publish the four record tables and the link table if they reproduce the history exactly."""
    draft = store.draft()
    normalized = normalise(history)
    tables = [
        (HISTORY_LINKS, normalized.links),
        *zip(HISTORY_RECORDS, normalized.records),
    ]
    run_concurrently(store.spark, *(partial(draft.write, *table) for table in tables))
    with scratch_scope(store.spark):
        if mismatch_count := diff_rows(
            history, read_normal_form(draft).flatten()
        ).count():
            raise ListPanelError(
                f"{mismatch_count} rows differ between the history and its normal form"
            )
    return draft.publish()


def read_normal_form(release: Release) -> NormalizedHistory:
    """Read the five normalized history tables from a release."""
    records = Feeds._make(map(release.read, HISTORY_RECORDS))
    return NormalizedHistory(records, release.read(HISTORY_LINKS))
