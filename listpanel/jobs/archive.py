"""Tables partitioned by run date: the typed feeds and the flattened snapshots."""

from __future__ import annotations

import datetime
from functools import partial

from pyspark.sql import DataFrame

from listpanel.errors import MissingState
from listpanel.functions.calendar import Calendar
from listpanel.operators.feeds import Feeds
from listpanel.operators.snapshot import build_snapshots
from listpanel.schemas import ENTITIES, FEEDS
from listpanel.session import run_concurrently
from listpanel.sources.deliveries import Delivery
from listpanel.sources.scratch import scratch_scope
from listpanel.sources.store import Release, Store

SNAPSHOTS = "snapshots"


def load_delivery(store: Store, delivery: Delivery) -> Release:
    """Write a delivery's cleaned rows to the four feed tables, overwriting that run's partition."""
    draft = store.draft()
    partition_values = [delivery.run_date.isoformat()]
    with scratch_scope(store.spark):
        write_tasks = [
            partial(draft.replace_parts, feed.name, df, "run_date", partition_values)
            for feed, df in delivery.read().items()
        ]
        run_concurrently(store.spark, *write_tasks)
    return draft.publish()


def read_loaded_feeds(store: Store) -> tuple[Feeds, Calendar]:
    """Return the four feed tables and their loaded run dates, or empty ones if none are loaded."""
    try:
        release = store.current()
        runs = Calendar.parse(release.parts(ENTITIES.name))
    except MissingState:
        return Feeds.empty(store.spark), Calendar([])
    return Feeds._make(release.read(feed.name) for feed in FEEDS), runs


def archive_snapshots(
    store: Store, feeds: Feeds, runs: Calendar | None = None
) -> Release:
    """Write snapshots of the cleaned feeds, optionally only for ``runs``.

    Partitions of other runs are left unchanged.
    """
    draft = store.draft()
    snapshots_df = build_snapshots(feeds if runs is None else feeds.during(runs))
    draft.replace_parts(
        SNAPSHOTS, snapshots_df, "rep_date", [] if runs is None else runs.labels
    )
    return draft.publish()


def read_snapshots(
    release: Release, run_date: datetime.date | None = None
) -> DataFrame:
    """Read all archived snapshots, or scan only the partition for ``run_date`` if given."""
    return release.read(SNAPSHOTS, None if run_date is None else [run_date.isoformat()])
