"""Keep a downstream replica of the history in sync by applying change sets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from listpanel.operators.history import apply_changes, deduplicate_payloads
from listpanel.sources.store import Release, Store

REPLICA = "replica"
CHANGE_SET = "change_set"


def seed_replica(store: Store, history: DataFrame) -> Release:
    """Initialize the replica, deduplicated to one row per payload as upserts require."""
    draft = store.draft()
    draft.write(REPLICA, deduplicate_payloads(history))
    return draft.publish()


def upsert_replica(store: Store, changes: DataFrame) -> Release:
    """Save a merge's change set, apply it to the replica, and publish both in one release."""
    draft = store.draft()
    replica = draft.read(REPLICA)
    draft.write(REPLICA, apply_changes(replica, draft.write(CHANGE_SET, changes)))
    return draft.publish()
