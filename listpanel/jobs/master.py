"""The master table: the latest known record of every entity that was ever listed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from listpanel.functions.calendar import Calendar
from listpanel.operators.entities import upsert_master_records
from listpanel.sources.store import Release, Store

MASTER = "entity_master"


def upsert_master(store: Store, entities: DataFrame, runs: Calendar) -> Release:
    """Upsert complete runs of the clean entity feed. Idempotent and independent of run order."""
    draft = store.draft()
    master_df = draft.read(MASTER) if MASTER in draft.tables else None
    applied_runs = Calendar.parse([*draft.facts.get("runs", []), *runs.labels])
    incoming_df = entities.filter(runs.contains("run_date"))
    draft.write(MASTER, upsert_master_records(master_df, incoming_df, applied_runs))
    return draft.publish(runs=applied_runs.labels)
