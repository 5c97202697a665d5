"""Streaming delisting alerts, retracted if the missing entity row arrives late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from listpanel.functions.calendar import Calendar
from listpanel.operators.changes import find_delistings
from listpanel.operators.feeds import is_record, with_run_set
from listpanel.operators.presence import merge_dates
from listpanel.schemas import ENTITIES
from listpanel.sources.layers import EntityKeys
from listpanel.sources.store import Draft, Store
from listpanel.streaming.runtime import (
    start_release_stream,
    materialize_with_partitions,
)

ALERTS_TABLE = "delisting_alerts"

_LISTED_RUNS_TABLE = "listed_runs"


def start_alerts(
    entities: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``delisting_alerts``: entities listed in one run but missing from the next.

    A new run affects every entity, including those with no row in the batch, so alerts are derived
    from a state table with one narrow row per entity: the set of runs that list it. A batch with no
    new run reads and writes state and alerts only for the entities it contains.
    """
    # Keep placeholder rows: they list no entity but still show that the run exists.
    listed_ent_num = when(is_record(ENTITIES), col("ent_num")).alias("ent_num")
    return start_release_stream(
        entities.select(listed_ent_num, "run_date"), store, _process_batch, interval
    )


def _process_batch(batch: DataFrame, draft: Draft) -> None:
    batch, batch_runs = materialize_with_partitions(batch.distinct(), col("run_date"))
    known_runs = Calendar.parse(draft.facts.get("runs", []))
    runs = Calendar.parse(known_runs.labels + batch_runs)
    affected_keys = (
        EntityKeys.of(batch) if known_runs and len(runs) == len(known_runs) else None
    )
    listed_runs = with_run_set(batch, runs).select("ent_num", "seen")
    if known_runs:
        stored = draft.read_entities(_LISTED_RUNS_TABLE, affected_keys)
        listed_runs = listed_runs.union(
            stored.withColumn("seen", runs.take_over("seen", known_runs).pack())
        )
    draft.replace_entities(
        _LISTED_RUNS_TABLE, merge_dates(listed_runs, ["ent_num"], runs), affected_keys
    )
    draft.replace_entities(
        ALERTS_TABLE,
        find_delistings(draft.read_entities(_LISTED_RUNS_TABLE, affected_keys), runs),
        affected_keys,
    )
    draft.facts["runs"] = runs.labels
