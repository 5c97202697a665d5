"""Compact per-run sketches of the address feed, persisted to avoid rereading old runs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from listpanel.functions.calendar import Calendar
from listpanel.operators import sketches
from listpanel.sources.store import Store

ENTITY_SKETCHES = "entity_sketches"
PAIR_SKETCHES = "pair_sketches"


def update_entity_estimates(store: Store, addresses: DataFrame) -> DataFrame:
    """Save sketches of complete runs, then estimate distinct entities over all stored runs."""
    release = store.save_parts(
        ENTITY_SKETCHES, sketches.build_entity_sketches(addresses), "run_date"
    )
    return sketches.estimate_entities_by_quarter(release.read(ENTITY_SKETCHES))


def update_run_overlaps(store: Store, addresses: DataFrame) -> DataFrame:
    """Save sketches of complete runs, then estimate pairwise overlaps between all stored runs."""
    release = store.save_parts(
        PAIR_SKETCHES, sketches.build_pair_sketches(addresses), "run_date"
    )
    runs = Calendar.parse(release.parts(PAIR_SKETCHES))
    return sketches.estimate_run_overlaps(release.read(PAIR_SKETCHES), runs)
