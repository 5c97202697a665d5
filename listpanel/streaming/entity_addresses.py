"""Join streaming entities to the addresses that arrive within 24 hours of them.

A watermark would drop out-of-order rows, and a stream-stream outer join would not emit an entity
without addresses until next month's rows advance the watermark. Instead, the job stores incoming
rows partitioned by arrival date and joins each batch against the same and adjacent days. Skewed
entity keys are detected per batch.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, unix_date
from pyspark.sql.streaming import StreamingQuery

from listpanel.operators.feeds import (
    ENTITY_KEY,
    clean,
    filter_with_entity_number,
    stack,
)
from listpanel.operators.skew import skew_join, lookup_join
from listpanel.schemas import ADDRESSES, ENTITIES
from listpanel.sources.scratch import materialize
from listpanel.sources.store import Draft, Store
from listpanel.streaming.runtime import (
    start_release_stream,
    materialize_with_partitions,
)

MAX_WAIT = datetime.timedelta(hours=24)

_ARRIVED_ROWS_TABLE = "arrived_rows"
_MATCHES_TABLE = "matches"
_WAITING_ENTITIES_TABLE = "waiting_entities"
_RESULT_COLUMNS = (*ENTITY_KEY, "sdn_name", "add_num", "country")


def start_join(
    entities: DataFrame, addresses: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Join two possibly out-of-order streams. See :func:`read_joined_rows` for the result."""
    entity_rows = clean(entities, ENTITIES).select(*ENTITY_KEY, "landed_at", "sdn_name")
    address_rows = filter_with_entity_number(clean(addresses, ADDRESSES))
    combined = stack(
        [
            entity_rows,
            address_rows.select(*ENTITY_KEY, "landed_at", "add_num", "country"),
        ]
    )
    return start_release_stream(combined, store, _process_batch, interval)


def read_joined_rows(store: Store) -> DataFrame:
    """Return all matches so far, plus unmatched entity rows with null address columns."""
    release = store.current()
    return stack(
        [release.read(_MATCHES_TABLE), release.read(_WAITING_ENTITIES_TABLE)]
    ).select(*_RESULT_COLUMNS)


def _process_batch(batch: DataFrame, draft: Draft) -> None:
    arrival_day = unix_date(coalesce(col("landed_at").cast("date"), "run_date"))
    new_rows, batch_days = materialize_with_partitions(batch, arrival_day)
    window_days = sorted(
        {str(int(day) + offset) for day in batch_days for offset in (-1, 0, 1)}
    )
    stored = new_rows.limit(0)
    pending = _select_entity_rows(new_rows)
    if _ARRIVED_ROWS_TABLE in draft.tables:
        stored = draft.read(_ARRIVED_ROWS_TABLE, window_days)
        pending = pending.union(draft.read(_WAITING_ENTITIES_TABLE, window_days))

    matches = materialize(
        _join_entities_to_addresses(new_rows, new_rows.union(stored)).union(
            _join_entities_to_addresses(stored, new_rows)
        )
    )
    join_keys = [*ENTITY_KEY, "landed_at"]
    unmatched = lookup_join(
        pending, matches.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    draft.append_parts(_ARRIVED_ROWS_TABLE, new_rows, arrival_day)
    draft.append_parts(_MATCHES_TABLE, matches.select(*_RESULT_COLUMNS), "run_date")
    draft.replace_parts(_WAITING_ENTITIES_TABLE, unmatched, arrival_day, window_days)


def _select_entity_rows(df: DataFrame) -> DataFrame:
    return df.filter("sdn_name IS NOT NULL").select(
        *ENTITY_KEY, "landed_at", "sdn_name"
    )


def _join_entities_to_addresses(
    entity_source: DataFrame, address_source: DataFrame
) -> DataFrame:
    addresses = address_source.filter("add_num IS NOT NULL").selectExpr(
        *ENTITY_KEY, "landed_at AS address_landed_at", "add_num", "country"
    )
    landed_at = col("landed_at")
    in_window = col("address_landed_at").between(
        landed_at - MAX_WAIT, landed_at + MAX_WAIT
    )
    return skew_join(_select_entity_rows(entity_source), addresses, ENTITY_KEY).filter(
        in_window
    )
