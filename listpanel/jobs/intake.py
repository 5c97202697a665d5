"""Automated ingestion from a landing folder: merge or reject each new delivery, and log it.

The log table is part of the same release as the history, so a delivery's log entry and its merge
are committed atomically. A job interrupted at any point neither skips nor repeats a delivery.
"""

from __future__ import annotations

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from listpanel.functions.calendar import Calendar
from listpanel.jobs import state
from listpanel.jobs.expiry import expire
from listpanel.jobs.publication import Publication
from listpanel.operators.feeds import Feeds, stack
from listpanel.schemas import PAIR_KEY
from listpanel.session import settings
from listpanel.sources.deliveries import Delivery, find_deliveries
from listpanel.sources.scratch import scratch_scope
from listpanel.sources.store import Draft, Release, Store

logger = logging.getLogger(__name__)

INTAKE_LOG = "intake_log"

_LOG_SCHEMA = (
    "run_date DATE, outcome STRING, missing_files INT, bad_records LONG, kept_records LONG,"
    " new_versions LONG, new_pairs LONG, removed_pairs LONG, history_rows LONG"
)

# With a writer open for each of the four history partitions, Spark can skip the partition sort.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "5"}


def intake(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    *,
    publication: Publication | None = None,
    keep: int | None = None,
) -> Release:
    """Ingest the deliveries in a landing folder that have not been logged yet, in date order.

    A rejected delivery only updates the log and does not block later ones. It is retried if its
    files change, e.g. because it was still being uploaded. Merged and withdrawn deliveries are
    never retried. If ``publication`` is set, each merge is published to its paths. If ``keep`` is
    set, all but that many releases are expired after each delivery. Raises ``MissingState`` if
    there is no history to merge into.
    """
    store = Store(spark, state_dir)
    release = _ensure_published(store.current(), publication)
    for delivery in find_deliveries(spark, landing_dir):
        if _is_pending(delivery, release):
            release = _ensure_published(_ingest_delivery(store, delivery), publication)
            if keep is not None:
                expire(spark, state_dir, keep)
    return release


def intake_log(release: Release) -> DataFrame:
    """Return one row per delivery with its ``outcome``, record counts and merge metrics.

    The outcome is the first of ``missing_file``, ``bad_record``, ``backdated`` and ``merged`` that
    applies. ``removed_pairs`` counts the pairs with at least one row closed by the merge.
    """
    if INTAKE_LOG not in release.tables:
        return _create_log_df(release.store.spark, [])
    return release.read(INTAKE_LOG)


def _is_pending(delivery: Delivery, release: Release) -> bool:
    run_label = delivery.run_date.isoformat()
    if run_label in state.get_withdrawn_runs(release):
        return False
    if INTAKE_LOG not in release.tables or run_label not in release.parts(INTAKE_LOG):
        return True
    return (
        release.facts["refused"].get(run_label, delivery.identity) != delivery.identity
    )


def _ensure_published(release: Release, publication: Publication | None) -> Release:
    """Sync the published datasets with the release, even if an earlier job failed to do so."""
    if publication is not None:
        publication.catch_up(release)
    return release


def _ingest_delivery(store: Store, delivery: Delivery) -> Release:
    draft = store.draft()
    run_label = delivery.run_date.isoformat()
    history = state.saved_history(draft)
    with scratch_scope(store.spark):
        contents = delivery.load()
        checks = {
            "missing_file": delivery.missing,
            "bad_record": contents.bad_records,
            "backdated": delivery.run_date < state.get_latest_report_date(history),
        }
        reject_reason = next((name for name, failed in checks.items() if failed), None)
        metrics = (
            (0, 0, 0, history.count())
            if reject_reason
            else _merge_delivery(draft, contents.feeds, delivery)
        )
    counts = len(delivery.missing), contents.bad_records, contents.kept_records
    log_entry = _create_log_df(
        store.spark, [(delivery.run_date, reject_reason or "merged", *counts, *metrics)]
    )
    draft.replace_parts(INTAKE_LOG, log_entry, "run_date")

    rejected_deliveries = draft.facts.setdefault("refused", {})
    if reject_reason:
        logger.warning(
            "refused %s", delivery.refusal(", ".join([reject_reason, *contents.damage]))
        )
        rejected_deliveries[run_label] = delivery.identity
        return draft.publish()
    rejected_deliveries.pop(run_label, None)
    return state.publish_history(
        draft,
        history_csv=True,
        merged=Calendar([delivery.run_date]),
        delivery=delivery.identity,
    )


def _merge_delivery(
    draft: Draft, feeds: Feeds, delivery: Delivery
) -> tuple[int, int, int, int]:
    """Write the merged history, and count its new versions, new pairs, removed pairs and rows.

    The history is partitioned by change type, so counting reads only two columns of the few changed
    rows and the merge is evaluated only once.
    """
    merge_result = state.merge_feeds(
        state.saved_history(draft), feeds, Calendar([delivery.run_date])
    )
    draft.leave_out(state.HISTORY)
    with settings(draft.store.spark, _CONCURRENT_WRITER_CONF):
        draft.replace_parts(state.HISTORY, merge_result.labelled("part"), "part")
    changes = stack(
        draft.read(state.HISTORY, [change_type]).select(
            *PAIR_KEY, lit(change_type).alias("effect")
        )
        for change_type in ("new_pair", "new_version", "closed")
    )
    counts = (
        changes.groupBy("effect", *PAIR_KEY)
        .count()
        .selectExpr(
            "coalesce(sum(count) FILTER (WHERE effect != 'closed'), 0)",
            "count_if(effect = 'new_pair')",
            "count_if(effect = 'closed')",
        )
    )
    return *counts.first(), state.saved_history(draft).count()


def _create_log_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    schema = StructType.fromDDL(_LOG_SCHEMA)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
