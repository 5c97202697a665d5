"""System-time versioning of the history: which rows it contained after each run.

A journal *entry* is a history row plus ``known_from``, the date of the run that wrote it. The first
merge leaves one row per payload, and later merges can only insert or close rows. A payload
therefore has at most two entries, and the closed entry's ``known_from`` is the open entry's
``known_to``.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from listpanel.functions.text import quote
from listpanel.operators.history import MergeResult, build_payload_struct

KNOWN_TIME_COLUMNS = ("known_from", "known_to")


def build_journal_entries(merge: MergeResult, *, opening: bool) -> DataFrame:
    """Return an entry for every row that each merged run inserts or updates.

    With ``opening``, the first run's entries are a full snapshot of the history after that run.
    No intermediate history is built, since ``inserted_in`` and ``closed_in`` determine every state
    of a version.
    """
    closed_in = col("closed_in")
    start_run = coalesce("inserted_in", lit(0)) if opening else col("inserted_in")
    insert_entry = struct(
        when(closed_in.isNull() | (closed_in > start_run), start_run).alias("run"),
        when(closed_in.isNull(), col("removal_date")).alias("removal_date"),
    )
    close_entry = struct(closed_in.alias("run"), "removal_date")
    return (
        merge.versions.withColumn("entry", explode(array(insert_entry, close_entry)))
        .filter("entry.run IS NOT NULL")
        .withColumn("removal_date", col("entry.removal_date"))
        .withColumn("known_from", merge.runs.date_at(col("entry.run")))
        .selectExpr(*map(quote, merge.columns), "known_from")
    )


def with_known_to(previous_rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Union the previously current rows with new entries and compute each row's ``known_to``.

    Only the closing entries are joined, and they are usually few enough to be broadcast.
    """
    rows = previous_rows.unionByName(entries, allowMissingColumns=True)
    columns = [name for name in rows.columns if name not in KNOWN_TIME_COLUMNS]
    payload = build_payload_struct(columns)
    close_entries = entries.filter("removal_date IS NOT NULL")
    end_dates = close_entries.select(
        payload.alias("ended"), col("known_from").alias("known_to")
    )
    is_superseded = (col("payload") == col("ended")) & isnull("removal_date")
    joined = (
        rows.drop("known_to")
        .select("*", payload)
        .join(end_dates, is_superseded, "left")
    )
    return joined.selectExpr(*map(quote, columns), *KNOWN_TIME_COLUMNS)


def get_history_as_of(journal: DataFrame, run_date: datetime.date) -> DataFrame:
    """Return the history as of the end of ``run_date``, using ``known_from`` and ``known_to``."""
    is_known = (col("known_from") <= run_date) & (
        isnull("known_to") | (col("known_to") > run_date)
    )
    return journal.filter(is_known).drop(*KNOWN_TIME_COLUMNS)
