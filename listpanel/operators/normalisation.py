"""Normalise the history into deduplicated entity, address, alias and comment tables.

Records are keyed by a content hash rather than their source number, which may be missing or
reused. The key can be computed independently from a record or from any history row containing it,
so normalisation needs no join, and keys are stable from one history to the next.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    greatest,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from listpanel.functions.text import quote
from listpanel.operators.feeds import Feeds
from listpanel.operators.skew import find_hot_keys
from listpanel.schemas import FEEDS, PAYLOAD_COLUMNS, Feed, order_history_columns

RECORD_STAT_COLUMNS = ("first_seen", "removed_on", "history_rows")

_KEY_BYTES = 16


@dataclass(frozen=True)
class NormalizedHistory:
    """Four tables of distinct ``records``, and the ``links`` bridge table that relates them.

    A record has its feed's columns, ``program_cat``, its key, and statistics over the history rows
    containing it: ``first_seen`` (earliest report date), ``removed_on`` (latest removal date, if
    all were removed) and ``history_rows`` (row count). A link represents one history row. It has
    ``ent_num``, the three dates, any columns that belong to no feed, and a foreign key per feed,
    which is null if all that feed's fields are null. ``unlinked_cat`` holds ``program_cat`` only
    for links that reference no record.
    """

    records: Feeds
    links: DataFrame

    def all_records(self) -> DataFrame:
        """Union the records of all feeds, with the source feed's name in ``feed``."""
        return self.records.stacked().select(
            "feed", *PAYLOAD_COLUMNS, *RECORD_STAT_COLUMNS
        )

    def flatten(self) -> DataFrame:
        """Rebuild the history, including duplicate rows. Hot keys are split to limit join skew."""
        # Salt null keys to spread them across tasks. The salt is too short to match a real key.
        null_salt = (
            xxhash64(*map(quote, self.links.columns)).cast("string").cast("binary")
        )
        null_salt = substring(null_salt, 1, _KEY_BYTES - 1)
        links = self.links.withColumns(
            {_key(f): coalesce(_key(f), null_salt) for f in FEEDS}
        )
        history, link_count = links, self.links.count()
        for feed, records in self.records.items():
            lookup_df = records.select(
                _key(feed),
                *feed.fields,
                col("program_cat").alias(_get_list_column_name(feed)),
            )
            history = find_hot_keys(links, [_key(feed)], link_count).lookup(
                history, lookup_df, "left"
            )
        list_columns = [*map(_get_list_column_name, FEEDS), "unlinked_cat"]
        history = history.withColumn("program_cat", coalesce(*list_columns)).drop(
            *list_columns, *map(_key, FEEDS)
        )
        return history.selectExpr(*map(quote, order_history_columns(history.columns)))


def normalise(history: DataFrame) -> NormalizedHistory:
    """Split a history into records and links, with exact, null-safe matching and no cleaning."""
    keys = {_key(feed): when(_has_feed_values(feed), _digest(feed)) for feed in FEEDS}
    has_no_records = ~greatest(*map(_has_feed_values, FEEDS))
    links = history.withColumns(
        {**keys, "unlinked_cat": when(has_no_records, col("program_cat"))}
    )
    fields = (name for feed in FEEDS for name in feed.fields)
    return NormalizedHistory(
        Feeds._make(_records(history, feed) for feed in FEEDS),
        links.drop(*fields, "program_cat"),
    )


def diff_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each ``row`` whose count differs between tables. ``surplus`` is left minus right."""
    row = struct(*map(quote, left.columns)).alias("row")
    signed_rows = left.select(row, lit(1).alias("sign")).union(
        right.select(row, lit(-1))
    )
    return (
        signed_rows.groupBy("row")
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus != 0")
    )


def _key(feed: Feed) -> str:
    return f"{feed.name}_key"


def _get_list_column_name(feed: Feed) -> str:
    return f"{feed.name}_cat"


def _has_feed_values(feed: Feed) -> Column:
    return expr(" OR ".join(f"{name} IS NOT NULL" for name in feed.fields))


def _digest(feed: Feed) -> Column:
    """Hash a record's content. Values are length-prefixed so the encoding is unambiguous."""
    values = (col(name).cast("string") for name in (*feed.columns, "program_cat"))
    encoded = (concat_ws(":", octet_length(value), value) for value in values)
    return substring(unhex(sha2(concat_ws(",", *encoded), 256)), 1, _KEY_BYTES)


def _records(history: DataFrame, feed: Feed) -> DataFrame:
    all_removed = count("removal_date") == count("*")
    stats = F.min("rep_date"), when(all_removed, F.max("removal_date")), count("*")
    return (
        history.filter(_has_feed_values(feed))
        .groupBy(*feed.columns, "program_cat")
        .agg(*(stat.alias(name) for name, stat in zip(RECORD_STAT_COLUMNS, stats)))
        .withColumn(_key(feed), _digest(feed))
    )
