"""Denormalise the four feeds into snapshots: one row per entity, address, alias and comment."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, when

from listpanel.functions.calendar import Calendar
from listpanel.operators.feeds import (
    ENTITY_KEY,
    Feeds,
    filter_with_entity_number,
    stack,
    with_run_set,
)
from listpanel.operators.skew import HotKeys
from listpanel.schemas import (
    ADDRESSES,
    ALIASES,
    COMMENTS,
    ENTITIES,
    FEEDS,
    PAIR_KEY,
    PAYLOAD_COLUMNS,
    Feed,
)
from listpanel.session import run_concurrently
from listpanel.sources.scratch import materialize

_LISTING_KEY = ("program_cat", "ent_num")
_OPTIONAL_FEEDS = (ALIASES, COMMENTS)


def build_snapshots(feeds: Feeds) -> DataFrame:
    """Build the snapshot of every run in the clean feeds, dated by ``rep_date``.

    Within a run and list, an entity gets a row for each combination of its addresses, aliases and
    comments, so duplicate records fan out. Orphan addresses are dropped. Orphan aliases are kept
    and joined to their comments. Rows with a null entity number never match.
    """
    keyed_feeds = feeds.map(
        lambda rows, _: filter_with_entity_number(rows).drop("landed_at")
    )
    hot_keys = HotKeys.measure(ENTITY_KEY, keyed_feeds._asdict())

    # Unlike a full outer join, left joins preserve partitioning, so wide rows are never shuffled.
    joined = hot_keys.distribute(keyed_feeds.entities, ENTITIES.name)
    for feed in (COMMENTS, ALIASES, ADDRESSES):
        joined = hot_keys.join(
            joined, getattr(keyed_feeds, feed.name), feed.name, "left"
        )

    orphan_hot_keys = hot_keys.among(ALIASES.name, COMMENTS.name)
    orphans = orphan_hot_keys.distribute(keyed_feeds.aliases, ALIASES.name)
    orphans = orphan_hot_keys.join(
        orphans, keyed_feeds.entities.select(*ENTITY_KEY).distinct(), how="left_anti"
    )
    orphans = orphan_hot_keys.join(orphans, keyed_feeds.comments, COMMENTS.name, "left")

    null_key_rows = [
        rows.filter("ent_num IS NULL") for rows in (feeds.entities, feeds.aliases)
    ]
    return stack([joined, orphans, *null_key_rows]).selectExpr(
        *PAYLOAD_COLUMNS, "run_date AS rep_date"
    )


def build_distinct_payloads(feeds: Feeds, runs: Calendar) -> DataFrame:
    """Return each distinct payload with an entity number and a country, and its runs as ``seen``.

    Equivalent to grouping the runs' snapshots by payload, but without building them: each feed is
    deduplicated first, so a record is joined once regardless of how many runs contain it or how
    many duplicates it has.
    """
    records = feeds.map(partial(_deduplicate_records, runs=runs))
    return _join_entity_records(records, runs).selectExpr(*PAYLOAD_COLUMNS, "seen")


def count_payloads(feeds: Feeds, runs: Calendar) -> DataFrame:
    """Count the rows of :func:`build_distinct_payloads` by pair and ``seen`` without building them.

    A pair and set of runs may have several rows; sum their ``payloads`` for the total.
    """

    def count_records(rows: DataFrame, feed: Feed) -> DataFrame:
        keys = [*_LISTING_KEY, "country"] if feed is ADDRESSES else _LISTING_KEY
        records = _deduplicate_records(rows, feed, runs)
        return records.groupBy(*keys, "seen").agg(count("*").alias(feed.name))

    joined = _join_entity_records(feeds.map(count_records), runs)
    product_expr = " * ".join(f"coalesce({feed.name}, 1)" for feed in FEEDS)
    return joined.selectExpr(*PAIR_KEY, "seen", f"{product_expr} AS payloads")


def _deduplicate_records(rows: DataFrame, feed: Feed, runs: Calendar) -> DataFrame:
    """Return a feed's distinct records with the runs that contain them.

    In an optional feed, an entity also gets an all-null record for the runs where it has no other.
    """
    if feed is ADDRESSES:
        rows = rows.filter("country IS NOT NULL")
    rows = with_run_set(rows, runs)
    record_cols = ["ent_num", "program_cat", *feed.fields]
    seen = runs.unpack("seen")
    if feed not in _OPTIONAL_FEEDS or len(runs) == 1:
        return rows.groupBy(*record_cols).agg(seen.union_agg().alias("seen"))
    grouped = rows.groupingSets([record_cols, _LISTING_KEY], *record_cols).agg(
        seen.union_agg().alias("seen")
    )
    missing_runs = when(col(feed.fields[0]).isNull(), (runs.everything() - seen).pack())
    return grouped.withColumn("seen", missing_runs.otherwise(seen.pack())).filter(
        seen.any()
    )


def _join_entity_records(records: Feeds, runs: Calendar) -> DataFrame:
    """Join each entity's records, salting hot keys and keeping combinations that share a run."""
    materialize_jobs = (partial(materialize, rows) for rows in records)
    records = Feeds._make(
        run_concurrently(records.entities.sparkSession, *materialize_jobs)
    )
    hot_keys = HotKeys.measure(_LISTING_KEY, records._asdict())
    seen = runs.unpack("seen")
    child_seen = runs.unpack(coalesce("partner_seen", runs.everything().pack()))
    shared_runs = seen & child_seen
    joined = hot_keys.distribute(records.entities, ENTITIES.name)
    for feed in (COMMENTS, ALIASES, ADDRESSES):
        child_rows = getattr(records, feed.name).withColumnRenamed(
            "seen", "partner_seen"
        )
        joined = (
            hot_keys.join(
                joined,
                child_rows,
                feed.name,
                "left" if feed in _OPTIONAL_FEEDS else "inner",
            )
            .filter(shared_runs.any())
            .withColumn("seen", shared_runs.pack())
            .drop("partner_seen")
        )
    return joined.drop(*hot_keys.pieces)
