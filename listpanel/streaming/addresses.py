"""Streaming jobs over the address feed.

Rows can arrive weeks late and must never be dropped, so a watermark could never evict state.
These jobs keep their state in tables instead, and each micro-batch reads and writes only the
partitions or entities it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, bool_or, col, collect_set, expr
from pyspark.sql.streaming import StreamingQuery

from listpanel.functions.countries import map_panel_country
from listpanel.functions.dates import month_label
from listpanel.operators.feeds import clean, filter_with_entity_number
from listpanel.schemas import ADDRESSES, PAIR_KEY
from listpanel.sources.layers import EntityKeys
from listpanel.sources.scratch import materialize
from listpanel.sources.store import Draft, Store
from listpanel.streaming.runtime import (
    start_release_stream,
    find_new_rows,
    materialize_with_partitions,
)

ADDRESS_RECORDS_TABLE = "address_records"
NEW_LISTINGS_TABLE = "new_listings"
MONTHLY_COUNTS_TABLE = "monthly_counts"

_KNOWN_COUNTRIES_TABLE = "known_countries"
_MONTHLY_NUMBERS_TABLE = "monthly_numbers"


def start_ingest(
    addresses: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append cleaned records to ``address_records``, deduplicating within and across batches."""

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        new_rows = batch.distinct()
        if ADDRESS_RECORDS_TABLE in draft.tables:
            new_rows, run_dates = materialize_with_partitions(new_rows, col("run_date"))
            new_rows = find_new_rows(
                new_rows, draft.read(ADDRESS_RECORDS_TABLE, run_dates)
            )
        draft.append_parts(ADDRESS_RECORDS_TABLE, new_rows, "run_date")

    return start_release_stream(
        clean(addresses, ADDRESSES).drop("landed_at"), store, process_batch, interval
    )


def start_new_listings(
    addresses: DataFrame, history: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``new_listings``: incoming entity-country pairs absent from a static history."""

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        min_first_run = F.min("first_run").alias("first_run")
        batch_pairs = materialize(batch.groupBy(*PAIR_KEY).agg(min_first_run))
        affected_keys = (
            EntityKeys.of(batch_pairs) if NEW_LISTINGS_TABLE in draft.tables else None
        )
        if affected_keys is None:
            countries = collect_set("country").alias("countries")
            draft.replace_entities(
                _KNOWN_COUNTRIES_TABLE, history.groupBy("ent_num").agg(countries)
            )
        listings = (
            batch_pairs.join(
                draft.read_entities(_KNOWN_COUNTRIES_TABLE, affected_keys),
                "ent_num",
                "left",
            )
            .filter("countries IS NULL OR NOT array_contains(countries, country)")
            .selectExpr(*PAIR_KEY, "first_run", "countries IS NOT NULL AS known_entity")
        )
        if affected_keys is not None:
            by_pair = listings.union(
                draft.read_entities(NEW_LISTINGS_TABLE, affected_keys)
            ).groupBy(*PAIR_KEY)
            listings = by_pair.agg(
                min_first_run, bool_or("known_entity").alias("known_entity")
            )
        draft.replace_entities(NEW_LISTINGS_TABLE, listings, affected_keys)

    pairs = (
        clean(addresses, ADDRESSES)
        .selectExpr(*PAIR_KEY, "run_date AS first_run")
        .dropna()
    )
    return start_release_stream(pairs, store, process_batch, interval)


def start_monthly_counts(
    addresses: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``monthly_counts``: exact distinct entity and address counts by month and country.

    IDs are stored in 64-bit bitmaps, so duplicate and late rows are merged with a bitwise OR.
    """

    def merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
        group_keys = ("yrmon", "country", "is_entity", "block")
        return bitmaps.groupBy(*group_keys).agg(bit_or("bits").alias("bits"))

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        bitmaps = merge_bitmaps(batch)
        if _MONTHLY_NUMBERS_TABLE in draft.tables:
            bitmaps, months = materialize_with_partitions(bitmaps, col("yrmon"))
            bitmaps = merge_bitmaps(
                bitmaps.union(draft.read(_MONTHLY_NUMBERS_TABLE, months))
            )
        months = draft.replace_parts(_MONTHLY_NUMBERS_TABLE, bitmaps, "yrmon")
        by_month_country = draft.read(_MONTHLY_NUMBERS_TABLE, months).groupBy(
            "yrmon", "country"
        )
        counts = by_month_country.agg(
            expr("sum(bit_count(bits)) FILTER (WHERE is_entity) AS entities"),
            expr("sum(bit_count(bits)) FILTER (WHERE NOT is_entity) AS addresses"),
        )
        draft.replace_parts(MONTHLY_COUNTS_TABLE, counts, "yrmon")

    id_bitmaps = (
        filter_with_entity_number(clean(addresses, ADDRESSES))
        .withColumns({"country": map_panel_country(), "yrmon": month_label("run_date")})
        .filter("country IS NOT NULL")
        .selectExpr(
            "yrmon",
            "country",
            "stack(2, true, ent_num, false, add_num) AS (is_entity, n)",
        )
        .selectExpr(
            "* EXCEPT (n)", "n >> 6 AS block", "shiftleft(1L, int(n & 63)) AS bits"
        )
    )
    return start_release_stream(id_bitmaps, store, process_batch, interval)
