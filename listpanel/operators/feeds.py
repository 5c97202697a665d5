"""Cleaning of the four feeds, and transformations shared by the feed reports.

An entity is *listed* in a run if it has a cleaned entity row in that run. Its *child records* are
the addresses, aliases and comments that match such a row on run, list and entity number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, isnotnull, least, lit, when

from listpanel.functions.calendar import Calendar
from listpanel.functions.countries import map_panel_country
from listpanel.functions.text import is_null_token, nullify_null_token
from listpanel.operators.skew import lookup_join
from listpanel.schemas import ENTITIES, FEEDS, LISTS, MAIN_LIST, Feed, build_schema

BOTH_LISTS = "both"
ENTITY_KEY = ("run_date", "program_cat", "ent_num")


def stack(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


class Feeds(NamedTuple):
    """The four feed DataFrames, each with its feed's columns, ``program_cat`` and ``run_date``."""

    entities: DataFrame
    addresses: DataFrame
    aliases: DataFrame
    comments: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession) -> Feeds:
        """Create empty feeds with the expected schemas."""
        schemas = (
            build_schema((*feed.columns, "program_cat", "run_date")) for feed in FEEDS
        )
        return cls._make(spark.createDataFrame([], schema) for schema in schemas)

    @classmethod
    def unstack(cls, rows: DataFrame) -> Feeds:
        """Split the output of :meth:`stacked` back into separate feeds."""
        return cls._make(
            rows.filter(col("feed") == feed.name).select(
                *feed.columns, "program_cat", "run_date"
            )
            for feed in FEEDS
        )

    def items(self) -> Iterator[tuple[Feed, DataFrame]]:
        """Iterate over (feed definition, DataFrame) pairs."""
        return zip(FEEDS, self)

    def map(self, transform: Callable[[DataFrame, Feed], DataFrame]) -> Feeds:
        """Apply ``transform(rows, feed)`` to each feed."""
        return Feeds._make(transform(rows, feed) for feed, rows in self.items())

    def during(self, runs: Calendar) -> Feeds:
        """Filter each feed to the given runs."""
        in_runs = runs.contains("run_date")
        return self.map(lambda rows, _: rows.filter(in_runs))

    def stacked(self) -> DataFrame:
        """Union all feeds into one DataFrame, with the source feed's name in ``feed``."""
        return stack(
            rows.withColumn("feed", lit(feed.name)) for feed, rows in self.items()
        )


def is_record(feed: Feed) -> Column:
    """Return a predicate that rejects placeholder lines, whose second field has no value."""
    second_field = feed.fields[0]
    is_not_null = isnotnull(second_field)
    return (
        is_not_null & ~is_null_token(second_field)
        if second_field in feed.text_columns
        else is_not_null
    )


def clean(rows: DataFrame, feed: Feed) -> DataFrame:
    """Convert null tokens to nulls and drop placeholder lines.

    Values are not trimmed, and filler values and duplicate rows are retained. Also supports
    streaming DataFrames.
    """
    return rows.filter(is_record(feed)).withColumns(
        {name: nullify_null_token(name) for name in feed.text_columns}
    )


def filter_with_entity_number(rows: DataFrame) -> DataFrame:
    """Return the rows with a non-null entity number."""
    return rows.filter("ent_num IS NOT NULL")


def with_run_set(rows: DataFrame, runs: Calendar) -> DataFrame:
    """Add ``seen``, a bitset containing only the row's own run.

    Rows outside ``runs`` or without an entity number are dropped.
    """
    return (
        filter_with_entity_number(rows)
        .filter(runs.contains("run_date"))
        .withColumn("seen", runs.position("run_date"))
        .withColumn("seen", runs.only(col("seen")).pack())
    )


def main_records(entities: DataFrame, through: str = "remarks") -> DataFrame:
    """Deduplicate to one primary record per entity and run.

    Prefers the main list, then the latest ``landed_at``, then the smallest values in field order.
    Fields after ``through`` cannot affect the earlier ones, so they are neither read nor returned.
    ``membership`` holds the name of the entity's list, or ``both``.
    """
    on_main_list = col("program_cat") == MAIN_LIST
    on_both_lists = bool_or(on_main_list) & bool_or(~on_main_list)
    records = _select_preferred_records(
        entities, ["ent_num", "run_date"], through, on_both_lists.alias("on_both")
    )
    membership = when(col("on_both"), BOTH_LISTS).otherwise(col("program_cat"))
    return records.withColumn("membership", membership).drop("on_both")


def get_latest_records(entities: DataFrame, through: str = "remarks") -> DataFrame:
    """Return each entity's latest primary record, with its ``first_run`` and ``last_run``."""
    run_bounds = F.min("run_date").alias("first_run"), F.max("run_date").alias(
        "last_run"
    )
    return _select_preferred_records(entities, ["ent_num"], through, *run_bounds)


def _select_preferred_records(
    entities: DataFrame, keys: list[str], through: str, *aggregates: Column
) -> DataFrame:
    """Select one record per key.

    Uses an aggregation instead of a window so that each task reduces its rows before the shuffle.
    """
    fields = [*ENTITIES.fields[: ENTITIES.fields.index(through) + 1], "program_cat"]
    sort_exprs = ["-unix_date(run_date)", f"program_cat != '{MAIN_LIST}'"]
    if "landed_at" in entities.columns:
        sort_exprs.append("TIMESTAMP_NTZ'1970-01-01' - landed_at")
    preferred_record = expr(f"min(struct({', '.join(sort_exprs + fields)})) AS record")
    deduplicated = (
        filter_with_entity_number(entities)
        .groupBy(*keys)
        .agg(preferred_record, *aggregates)
    )
    return deduplicated.selectExpr(
        "* EXCEPT (record)", *(f"record.{name}" for name in fields)
    )


def with_min_child_value(
    primary_records: DataFrame, rows: DataFrame, value: Column, output_column: str
) -> DataFrame:
    """Add to each primary record the minimum ``value`` over its child records in ``rows``.

    The child feed is aggregated to one row per entity and run before the join.
    """
    min_per_list = rows.groupBy("ent_num", "run_date").agg(
        *(F.min(when(col("program_cat") == tag, value)).alias(tag) for tag in LISTS)
    )
    matching_values = [
        when(col("membership").isin(tag, BOTH_LISTS), col(tag)) for tag in LISTS
    ]
    joined = primary_records.join(min_per_list, ["ent_num", "run_date"], "left")
    return joined.withColumn(output_column, least(*matching_values)).drop(*LISTS)


def filter_to_listed_entities(entities: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the addresses, aliases or comments that belong to a listed entity."""
    listed_keys = entities.select(*ENTITY_KEY).distinct()
    return lookup_join(
        filter_with_entity_number(rows), listed_keys, ENTITY_KEY, "left_semi"
    )


def get_listed_pairs(
    entities: DataFrame, addresses: DataFrame, runs: Calendar
) -> DataFrame:
    """Return each (entity, country label) pair, with the set of runs it appears in as ``seen``."""
    seen = runs.unpack("seen")

    def aggregate_runs_per_list(
        rows: DataFrame, keys: list[str], prefix: str
    ) -> DataFrame:
        run_sets = [
            seen.union_agg(col("program_cat") == tag).alias(prefix + tag)
            for tag in LISTS
        ]
        return with_run_set(rows, runs).groupBy(*keys).agg(*run_sets)

    address_runs = aggregate_runs_per_list(
        addresses.filter("country IS NOT NULL"), ["ent_num", "country"], "placed_"
    )
    entity_runs = aggregate_runs_per_list(entities, ["ent_num"], "listed_")
    present_runs = reduce(
        or_,
        (runs.unpack(f"placed_{tag}") & runs.unpack(f"listed_{tag}") for tag in LISTS),
    )
    return (
        address_runs.join(entity_runs, "ent_num")
        .filter(present_runs.any())
        .select("ent_num", "country", present_runs.pack().alias("seen"))
    )


def country_members(
    entities: DataFrame, addresses: DataFrame, runs: Calendar
) -> DataFrame:
    """Return :func:`get_listed_pairs` keyed by panel country instead of country label."""
    return get_listed_pairs(
        entities, addresses.withColumn("country", map_panel_country()), runs
    )
