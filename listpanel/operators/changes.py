"""Change detection for entities and their countries between consecutive downloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    explode,
    when,
)

from listpanel.functions.calendar import Calendar
from listpanel.operators.feeds import Feeds, country_members, get_listed_pairs
from listpanel.operators.presence import explode_spells
from listpanel.operators.snapshot import count_payloads
from listpanel.schemas import PAIR_KEY


def pair_changes(feeds: Feeds, runs: Calendar) -> DataFrame:
    """Return the pairs added, removed or amended per run, counting payloads gained and lost."""
    presence = runs.unpack("seen")
    position = col("position")
    in_current = col("now")
    in_previous = col("before")

    def sum_payloads_if(condition: Column) -> Column:
        return F.sum(when(condition, col("payloads")).otherwise(0))

    change_type = (
        when(~bool_or(in_previous), "added")
        .when(~bool_or(in_current), "removed")
        .otherwise("amended")
    )
    return (
        count_payloads(feeds, runs)
        .select("*", runs.each("run_date"))
        .withColumns(
            {"now": presence.has(position), "before": presence.has(position - 1)}
        )
        .filter((position > 0) & (in_current | in_previous))
        .groupBy("run_date", *PAIR_KEY)
        .agg(
            change_type.alias("change_type"),
            sum_payloads_if(~in_previous).alias("payloads_gained"),
            sum_payloads_if(~in_current).alias("payloads_lost"),
        )
        .filter("payloads_gained > 0 OR payloads_lost > 0")
    )


def listing_spells(
    entities: DataFrame, addresses: DataFrame, runs: Calendar
) -> DataFrame:
    """Return each pair's spells of consecutive runs. ``opening`` spells may be left-censored."""
    start, stop = col("start"), col("stop")
    return explode_spells(get_listed_pairs(entities, addresses, runs), runs).select(
        *PAIR_KEY,
        "spell_no",
        runs.date_at(start).alias("first_run"),
        runs.date_at(stop - 1).alias("last_run"),
        (stop - start).alias("runs"),
        runs.date_at(stop).alias("gone_on"),
        (start == 0).alias("opening"),
    )


def find_relistings(feeds: Feeds, runs: Calendar) -> DataFrame:
    """Find each relisting of a pair after a gap. The history records only the ``changed`` ones."""
    presence = runs.unpack("seen")
    start = col("start")
    pairs = (
        count_payloads(feeds, runs)
        .withColumn("first_seen", presence.first())
        .groupBy(*PAIR_KEY)
        .agg(
            presence.union_agg().alias("seen"),
            runs.only(col("first_seen")).union_agg().alias("gained"),
        )
    )
    return (
        explode_spells(pairs, runs)
        .filter("spell_no > 1")
        .withColumn("back_on", runs.date_at(start))
        .withColumn("gone_on", runs.date_at((presence - runs.since(start)).last() + 1))
        .select(
            *PAIR_KEY,
            "back_on",
            "gone_on",
            datediff("back_on", "gone_on").alias("days_absent"),
            runs.unpack("gained").has(start).alias("changed"),
        )
    )


def find_delistings(entity_presence: DataFrame, runs: Calendar) -> DataFrame:
    """Find entities missing from a run but listed in the previous one, using their ``seen`` runs."""
    stop = col("stop")
    next_seen = (runs.unpack("seen") & runs.since(stop)).first()
    return (
        explode_spells(entity_presence, runs)
        .filter(stop < len(runs))
        .select(
            "ent_num",
            runs.date_at(stop).alias("missing_on"),
            runs.date_at(stop - 1).alias("last_seen"),
            runs.date_at(next_seen).alias("back_on"),
        )
    )


def country_moves(
    entities: DataFrame, addresses: DataFrame, runs: Calendar
) -> DataFrame:
    """Count how often an entity lost one panel country and gained another in the same run.

    An entity's origins and destinations are sets of distinct countries, so their size does not grow
    with its address count.
    """
    presence = runs.unpack("seen")
    position = col("position")
    in_current = presence.has(position)
    return (
        country_members(entities, addresses, runs)
        .select("*", runs.each("run_date"))
        .filter((position > 0) & (in_current != presence.has(position - 1)))
        .groupBy("ent_num", "run_date")
        .agg(
            collect_list(when(~in_current, col("country"))).alias("origins"),
            collect_list(when(in_current, col("country"))).alias("destinations"),
        )
        .withColumn("origin", explode("origins"))
        .withColumn("destination", explode("destinations"))
        .groupBy("origin", "destination")
        .agg(
            count("*").alias("moves"),
            count_distinct("ent_num").alias("entities"),
            F.min("run_date").alias("first_run"),
            F.max("run_date").alias("last_run"),
        )
    )
