"""Data quality checks on the feed tables, run before their rows are merged into the history."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    row_number,
    trim,
    when,
)

from listpanel.functions.calendar import Calendar
from listpanel.functions.countries import map_panel_country
from listpanel.functions.text import NULL_PLACEHOLDER, is_null_token
from listpanel.operators.feeds import (
    ENTITY_KEY,
    Feeds,
    main_records,
    stack,
    with_min_child_value,
)
from listpanel.operators.skew import lookup_join
from listpanel.schemas import ADDRESSES, ENTITIES, FEEDS, LISTS, Feed
from listpanel.sources.scratch import materialize

DEFAULT_MIN_SHARE = 0.8

_FILE_KEY = ("run_date", "program_cat", "feed")


def compute_control_totals(feeds: Feeds, runs: Calendar) -> DataFrame:
    """Count rows, distinct entities, null fields and text characters per file and run."""

    def compute_row_metrics(df: DataFrame, feed: Feed) -> DataFrame:
        null_count_expr = " + ".join(f"int({name} IS NULL)" for name in feed.columns)
        char_count_expr = " + ".join(
            f"coalesce(length({name}), 0L)" for name in feed.text_columns
        )
        return df.selectExpr(
            *ENTITY_KEY, f"{null_count_expr} AS nulls", f"{char_count_expr} AS chars"
        )

    totals = (
        feeds.map(compute_row_metrics)
        .stacked()
        .groupBy(*_FILE_KEY)
        .agg(
            count("*").alias("row_count"),
            count_distinct("ent_num").alias("entities"),
            F.sum("nulls").alias("null_fields"),
            F.sum("chars").alias("text_chars"),
        )
    )
    return _fill_missing_file_totals(totals, runs, FEEDS)


def check_file_volumes(
    feeds: Feeds,
    runs: Calendar,
    min_share: float = DEFAULT_MIN_SHARE,
    checked: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Count the distinct cleaned rows in each file and flag drops in volume.

    A file is ``suspect`` if its count is below ``min_share`` of the previous run's count.
    """
    counts = stack(
        df.select(*feed.columns, "program_cat", "run_date")
        .distinct()
        .groupBy("run_date", "program_cat", lit(feed.name).alias("feed"))
        .agg(count("*").alias("row_count"))
        for feed, df in feeds.during(runs).items()
        if feed in checked
    )
    run_window = Window.partitionBy("program_cat", "feed").orderBy("run_date")
    is_below_threshold = col("row_count") < col("previous_count") * Decimal(
        str(min_share)
    )
    return (
        _fill_missing_file_totals(counts, runs, checked)
        .withColumn("previous_count", lag("row_count").over(run_window))
        .withColumn("suspect", coalesce(is_below_threshold, lit(False)))
    )


def find_truncated_runs(feeds: Feeds, runs: Calendar, min_share: float) -> Calendar:
    """Return the runs with a suspect entity or address file.

    Only those two feeds can cause false removals.
    """
    volumes = check_file_volumes(feeds, runs, min_share, checked=(ENTITIES, ADDRESSES))
    return Calendar.of(volumes.filter("suspect"), "run_date")


def find_orphan_records(feeds: Feeds) -> DataFrame:
    """Count addresses, aliases and comments that have no parent entity.

    ``in_snapshot`` indicates whether the snapshot retains them.
    """
    orphan_counts = _count_rows_per_entity(feeds).filter(
        "entities = 0 OR ent_num IS NULL"
    )
    orphans_by_feed = orphan_counts.selectExpr(
        *ENTITY_KEY,
        """stack(3,
            'addresses', addresses, false,
            'aliases', aliases, true,
            'comments', comments, ent_num IS NOT NULL AND aliases > 0
        ) AS (feed, orphan_rows, in_snapshot)""",
    ).filter("orphan_rows > 0")
    return orphans_by_feed.select("feed", *ENTITY_KEY, "orphan_rows", "in_snapshot")


def find_largest_fanouts(feeds: Feeds, top_n: int = 100) -> DataFrame:
    """Return the entities with the largest join fan-out per run, without building the snapshot."""
    rank = row_number().over(
        Window.partitionBy("run_date").orderBy(
            desc("snapshot_rows"), "ent_num", "program_cat"
        )
    )
    fanout_expr = " * ".join(f"greatest({feed.name}, 1)" for feed in FEEDS)
    # Spark applies the rank limit within each task first, so a full run is never shuffled to
    # a single partition.
    return (
        _count_rows_per_entity(feeds)
        .filter("entities > 0 AND ent_num IS NOT NULL")
        .withColumn("snapshot_rows", expr(fanout_expr))
        .withColumn("rank_no", rank)
        .filter(col("rank_no") <= top_n)
        .selectExpr(
            *ENTITY_KEY,
            "rank_no",
            "entities AS entity_rows",
            "addresses AS address_rows",
            "aliases AS alias_rows",
            "comments AS comment_rows",
            "snapshot_rows",
        )
    )


def find_duplicate_keys(feeds: Feeds) -> DataFrame:
    """Find record keys that are duplicated within a file. Multiple ``variants`` mean a conflict.

    Keys are counted first, so only rows with a duplicate key need to be compared.
    """
    key_columns = ("feed", "run_date", "program_cat", "key_value")
    keyed_rows = feeds.map(
        lambda df, feed: df.withColumn("key_value", col(feed.key))
    ).stacked()
    keyed_rows = keyed_rows.drop("landed_at").filter("key_value IS NOT NULL")
    key_counts = keyed_rows.groupBy(*key_columns).agg(count("*").alias("copies"))
    duplicates = lookup_join(
        keyed_rows, materialize(key_counts.filter("copies > 1")), key_columns
    )
    return (
        duplicates.distinct()
        .groupBy(*key_columns, "copies")
        .agg(count("*").alias("variants"))
    )


def profile_columns(raw_feeds: Feeds) -> DataFrame:
    """Profile the nulls, cardinality and length of each raw text column, per feed and run."""
    unpivoted = raw_feeds.map(
        lambda df, feed: df.unpivot(
            "run_date", list(feed.text_columns), "column_name", "value"
        )
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        unpivoted.stacked()
        .groupBy("feed", "run_date", "column_name", "value")
        .count()
        .groupBy("feed", "run_date", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(isnull("value")).alias("null_count"),
            count_rows_where(is_null_token("value")).alias("token_count"),
            count_rows_where(trim("value") == NULL_PLACEHOLDER).alias("filler_count"),
            count("value").alias("distinct_values"),
            F.max(length("value")).alias("max_length"),
        )
    )


def uncounted_entities(entities: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return each run's listed entities with no address in a panel country, and the ``reason``."""
    panel_country, excluded_country, no_country = range(3)
    address_status = (
        when(map_panel_country().isNotNull(), panel_country)
        .when(isnotnull("country"), excluded_country)
        .otherwise(no_country)
    )
    best_status = col("best")
    reason = (
        when(best_status.isNull(), "no_address")
        .when(best_status == no_country, "no_country")
        .when(best_status == excluded_country, "excluded_country")
    )
    return (
        with_min_child_value(
            main_records(entities, through="sdn_name"),
            addresses,
            address_status,
            "best",
        )
        .select("run_date", "ent_num", "sdn_name", reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def arrival_delays(entities: DataFrame, addresses: DataFrame) -> DataFrame:
    """Count each run's entity-country pairs by arrival delay in days, and those yet to arrive.

    A pair has arrived once an address with its country and the entity's row on the same list have
    both landed. A merge on that day would treat the ``still_missing`` pairs as absent.
    """
    min_delay = F.min(datediff(col("landed_at").cast("date"), "run_date"))
    entity_delays = entities.groupBy(*ENTITY_KEY).agg(min_delay.alias("entity_delay"))
    grouped_addresses = addresses.filter("country IS NOT NULL").groupBy(
        *ENTITY_KEY, "country"
    )
    delay_desc_window = Window.partitionBy("run_date").orderBy(desc("delay_days"))
    return (
        grouped_addresses.agg(min_delay.alias("address_delay"))
        .join(entity_delays, list(ENTITY_KEY))
        .groupBy("run_date", "ent_num", "country")
        .agg(F.min(greatest("entity_delay", "address_delay")).alias("delay_days"))
        .groupBy("run_date", "delay_days")
        .agg(count("*").alias("pairs"))
        .withColumn(
            "still_missing", F.sum("pairs").over(delay_desc_window) - col("pairs")
        )
    )


def _count_rows_per_entity(feeds: Feeds) -> DataFrame:
    """Count rows per run, list and entity number, with one count column per feed."""
    keys = feeds.map(lambda df, _: df.select(*ENTITY_KEY)).stacked()
    counts = [count_if(col("feed") == feed.name).alias(feed.name) for feed in FEEDS]
    return keys.groupBy(*ENTITY_KEY).agg(*counts)


def _fill_missing_file_totals(
    totals: DataFrame, runs: Calendar, feeds: Sequence[Feed]
) -> DataFrame:
    """Return totals for every expected file in ``runs``, with zeros for missing files."""
    expected_files = (
        totals.sparkSession.range(1, numPartitions=1)
        .withColumn("run_date", explode(runs.array))
        .withColumn("program_cat", explode(lit(list(LISTS))))
        .withColumn("feed", explode(lit([feed.name for feed in feeds])))
        .drop("id")
    )
    return expected_files.join(totals, list(_FILE_KEY), "left").fillna(0)
