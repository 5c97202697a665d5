"""Build, merge and explode date sets, which are stored in a column named ``seen``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from listpanel.functions.calendar import Calendar


def with_active_dates(history: DataFrame, dates: Calendar) -> DataFrame:
    """Add the set of dates on which each history row is active: reported and not yet removed."""
    active_dates = dates.since(col("reported_at")) - dates.since(col("removed_at"))
    positions = {
        "reported_at": dates.position("rep_date"),
        "removed_at": dates.position("removal_date"),
    }
    return (
        history.withColumns(positions)
        .withColumn("seen", active_dates.pack())
        .drop(*positions)
    )


def merge_dates(df: DataFrame, keys: Sequence[str], dates: Calendar) -> DataFrame:
    """Return one row per key with the union of its date sets."""
    return df.groupBy(*keys).agg(dates.unpack("seen").union_agg().alias("seen"))


def explode_spells(df: DataFrame, dates: Calendar) -> DataFrame:
    """Explode each row into one row per spell of consecutive dates (gaps and islands).

    Adds a 1-based ``spell_no``, and the positions ``start`` (inclusive) and ``stop`` (exclusive).
    """
    seen = dates.unpack("seen")
    starts = dates.unpack("starts")
    since_start = dates.since(col("start"))
    return (
        df.withColumn("starts", (seen - seen.shifted()).pack())
        .select("*", dates.each())
        .withColumnRenamed("position", "start")
        .filter(starts.has(col("start")))
        .withColumns(
            {
                "spell_no": (starts - since_start).size() + 1,
                "stop": coalesce((since_start - seen).first(), lit(len(dates))),
            }
        )
        .drop("starts", "date")
    )


def count_members(
    members: DataFrame, keys: Sequence[str], dates: Calendar
) -> DataFrame:
    """Count the active, added and removed members per key and date.

    The first date has no additions or removals. Rows with the same date set are aggregated before
    the explode, so the exploded size does not grow with the number of members.
    """
    seen = dates.unpack("seen")
    position = col("position")
    is_active = seen.has(position)
    was_active = seen.has(greatest(position - 1, lit(0)))
    conditions = {
        "levels": is_active,
        "additions": is_active & ~was_active,
        "removals": was_active & ~is_active,
    }
    counts = [
        F.sum(when(condition, col("count")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    date_set_counts = members.groupBy(*keys, "seen").count()
    return date_set_counts.select("*", dates.each()).groupBy(*keys, "date").agg(*counts)
