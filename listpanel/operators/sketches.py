"""Estimates from bounded-size sketches that can be merged without rescanning the address feed."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from listpanel.functions.calendar import Calendar
from listpanel.functions.countries import map_panel_country
from listpanel.functions.dates import quarter_label
from listpanel.operators.feeds import filter_with_entity_number

# HyperLogLog and theta sketches both keep 2^14 entries, for a standard error of about 0.8 percent.
SKETCH_BITS = 14

_MERGE_GROUPS = 256


def build_entity_sketches(addresses: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of entity numbers per run and panel country."""
    return (
        filter_with_entity_number(addresses)
        .withColumn("country", map_panel_country())
        .filter("country IS NOT NULL")
        .groupBy("run_date", "country")
        .agg(hll_sketch_agg("ent_num", SKETCH_BITS).alias("sketch"))
    )


def estimate_entities_by_quarter(sketches: DataFrame) -> DataFrame:
    """Estimate distinct entities by country and quarter; null means all.

    ``sketches`` is the output of :func:`build_entity_sketches`.
    """
    return (
        sketches.withColumn("yrqtr", quarter_label("run_date"))
        .cube("country", "yrqtr")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("entities"))
    )


def build_pair_sketches(addresses: DataFrame) -> DataFrame:
    """Build a theta sketch of (entity number, country label) pairs per run."""
    pair = concat_ws(" ", "ent_num", "country")
    country_rows = filter_with_entity_number(addresses).filter("country IS NOT NULL")
    return country_rows.groupBy("run_date").agg(
        theta_sketch_agg(pair, SKETCH_BITS).alias("sketch")
    )


def estimate_run_overlaps(sketches: DataFrame, runs: Calendar) -> DataFrame:
    """Estimate the Jaccard similarity of every pair of runs from :func:`build_pair_sketches`."""
    earlier = sketches.selectExpr("run_date AS run_a", "sketch AS sketch_a")
    later = sketches.selectExpr("run_date AS run_b", "sketch AS sketch_b")
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", SKETCH_BITS + 2)
    )
    return (
        earlier.select("*", runs.each("run_b"))
        .filter("run_a < run_b")
        .join(later, "run_b")
        .select(
            "run_a",
            "run_b",
            least(intersection_size / union_size, lit(1.0)).alias("overlap"),
        )
    )


def find_heavy_hitters(addresses: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all entities with at least ``min_share`` of the rows, and none below half that share.

    Runs in one pass, with no shuffle by entity. A frequent-items sketch that tracks m items has an
    error of at most 3.5 / m of all rows, which is kept below a quarter of ``min_share``. Partial
    sketches are merged in two stages so that no single task has to read them all.
    """
    max_items_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    combine_expr = f"approx_top_k_combine(sketch, {max_items_tracked})"
    return (
        filter_with_entity_number(addresses)
        .select("ent_num", (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(ent_num, {max_items_tracked}) AS sketch"),
            count("*").alias("row_count"),
        )
        .groupBy(lit(True).alias("has_rows"))
        .agg(
            expr(f"approx_top_k_estimate({combine_expr}, {top_k}) AS items"),
            F.sum("row_count").alias("total_rows"),
        )
        .selectExpr("inline(items) AS (ent_num, estimated_rows)", "total_rows")
        .filter(col("estimated_rows") >= 0.75 * min_share * col("total_rows"))
    )
