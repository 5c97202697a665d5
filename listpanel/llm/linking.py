"""Verified connected components of similar texts from locality-sensitive hashing (LSH) bands.

The result connects at least the texts that all-pairs verification within each bucket would, without
enumerating those pairs:

1. The most central text in each bucket is selected as its pivot. Buckets with the same pivot form a
   neighbourhood, so the many buckets of a near-duplicate cluster are processed once.
2. Each text is verified against its pivots, which takes linear time for a near-duplicate cluster.
3. A text that is still disconnected from the rest of its neighbourhood may yet match another
   member. These unmatched texts are checked with exact filters; see :mod:`listpanel.llm.strays`.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from listpanel.llm.strays import find_missed_links
from listpanel.llm.tables import saved
from listpanel.llm.union_find import union_find
from listpanel.operators.skew import MAX_HOT_KEYS, HotKeys, cell_rows, find_hot_keys
from listpanel.session import settings, get_shuffle_partitions
from listpanel.sources.scratch import materialize

# Expected number of texts that hot bucket detection samples from a bucket that would fill a task.
_SAMPLED_PER_CELL = 20

# Approximate cost of verifying one pair of texts, relative to joining one ordinary row.
_VERIFICATION_COST = 500

# Bucket collisions are detected in blocks of about this many members, with a few blocks per task.
_BLOCK_MEMBERS = 50_000
_BLOCKS_PER_TASK = 6
_POSITION_MASK = 2**31 - 1

# Keep partitions small enough to aggregate bucket members in memory without a sort-based fallback.
_FETCH_PARTITION_BYTES = str(4 * 2**20)
_FETCH_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": _FETCH_PARTITION_BYTES,
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": _FETCH_PARTITION_BYTES,
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "100000",
}
# Write signatures with small row groups, because a row group cannot be split across tasks.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": _FETCH_PARTITION_BYTES}


class Similarity(Protocol):
    """Interface for comparing texts as shingle sets, matching at or above a Jaccard ``threshold``."""

    threshold: Fraction
    bands: int

    def prepare(self, text: Column) -> Column:
        """Convert a pivot's text to the representation that :meth:`contrast` expects."""

    def contrast(self, pairs: DataFrame) -> DataFrame:
        """Diff each ``text`` against its ``prepared`` pivot.

        Adds the text's shingle count as ``size``, the shingle hashes found only in the text as
        ``extra``, and those found only in the pivot as ``missing``.
        """


def find_similar_components(
    signatures: DataFrame,
    fetch_texts: Callable[[DataFrame], DataFrame],
    similarity: Similarity,
) -> DataFrame:
    """Map each non-root ``name`` to its ``root``, the smallest name in its connected component.

    ``signatures`` has one row per distinct text, with a 64-bit hash ``node`` and its ``bands``, and
    should be materialized with ``SMALL_ROW_GROUP_OPTIONS``. ``fetch_texts`` takes a subset of those
    rows and returns their ``node``, a unique ``name`` and ``text``.
    """
    pairs = _neighbourhoods(signatures, similarity.bands)
    hot_pivots = find_hot_keys(pairs, ["pivot"], cost=_VERIFICATION_COST)
    candidate_nodes = pairs.selectExpr("stack(2, pivot, node) AS node").distinct()
    texts = materialize(
        fetch_texts(signatures.join(candidate_nodes, "node", "left_semi"))
    )

    comparisons = materialize(_compare_to_pivots(pairs, texts, hot_pivots, similarity))
    roots = union_find(
        comparisons.filter("is_similar").selectExpr("pivot_name AS a", "name AS b")
    )
    missed_links = find_missed_links(
        comparisons.filter("has_others"), roots, hot_pivots, similarity.threshold
    )
    return union_find(missed_links.union(roots))


def _compare_to_pivots(
    pairs: DataFrame, texts: DataFrame, hot: HotKeys, similarity: Similarity
) -> DataFrame:
    """Flag whether each text ``is_similar`` to its pivot, keeping its diff if it ``has_others``."""
    join_keys = ["pivot", *hot.pieces]
    num_partitions = get_shuffle_partitions(pairs.sparkSession)
    # Prepare each pivot between the sort and the join: once per task, without shuffling the result.
    pivots = (
        hot.spread(texts.selectExpr("node AS pivot", "name AS pivot_name", "text"))
        .join(pairs.select("pivot").distinct(), "pivot", "left_semi")
        .repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .select(
            *join_keys, "pivot_name", similarity.prepare(col("text")).alias("prepared")
        )
    )
    members = hot.spread(pairs.join(texts, "node"), "rows").repartition(
        num_partitions, *join_keys
    )
    intersection_size = col("size") - size("extra")
    union_size = col("size") + size("missing")
    threshold = similarity.threshold
    return similarity.contrast(members.join(pivots.hint("merge"), join_keys)).select(
        *("pivot", "pivot_name", "node", "name", "has_others", "size"),
        (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        ).alias("is_similar"),
        *(
            when(col("has_others"), col(name)).alias(name)
            for name in ("extra", "missing")
        ),
    )


@saved
def _neighbourhoods(signatures: DataFrame, bands: int) -> DataFrame:
    """Pair each ``node`` with the ``pivot`` of each of its buckets.

    The pivot is the member whose shared buckets have the largest total size. ``has_others`` is
    false when the pair's buckets contain only the node and the pivot.
    """
    members = signatures.select(explode("bands").alias("bucket"), "node").dropna()
    hot_buckets = broadcast(materialize(_find_hot_buckets(members)))
    candidates = _filter_singleton_buckets(
        members.join(hot_buckets, "bucket", "left_anti"), signatures.count() * bands
    )
    with_bucket_size = candidates.withColumn(
        "mates", count("*").over(Window.partitionBy("bucket"))
    )
    colliding_members = materialize(
        with_bucket_size.filter("mates > 1")
        .unionByName(members.join(hot_buckets, "bucket"), allowMissingColumns=True)
        .withColumn("mates", F.sum("mates").over(Window.partitionBy("node")))
    )
    salt = coalesce(pmod("node", "pieces"), lit(0))
    pivots = (
        colliding_members.groupBy("bucket", "pieces")
        .agg(
            F.max(struct("mates", "node"))["node"].alias("pivot"),
            count("*").alias("texts"),
        )
        .withColumn("piece", expr("explode(sequence(0, coalesce(pieces, 1) - 1))"))
    )
    salted_members = colliding_members.select("bucket", salt.alias("piece"), "node")
    pairs = salted_members.join(pivots, ["bucket", "piece"])
    has_others = (F.max("texts") > 2).alias("has_others")
    return pairs.filter("node != pivot").groupBy("pivot", "node").agg(has_others)


def _filter_singleton_buckets(members: DataFrame, at_most: int) -> DataFrame:
    """Drop nearly all singleton buckets, keeping every member that shares its ``bucket``.

    Shuffle cost depends far more on row count than on bytes, so members are packed into arrays by
    block of buckets. The input must not contain hot buckets. Within a block, each bucket hash's low
    bits are replaced with its array index, so a plain integer sort makes collisions adjacent.
    """
    num_blocks = at_most // _BLOCK_MEMBERS + 1
    buckets, nodes, sorted_keys, rank = map(col, ("buckets", "nodes", "order", "rank"))
    packed_keys = transform(
        buckets, lambda bucket, i: bucket.bitwiseAND(~_POSITION_MASK).bitwiseOR(i)
    )
    position = sorted_keys[rank].bitwiseAND(_POSITION_MASK).cast("int")

    def has_same_prefix(other_rank: Column) -> Column:
        return (
            sorted_keys[rank]
            .bitwiseXOR(get(sorted_keys, other_rank))
            .bitwiseAND(~_POSITION_MASK)
            == 0
        )

    # Both lists are collected from the same non-null rows in one aggregation, so they stay aligned.
    candidates = (
        members.groupBy(pmod("bucket", lit(num_blocks)))
        .agg(
            collect_list("bucket").alias("buckets"), collect_list("node").alias("nodes")
        )
        .withColumn("order", sort_array(packed_keys))
        .withColumn("rank", explode(sequence(lit(0), size(sorted_keys) - 1)))
        .filter(has_same_prefix(rank - 1) | has_same_prefix(rank + 1))
        .select(buckets[position].alias("bucket"), nodes[position].alias("node"))
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(num_blocks // _BLOCKS_PER_TASK + 1)
    }
    with settings(members.sparkSession, _FETCH_SETTINGS | shuffle_conf):
        return materialize(candidates)


def _find_hot_buckets(members: DataFrame) -> DataFrame:
    """Estimate the size (``mates``) and salt count (``pieces``) of the largest buckets.

    Sampling error does not cause any link to be missed.
    """
    sample_interval = max(cell_rows(members.sparkSession) // _SAMPLED_PER_CELL, 1)
    estimated_size = count("*") * sample_interval
    num_salts = ceil(estimated_size / cell_rows(members.sparkSession))
    return (
        members.filter(pmod(xxhash64("node"), lit(sample_interval)) == 0)
        .groupBy("bucket")
        .agg(estimated_size.alias("mates"), num_salts.alias("pieces"))
        .filter("pieces > 1")
        .orderBy(desc("pieces"), "bucket")
        .limit(MAX_HOT_KEYS)
    )
