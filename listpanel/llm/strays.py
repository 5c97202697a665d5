"""Find all links between similar texts in a neighbourhood that the pivot comparisons missed.

Each text is represented by its diff against its pivot: its ``extra`` and ``missing`` shingles. Two
texts differ exactly where their diffs do, so no text is read again. Only pairs from different
components need comparing, and each includes a *stray*: a text outside the largest component.

Candidate pairs come from blocking on ``lane``, with the smaller text probing for the larger. By
default, strays probe all texts and other texts probe the strays. In a large neighbourhood, prefix
filtering (Xiao et al. 2008) is cheaper: with shingles ordered by ascending frequency, two similar
texts share a prefix shingle, so a text only probes the blocks of its prefix. Texts from one
template with a varying field share none and produce no candidates. Large blocks are partitioned
into grid cells of bounded size.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    bit_count,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from listpanel.operators.skew import HotKeys, cell_rows, find_hot_keys
from listpanel.session import get_shuffle_partitions
from listpanel.sources.scratch import materialize, materialize_with_metric

_MEMBER_KEYS = ["pivot", "node"]
_BLOCKING_KEYS = ["pivot", "lane"]
_CELL_KEYS = [*_BLOCKING_KEYS, "row", "col"]
_ALL_TEXTS, _STRAYS = 0, 1

# Each differing shingle flips one bit of this parity signature. The Hamming distance between two
# signatures is a lower bound on the number of shingles in which the texts differ.
_PARITY_COLUMNS = [f"parity_{n}" for n in range(16)]

# Number of pairs the parity check can reject in the time it takes to join one ordinary row.
_PAIRS_PER_ROW = 40


def find_missed_links(
    pivot_diffs: DataFrame, roots: DataFrame, hot_pivots: HotKeys, threshold: Fraction
) -> DataFrame:
    """Return roots ``a`` and ``b`` of distinct components with similar texts in a neighbourhood.

    ``pivot_diffs`` is a materialized table of ``pivot``, ``node``, ``name``, ``size``, ``extra``
    and ``missing``.
    """
    pairs_per_cell = cell_rows(pivot_diffs.sparkSession) * _PAIRS_PER_ROW
    is_oversized = col("texts").cast("double") * col("strays") > pairs_per_cell
    members, oversized_count = materialize_with_metric(
        _select_candidate_members(pivot_diffs, roots, hot_pivots),
        count_if(is_oversized),
    )
    if oversized_count:
        members = materialize(_apply_prefix_filter(members, is_oversized, threshold))

    load = greatest(lit(1), (F.size("extra") + F.size("missing")) / 256) / math.sqrt(
        pairs_per_cell
    )
    members = members.withColumn("load", load)
    grids, max_block_size = materialize_with_metric(_grids(members), F.max("entries"))
    probe_df, index_df = (
        _replicate_to_grid_cells(
            members, side, grids.drop("entries"), max_block_size or 0
        ).alias(side)
        for side in ("seeks", "offers")
    )
    same_cell = [col(f"seeks.{name}") == col(f"offers.{name}") for name in _CELL_KEYS]
    links = probe_df.join(index_df, [*same_cell, _is_new_link(threshold)])
    return links.selectExpr("seeks.root AS a", "offers.root AS b")


def _select_candidate_members(
    pivot_diffs: DataFrame, roots: DataFrame, hot_pivots: HotKeys
) -> DataFrame:
    """Select the texts of neighbourhoods with multiple components and assign blocking keys.

    ``seeks`` lists the blocks a text probes, and ``offers`` the blocks it is indexed in.
    """
    components = pivot_diffs.select(*_MEMBER_KEYS, "name").join(roots, "name", "left")
    components = components.select(
        *_MEMBER_KEYS, coalesce("root", "name").alias("root")
    )
    components = materialize(components.withColumn("component", xxhash64("root")))
    multi_component_pivots = (
        components.groupBy("pivot", "component")
        .count()
        .groupBy("pivot")
        .agg(
            F.max(struct("count", "component"))["component"].alias("largest"),
            F.sum("count").alias("texts"),
            (F.sum("count") - F.max("count")).alias("strays"),
        )
        .filter("strays > 0")
    )
    word_index = shiftright("shingle", 6).bitwiseAND(len(_PARITY_COLUMNS) - 1)
    bit_masks = (
        when(word_index == n, col("bit")).otherwise(0)
        for n in range(len(_PARITY_COLUMNS))
    )
    parities = (
        pivot_diffs.select(
            *_MEMBER_KEYS, explode_outer(concat("extra", "missing")).alias("shingle")
        )
        .withColumn("bit", expr("shiftleft(1L, int(shingle & 63))"))
        .groupBy(*_MEMBER_KEYS)
        .agg(
            *(
                bit_xor(mask).alias(name)
                for name, mask in zip(_PARITY_COLUMNS, bit_masks)
            )
        )
    )

    def assign_blocks(stray_blocks: list[int], other_blocks: list[int]) -> Column:
        blocks = when(col("component") != col("largest"), lit(stray_blocks))
        return blocks.otherwise(lit(other_blocks)).cast("array<long>")

    return (
        hot_pivots.lookup(components, multi_component_pivots)
        .join(parities, _MEMBER_KEYS)
        .join(
            pivot_diffs.select(*_MEMBER_KEYS, "size", "extra", "missing"), _MEMBER_KEYS
        )
        .withColumn("seeks", assign_blocks([_ALL_TEXTS], [_STRAYS]))
        .withColumn("offers", assign_blocks([_ALL_TEXTS, _STRAYS], [_ALL_TEXTS]))
    )


def _apply_prefix_filter(
    members: DataFrame, is_oversized: Column, threshold: Fraction
) -> DataFrame:
    """Block texts on their rarest shingles where that reduces the number of comparisons.

    Extra shingles are ordered by document frequency, followed by the pivot's shingles. A shingle
    unique to one text counts towards its prefix length but needs no block.
    """
    postings = members.filter(is_oversized).select(
        *_MEMBER_KEYS, explode("extra").alias("lane")
    )
    doc_freqs = (
        postings.groupBy(*_BLOCKING_KEYS)
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    doc_freqs, max_doc_freq = materialize_with_metric(doc_freqs, F.max("holders"))
    sorted_shingles = (
        find_hot_keys(postings, _BLOCKING_KEYS, max_doc_freq or 0)
        .lookup(postings, doc_freqs)
        .groupBy(*_MEMBER_KEYS)
        .agg(sort_array(collect_list(struct("holders", "lane"))).alias("shared"))
    )
    shared = coalesce("shared", array())

    def get_prefix_length(min_overlap: Fraction) -> Column:
        slack = 1 - min_overlap
        return expr(f"size * {slack.numerator} DIV {slack.denominator} + 1")

    def get_prefix(length: Column) -> Column:
        singleton_count = F.size("extra") - F.size(shared)
        return F.slice(
            shared, 1, greatest(length - singleton_count, lit(0)).cast("int")
        )

    probe_length = get_prefix_length(2 * threshold / (1 + threshold))
    index_length = get_prefix_length(threshold)
    probe_cost = aggregate(
        get_prefix(probe_length)["holders"],
        lit(0).cast("long"),
        lambda acc, x: acc + x + _PAIRS_PER_ROW,
    )
    use_prefix = (
        is_oversized & (probe_length <= F.size("extra")) & (probe_cost < col("texts"))
    )
    block_columns = {
        "seeks": when(use_prefix, get_prefix(probe_length)["lane"]).otherwise(
            col("seeks")
        ),
        "offers": concat("offers", get_prefix(index_length)["lane"]),
    }
    return (
        members.join(sorted_shingles, _MEMBER_KEYS, "left")
        .withColumns(block_columns)
        .drop("shared")
    )


def _grids(members: DataFrame) -> DataFrame:
    """Size the grid of each block that has both sides: probe ``rows`` by index ``cols``."""
    probe_df = members.selectExpr(
        "pivot", "explode(seeks) AS lane", "load AS rows", "0 AS cols"
    )
    index_df = members.selectExpr("pivot", "explode(offers)", "0", "load")
    dimensions = (
        ceil(F.sum(least(axis, lit(1)))).alias(axis) for axis in ("rows", "cols")
    )
    grids = (
        probe_df.union(index_df)
        .groupBy(*_BLOCKING_KEYS)
        .agg(*dimensions, count("*").alias("entries"))
    )
    return grids.filter("rows > 0 AND cols > 0")


def _replicate_to_grid_cells(
    members: DataFrame, side: str, grids: DataFrame, max_block_size: int
) -> DataFrame:
    """Replicate each text across one grid row (probe side) or column (index side) per block."""
    hash_axis, replica_axis = ("row", "col") if side == "seeks" else ("col", "row")
    entries = members.select(
        *_MEMBER_KEYS,
        explode(side).alias("lane"),
        *("root", "component", "size", *_PARITY_COLUMNS),
        concat("extra", "missing").alias("differing"),
    )
    # Cells cost far more to process than their size suggests, so Spark must not coalesce their
    # partitions.
    return (
        find_hot_keys(entries, _BLOCKING_KEYS, max_block_size)
        .lookup(entries, grids)
        .withColumn(hash_axis, pmod("node", f"{hash_axis}s"))
        .withColumn(replica_axis, expr(f"explode(sequence(0L, {replica_axis}s - 1))"))
        .repartition(get_shuffle_partitions(members.sparkSession), *_CELL_KEYS)
    )


def _is_new_link(threshold: Fraction) -> Column:
    """Build the join condition matching a text to a larger, similar one in another component.

    The cheapest predicates come first.
    """

    def get_column_pair(name: str) -> tuple[Column, Column]:
        return col(f"seeks.{name}"), col(f"offers.{name}")

    (size, other_size), (node, other_node), (a, b) = (
        get_column_pair("size"),
        get_column_pair("node"),
        get_column_pair("differing"),
    )
    max_ratio = (1 - threshold) / (1 + threshold)

    def is_within_threshold(distance: Column) -> Column:
        return (
            distance.cast("long") * max_ratio.denominator
            <= (size + other_size) * max_ratio.numerator
        )

    hamming_distances = (
        bit_count(left.bitwiseXOR(right))
        for left, right in map(get_column_pair, _PARITY_COLUMNS)
    )
    return (
        (col("seeks.component") != col("offers.component"))
        & ((size < other_size) | ((size == other_size) & (node < other_node)))
        & is_within_threshold(reduce(add, hamming_distances))
        & is_within_threshold(F.abs(F.size(a) - F.size(b)))
        & is_within_threshold(F.size(a) + F.size(b) - 2 * F.size(array_intersect(a, b)))
    )
