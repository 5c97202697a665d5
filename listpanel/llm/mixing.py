"""Mixing sources to target weights by systematic sampling, with built-in functions only.

The documents of a source are lined up by size. Their expected copies are summed along that line,
one random offset per source is added, and a document is emitted once for each whole number that its
stretch crosses. Rounding errors then cancel between neighbours of nearly the same size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    log2,
    map_from_entries,
    pmod,
    regexp_count,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from listpanel.llm.columns import restore_input_columns, stash_input_columns
from listpanel.operators.skew import lookup_join
from listpanel.sources.scratch import materialize, materialize_counted

Weights = Mapping[str | None, float] | Sequence[float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SIZE_CLASSES_PER_DOUBLING = 16
_OFFSET_STEPS = 1 << 16

# At a few dozen bytes each, so many cells make a broadcast of some tens of megabytes at most.
_MAX_BROADCAST_CELLS = 1_000_000


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    cell_docs: int = 50_000,
) -> DataFrame:
    """Add to each row its ``size`` in words, its ``source_size``, ``target`` and ``copies``.

    The sources share ``budget`` times the size of the corpus by weight. No target exceeds
    ``max_epochs`` times its source's size; the excess goes to the others by weight. ``weights``
    maps sources to weights, with 0 for the unnamed, or is a sequence that is dealt out again and
    again to the sources in order, null last. A null ``source`` is a source like any other.

    The words taken from a source miss its target by about its largest document at most. Texts that
    are null or wordless get no copy, and repeated rows are documents of their own. The result
    depends on the rows and the ``seed`` but not on their order. A source's line is cut into cells
    of about ``cell_docs`` documents, which are numbered apart, so no task holds a whole source.
    Texts of any length are counted whole. Other columns stay. An empty table gives an empty one.
    """
    size = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    draw = xxhash64(lit(seed), "doc_id", "text")
    size_class = floor(log2(col("size") + 1) * _SIZE_CLASSES_PER_DOUBLING)
    rows = stash_input_columns(docs, source=col("source"), size=size, draw=draw)
    rows = rows.withColumn("stratum", struct("source", size_class.alias("size_class")))

    sizes = materialize(rows.select("stratum", "size", "draw"))
    cells, cell_count = materialize_counted(_aggregate_cells(sizes, cell_docs))
    strata = _build_strata(
        cells, _compute_source_targets(cells, weights, budget, max_epochs)
    )
    rows = _join_strata(rows, strata, cell_count).withColumn(
        "cell", pmod("draw", "cell_count")
    )
    rows = rows.withColumn("first", col("firsts")[col("cell")]).drop("firsts")
    in_cell = Window.partitionBy("stratum", "cell").orderBy("size", "draw")
    place = col("first") + row_number().over(in_cell)
    expected = try_divide("target", "source_size")
    offset = pmod(xxhash64(lit(seed), "source"), lit(_OFFSET_STEPS)) / _OFFSET_STEPS
    crossed = floor(place * expected + offset) - floor((place - 1) * expected + offset)
    copies = when(
        col("size") > 0, least(crossed, lit(math.ceil(max_epochs)))
    ).otherwise(0)
    facts = {name: col(name) for name in ("size", "source_size", "target")}
    return restore_input_columns(rows, docs, **facts, copies=copies.cast("int"))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """The mix itself: each row unchanged, as often as :func:`plan_mix` says."""
    rows = stash_input_columns(
        docs, **{name: col(name) for name in ("doc_id", "text", "source")}
    )
    planned = plan_mix(rows, weights, budget, max_epochs, seed)
    return restore_input_columns(
        planned.withColumn("copy", explode(array_repeat(lit(0), "copies"))), docs
    )


def _join_strata(rows: DataFrame, strata: DataFrame, cell_count: int) -> DataFrame:
    """Attach what is known of each row's stratum, without a shuffle if the cells are few enough."""
    if cell_count <= _MAX_BROADCAST_CELLS:
        return rows.join(broadcast(strata), "stratum", "left")
    return lookup_join(rows, strata, ["stratum"], "left")


def _aggregate_cells(sizes: DataFrame, cell_docs: int) -> DataFrame:
    """The documents and words in each cell of each stratum, a size class of a source."""
    cuts = sizes.groupBy("stratum").agg(
        ceil(count("*") / cell_docs).alias("cell_count")
    )
    return (
        _join_strata(sizes, *materialize_counted(cuts))
        .groupBy("stratum", "cell_count", pmod("draw", "cell_count").alias("cell"))
        .agg(count("*").alias("docs"), F.sum("size").alias("words"))
    )


def _compute_source_targets(
    cells: DataFrame, weights: Weights, budget: float, max_epochs: float
) -> DataFrame:
    """Each source's size and target. The windows here see one row per source.

    Sources fill up in the order of their limit per weight. Supposing that exactly those before some
    source are full gives a share per weight for the rest, and the true share is the largest such.
    """
    sources = (
        cells.groupBy("stratum.source")
        .agg(F.sum("words").alias("source_size"))
        .withColumn("weight", _source_weight(weights))
        .withColumn("limit", col("source_size") * float(max_epochs))
    )
    everything = Window.partitionBy()
    filling = everything.orderBy(
        try_divide("limit", "weight").asc_nulls_last(), "source"
    )
    full = F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, 0)) - col(
        "limit"
    )
    served = F.sum("weight").over(filling.rowsBetween(Window.unboundedPreceding, 0))
    waiting = F.sum("weight").over(everything) - served + col("weight")
    share = try_divide(
        F.sum("source_size").over(everything) * float(budget) - full, waiting
    )
    sources = sources.withColumn("share", when(col("weight") > 0, share))
    earned = col("weight") * coalesce(F.max("share").over(everything), lit(0.0))
    return sources.select(
        "source", "source_size", least("limit", earned).alias("target")
    )


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        named = (
            when(col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        )
        return coalesce(*named, lit(0.0))
    turn = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[turn % len(weights)]


def _build_strata(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """For each stratum its source's target and, by cell, how many documents come before it."""
    along_source = Window.partitionBy("stratum.source").orderBy(
        "stratum.size_class", "cell"
    )
    return (
        cells.withColumn("first", F.sum("docs").over(along_source) - col("docs"))
        .groupBy("stratum", "cell_count")
        .agg(map_from_entries(collect_list(struct("cell", "first"))).alias("firsts"))
        .join(targets, col("stratum.source").eqNullSafe(col("source")))
        .drop("source")
    )
