"""Measure how each source's term distribution diverges from other sources in the same language.

Every source assigns a smoothed probability to every term in its language, so most of the
source-by-term matrix is a per-row default. Only cells with non-zero counts are materialized. They
are partitioned into tiles of bounded size, and each tile is loaded into a k²-tree that computes the
contribution of an empty quadrant from its width.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from listpanel.llm.columns import text_or_empty
from listpanel.llm.k2_tree import K2Tree
from listpanel.llm.tables import saved
from listpanel.llm.terms import (
    SMALL_ARROW_BATCH_CONF,
    TermTokenizer,
    rechunk_batches,
    run_starts,
)
from listpanel.operators.skew import lookup_join
from listpanel.session import settings, get_shuffle_partitions
from listpanel.sources.scratch import materialize

_GROUP_KEYS = ["lang", "source"]
_TILE_KEYS = ["lang", "stripe", "low_band", "high_band"]
_TILE_DIVERGENCE_SCHEMA = (
    "lang string, source string, item string, value long, terms long, blank_value long"
)
_CHUNK_BYTES = 16 << 20
_CHUNK_ROWS = 1 << 16


@saved
def source_divergence(
    docs: DataFrame,
    min_documents: int = 3,
    top_terms: int = 200,
    rule: TermTokenizer = TermTokenizer(digits=False),
    tile_shape: tuple[int, int] = (64, 8_192),
) -> DataFrame:
    """Compute chi-squared divergences per ``lang`` and ``source``, as integers scaled by 1e9.

    Each language retains the terms found in at least ``min_documents`` of its documents, and
    probabilities use add-one smoothing. Where ``part`` is "pair", ``item`` is another source in the
    language and ``value`` is the divergence from it over all retained terms. Where ``part`` is
    "term", ``item`` is one of the source's ``top_terms`` most overrepresented terms relative to the
    whole language. ``rank`` orders by descending value, with ties broken by item.

    A null text, language or source is treated as an empty string. A source without terms still gets
    its pairs, which are 0 if the language retains no terms. Duplicate rows count as separate
    documents, text is never truncated, other columns are ignored, and empty input produces empty
    output. ``tile_shape`` is the approximate number of sources and terms a task processes at a time,
    and does not affect the result.
    """
    docs = docs.select(
        *(text_or_empty(name).alias(name) for name in (*_GROUP_KEYS, "text"))
    )
    with settings(docs.sparkSession, SMALL_ARROW_BATCH_CONF):
        term_counts = materialize(_count_retained_terms(docs, rule, min_documents))
    group_stats = materialize(_compute_group_stats(docs, term_counts, tile_shape))
    cells = lookup_join(term_counts, group_stats, _GROUP_KEYS)
    cells = cells.withColumn("p", _probability("occurrences", "group_total"))

    overrepresented = (
        cells.withColumn("q", _probability("lang_occurrences", "lang_total"))
        .filter("p > q")
        .selectExpr(*_GROUP_KEYS, "term AS item", "(p - q) * (p - q) DIV q AS value")
    )
    ranked_terms = _rank_within_group(overrepresented, "term").filter(
        col("rank") <= top_terms
    )
    return _rank_within_group(
        _compute_pairwise_divergences(cells, group_stats), "pair"
    ).union(ranked_terms)


def _probability(count_expr: str, total_expr: str) -> Column:
    """Return the smoothed probability scaled by 1e9.

    The product is computed as a decimal because a frequent term would overflow a long.
    """
    scaled = f"CAST({count_expr} + 1 AS DECIMAL(20)) * 1000000000"
    return expr(f"1 + {scaled} DIV greatest({total_expr} + vocabulary, 1)")


def _chi_squared(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _rank_within_group(df: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*_GROUP_KEYS).orderBy(desc("value"), "item")
    )
    return df.select(
        *_GROUP_KEYS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def _count_retained_terms(
    docs: DataFrame, rule: TermTokenizer, min_documents: int
) -> DataFrame:
    """Count the ``occurrences`` of each retained term per source containing it and per language."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, _CHUNK_BYTES, _CHUNK_ROWS):
            yield _count_terms_by_group(
                chunk.sort_by([(name, "ascending") for name in _GROUP_KEYS]), rule
            )

    schema = "lang string, source string, term string, occurrences long, documents long"
    term_window = Window.partitionBy("lang", "term")
    # Counts are pre-aggregated map-side, so one shuffle serves both the sums and the term window.
    return (
        docs.mapInArrow(count_terms, schema)
        .repartition("lang", "term")
        .groupBy(*_GROUP_KEYS, "term")
        .agg(*(F.sum(name).alias(name) for name in ("occurrences", "documents")))
        .withColumns(
            {
                "lang_occurrences": F.sum("occurrences").over(term_window),
                "documents": F.sum("documents").over(term_window),
                "opens_term": col("source") == F.min("source").over(term_window),
            }
        )
        .filter(col("documents") >= min_documents)
        .drop("documents")
    )


def _count_terms_by_group(docs: pa.RecordBatch, rule: TermTokenizer) -> pa.RecordBatch:
    """Compute term and document frequencies per group. ``docs`` must be sorted by group."""
    lang_codes, source_codes = (
        pc.dictionary_encode(docs[name]).indices.to_numpy() for name in _GROUP_KEYS
    )
    group_ids = lang_codes.astype(np.int64) * len(docs) + source_codes
    postings = rule.count(docs["text"])
    starts = run_starts(
        postings.codes.astype(np.int64) * len(docs) ** 2 + group_ids[postings.owners]
    )
    return pa.record_batch(
        {
            **{name: docs[name].take(postings.owners[starts]) for name in _GROUP_KEYS},
            "term": postings.vocabulary.take(postings.codes[starts]),
            "occurrences": np.add.reduceat(postings.counts, starts, dtype=np.int64),
            "documents": np.diff(starts, append=len(postings.codes)),
        }
    )


def _compute_group_stats(
    docs: DataFrame, term_counts: DataFrame, tile_shape: tuple[int, int]
) -> DataFrame:
    """Compute each group's total and its language's total, vocabulary size and tile grid size."""
    all_groups = docs.select(*_GROUP_KEYS).distinct()
    group_totals = (
        term_counts.unionByName(all_groups, allowMissingColumns=True)
        .groupBy(*_GROUP_KEYS)
        .agg(
            coalesce(F.sum("occurrences"), lit(0)).alias("group_total"),
            count_if("opens_term").alias("terms"),
        )
    )
    lang_window, (sources_per_band, terms_per_stripe) = (
        Window.partitionBy("lang"),
        tile_shape,
    )
    vocab_size = F.sum("terms").over(lang_window)
    return group_totals.select(
        *_GROUP_KEYS,
        "group_total",
        F.sum("group_total").over(lang_window).alias("lang_total"),
        vocab_size.alias("vocabulary"),
        ceil(count("*").over(lang_window) / sources_per_band).alias("bands"),
        greatest(ceil(vocab_size / terms_per_stripe), lit(1)).alias("stripes"),
    )


def _compute_pairwise_divergences(
    cells: DataFrame, group_stats: DataFrame
) -> DataFrame:
    """Compute the divergence of every pair of sources in a language, tile by tile.

    Sources are hashed into bands and terms into stripes. A tile is one stripe of one or two bands.
    A term absent from every source in those bands appears in none of their tiles, and takes each
    source's default probability.
    """
    columns = [*_GROUP_KEYS, "term", "p", "stripe", "bands"]
    observed = cells.withColumn("stripe", pmod(xxhash64("term"), "stripes"))
    defaults = group_stats.withColumns(
        {"term": lit(None), "p": _probability("0", "group_total")}
    )
    defaults = defaults.withColumn("stripe", expr("explode(sequence(0L, stripes - 1))"))
    tiles = (
        observed.select(*columns)
        .union(defaults.select(*columns))
        .withColumn("band", pmod(xxhash64("source"), "bands"))
        .withColumn("partner", expr("explode(sequence(0L, bands - 1))"))
        .withColumn("low_band", least("band", "partner"))
        .withColumn("high_band", greatest("band", "partner"))
        .drop("bands", "partner")
    )
    # Tiles are compute-heavy for their size, so Spark must not coalesce their partitions.
    pair_totals = (
        tiles.repartition(get_shuffle_partitions(cells.sparkSession), *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(_compute_tile_divergences, _TILE_DIVERGENCE_SCHEMA)
        .groupBy(*_GROUP_KEYS, "item", "blank_value")
        .agg(*(F.sum(name).alias(name) for name in ("value", "terms")))
    )
    return pair_totals.join(group_stats, _GROUP_KEYS).selectExpr(
        *_GROUP_KEYS, "item", "value + (vocabulary - terms) * blank_value AS value"
    )


def _compute_tile_divergences(tile: pa.Table) -> pa.Table:
    """Compute partial divergences for the source pairs assigned to this tile within its stripe."""
    sources = tile.filter(tile["term"].is_null()).combine_chunks()
    cells = tile.filter(tile["term"].is_valid())
    terms = pc.dictionary_encode(cells["term"].combine_chunks())
    source_codes = pc.index_in(cells["source"], sources["source"]).to_numpy()
    term_codes = terms.indices.to_numpy()
    shape = (len(sources), len(terms.dictionary))
    row_map = _renumber_by_density(source_codes, shape[0])
    col_map = _renumber_by_density(term_codes, shape[1])
    sources = sources.take(np.argsort(row_map))
    tree = K2Tree(
        row_map[source_codes], col_map[term_codes], cells["p"].to_numpy(), shape
    )
    default_probs = sources["p"].to_numpy()
    divergences = tree.pair_sums(default_probs, _chi_squared)

    bands = sources["band"].to_numpy()
    pair_mask = (
        bands[:, None] + bands
        == tile["low_band"][0].as_py() + tile["high_band"][0].as_py()
    )
    np.fill_diagonal(pair_mask, False)
    left_idx, right_idx = np.nonzero(pair_mask)
    return pa.table(
        {
            **{name: sources[name].take(left_idx) for name in _GROUP_KEYS},
            "item": sources["source"].take(right_idx),
            "value": divergences[left_idx, right_idx],
            "terms": np.full(len(left_idx), shape[1]),
            "blank_value": _chi_squared(
                default_probs[left_idx], default_probs[right_idx]
            ),
        }
    )


def _renumber_by_density(codes: np.ndarray, num_codes: int) -> np.ndarray:
    """Renumber rows or columns by descending density to cluster empty cells into large quadrants."""
    return np.argsort(
        np.argsort(-np.bincount(codes, minlength=num_codes), kind="stable")
    )
