"""Exact BM25 top-k retrieval over a document-partitioned inverted index.

Each task builds index shards from its own documents, so indexing needs no shuffle. A search fetches
only the posting lists of the query terms. Query blocks are then paired with shard groups to form
cells of bounded size, where per-range score upper bounds prune the documents to be scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    lit,
    log,
    nullif,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from listpanel.llm.columns import MAX_ID, text_or_empty
from listpanel.llm.range_search import (
    POSITION_BITS,
    TopKCollector,
    RangeMaxTable,
    search_shard,
)
from listpanel.llm.tables import saved
from listpanel.llm.terms import (
    SMALL_ARROW_BATCH_CONF,
    TermTokenizer,
    rechunk_batches,
    run_starts,
)
from listpanel.llm.words import build_list_array
from listpanel.operators.skew import skew_join, lookup_join
from listpanel.session import settings, get_shuffle_partitions
from listpanel.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_with_metric,
)

_INDEX_SCHEMA = (
    "shard long, term string, documents long, places array<short>, counts array<int>,"
    " doc_ids array<long>"
)
_CELL_KEYS = ["shard_group", "block"]

# A cell's shards are searched sequentially, each pruned by the top-k thresholds from earlier ones.
_SHARDS_PER_CELL = 4

# Queries are batched up to roughly this many terms, which bounds the number of pending intervals.
_TERM_BATCH_SIZE = 512


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 scoring for a corpus of known size, with k1 in tenths and b in percent.

    ``documents`` is the number of documents with at least one term, and ``length`` is their total
    token count.
    """

    documents: int
    length: int
    k1_tenths: int = 8
    b_percent: int = 75

    def weight(self, doc_freq: Column) -> Column:
        """Return a term's inverse document frequency (IDF), scaled by 1000 and rounded down."""
        return floor(1000 * log(lit(2.0 * self.documents + 2) / (2 * doc_freq + 1)))

    def impacts(
        self, term_freqs: np.ndarray, doc_positions: np.ndarray, doc_lengths: list[int]
    ) -> np.ndarray:
        """Return each posting's saturated, length-normalised term frequency, in millionths."""
        slope = self.b_percent * self.documents
        intercept = 100 - self.b_percent
        norms = np.array(
            [intercept + slope * n // self.length for n in doc_lengths], np.int64
        )
        term_freqs = term_freqs.astype(np.int64)
        return (
            10**9
            * term_freqs
            // (1000 * term_freqs + self.k1_tenths * norms[doc_positions])
        )


@dataclass(frozen=True)
class LexicalIndex:
    """A materialized table of index ``shards``, with its tokenizer and BM25 scorer.

    Each shard has one row per term, with shard-local document positions in ``places`` and term
    frequencies in ``counts``. It also has a metadata row with a null term, which holds the sorted
    ``doc_ids``, indexed by position, and the document lengths in ``counts``.
    """

    shards: DataFrame
    shard_count: int
    rule: TermTokenizer
    scoring: Bm25


def build_index(
    docs: DataFrame,
    tokenizer: TermTokenizer = TermTokenizer(),
    shard_bytes: int = 8 << 20,
) -> LexicalIndex:
    """Build an inverted index with about ``shard_bytes`` of text per shard.

    All terms are indexed, without truncation. Null and empty texts have no terms and never match.
    Duplicate rows are separate documents, and a null id sorts last. Other columns are ignored. The
    input may be empty.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard_id = TaskContext.get().partitionId() << 32
        for i, batch in enumerate(
            rechunk_batches(batches, shard_bytes, 1 << POSITION_BITS)
        ):
            yield _build_shard_index(
                batch.sort_by("doc_id"), tokenizer, first_shard_id + i
            )

    doc_id = coalesce(col("doc_id").cast("long"), lit(MAX_ID)).alias("doc_id")
    is_metadata = col("term").isNull()
    shard_length = aggregate(
        "counts", lit(0).cast("long"), lambda total, count: total + count
    )
    corpus_stats = array(
        count_if(is_metadata),
        F.sum(when(is_metadata, col("documents"))),
        F.sum(when(is_metadata, shard_length)),
    )
    index_rows = docs.select(doc_id, text_or_empty().alias("text")).mapInArrow(
        index_partition, _INDEX_SCHEMA
    )
    with settings(docs.sparkSession, SMALL_ARROW_BATCH_CONF):
        shards, (shard_count, doc_count, total_length) = materialize_with_metric(
            index_rows, corpus_stats
        )
    return LexicalIndex(
        shards, shard_count, tokenizer, Bm25(doc_count or 0, total_length or 0)
    )


@saved
def search(
    items: DataFrame, index: LexicalIndex, k: int = 10, block_terms: int = 16_384
) -> DataFrame:
    """Return the ``rank``, ``doc_id`` and ``score`` of the top ``k`` documents per ``item_id``.

    The score is the sum of weight times impact over all terms in the item's ``text``, including
    repeats. Only positive scores are returned, so an item whose text is null, empty or entirely out
    of vocabulary produces no rows. Ties are broken by the smaller document id.

    Duplicate rows count once, distinct texts with the same ``item_id`` form a single query, and
    null is a valid id. Other columns are ignored, and either input may be empty. Items are hashed
    into blocks of about ``block_terms`` terms, so there is no limit on their number.
    """
    query_terms, term_count = materialize_counted(
        items.select("item_id", text_or_empty().alias("text"))
        .distinct()
        .select("item_id", explode(index.rule.terms(col("text"))).alias("term"))
        .groupBy("item_id", "term")
        .agg(F.count("*").alias("repeats"))
    )
    num_blocks = max(math.ceil(term_count / block_terms), 1)
    num_shard_groups = max(math.ceil(index.shard_count / _SHARDS_PER_CELL), 1)
    query_terms = query_terms.withColumn(
        "block", pmod(xxhash64("item_id"), lit(num_blocks))
    )
    weighted_terms = materialize(_weight_query_terms(query_terms, index))

    term_blocks = materialize(weighted_terms.select("term", "block").distinct())
    all_blocks = explode(sequence(lit(0).cast("long"), lit(num_blocks - 1)))
    shard_metadata = index.shards.filter("term IS NULL").withColumn("block", all_blocks)
    postings = lookup_join(index.shards, term_blocks, ["term"]).unionByName(
        shard_metadata
    )
    postings = postings.withColumn(
        "shard_group", pmod(xxhash64("shard"), lit(num_shard_groups))
    )
    cells = items.sparkSession.range(num_shard_groups * num_blocks).selectExpr(
        f"id DIV {num_blocks} AS shard_group", f"id % {num_blocks} AS block"
    )
    queries = skew_join(
        cells, weighted_terms, ["block"], at_most=num_shard_groups * term_count
    )

    scorer = index.scoring

    def search_cell(cell_postings: pa.Table, cell_queries: pa.Table) -> pa.Table:
        return _top_k_in_cell(cell_postings, cell_queries, scorer, k)

    # Cells are compute-heavy for their size in bytes, so Spark must not coalesce their partitions.
    num_partitions = get_shuffle_partitions(items.sparkSession)
    left, right = (
        df.repartition(num_partitions, *_CELL_KEYS).groupBy(*_CELL_KEYS)
        for df in (postings, queries)
    )
    id_type = query_terms.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, doc_id long, score long"
    rank_window = Window.partitionBy("item_id").orderBy(desc("score"), "doc_id")
    return (
        left.cogroup(right)
        .applyInArrow(search_cell, schema)
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= k)
        .select(
            "item_id", "rank", nullif("doc_id", lit(MAX_ID)).alias("doc_id"), "score"
        )
    )


def _build_shard_index(
    docs: pa.RecordBatch, tokenizer: TermTokenizer, shard_id: int
) -> pa.RecordBatch:
    """Build one shard: a metadata row followed by one posting list per term."""
    postings = tokenizer.count(docs["text"])
    term_starts = run_starts(postings.codes)
    doc_freqs = np.diff(term_starts, append=len(postings.codes))
    doc_lengths = np.bincount(postings.owners, postings.counts, len(docs)).astype(
        np.int64
    )
    terms = postings.vocabulary.take(postings.codes[term_starts])
    counts = np.append(doc_lengths, postings.counts).astype(np.int32)
    return pa.record_batch(
        {
            "shard": np.full(len(doc_freqs) + 1, shard_id),
            "term": pa.concat_arrays([pa.nulls(1, terms.type), terms]),
            "documents": np.append(np.count_nonzero(doc_lengths), doc_freqs),
            "places": build_list_array(
                postings.owners.astype(np.int16), np.append(0, doc_freqs)
            ),
            "counts": build_list_array(counts, np.append(len(docs), doc_freqs)),
            "doc_ids": build_list_array(
                docs["doc_id"], np.append(len(docs), np.zeros_like(doc_freqs))
            ),
        }
    )


def _weight_query_terms(query_terms: DataFrame, index: LexicalIndex) -> DataFrame:
    """Return indexed query terms with positive IDF, weighted by IDF times query term frequency."""
    distinct_terms = materialize(query_terms.select("term").distinct())
    idf_weights = (
        lookup_join(index.shards.select("term", "documents"), distinct_terms, ["term"])
        .groupBy("term")
        .agg(index.scoring.weight(F.sum("documents")).alias("weight"))
        .filter("weight > 0")
    )
    return lookup_join(query_terms, materialize(idf_weights), ["term"]).selectExpr(
        "block", "item_id", "term", "weight * repeats AS weight"
    )


def _top_k_in_cell(
    postings: pa.Table, queries: pa.Table, scorer: Bm25, k: int
) -> pa.Table:
    """Return the top ``k`` documents in a shard group for each item in a query block."""
    queries = queries.sort_by("item_id").combine_chunks()
    item_ids = pc.dictionary_encode(
        queries["item_id"].combine_chunks(), null_encoding="encode"
    )
    query_ids = item_ids.indices.to_numpy().astype(np.int64)
    weights = queries["weight"].to_numpy()
    batch_ids = run_starts(query_ids)[query_ids] // _TERM_BATCH_SIZE
    top_k = TopKCollector(len(item_ids.dictionary), k)
    for metadata in postings.filter(postings["term"].is_null()).to_pylist():
        in_shard = pc.equal(postings["shard"], metadata["shard"])
        shard = postings.filter(pc.and_(in_shard, postings["term"].is_valid()))
        if not len(shard):
            continue
        doc_positions, term_freqs = (
            pc.list_flatten(shard[name]).to_numpy() for name in ("places", "counts")
        )
        impacts = scorer.impacts(term_freqs, doc_positions, metadata["counts"])
        range_max = RangeMaxTable(shard["documents"].to_numpy(), doc_positions, impacts)
        doc_ids = np.array(metadata["doc_ids"], np.int64)
        term_ids = pc.index_in(queries["term"], shard["term"]).fill_null(-1).to_numpy()
        matched_rows = np.flatnonzero(term_ids >= 0)
        for batch in np.split(matched_rows, run_starts(batch_ids[matched_rows])[1:]):
            search_shard(
                range_max,
                doc_ids,
                query_ids[batch],
                term_ids[batch],
                weights[batch],
                top_k,
            )
    columns = [item_ids.dictionary.take(top_k.queries), top_k.doc_ids, top_k.scores]
    return pa.table(columns, ["item_id", "doc_id", "score"])
