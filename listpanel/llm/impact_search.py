"""Exact top-k search by inner product with an impact-ordered index (Anh and Moffat 2006).

Vectors are hash-partitioned into shards of bounded size, and queries run against each shard in
blocks. Within a shard, the postings of each dimension are grouped into segments of equal quantised
impact. A query accumulates segments from the largest contribution to the smallest, stops when
bounds prove that only a few rows can still be in its top k, and scores those exactly.

Shards are searched in batches of increasing size. A query's current k-th score is the threshold for
the next batch, so later shards terminate earlier and return only the rows that meet it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    explode,
    floor,
    forall,
    format_string,
    lit,
    pmod,
    raise_error,
    sequence,
    transform,
    when,
)

from listpanel.llm.tables import saved
from listpanel.llm.vectors import (
    to_padded_matrices,
    top_k_per_query,
    filter_valid_vectors,
)
from listpanel.session import get_shuffle_partitions
from listpanel.sources.scratch import materialize, materialize_counted

_IMPACT_LEVELS = 31
_WAVES = 8
_RESCORE_FRACTION = 1 / 16
_SWEEP_GROWTH = 4

# If the product of two vectors' norms is below this, their inner product fits a 64-bit integer.
_MAX_SAFE_NORM_PRODUCT = 9.2e18
_OVERFLOW_MESSAGE = (
    "an inner product among the best of query %s does not fit a 64-bit integer"
)


class ImpactIndex:
    """Posting segments over the rows of an integer matrix, each with a dimension and an impact."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray) -> None:
        self._ids, self._matrix = ids, matrix
        magnitudes = np.abs(matrix.astype(np.float64))
        self._max_norm = np.linalg.norm(magnitudes, axis=1).max(initial=0)
        self._steps = np.maximum(
            np.ceil(magnitudes.max(axis=0, initial=0) / _IMPACT_LEVELS), 1
        )
        levels = np.rint(matrix / self._steps).astype(np.int64)
        rows, dimensions = np.nonzero(levels)
        keys = (
            dimensions * (2 * _IMPACT_LEVELS + 1)
            + levels[rows, dimensions]
            + _IMPACT_LEVELS
        )
        segments, self._sizes = np.unique(keys, return_counts=True)
        self._postings = np.split(
            rows[np.argsort(keys, kind="stable")], np.cumsum(self._sizes)
        )
        self._dimensions, shifted_levels = np.divmod(segments, 2 * _IMPACT_LEVELS + 1)
        self._impacts = (shifted_levels - _IMPACT_LEVELS) * self._steps[
            self._dimensions
        ]

    def top(
        self, query: np.ndarray, k: int, query_id: int, threshold: float = -math.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top ``k`` rows scoring at least ``threshold``.

        ``query_id`` is excluded, and ties go to the smaller id. If the norms are large enough to
        risk an overflow, all rows are scored with Python's arbitrary-precision integers.
        """
        if self._max_norm * np.linalg.norm(query) < _MAX_SAFE_NORM_PRODUCT:
            rows = self.possible_members(query, k, self._ids != query_id, threshold)
            scores = self._matrix[rows] @ query
        else:
            rows = np.flatnonzero(self._ids != query_id)
            scores = self._matrix[rows].astype(object) @ query.astype(object)
        top_k = np.lexsort((self._ids[rows], -scores))[:k]
        top_k = top_k[scores[top_k] >= threshold]
        return self._ids[rows[top_k]], scores[top_k]

    def possible_members(
        self,
        query: np.ndarray,
        k: int,
        is_allowed: np.ndarray,
        threshold: float = -math.inf,
    ) -> np.ndarray:
        """Return candidate rows, guaranteed to include every top-k row that meets ``threshold``.

        The true score exceeds a row's accumulator by at most the quantisation error plus the
        largest remaining gain of each dimension. The minimum of any ``k`` exact scores is a lower
        bound on the top-k scores.
        """
        candidates = np.flatnonzero(is_allowed)
        gains = query[self._dimensions] * self._impacts
        remaining = np.argsort(-np.abs(gains))[: np.count_nonzero(gains)]
        batch_size = math.ceil(len(remaining) / _WAVES)
        # Slightly more than half a quantisation step also covers floating-point rounding error.
        max_error = 0.501 * np.abs(query) @ self._steps
        accumulators = np.where(is_allowed, 0.0, -np.inf)
        while len(remaining) and len(candidates) > max(
            k, _RESCORE_FRACTION * len(self._ids)
        ):
            batch, remaining = remaining[:batch_size], remaining[batch_size:]
            postings = np.concatenate(
                [self._postings[segment] for segment in batch.tolist()]
            )
            weights = np.repeat(gains[batch], self._sizes[batch])
            accumulators += np.bincount(postings, weights, len(accumulators))
            max_remaining_gains = np.zeros(len(query))
            np.maximum.at(
                max_remaining_gains, self._dimensions[remaining], gains[remaining]
            )
            threshold = max(
                threshold,
                (self._matrix[np.argpartition(accumulators, -k)[-k:]] @ query).min(),
            )
            candidates = candidates[
                accumulators[candidates] + (max_remaining_gains.sum() + max_error)
                >= threshold
            ]
        return candidates


def quantize(embedding: Column, scale: int) -> Column:
    """Multiply each component by ``scale`` and floor it; return null if any is null or non-finite.

    Raises an error if a scaled component of a finite vector overflows a 64-bit integer.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        message = format_string(
            "the component %s does not fit a 64-bit integer when scaled", x
        )
        return when(F.abs(scaled) < 2.0**63, floor(scaled)).otherwise(
            raise_error(message)
        )

    is_finite = forall(embedding, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(is_finite, transform(embedding, quantize_component))


@saved
def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_rows: int = 8_192,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return the ``k`` largest inner products for each query.

    Both inputs have ``vec_id`` and an integer ``embedding``; the result has ``query_id``, ``rank``,
    ``vec_id`` and ``score``. Ties go to the smaller id, and a query never matches its own id.
    Vectors that are null, contain a null or have no id are excluded. Shorter vectors are
    zero-padded, and duplicate ids keep the smallest vector. Other columns are ignored. If either
    input is empty, so is the result. Raises an error if a score that belongs in the result
    overflows a 64-bit integer.
    """
    sharded_vectors, shard_count = _partition_vectors(vectors, "shard", shard_rows)
    query_blocks, block_count = _partition_vectors(queries, "block", block_rows)
    order = desc_nulls_last("score")

    # The first batch has just enough shards to give every task a (shard, block) pair.
    shard_range = range(
        min(
            math.ceil(get_shuffle_partitions(vectors.sparkSession) / block_count),
            shard_count,
        )
    )
    initial_queries = query_blocks.withColumn("bar", lit(None).cast("long"))
    top_k = top_k_per_query(
        _search_shards(sharded_vectors, shard_range, initial_queries, block_count, k),
        order,
        k,
    )
    while shard_range := range(
        shard_range.stop, min(shard_range.stop * _SWEEP_GROWTH, shard_count)
    ):
        top_k = materialize(top_k)
        thresholds = top_k.filter(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS bar"
        )
        candidates = _search_shards(
            sharded_vectors,
            shard_range,
            query_blocks.join(thresholds, "vec_id", "left"),
            block_count,
            k,
        )
        top_k = top_k_per_query(candidates.unionByName(top_k.drop("rank")), order, k)
    overflow_error = raise_error(format_string(_OVERFLOW_MESSAGE, "query_id"))
    return top_k.withColumn("score", coalesce("score", overflow_error))


def _partition_vectors(
    df: DataFrame, partition_col: str, partition_rows: int
) -> tuple[DataFrame, int]:
    """Return the valid vectors with a partition id in ``partition_col``, and the partition count."""
    valid_vectors, count = materialize_counted(filter_valid_vectors(df, lit(True)))
    partitions = max(math.ceil(count / partition_rows), 1)
    return (
        valid_vectors.withColumn(
            partition_col, pmod(F.hash("vec_id"), lit(partitions))
        ),
        partitions,
    )


def _search_shards(
    vectors: DataFrame, shard_range: range, queries: DataFrame, block_count: int, k: int
) -> DataFrame:
    """Return each query's top ``k`` rows per shard that meet its ``bar`` threshold, if set."""

    def replicate_and_group(df: DataFrame, replica_col: str, replica_ids: range):
        return (
            df.withColumn(
                replica_col,
                explode(sequence(lit(replica_ids[0]), lit(replica_ids[-1]))),
            )
            .repartition(get_shuffle_partitions(df.sparkSession), "shard", "block")
            .groupBy("shard", "block")
        )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        matrix, query_matrix = to_padded_matrices(
            shard["embedding"], block["embedding"], dtype=np.int64
        )
        index = ImpactIndex(shard["vec_id"].to_numpy(), matrix)
        thresholds = (
            -math.inf if value is None else value for value in block["bar"].to_pylist()
        )
        results = [np.empty((3, 0), np.int64)]
        null_masks = [np.empty(0, bool)]
        for query_id, query, threshold in zip(
            block["vec_id"].to_pylist(), query_matrix, thresholds
        ):
            ids, scores = index.top(query, k, query_id, threshold)
            if (scores >= 2**63).any():
                raise OverflowError(_OVERFLOW_MESSAGE % query_id)
            # Emit negative overflows as null, since other shards may push them out of the top k.
            null_masks.append(scores < -(2**63))
            scores = np.where(null_masks[-1], 0, scores).astype(np.int64)
            results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
        query_ids, ids, scores = np.hstack(results)
        scores = pa.array(scores, mask=np.concatenate(null_masks))
        return pa.table([query_ids, ids, scores], ["query_id", "vec_id", "score"])

    selected_shards = vectors.filter(
        col("shard").between(shard_range[0], shard_range[-1])
    )
    return (
        replicate_and_group(selected_shards, "block", range(block_count))
        .cogroup(replicate_and_group(queries, "shard", shard_range))
        .applyInArrow(search_shard, "query_id long, vec_id long, score long")
    )
