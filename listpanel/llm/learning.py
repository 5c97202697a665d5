"""Shared utilities for the small classifiers: bounded training samples and gradient updates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, lit, pmod, row_number

from listpanel.sources.scratch import materialize

_SAMPLE_PARTITIONS = 128
_CACHED_ROWS = 4_096


def sample_per_class(df: DataFrame, row_hash: Column, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows per ``label`` using ``row_hash``, a hash of their content.

    A class within the limit is kept in full. Larger classes are hash-partitioned and each partition
    contributes its share of the sample, so no single task processes a whole class.
    """
    partition = pmod(row_hash, lit(_SAMPLE_PARTITIONS))
    row_index = (
        row_number().over(Window.partitionBy("label", partition).orderBy(row_hash)) - 1
    )
    numbered = df.withColumn(
        "_number", row_index.cast("long") * _SAMPLE_PARTITIONS + partition
    )
    classes = materialize(
        df.groupBy("label").agg((count("*") <= max_rows).alias("_fits"))
    )
    sample = numbered.join(classes, "label").filter(
        col("_fits") | (col("_number") < max_rows)
    )
    return sample.drop("_number", "_fits")


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert each row of scores to probabilities."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


class Adagrad:
    """Updates an array of weights in place, with smaller steps where gradients have been large."""

    def __init__(
        self, weights: np.ndarray, learning_rate: float, damping: float = 1e-6
    ) -> None:
        self._weights = weights
        self._rate = learning_rate
        self._squares = np.full_like(weights, damping)

    def descend(
        self, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> None:
        """Apply one gradient descent step to all weights, or to the given distinct rows."""
        self._squares[rows] += gradient**2
        self._weights[rows] -= self._rate * gradient / np.sqrt(self._squares[rows])


class RowAdagrad:
    """Adagrad for an embedding table, with a single accumulator per row."""

    def __init__(self, table: np.ndarray, learning_rate: float, damping: float) -> None:
        self._table = table
        self._rate = learning_rate
        self._squares = np.full(len(table), damping, table.dtype)

    def descend(self, gradient: np.ndarray, rows: np.ndarray) -> None:
        """Update the given distinct rows, in chunks that fit in the CPU cache."""
        self._squares[rows] += np.einsum("ij,ij->i", gradient, gradient)
        for start in range(0, len(rows), _CACHED_ROWS):
            chunk_rows = rows[start : start + _CACHED_ROWS]
            chunk_grad = gradient[start : start + _CACHED_ROWS]
            step = (
                chunk_grad * (self._rate / np.sqrt(self._squares[chunk_rows]))[:, None]
            )
            self._table[chunk_rows] = self._table.take(chunk_rows, axis=0) - step


def sum_rows_by(groups: np.ndarray, rows: np.ndarray, group_count: int) -> np.ndarray:
    """Sum the matrix rows by group."""
    return np.stack(
        [np.bincount(groups, column, group_count) for column in rows.T], axis=1
    )
