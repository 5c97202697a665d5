"""Helpers shared by both vector searches. Vectors are rows of ``vec_id`` and ``embedding``.

A task loads its shard into one matrix, padded to the length of the longest vector. Choose the shard
row count based on the longest vectors the table may contain.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, row_number


def filter_valid_vectors(df: DataFrame, condition: Column) -> DataFrame:
    """Return the vectors that have an id, contain only finite values and satisfy ``condition``.

    Rows are deduplicated by id, keeping the smallest embedding.
    """
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    valid_df = df.filter(col("vec_id").isNotNull() & is_finite & condition)
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def top_k_per_query(candidates: DataFrame, order_by: Column, k: int) -> DataFrame:
    """Return the top ``k`` rows per query with their ``rank``, breaking ties by smallest id."""
    query_window = Window.partitionBy("query_id").orderBy(order_by, "vec_id")
    ranked = candidates.withColumn("rank", row_number().over(query_window)).filter(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def to_padded_matrices(*columns: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    """Convert vector columns to matrices of equal width, zero-padding shorter vectors."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(sizes.max(initial=0) for sizes in lengths)
    matrices = [np.zeros((len(column), width), dtype) for column in columns]
    for matrix, column, sizes in zip(matrices, columns, lengths):
        matrix[np.arange(width) < sizes[:, None]] = pc.list_flatten(column).to_numpy()
    return matrices


def flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into parallel arrays of row indices and values."""
    row_indices = np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).to_numpy()
    )
    return row_indices, pc.list_flatten(lists).to_numpy()


def rank_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal keys."""
    positions = np.arange(len(sorted_keys))
    is_group_start = np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])[
        : len(sorted_keys)
    ]
    return positions - np.maximum.accumulate(positions * is_group_start)
