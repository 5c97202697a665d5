"""Merge-on-read entity tables with delta updates and periodic compaction.

A delta holds a set of entity keys and all their replacement rows, so write cost scales with the
size of the change rather than the table. Each layer is sorted by entity key across its files, which
lets a read of a few entities skip most of the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from listpanel.functions.text import quote
from listpanel.sources.scratch import materialize_counted

KEY_COLUMN = "ent_num"

# Maximum number of deltas to accumulate before compacting the smaller ones.
MAX_DELTAS = 8

# Maximum number of keys to inline in an IN predicate, which is pushed down to the Parquet reader.
_MAX_LISTED = 10_000


@dataclass(frozen=True)
class EntityKeys:
    """A materialized ``table`` of distinct entity keys, also collected into ``listed`` if small."""

    table: DataFrame
    listed: list[int] | None

    @classmethod
    def of(cls, rows: DataFrame) -> EntityKeys:
        """Materialize the distinct non-null entity keys in ``rows``."""
        keys_df, key_count = materialize_counted(
            rows.select(KEY_COLUMN).dropna().distinct()
        )
        collected_keys = (
            [key for (key,) in keys_df.collect()] if key_count <= _MAX_LISTED else None
        )
        return cls(keys_df, collected_keys)

    def select(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to these entity keys."""
        if self.listed is None:
            return rows.join(self.table, KEY_COLUMN, "left_semi").selectExpr(
                *map(quote, rows.columns)
            )
        return rows.filter(
            f"{KEY_COLUMN} IN ({', '.join(f'{key}L' for key in self.listed) or 'NULL'})"
        )


class Delta(NamedTuple):
    """Entity ``keys`` and their replacement ``rows``. A key without rows deletes the entity."""

    keys: DataFrame
    rows: DataFrame


def merge_deltas(deltas: Sequence[Delta]) -> Delta:
    """Merge deltas, ordered oldest first, into one that keeps the latest version of each entity."""
    if len(deltas) == 1:
        return deltas[0]

    def union_with_layer_index(dfs: Sequence[DataFrame]) -> DataFrame:
        indexed_dfs = (df.withColumn("_layer", lit(i)) for i, df in enumerate(dfs))
        return reduce(DataFrame.unionByName, indexed_dfs)

    keys_df, rows_df = map(union_with_layer_index, zip(*deltas))
    latest_df = keys_df.groupBy(KEY_COLUMN).agg(F.max("_layer").alias("_layer"))
    return Delta(
        latest_df.select(KEY_COLUMN),
        rows_df.join(latest_df, [KEY_COLUMN, "_layer"], "left_semi").drop("_layer"),
    )


def apply_deltas(base_df: DataFrame, deltas: Sequence[Delta]) -> DataFrame:
    """Apply deltas to the base table, which is not shuffled if the delta keys can be broadcast."""
    if not deltas:
        return base_df
    keys_df = reduce(DataFrame.union, (delta.keys for delta in deltas))
    merged_df = base_df.join(keys_df, KEY_COLUMN, "left_anti").unionByName(
        merge_deltas(deltas).rows
    )
    return merged_df.selectExpr(*map(quote, base_df.columns))


def cluster_by_entity(rows: DataFrame, *, tasks: int | None = None) -> DataFrame:
    """Range-partition and sort ``rows`` by entity key. A skewed key can span several partitions.

    Set ``tasks`` to fix the partition count if the row count will grow downstream. Otherwise,
    Spark chooses it based on the current data size.
    """
    range_cols = [KEY_COLUMN, F.hash(*map(quote, rows.columns))]
    partitioned_df = (
        rows.repartitionByRange(tasks, *range_cols)
        if tasks
        else rows.repartitionByRange(*range_cols)
    )
    return partitioned_df.sortWithinPartitions(KEY_COLUMN)


def find_compaction_start(row_counts: Sequence[int]) -> int | None:
    """Return the index of the first layer to compact, or None if no compaction is needed.

    ``row_counts`` has one entry per layer, base first. Compaction starts at a layer only once the
    later layers combined are at least as large. Each row is therefore rewritten a logarithmic
    number of times, and the layer count stays low.
    """
    candidates = (
        i
        for i, count in enumerate(row_counts[:-1])
        if count <= sum(row_counts[i + 1 :])
    )
    start_index = next(candidates, None)
    return start_index if start_index == 0 or len(row_counts) - 1 > MAX_DELTAS else None
