"""Salted equi-joins for skewed join keys.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
and it detects skew by input size, so it misses chained joins and keys whose *output* is large.
Here a first pass counts rows per key. Each side of a hot key is then split into salt buckets, each
bucket is replicated across all buckets of the other sides, and the salts become part of the join
key. Each combination of rows is joined in exactly one cell (a key and one bucket per side), so
results never depend on the salting.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import mul

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from listpanel.functions.text import quote
from listpanel.session import get_shuffle_partitions
from listpanel.sources.scratch import materialize_counted

CELL_ROWS_SETTING = "spark.listpanel.cellRows"
DEFAULT_CELL_ROWS = 100_000

# Bounds the size of the broadcast table. A key outside the top ten thousand produces less
# than a ten-thousandth of the join output, and is joined without salting.
MAX_HOT_KEYS = 10_000
MAX_CELLS_PER_KEY = 65_536


def cell_rows(spark: SparkSession) -> int:
    """Return the number of joined rows above which a key is salted."""
    return int(spark.conf.get(CELL_ROWS_SETTING, str(DEFAULT_CELL_ROWS)))


def compute_salt_counts(row_counts: Sequence[int], target_rows: int) -> list[int]:
    """Return the number of salt buckets per side so that a cell yields about ``target_rows`` rows.

    Halving the largest buckets first keeps their sizes similar, which minimises row replication.
    """
    salt_counts = [1] * len(row_counts)
    target_cells = min(math.prod(row_counts) / target_rows, MAX_CELLS_PER_KEY)
    while math.prod(salt_counts) < target_cells:
        largest = max(
            range(len(row_counts)),
            key=lambda side: row_counts[side] / salt_counts[side],
        )
        salt_counts[largest] *= 2
    return salt_counts


def _get_salt_column_name(side: str | None) -> str:
    return f"_piece_{side}"


@dataclass(frozen=True)
class HotKeys:
    """Join keys with too many rows for one task, and their salt bucket counts.

    ``table`` has the key columns and a bucket count for each salted side. Without a table, every
    method falls back to the plain join.
    """

    keys: Sequence[str]
    table: DataFrame | None = None

    @classmethod
    def measure(cls, keys: Sequence[str], sides: Mapping[str, DataFrame]) -> HotKeys:
        """Find the hot keys with one job over the key columns of the named sides."""
        tagged_keys = reduce(
            DataFrame.union,
            (
                rows.selectExpr(*keys, f"{i} AS _side")
                for i, rows in enumerate(sides.values())
            ),
        )
        spark = tagged_keys.sparkSession
        target_rows = cell_rows(spark)
        salt_cols = [_get_salt_column_name(side) for side in sides]
        count_exprs = [
            expr(f"greatest(count_if(_side = {i}), 1) AS {name}")
            for i, name in enumerate(salt_cols)
        ]
        output_rows = reduce(mul, (col(name).cast("double") for name in salt_cols))
        hot_keys = (
            tagged_keys.dropna()
            .groupBy(*keys)
            .agg(*count_exprs)
            .filter(output_rows > target_rows)
            .orderBy(output_rows.desc())
            .limit(MAX_HOT_KEYS)
            .toArrow()
        )
        if hot_keys.num_rows == 0:
            return cls(keys)
        salt_counts = [
            compute_salt_counts([row[name] for name in salt_cols], target_rows)
            for row in hot_keys.to_pylist()
        ]
        table = hot_keys.select(list(keys))
        for name, side_salt_counts in zip(salt_cols, zip(*salt_counts)):
            if max(side_salt_counts) > 1:
                counts = pa.array(
                    [n if n > 1 else None for n in side_salt_counts], pa.int32()
                )
                table = table.append_column(name, counts)
        return cls(keys, spark.createDataFrame(table))

    @property
    def pieces(self) -> list[str]:
        """The salt columns that :meth:`spread` adds. Drop them after the last join."""
        return [] if self.table is None else self.table.columns[len(self.keys) :]

    def among(self, *sides: str) -> HotKeys:
        """Restrict the salting to a join over a subset of the measured sides."""
        salt_cols = [
            name for name in map(_get_salt_column_name, sides) if name in self.pieces
        ]
        return HotKeys(
            self.keys, self.table.select(*self.keys, *salt_cols) if salt_cols else None
        )

    def spread(
        self, rows: DataFrame, side: str | None = None, salt: Column | None = None
    ) -> DataFrame:
        """Assign each row one salt bucket of its side and replicate it across those of the others.

        The bucket depends on row content and input partition, never on row order, so task retries
        are deterministic and duplicate rows do not all end up in the same bucket.
        Pass a hash as ``salt`` to keep rows with the same hash in one bucket instead.
        """
        if self.table is None:
            return rows
        if salt is None:
            salt = F.hash(*map(quote, rows.columns), spark_partition_id())
        rows = rows.join(broadcast(self.table), list(self.keys), "left")
        for name in self.pieces:
            if name == _get_salt_column_name(side):
                bucket = when(col(name).isNotNull(), pmod(salt, name) + 1).otherwise(0)
            else:
                bucket = explode(coalesce(sequence(lit(1), name), array(lit(0))))
            rows = rows.withColumn(name, bucket)
        return rows

    def distribute(self, rows: DataFrame, side: str | None = None) -> DataFrame:
        """Salt the rows and repartition to a fixed partition count, for a join with high fan-out.

        Otherwise, Spark would coalesce the small inputs of such a join into a few partitions.
        """
        if self.table is None:
            return rows
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        return self.spread(rows, side).repartition(
            num_partitions, *self.keys, *self.pieces
        )

    def join(
        self,
        salted: DataFrame,
        rows: DataFrame,
        side: str | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Join another side to an already salted DataFrame.

        A measured ``side`` supports inner and left joins. If ``side`` is omitted, the rows are
        replicated to every cell of their key, which also supports semi and anti joins.
        """
        join_keys = [*self.keys, *self.pieces]
        rows = self.spread(rows) if side is None else self.distribute(rows, side)
        if how == "left" and _get_salt_column_name(side) in self.pieces:
            # A side is salted only for keys it contains, so an empty bucket is not an unmatched key.
            joined = salted.join(
                rows.withColumn("_found", lit(True)), join_keys, "left"
            )
            return joined.filter(
                col("_found") | (col(_get_salt_column_name(side)) == 0)
            ).drop("_found")
        return salted.join(rows, join_keys, how)

    def lookup(
        self, rows: DataFrame, table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join rows measured by :func:`find_hot_keys` to a lookup table with few rows per key."""
        if self.table is None or _will_be_broadcast(table):
            return rows.join(table, list(self.keys), how)
        return self.join(self.spread(rows, "rows"), table, how=how).drop(*self.pieces)


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], at_most: int | None = None, cost: int = 1
) -> HotKeys:
    """Find the hot keys of one table. No job runs if the row bound ``at_most`` is small enough.

    ``cost`` is a row's cost relative to an ordinary row; a higher cost gives smaller salt buckets.
    """
    target_rows = max(cell_rows(rows.sparkSession) // cost, 1)
    if at_most is not None and at_most <= target_rows:
        return HotKeys(keys)
    salt_count = least(ceil(col("count") / target_rows), lit(MAX_CELLS_PER_KEY)).cast(
        "int"
    )
    table, key_count = materialize_counted(
        rows.dropna(subset=list(keys))
        .groupBy(*keys)
        .count()
        .filter(col("count") > target_rows)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
        .select(*keys, salt_count.alias(_get_salt_column_name("rows")))
    )
    return HotKeys(keys, table if key_count else None)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    at_most: int | None = None,
) -> DataFrame:
    """Join skewed rows to a lookup table with few rows per key.

    The keys of ``rows`` are scanned twice, unless the table is small enough to broadcast, or
    ``at_most``, an upper bound on rows per key, is too small to need salting.
    """
    hot_keys = (
        HotKeys(keys)
        if _will_be_broadcast(table)
        else find_hot_keys(rows, keys, at_most)
    )
    return hot_keys.lookup(rows, table, how)


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], at_most: int | None = None
) -> DataFrame:
    """Inner-join two tables that may both be skewed.

    The keys of both are scanned twice, unless ``at_most``, an upper bound on output rows, is too
    small to need salting.
    """
    is_small = at_most is not None and at_most <= cell_rows(left.sparkSession)
    hot_keys = (
        HotKeys(keys)
        if is_small
        else HotKeys.measure(keys, {"left": left, "right": right})
    )
    return hot_keys.join(hot_keys.distribute(left, "left"), right, "right").drop(
        *hot_keys.pieces
    )


def _will_be_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the session's broadcast threshold."""
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )
