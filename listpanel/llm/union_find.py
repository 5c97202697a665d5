"""Distributed union-find with hooking and path halving (Liu and Tarjan 2019)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from listpanel.operators.skew import find_hot_keys
from listpanel.sources.scratch import materialize_with_metric


def union_find(links: DataFrame) -> DataFrame:
    """Map each non-root node (``name``) to the smallest node in its component (``root``).

    ``links`` holds edges between nodes ``a`` and ``b`` of any orderable type. In each iteration a
    node hooks onto its smallest neighbour and shortcuts to that neighbour's parent, while its other
    edges become edges between parents. The edge count never grows, and the graph converges to one
    star per connected component.
    """
    edges, metrics = _orient_edges(links, col("a"), col("b"), moved=lit(True))
    while metrics.moved:
        parents = edges.groupBy("name").agg(F.min("root").alias("parent"))
        with_parents = find_hot_keys(edges, ["name"], metrics.edges).lookup(
            edges, parents
        )
        with_grandparents = find_hot_keys(edges, ["root"], metrics.edges).lookup(
            with_parents, parents.toDF("root", "grandparent"), "left"
        )
        is_parent_edge = col("root") == col("parent")
        edges, metrics = _orient_edges(
            with_grandparents,
            when(is_parent_edge, col("name")).otherwise(col("parent")),
            coalesce("grandparent", "root"),
            moved=~is_parent_edge | col("grandparent").isNotNull(),
        )
    return edges.select("name", "root")


def _orient_edges(df: DataFrame, a: Column, b: Column, moved: Column) -> tuple:
    """Return the distinct edges from larger to smaller node, with total and moved edge counts."""
    edges = (
        df.filter(a != b)
        .groupBy(greatest(a, b).alias("name"), least(a, b).alias("root"))
        .agg(bool_or(moved).alias("moved"))
    )
    metrics = struct(count("*").alias("edges"), count_if("moved").alias("moved"))
    return materialize_with_metric(edges, metrics)
