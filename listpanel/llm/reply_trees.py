"""Turning trees of replies into linear conversations, with built-in functions only.

Self-joins double the stretch of ancestors that each message knows, so a tree of any depth takes a
logarithmic number of passes over rows of fixed width. Only the chosen paths are ever spelled out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    nullif,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from listpanel.llm.tables import saved
from listpanel.operators.skew import find_hot_keys
from listpanel.sources.scratch import materialize_with_metric


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Messages in which each row of a ``conv_id`` answers the row with the ``turn`` before.

    Rows without a turn come last, and rows that share one are ordered by ``role`` and ``text``.
    """
    order = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    number = row_number().over(order)
    return turns.select(
        "conv_id",
        number.alias("message_id"),
        nullif(number - 1, lit(0)).alias("parent_id"),
        "role",
        "text",
        lit(0.0).alias("score"),
    )


def select_best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best root-to-leaf paths of each tree: ``conv_id``, ``branch``, ``score`` and ``turns``.

    Messages have ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. A
    path's score is the mean of its messages' scores, and ties go to the smaller leaf id. ``branch``
    counts from 1 to at most ``branches``. ``turns`` lists ``role`` and ``text`` from the root on.

    A null score is 0, a null role or text is empty, and a null ``conv_id`` is a conversation of its
    own. A message whose parent is null or absent is a root. Of rows with the same ids the smallest
    counts. Messages without an id, and those whose ancestors form a cycle, are on no path.
    """
    content = struct(
        "parent_id",
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
        coalesce(col("score").cast("double"), lit(0.0)).alias("score"),
    )
    parent = when(col("parent_id").isNotNull(), _node_key("parent_id"))
    nodes, reply_count = materialize_with_metric(
        messages.filter(col("message_id").isNotNull())
        .groupBy("conv_id", "message_id")
        .agg(F.min(content).alias("content"))
        .select("conv_id", "message_id", "content.*")
        .select(
            _node_key("message_id").alias("node"),
            parent.alias("above"),
            "role",
            "text",
            "score",
        ),
        count("above"),
    )
    steps = _best_paths(nodes.select("node", "above", "score"), reply_count, branches)
    ordered = sort_array(collect_list(struct("depth", "role", "text")))
    return (
        steps.join(nodes.select("node", "role", "text"), "node")
        .groupBy("node.conv_id", "branch", "score")
        .agg(transform(ordered, lambda turn: turn.dropFields("depth")).alias("turns"))
    )


def _node_key(message_id: str) -> Column:
    return struct("conv_id", col(message_id).alias("message_id"))


@saved
def _best_paths(nodes: DataFrame, reply_count: int, branches: int) -> DataFrame:
    """Each ``node`` of a chosen path with its ``depth``, ``branch`` and the path's ``score``."""
    levels = _build_binary_lifting_levels(nodes, reply_count)
    answered = nodes.selectExpr("above AS node").dropna().distinct()
    ranking = Window.partitionBy("node.conv_id").orderBy(
        desc("score"), "node.message_id"
    )
    leaves = (
        levels[-1]
        .filter("above IS NULL")
        .join(answered, "node", "left_anti")
        .selectExpr("node", "length - 1 AS depth", "total / length AS score")
        .withColumn("branch", row_number().over(ranking))
        .filter(col("branch") <= branches)
    )
    return _expand_ancestors(leaves, levels[:-1])


def _build_binary_lifting_levels(nodes: DataFrame, reply_count: int) -> list[DataFrame]:
    """Level ``k`` gives each node the ``length`` and ``total`` score of up to ``2**k`` messages.

    They are the node and its nearest ancestors. ``above`` is the next one, or null past the root.
    """
    levels = [nodes.selectExpr("node", "above", "1L AS length", "score AS total")]
    climbing = reply_count
    while climbing:
        level = levels[-1]
        unfinished = level.filter("above IS NOT NULL")
        further = level.toDF("above", "next_above", "next_length", "next_total")
        doubled = (
            find_hot_keys(unfinished, ["above"], climbing)
            .lookup(unfinished, further, "left")
            .selectExpr(
                "node",
                "next_above",
                "length + coalesce(next_length, 0)",
                "total + coalesce(next_total, 0)",
            )
        )
        level, left = materialize_with_metric(
            level.filter("above IS NULL").union(doubled), count("above")
        )
        if left == climbing:
            break
        levels.append(level)
        climbing = left
    return levels


def _expand_ancestors(leaves: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    """Add all ancestors of the leaves. Each distance is reached once, by its binary digits."""
    steps = leaves
    for power, level in reversed(list(enumerate(levels))):
        steps = (
            steps.join(level.select("node", "above"), "node")
            .selectExpr(
                f"stack(2, node, depth, above, depth - {1 << power}) AS (node, depth)",
                "branch",
                "score",
            )
            .filter("depth >= 0")
        )
    return steps
