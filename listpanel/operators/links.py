"""Graph analysis of the 'Linked To' remarks in a single run.

A remark links to every other entity with the mentioned name. Only :func:`entity_links`
enumerates those pairs. The graph metrics use the name as an intermediate node instead, so a name
shared by N entities and mentioned by M costs O(N + M) rather than O(N * M).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, lit, when

from listpanel.functions.countries import map_panel_country
from listpanel.functions.text import normalise_text
from listpanel.operators import graph
from listpanel.operators.feeds import filter_to_listed_entities
from listpanel.operators.places import build_address_edges
from listpanel.operators.remarks import extract_linked_names, with_full_remarks
from listpanel.operators.skew import skew_join, lookup_join
from listpanel.sources.scratch import materialize, materialize_with_metric


class Links(NamedTuple):
    """Each listed entity's normalised ``name``, and every ``linked_name`` that it mentions."""

    bearers: DataFrame
    mentions: DataFrame


def find_links(entities: DataFrame, comments: DataFrame) -> Links:
    """Extract entity names and mentions from the cleaned rows of one run."""
    parsed = materialize(
        with_full_remarks(entities, comments).select(
            "ent_num",
            normalise_text("sdn_name").alias("name"),
            extract_linked_names().alias("linked"),
        )
    )
    mentions = parsed.select("ent_num", "name", explode("linked").alias("linked_name"))
    return Links(parsed.drop("linked"), mentions)


def entity_links(links: Links) -> DataFrame:
    """Resolve each mention to its target entities. Unresolved ones get a null ``target_num``."""
    targets = links.bearers.selectExpr("name AS linked_name", "ent_num AS target_num")
    resolved = skew_join(links.mentions, targets, ["linked_name"])
    unresolved = _with_target_counts(links).filter("targets = 0")
    return (
        resolved.filter("ent_num != target_num")
        .unionByName(unresolved, allowMissingColumns=True)
        .select("ent_num", "linked_name", "target_num")
    )


def compute_country_exposure(
    links: Links, entities: DataFrame, addresses: DataFrame, country: str
) -> DataFrame:
    """Find entities reachable from those with an address in a country, ignoring link direction."""
    country_addresses = addresses.filter(map_panel_country() == country)
    sources = filter_to_listed_entities(entities, country_addresses).selectExpr(
        "ent_num AS node"
    )
    mentioning = links.mentions.selectExpr("ent_num", "linked_name", "false")
    mentioned = _get_mentioned_entities(links).selectExpr("ent_num", "name", "true")
    edges = mentioning.union(mentioned).toDF("node", "junction", "side")
    return graph.find_nearest_sources(sources, edges).toDF(
        "ent_num", "hops", "source_num"
    )


def compute_centrality(
    links: Links, damping: float = 0.85, tolerance: float = 0.0009
) -> DataFrame:
    """Compute each entity's in-degree, out-degree and PageRank, within a relative ``tolerance``.

    Dangling nodes distribute their score uniformly, which scales all scores equally, so that term
    is omitted and scores are normalised at the end. Entities with the same name receive the same
    inflow, except that an entity mentioning its own name does not receive its own contribution.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    mentions = materialize(_with_target_counts(links).filter("targets > 0"))
    out_degrees = mentions.groupBy("ent_num").agg(
        F.sum("targets").alias("links_out"),
        count_if(col("linked_name") == col("name")).alias("own_mentions"),
    )
    adjusted_degree = col("links_out") + damping * col("own_mentions")
    name_edges = (
        mentions.join(out_degrees, "ent_num")
        .groupBy(col("name").alias("src"), col("linked_name").alias("dst"))
        .agg(F.sum(damping / adjusted_degree).alias("weight"))
    )
    inflows = graph.compute_steady_state_inflow(
        name_edges, tolerance
    ).withColumnRenamed("node", "name")
    name_stats = (
        mentions.groupBy(col("linked_name").alias("name")).count().join(inflows, "name")
    )
    self_loop_factor = when(
        col("own_mentions") > 0, col("links_out") / adjusted_degree
    ).otherwise(1.0)
    scores, total_score = materialize_with_metric(
        lookup_join(links.bearers, name_stats, ["name"], "left")
        .join(out_degrees, "ent_num", "left")
        .fillna(0)
        .select(
            "ent_num",
            (col("count") - col("own_mentions")).alias("links_in"),
            "links_out",
            ((1 + col("inflow")) * self_loop_factor).alias("score"),
        ),
        F.sum("score"),
    )
    return scores.withColumn("score", col("score") / lit(total_score))


def detect_communities(
    links: Links, entities: DataFrame, addresses: DataFrame, resolution: float = 1.0
) -> DataFrame:
    """Detect communities in the graph of links and shared addresses, with one row per entity.

    Entities that mention a name, or have a mentioned name, are connected to the lowest-numbered
    entity with that name. Entities at an address are likewise connected to the lowest-numbered one
    there. ``community_id`` is the community's smallest entity number.
    """
    mentions = _with_target_counts(links).filter(
        "targets > 0 AND ent_num != first_bearer"
    )
    mentioned_nodes = _get_mentioned_entities(links).withColumnRenamed(
        "ent_num", "node"
    )
    edges = (
        mentions.selectExpr("ent_num AS src", "first_bearer AS dst")
        .union(graph.build_star_edges(mentioned_nodes, ["name"]))
        .union(build_address_edges(entities, addresses))
    )
    nodes = links.bearers.selectExpr("ent_num AS node")
    communities = graph.modularity_communities(nodes, edges, resolution)
    return communities.toDF("ent_num", "community_id", "community_size")


def _with_target_counts(links: Links) -> DataFrame:
    """Add each mention's ``targets`` count and lowest matching entity number, ``first_bearer``."""
    name_stats = links.bearers.groupBy(col("name").alias("linked_name")).agg(
        count("*").alias("bearers"), F.min("ent_num").alias("first_bearer")
    )
    return lookup_join(links.mentions, name_stats, ["linked_name"], "left").withColumn(
        "targets", expr("coalesce(bearers, 0) - int(linked_name = name)")
    )


def _get_mentioned_entities(links: Links) -> DataFrame:
    mentioned_names = links.mentions.selectExpr("linked_name AS name").distinct()
    return lookup_join(links.bearers, mentioned_names, ["name"], "left_semi")
