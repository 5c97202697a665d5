"""K-means clustering of countries by the shape of their listing history.

Spark's built-in k-means initializes from a partition-dependent sample and may produce empty
clusters. This implementation uses farthest-first initialization and exact decimal sums, so the
clusters are reproducible. Only the centroids are collected to the driver.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    desc,
    expr,
    from_json,
    lit,
    sort_array,
    struct,
)

from listpanel.sources.scratch import materialize

Centroid = list[float]

# Trajectories within this distance of a centroid are treated as equal to it.
_DISTANCE_TOLERANCE = 1e-12


def cluster_trajectories(panel: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster countries by their peak-normalized levels, excluding those without a positive peak.

    ``cluster_id`` is the cluster's first country by name; ``distance`` is measured to its centroid.
    """
    trajectories = materialize(
        panel.groupBy("country")
        .agg(
            sort_array(collect_list(struct("date", "levels"))).alias("series"),
            F.max("levels").alias("peak"),
        )
        .filter("peak > 0")
        .selectExpr(
            "country", "transform(series.levels, level -> level / peak) AS path"
        )
    )
    centroids, centroid_history = [], []
    while centroids not in centroid_history:
        centroid_history.append(centroids)
        centroids = _compute_centroids(
            trajectories, _add_farthest_centroids(trajectories, centroids, num_clusters)
        )
    first_country = F.min("country").over(Window.partitionBy("cluster"))
    return _assign_clusters(trajectories, centroids).select(
        "country", first_country.alias("cluster_id"), "distance"
    )


def _assign_clusters(trajectories: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add each trajectory's nearest ``cluster`` and ``distance``, both null without centroids."""
    distances_expr = """transform(centres, centre -> sqrt(aggregate(
        zip_with(path, centre, (a, b) -> (a - b) * (a - b)), 0D, (total, square) -> total + square
    ))) AS distances"""
    return (
        trajectories.withColumn(
            "centres", from_json(lit(json.dumps(centroids)), "array<array<double>>")
        )
        .selectExpr("country", "path", distances_expr)
        .selectExpr(
            "country",
            "path",
            "array_position(distances, array_min(distances)) AS cluster",
            "array_min(distances) AS distance",
        )
    )


def _add_farthest_centroids(
    trajectories: DataFrame, centroids: list[Centroid], num_clusters: int
) -> list[Centroid]:
    """Add centroids farthest-first until there are enough or no distinct trajectory remains."""
    while len(centroids) < num_clusters:
        candidates = _assign_clusters(trajectories, centroids).filter(
            f"distance IS NULL OR distance > {_DISTANCE_TOLERANCE}"
        )
        farthest = candidates.orderBy(desc("distance"), "country").first()
        if farthest is None:
            break
        centroids = [*centroids, farthest.path]
    return centroids


def _compute_centroids(
    trajectories: DataFrame, centroids: list[Centroid]
) -> list[Centroid]:
    """Return the mean trajectory of each non-empty cluster."""
    coordinates = (
        _assign_clusters(trajectories, centroids)
        .selectExpr("cluster", "posexplode(path) AS (position, level)")
        .groupBy("cluster", "position")
        .agg(expr("double(avg(CAST(level AS DECIMAL(28, 17))))"))
    )
    means: dict[int, Centroid] = {}
    for cluster, _, level in sorted(coordinates.collect()):
        means.setdefault(cluster, []).append(level)
    return list(means.values())
