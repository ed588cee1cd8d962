"""Deterministic k-means that refines an initial assignment and leaves no cluster empty."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    sqrt,
)

Centroid = tuple[float, ...]


def refine_clusters(
    points: DataFrame,
    features: Sequence[str],
    initial_assignment: Column,
    clusters: int,
    tolerance: float = 0.01,
) -> DataFrame:
    """Run Lloyd's algorithm, adding ``cluster_id`` and the ``distance`` to the cluster centroid.

    ``points`` should be materialized, and ``initial_assignment`` gives their 0-based cluster IDs.
    No iteration increases the sum of squared distances, so the result is at least as compact as
    the initial assignment. Produces ``clusters`` clusters, or one per distinct point if there are
    fewer. Converges once the fraction of points closer to another centroid is at most
    ``tolerance``.

    Each iteration is a single aggregation that returns one row per cluster.
    """
    distinct_points = (
        points.select(*features).distinct().orderBy(*features).take(clusters + 1)
    )
    if len(distinct_points) <= clusters:
        centroids = [tuple(point) for point in distinct_points] or [
            (0.0,) * len(features)
        ]
        return _with_cluster_assignment(
            points, features, _nearest_centroid(features, centroids), centroids
        )

    assignment = initial_assignment
    cluster_stats = _summarise_clusters(
        points, features, assignment, previous=assignment
    )
    while True:
        centroids = [tuple(stats.mean) for stats in cluster_stats]
        has_all_clusters = len(centroids) == clusters
        while len(centroids) < clusters:
            centroids.append(_farthest_point(points, features, centroids))
        next_assignment = _nearest_centroid(features, centroids)
        cluster_stats = _summarise_clusters(
            points, features, next_assignment, previous=assignment
        )
        reassigned = sum(s.moved for s in cluster_stats)
        total = sum(s.size for s in cluster_stats)
        # Never return the initial assignment: it may put identical points in different clusters.
        if (
            has_all_clusters
            and assignment is not initial_assignment
            and reassigned <= tolerance * total
        ):
            return _with_cluster_assignment(points, features, assignment, centroids)
        assignment = next_assignment


def _summarise_clusters(
    points: DataFrame, features: Sequence[str], assignment: Column, previous: Column
) -> list[Row]:
    """Return the mean, size and number of reassigned points for each non-empty cluster."""
    assigned_df = points.withColumns({"_cluster": assignment, "_previous": previous})
    cluster_stats = assigned_df.groupBy("_cluster").agg(
        array(*map(avg, features)).alias("mean"),
        count("*").alias("size"),
        count_if(col("_cluster") != col("_previous")).alias("moved"),
    )
    return sorted(cluster_stats.collect())


def _squared_distances(
    features: Sequence[str], centroids: Sequence[Centroid]
) -> Column:
    def build_distance_sql(centroid: Centroid) -> str:
        diffs = [
            f"(`{name}` - ({value!r}D))" for name, value in zip(features, centroid)
        ]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return expr(f"array({', '.join(map(build_distance_sql, centroids))})")


def _nearest_centroid(features: Sequence[str], centroids: Sequence[Centroid]) -> Column:
    distances = _squared_distances(features, centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _farthest_point(
    points: DataFrame, features: Sequence[str], centroids: Sequence[Centroid]
) -> Centroid:
    min_squared_distance = array_min(_squared_distances(features, centroids))
    return tuple(
        points.select(*features).orderBy(min_squared_distance.desc(), *features).first()
    )


def _with_cluster_assignment(
    points: DataFrame,
    features: Sequence[str],
    assignment: Column,
    centroids: Sequence[Centroid],
) -> DataFrame:
    distance = sqrt(_squared_distances(features, centroids)[col("cluster_id")])
    return points.withColumn("cluster_id", assignment).withColumn("distance", distance)
