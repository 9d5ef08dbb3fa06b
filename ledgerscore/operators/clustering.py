"""Deterministic k-means clustering initialized from a given cluster assignment."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    least,
    lit,
    sqrt,
    struct,
)

from ledgerscore.functions.columns import constant_array
from ledgerscore.functions.numbers import sum_columns

Centroids = Mapping[int, Sequence[float]]


def k_means(
    points: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    start: str,
    convergence_threshold: float = 0.99,
) -> DataFrame:
    """Add each point's zero-based `cluster` id and its `distance` to that cluster's centroid.

    Runs Lloyd's algorithm with one aggregation per iteration, starting from the assignment in column
    `start`. The result is never worse than that assignment. Iteration stops once the fraction of points
    nearest to their own centroid reaches `convergence_threshold`. Produces `k` clusters unless there are
    fewer than `k` distinct points.
    """
    cluster = col(start)
    centroids, _ = _update_centroids(points, feature_cols, cluster, cluster)
    if not centroids:
        return points.withColumns({"cluster": lit(0), "distance": lit(0.0)})
    has_reassigned = False
    while True:
        reseeded = _reseed_empty_clusters(points, feature_cols, centroids, k)
        nearest = _find_nearest_centroid(feature_cols, reseeded)["cluster"]
        next_centroids, unchanged_fraction = _update_centroids(
            points, feature_cols, nearest, cluster
        )
        same_cluster_ids = list(centroids) == list(reseeded)
        if (
            has_reassigned
            and same_cluster_ids
            and unchanged_fraction >= convergence_threshold
        ):
            break
        cluster = nearest
        centroids = next_centroids
        has_reassigned = True
    assigned_centroid = get(
        constant_array(list(centroids.values()), "array<double>"), col("cluster")
    )
    squared_diffs = (
        F.pow(col(name) - assigned_centroid[i], 2)
        for i, name in enumerate(feature_cols)
    )
    return points.withColumn("cluster", cluster).withColumn(
        "distance", sqrt(sum_columns(squared_diffs))
    )


def _find_nearest_centroid(feature_cols: Sequence[str], centroids: Centroids) -> Column:
    """Return a struct of the squared distance to the nearest centroid and that centroid's `cluster` id."""

    def build_candidate_sql(cluster_id: int, centroid: Sequence[float]) -> str:
        squared_distance = " + ".join(
            f"pow(`{name}` - {coord!r}D, 2)"
            for name, coord in zip(feature_cols, centroid)
        )
        return f"struct({squared_distance} AS squared, {cluster_id} AS cluster)"

    candidates = [
        expr(build_candidate_sql(cluster_id, centroid))
        for cluster_id, centroid in centroids.items()
    ]
    return least(*candidates) if len(candidates) > 1 else candidates[0]


def _update_centroids(
    points: DataFrame,
    feature_cols: Sequence[str],
    cluster: Column,
    previous_cluster: Column,
) -> tuple[Centroids, float]:
    """Return the centroid of each non-empty cluster and the fraction of points whose assignment is unchanged."""
    # Clamp to [min, max] so the mean of identical values is exact despite floating-point rounding.
    mean = array(
        *(least(greatest(avg(name), F.min(name)), F.max(name)) for name in feature_cols)
    )
    assignments = points.select(
        *feature_cols, cluster.alias("_now"), previous_cluster.alias("_before")
    )
    unchanged_count = count_if(col("_now") == col("_before")).alias("stayed")
    cluster_stats = assignments.groupBy("_now").agg(
        mean.alias("mean"), count("*").alias("size"), unchanged_count
    )
    rows = sorted(cluster_stats.collect())
    unchanged_fraction = sum(row.stayed for row in rows) / max(
        sum(row.size for row in rows), 1
    )
    return {row["_now"]: row.mean for row in rows}, unchanged_fraction


def _reseed_empty_clusters(
    points: DataFrame, feature_cols: Sequence[str], centroids: Centroids, k: int
) -> Centroids:
    """Renumber the centroids from 0 and reseed empty clusters with the points farthest from their nearest centroid."""
    reseeded = dict(enumerate(centroids.values()))
    while len(reseeded) < k:
        distance_and_point = struct(
            _find_nearest_centroid(feature_cols, reseeded)["squared"],
            array(*feature_cols),
        )
        squared_distance, farthest_point = points.agg(
            F.max(distance_and_point)
        ).first()[0]
        if squared_distance == 0:
            break
        reseeded[len(reseeded)] = farthest_point
    return reseeded
