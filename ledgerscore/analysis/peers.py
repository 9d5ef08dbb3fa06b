"""Nearest neighbours, clustering and anomaly detection on each wallet's six scaled model inputs."""

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_samp,
    desc,
    lit,
    percentile_approx,
    sqrt,
)

from ledgerscore.functions.columns import aliased
from ledgerscore.functions.numbers import sum_columns
from ledgerscore.operators.clustering import k_means
from ledgerscore.operators.nearest import nearest_neighbours
from ledgerscore.operators.running import with_row_number
from ledgerscore.scoring.model import INPUTS, get_scaled_input_columns
from ledgerscore.scoring.standing import assign_quantile_bucket, with_ranks
from ledgerscore.sources.scratch import materialize

# Principal components with a lower variance are treated as noise and excluded from distances.
MIN_VARIANCE = 1e-12

# One wallet in this many is flagged as an anomaly.
ANOMALY_RATE_DENOMINATOR = 100


def lookalikes(scored_df: DataFrame, k: int = 5) -> DataFrame:
    """Return each wallet's exact `k` nearest neighbours as (user, place, lookalike, distance)."""
    points_df = scored_df.select(
        col("user").alias("id"),
        array(*get_scaled_input_columns().values()).alias("point"),
    )
    return nearest_neighbours(points_df, k).toDF(
        "user", "place", "lookalike", "distance"
    )


def segment(scored_df: DataFrame, num_segments: int = 6) -> DataFrame:
    """Cluster wallets with k-means, returning their scaled inputs, `segment` and `distance` to its centroid.

    Initializing from equal-sized rank buckets makes the segments at least as compact as those buckets.
    """
    points_df = with_ranks(scored_df).select(
        "user",
        "credit_score",
        *aliased(get_scaled_input_columns()),
        assign_quantile_bucket(num_segments).alias("rank_group"),
    )
    clustered_df = k_means(
        materialize(points_df), INPUTS, num_segments, start="rank_group"
    )
    return clustered_df.drop("rank_group").withColumnRenamed("cluster", "segment")


def segment_summary(segmented_df: DataFrame) -> DataFrame:
    """Return each segment's wallet count, mean score and centroid."""
    return segmented_df.groupBy("segment").agg(
        F.count("*").alias("wallets"),
        avg("credit_score").alias("mean_score"),
        *(avg(name).alias(name) for name in INPUTS),
    )


def anomalies(scored_df: DataFrame) -> DataFrame:
    """Compute each wallet's Mahalanobis `distance` from the mean and mark the farthest 1% as `flagged`."""
    points_df = scored_df.select(
        "user", "credit_score", *aliased(get_scaled_input_columns())
    )
    wallet_count, means, components = _principal_components(points_df)
    centred_df = points_df.withColumns(
        {name: col(name) - mean for name, mean in zip(INPUTS, means)}
    )

    def project_onto(component: list[float]) -> Column:
        return sum_columns(
            col(name) * weight for name, weight in zip(INPUTS, component)
        )

    distance = sqrt(
        sum_columns([lit(0.0), *(F.pow(project_onto(c), 2) for c in components)])
    )
    distances_df = materialize(
        centred_df.select("user", "credit_score", distance.alias("distance"))
    )
    flags_df = _top_outliers(distances_df, wallet_count).select(
        "user", lit(True).alias("flagged")
    )
    return distances_df.join(flags_df, "user", "left").fillna(False)


def _principal_components(
    points_df: DataFrame,
) -> tuple[int, list[float], list[list[float]]]:
    """Return the row count, input means and principal components, each divided by its standard deviation."""
    pairs = combinations_with_replacement(INPUTS, 2)
    count, means, covariances = points_df.agg(
        F.count("*"),
        array(*map(avg, INPUTS)),
        array(*(covar_samp(*pair) for pair in pairs)),
    ).first()
    cov_matrix = np.zeros((len(INPUTS), len(INPUTS)))
    cov_matrix[np.triu_indices(len(INPUTS))] = [value or 0.0 for value in covariances]
    variances, eigenvectors = np.linalg.eigh(cov_matrix, UPLO="U")
    mask = variances >= MIN_VARIANCE
    return (
        count,
        [mean or 0.0 for mean in means],
        (eigenvectors[:, mask] / np.sqrt(variances[mask])).T.tolist(),
    )


def _top_outliers(distances_df: DataFrame, wallet_count: int) -> DataFrame:
    """Return the wallets to flag. An approximate percentile limits the sort to about twice that many rows."""
    outlier_count = math.ceil(wallet_count / ANOMALY_RATE_DENOMINATOR)
    rounded_df = distances_df.withColumn("distance", F.round("distance", 6))
    cutoff_quantile = max(0.0, 1 - 2 * outlier_count / max(wallet_count, 1))
    min_distance = rounded_df.agg(
        percentile_approx("distance", cutoff_quantile)
    ).first()[0]
    candidates_df = rounded_df.filter(col("distance") >= min_distance)
    ranked_df = with_row_number(
        candidates_df, [], [desc("distance"), "user"], "position"
    )
    return ranked_df.filter(col("position") <= outlier_count)
