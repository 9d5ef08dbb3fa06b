"""Exact k-nearest-neighbour search without an all-pairs comparison.

Space is partitioned into cells with similar point counts, and each cell is searched by one task.
Each point is first queried against its own cell. The distance to the k-th neighbour found there
bounds the search radius, so only the few other cells within that radius need to be searched.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    col,
    collect_list,
    flatten,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from ledgerscore.operators.kernels import (
    KDTreePartitioner,
    to_matrix,
    find_nearest_in_cell,
)
from ledgerscore.operators.skew import salted_join, get_shuffle_partitions
from ledgerscore.sources.scratch import materialize

MIN_CELL_POINTS = 1_000
MAX_CELL_POINTS = 200_000

# Cell boundaries are computed from a sample, which affects partition balance but not the result.
_SAMPLES_PER_CELL = 100
_MAX_SAMPLE_SIZE = 1_000_000


def nearest_neighbours(
    points: DataFrame, k: int, box_points: int | None = None
) -> DataFrame:
    """Return the `k` nearest neighbours of each (id, point) row as (id, place, neighbour, distance)."""
    # IDs at the same point share one query for k + 1 neighbours, then each excludes itself.
    nearest = _find_nearest_per_point(points, k + 1, box_points)
    neighbours = F.slice(
        F.filter("nearest", lambda neighbour: neighbour["ids"] != col("id")), 1, k
    )
    joined = salted_join(points, nearest, ["point"], spread_by="id")
    return joined.select("id", posexplode(neighbours).alias("index", "other")).select(
        "id",
        (col("index") + 1).alias("place"),
        col("other.ids").alias("neighbour"),
        col("other.distances").alias("distance"),
    )


def _find_nearest_per_point(
    points: DataFrame, k: int, box_points: int | None
) -> DataFrame:
    # Keep at most `k` IDs per distinct point, since no query can need more.
    row_number = F.row_number().over(Window.partitionBy("point").orderBy("id"))
    candidates = materialize(
        points.withColumn("copy", row_number).filter(col("copy") <= k)
    )
    partitioner = _build_partitioner(candidates, box_points)
    partitioned = materialize(
        _assign_cells(candidates.withColumn("radius", lit(0.0)), partitioner)
    )

    queries = partitioned.filter(col("copy") == 1).withColumn("radius", lit(math.inf))
    same_cell_matches = materialize(_search_cells(queries, partitioned, k))

    radius = when(size("ids") == k, array_max("distances")).otherwise(math.inf)
    bounded_queries = same_cell_matches.select(
        "point", col("box").alias("home"), radius.alias("radius")
    )
    cross_cell_matches = _search_cells(
        _assign_cells(bounded_queries, partitioner).filter(col("box") != col("home")),
        partitioned,
        k,
    )

    matches = same_cell_matches.unionByName(cross_cell_matches.filter(size("ids") > 0))
    sorted_neighbours = sort_array(
        flatten(collect_list(arrays_zip("distances", "ids")))
    )
    return matches.groupBy("point").agg(
        F.slice(sorted_neighbours, 1, k).alias("nearest")
    )


def _build_partitioner(
    candidates: DataFrame, box_points: int | None
) -> KDTreePartitioner:
    num_points = candidates.count()
    points_per_partition = num_points // get_shuffle_partitions(candidates.sparkSession)
    box_points = box_points or min(
        max(points_per_partition, MIN_CELL_POINTS), MAX_CELL_POINTS
    )
    fraction = min(
        1.0, _SAMPLES_PER_CELL / box_points, _MAX_SAMPLE_SIZE / max(num_points, 1)
    )
    sample = candidates.select("point").sample(fraction, seed=0).toArrow()["point"]
    return KDTreePartitioner(to_matrix(sample), math.ceil(box_points * fraction))


def _assign_cells(df: DataFrame, partitioner: KDTreePartitioner) -> DataFrame:
    return df.mapInArrow(partitioner.route, f"{df.schema.toDDL()}, box long")


def _search_cells(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    id_type = candidates.schema["id"].dataType.simpleString()
    schema = (
        f"point array<double>, box long, ids array<{id_type}>, distances array<double>"
    )
    query_groups = queries.select("box", "point", "radius").groupBy("box")
    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    candidate_groups = (
        candidates.select("box", "id", "point")
        .toDF("box", "id", "point")
        .groupBy("box")
    )
    return query_groups.cogroup(candidate_groups).applyInArrow(
        lambda left, right: find_nearest_in_cell(left, right, k), schema
    )
