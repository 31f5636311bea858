"""Cluster blood counts into low, normal and elevated profiles for stratified study enrollment."""

from math import dist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, least, lit, log1p

from labcohort.operators.sequences import row_index
from labcohort.sources.lab import Lab
from labcohort.sources.tables import Source
from labcohort.specimens.panel import build_cbc_panels
from labcohort.storage.scratch import stage
from labcohort.study import DEFAULT_STUDY, Study

Point = tuple[float, float]


def cbc_profile_clusters(
    spark: SparkSession,
    source: Source,
    study: Study = DEFAULT_STUDY,
    *,
    clusters: int = 4,
    tolerance: float = 0.015,
) -> DataFrame:
    """Cluster specimens with k-means on ``x = ln(1 + wbc)`` and ``y = ln(1 + anc)``.

    Clusters are numbered in ascending order of center. Initialization uses equal-frequency bins of
    x, so no seed is needed and the result is never worse than that binning. Iteration stops when
    every center is within ``tolerance`` of its cluster's mean.
    """
    panels = build_cbc_panels(Lab(spark, source, study)).filter(
        (col("wbc") >= 0) & (col("anc") >= 0)
    )
    specimens = stage(
        panels.select(
            "patient_id",
            "accession_nbr",
            log1p("wbc").alias("x"),
            log1p("anc").alias("y"),
        )
    )
    # Cell counts have low precision, so there are far fewer distinct points than specimens.
    centers = _find_centers(
        stage(specimens.groupBy("x", "y").count()), clusters, tolerance
    )
    return specimens.withColumn(
        "nearest", _nearest_center(centers or [(0.0, 0.0)])
    ).select(
        *specimens.columns, "nearest.cluster_no", "nearest.center_x", "nearest.center_y"
    )


def _find_centers(points: DataFrame, clusters: int, tolerance: float) -> list[Point]:
    first_points = points.select("x", "y").take(clusters + 1)
    if len(first_points) <= clusters:
        return sorted(map(tuple, first_points))
    centers = sorted(_compute_centroids(_assign_initial_clusters(points, clusters)))
    while True:
        assigned = points.select("*", _nearest_center(centers).alias("nearest"))
        centroids = _compute_centroids(
            assigned.withColumn("cluster_no", col("nearest.cluster_no"))
        )
        if len(centroids) < clusters:
            # Reinitialize an empty cluster at the point farthest from its nearest centroid.
            farthest = points.orderBy(
                _nearest_center(centroids).distance.desc(), "x", "y"
            ).first()
            centroids.append((farthest.x, farthest.y))
        elif max(map(dist, centers, centroids)) <= tolerance:
            return centers
        centers = sorted(centroids)


def _assign_initial_clusters(points: DataFrame, clusters: int) -> DataFrame:
    """Assign equal-frequency bins ordered by x, then y, splitting a point's count at a boundary."""
    total = points.agg(F.sum("count")).first()[0]
    ranked = row_index(points, [], ["x", "y"], "before", weight="count")
    cluster_no = col("cluster_no")
    offset = col("before")
    edges = lit([total * i // clusters for i in range(clusters + 1)])
    overlap = least(offset + col("count"), edges[cluster_no + 1]) - greatest(
        offset, edges[cluster_no]
    )
    exploded = ranked.withColumn("cluster_no", explode(lit(list(range(clusters)))))
    return exploded.withColumn("count", overlap).filter(col("count") > 0)


def _compute_centroids(assigned: DataFrame) -> list[Point]:
    """Return the weighted mean of each non-empty cluster, ordered by ``cluster_no``."""
    means = [F.sum(col(axis) * col("count")) / F.sum("count") for axis in "xy"]
    return [
        (x, y)
        for _, x, y in sorted(assigned.groupBy("cluster_no").agg(*means).collect())
    ]


def _nearest_center(centers: list[Point]) -> Column:
    """Return the nearest center: squared ``distance``, ``cluster_no``, ``center_x``, ``center_y``."""
    center_structs = ", ".join(
        f"struct(pow(x - {x!r}D, 2) + pow(y - {y!r}D, 2) AS distance,"
        f" {cluster_no} AS cluster_no, {x!r}D AS center_x, {y!r}D AS center_y)"
        for cluster_no, (x, y) in enumerate(centers)
    )
    return expr(f"array_min(array({center_structs}))")
