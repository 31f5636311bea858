"""Exact top-k inner product search, implemented as a Voronoi k-nearest-neighbour join.

An extra coordinate maps all data onto a sphere, where the highest inner product corresponds to the
shortest distance. Data and queries are then partitioned into cells by nearest pivot. A summary of
the data cells bounds each query cell's search radius, and a data row is replicated only to the
groups of query cells that it could match. See Lu, Shen, Chen and Ooi, "Efficient Processing of k
Nearest Neighbor Joins using MapReduce" (2012).

Pruning never changes the result. How much work it saves depends on how clustered the vectors are.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    lit,
    map_from_arrays,
    row_number,
    size,
    sqrt,
)

from labcohort.llm.vectors import (
    SHARD_ROWS,
    Vectors,
    add_vector_columns,
    as_numpy,
    mask_to_cell_lists,
    get_most_common_dimension,
    create_empty_matches,
    l2_norms,
    sample_vectors,
    get_score_type,
    search_cells,
    l2_normalize,
    filter_valid_vectors,
)
from labcohort.storage.scratch import stage

_SAMPLE_ROWS_PER_PIVOT = 16
_PIVOT_STEPS = 5
_MAX_DISTANCE = 2.0
# Exceeds the rounding error of any distance on the unit sphere; added to every bound.
_DISTANCE_TOLERANCE = 1e-6


def exact_top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    *,
    max_pivots: int = 256,
    group_queries: int = 256,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables need ``vec_id`` and ``embedding`` columns with matching types. Integer vectors give
    exact 64-bit scores, or fail on overflow. Up to ``max_pivots`` pivots are fitted, using 16
    sample rows each. Neighbouring cells form groups of about ``group_queries`` queries, and a task
    processes ``shard_rows`` rows per side at a time. None of these settings affects the result.

    Ties are broken by the smaller id. A query never matches its own id, and returns all candidates
    if there are fewer than ``k``. Zero vectors are included. Rows are dropped if the id is null, or
    if the vector is null, empty, has a null or non-finite component, or differs from the most
    common data dimension. Duplicate data rows are separate candidates; queries that share an id are
    ranked together. Empty inputs give an empty result, and other columns are ignored.
    """
    grouped = assign_groups(queries, data, k, max_pivots, group_queries)
    if grouped is None:
        return create_empty_matches(data.sparkSession, get_score_type(data))
    return search_cells(*grouped, k, cosine=False, shard_rows=shard_rows)


def assign_groups(
    queries: DataFrame, data: DataFrame, k: int, max_pivots: int, group_queries: int
) -> tuple[DataFrame, DataFrame] | None:
    """Return queries and data with their group ids in ``cells``, or None if either is empty."""
    data = filter_valid_vectors(data)
    dimension, n_rows = get_most_common_dimension(data)
    if not n_rows:
        return None
    data = data.filter(size("embedding") == dimension)
    queries = (
        filter_valid_vectors(queries).filter(size("embedding") == dimension).distinct()
    )
    diagram = _Diagram.fit(data, n_rows, min(max_pivots, math.isqrt(n_rows)))

    assigned = stage(
        _assign_query_cells(
            queries, diagram, _select_cell_representatives(data, diagram, k + 1), k
        )
    )
    aggregations = count("*"), F.max("radius"), F.max(col("radius") + col("distance"))
    cell_stats = sorted(assigned.groupBy("cell").agg(*aggregations).collect())
    if not cell_stats:
        return None
    cells, counts, max_radius, upper_bound = map(np.array, zip(*cell_stats))
    pivot_dists = _pairwise_distances(diagram.pivots, diagram.pivots[cells])
    groups = _group_cells(pivot_dists[cells], counts, group_queries)
    membership = np.equal.outer(groups, np.arange(groups.max() + 1)).astype(np.float32)

    def find_candidate_groups(_: np.ndarray, matrix: np.ndarray) -> list[pa.Array]:
        data_cell, nearest_dist, all_dists = diagram.locate(diagram.lift_data(matrix))
        cell_dists = all_dists[:, cells]
        within_bound = cell_dists <= upper_bound + _DISTANCE_TOLERANCE
        # A query cell lies entirely beyond the hyperplane bisecting its pivot and the row's pivot.
        near_boundary = (
            cell_dists**2 - nearest_dist[:, None] ** 2
            <= 2 * pivot_dists[data_cell] * max_radius + _DISTANCE_TOLERANCE
        )
        return [mask_to_cell_lists((within_bound & near_boundary) @ membership > 0)]

    cell_to_group = map_from_arrays(lit(cells), lit(groups.astype(np.int32)))
    return (
        assigned.select(
            "vec_id", "embedding", array(cell_to_group[col("cell")]).alias("cells")
        ),
        stage(
            add_vector_columns(data, find_candidate_groups, "cells array<int>").filter(
                size("cells") > 0
            )
        ),
    )


@dataclass(frozen=True)
class _Diagram:
    """A Voronoi diagram: the maximum data vector norm and the pivots in unit-sphere coordinates."""

    longest: float
    pivots: np.ndarray | None = None

    @classmethod
    def fit(cls, data: DataFrame, n_rows: int, n_pivots: int) -> "_Diagram":
        squared_norm = aggregate(
            "embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2)
        )
        max_norm = data.agg(sqrt(F.max(squared_norm))).first()[0] or 1.0
        _, sample = sample_vectors(data, n_rows, n_pivots * _SAMPLE_ROWS_PER_PIVOT)
        points = cls(max_norm).lift_data(sample)
        pivots = points[:n_pivots]
        for _ in range(_PIVOT_STEPS):
            nearest = _pairwise_distances(points, pivots).argmin(axis=1)
            pivots = np.stack(
                [points[nearest == cell].mean(axis=0) for cell in np.unique(nearest)]
            )
        return cls(max_norm, pivots)

    def lift_data(self, matrix: np.ndarray) -> np.ndarray:
        scaled = matrix / self.longest
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(0, 1 - l2_norms(scaled) ** 2))]
        )

    def lift_queries(self, matrix: np.ndarray) -> np.ndarray:
        return np.column_stack([l2_normalize(matrix), np.zeros(len(matrix))])

    def locate(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's cell, distance to that cell's pivot, and distances to all pivots."""
        distances = _pairwise_distances(points, self.pivots)
        return distances.argmin(axis=1), distances.min(axis=1), distances


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_dists = left @ (-2 * right.T)
    squared_dists += np.square(left).sum(axis=1, keepdims=True)
    squared_dists += np.square(right).sum(axis=1)
    return np.sqrt(squared_dists.clip(min=0, out=squared_dists), out=squared_dists)


def _select_cell_representatives(
    data: DataFrame, diagram: _Diagram, per_cell: int
) -> Vectors:
    """Summarize the data by collecting the ``per_cell`` rows nearest to each cell's pivot."""
    assigned = add_vector_columns(
        data,
        lambda _, x: diagram.locate(diagram.lift_data(x))[:2],
        "cell bigint, distance double",
    )
    rank = row_number().over(Window.partitionBy("cell").orderBy("distance", "vec_id"))
    nearest = assigned.withColumn("place", rank).filter(col("place") <= per_cell)
    return as_numpy(nearest.toArrow().combine_chunks().to_batches()[0])


def _assign_query_cells(
    queries: DataFrame, diagram: _Diagram, representatives: Vectors, k: int
) -> DataFrame:
    """Add each query's ``cell``, pivot ``distance``, and a ``radius`` bounding its top ``k``."""
    rep_ids = representatives[0]
    rep_points = diagram.lift_data(representatives[1])

    def assign_batch(ids: np.ndarray, matrix: np.ndarray) -> list[np.ndarray]:
        points = diagram.lift_queries(matrix)
        radius = np.full(len(ids), _MAX_DISTANCE)
        if len(rep_ids) >= k:
            distances = _pairwise_distances(points, rep_points)
            distances[ids[:, None] == rep_ids] = _MAX_DISTANCE
            distances.partition(k - 1)
            radius[:] = distances[:, k - 1]
        return [*diagram.locate(points)[:2], radius]

    return add_vector_columns(
        queries, assign_batch, "cell bigint, distance double, radius double"
    )


def _group_cells(
    pivot_dists: np.ndarray, counts: np.ndarray, group_queries: int
) -> np.ndarray:
    """Greedily group neighbouring cells, filling each group to about ``group_queries`` queries."""
    groups = np.full(len(counts), -1)
    while len(unassigned := np.flatnonzero(groups < 0)):
        nearest = unassigned[
            np.argsort(pivot_dists[unassigned[0], unassigned], kind="stable")
        ]
        preceding_queries = counts[nearest].cumsum() - counts[nearest]
        groups[nearest[preceding_queries < max(1, group_queries)]] = groups.max() + 1
    return groups
