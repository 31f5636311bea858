"""Approximate nearest neighbour search by cosine similarity, using learned partitions.

The k-NN graph of a sample is split into balanced partitions with a small edge cut. A softmax
classifier is trained to predict which partitions contain a vector's neighbours. Each row is indexed
in its most probable partition, and each query runs an exact search over its top few partitions. See
Dong, Indyk, Razenshteyn and Wagner, "Learning Space Partitions for Nearest Neighbor Search" (2020).
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, exists, size

from labcohort.llm.vectors import (
    MATCH_SCHEMA,
    Vectors,
    add_vector_columns,
    as_numpy,
    mask_to_cell_lists,
    get_most_common_dimension,
    create_empty_matches,
    rank_matches,
    sample_vectors,
    search_cells,
    top_k,
    l2_normalize,
    filter_valid_vectors,
)
from labcohort.storage.scratch import stage

_log = logging.getLogger(__name__)

_GRAPH_DEGREE = 10
_SAMPLE_ROWS_PER_PARTITION = 16
_SMOOTHING_STEPS = 30
_REFINING_STEPS = 10
_TRAINING_STEPS = 400
_TRAINING_BATCH_SIZE = 512


def approximate_neighbours(
    queries: DataFrame,
    data: DataFrame,
    k: int = 5,
    *,
    target_recall: float = 0.95,
    sample_rows: int = 10_000,
    trial_queries: int = 256,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The output columns are
    ``query_id``, ``rank``, ``vec_id`` and ``score``. Partitions are fitted on at most
    ``sample_rows`` rows, and all rows are indexed. Up to ``trial_queries`` queries are also run by
    brute force to calibrate the number of probes needed to reach ``target_recall``.

    The score is the double-precision cosine similarity of the original vectors, with ties broken by
    the smaller id. A query never matches its own id, and returns all candidates if there are fewer
    than ``k``. Rows are skipped if the id is null, or if the vector is null, is zero, has a null or
    non-finite component, or differs from the most common dimension in ``data``. Duplicate data rows
    are separate candidates; queries with the same id are ranked together. Empty input produces an
    empty result.
    """
    index = LearnedIndex.build(data, sample_rows)
    queries = None if index is None else stage(index.comparable(queries).distinct())
    if queries is None or not (n_queries := queries.count()):
        return create_empty_matches(data.sparkSession, "double")
    recall = index.recall_by_probes(
        sample_vectors(queries, n_queries, trial_queries), k
    )
    probes = 1 + int(np.searchsorted(recall[:-1], target_recall))
    _log.info(
        "%d of %d partitions give a recall of %.3f",
        probes,
        len(recall),
        recall[probes - 1],
    )
    return index.search(queries, k, probes)


@dataclass(frozen=True)
class Router:
    """A linear softmax classifier that maps L2-normalized vectors to partitions."""

    weights: np.ndarray
    bias: np.ndarray

    def logits(self, matrix: np.ndarray) -> np.ndarray:
        """Return the unnormalized log probability of each partition for each vector."""
        return l2_normalize(matrix) @ self.weights + self.bias

    def preferences(self, matrix: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, sorted by descending probability."""
        return np.argsort(-self.logits(matrix), axis=1, kind="stable")


@dataclass(frozen=True)
class LearnedIndex:
    """A trained router, the indexed rows with their partition id (``part``), and partition sizes."""

    router: Router
    rows: DataFrame
    sizes: np.ndarray

    @classmethod
    def build(cls, data: DataFrame, sample_rows: int = 10_000) -> "LearnedIndex | None":
        """Fit the router on a sample and index all valid rows. Return None if there are none."""
        data = _filter_nonzero_vectors(data)
        dimension, n_rows = get_most_common_dimension(data)
        if not n_rows:
            return None
        data = data.filter(size("embedding") == dimension)
        points = l2_normalize(sample_vectors(data, n_rows, sample_rows)[1]).astype(
            np.float32
        )
        n_partitions = max(
            1, min(math.isqrt(n_rows) // 2, len(points) // _SAMPLE_ROWS_PER_PARTITION)
        )
        graph = build_knn_graph(points)
        router = _train_router(
            points, partition_graph(graph, n_partitions)[graph], n_partitions
        )

        indexed_df = stage(
            add_vector_columns(
                data, lambda _, x: [router.logits(x).argmax(axis=1)], "part bigint"
            )
        )
        counts = dict(indexed_df.groupBy("part").count().collect())
        return cls(
            router,
            indexed_df,
            np.array([counts.get(partition, 0) for partition in range(n_partitions)]),
        )

    def comparable(self, queries: DataFrame) -> DataFrame:
        """Filter queries to valid, nonzero vectors with the same dimension as the index."""
        return _filter_nonzero_vectors(queries).filter(
            size("embedding") == len(self.router.weights)
        )

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Search each query's top ``probes`` partitions, or more if they contain too few rows."""
        router, sizes = self.router, self.sizes

        def route_queries(_: np.ndarray, matrix: np.ndarray) -> list[pa.Array]:
            probe_order = router.preferences(matrix)
            preceding_rows = sizes[probe_order].cumsum(axis=1) - sizes[probe_order]
            probe_mask = np.empty(probe_order.shape, bool)
            should_probe = (np.arange(len(sizes)) < probes) | (preceding_rows <= k)
            np.put_along_axis(probe_mask, probe_order, should_probe, axis=1)
            return [mask_to_cell_lists(probe_mask)]

        routed_df = stage(
            add_vector_columns(
                self.comparable(queries), route_queries, "cells array<int>"
            )
        )
        indexed_df = self.rows.withColumn("cells", array(col("part").cast("int"))).drop(
            "part"
        )
        return search_cells(routed_df, indexed_df, k, cosine=True)

    def recall_by_probes(self, queries: Vectors, k: int) -> np.ndarray:
        """Return recall@k with 1, 2, ... probes, measured on a small sample of queries."""

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, _ = vectors = as_numpy(batch)
                neighbours = top_k(queries, vectors, k, cosine=True)
                id_order = np.argsort(ids)
                partitions = batch["part"].take(
                    id_order[np.searchsorted(ids, neighbours[1], sorter=id_order)]
                )
                yield pa.record_batch(
                    [*neighbours, partitions], ["query_id", "vec_id", "score", "part"]
                )

        matches_df = self.rows.mapInArrow(
            brute_force_search, f"{MATCH_SCHEMA.format('double')}, part bigint"
        )
        partition_ranks = dict(
            zip(queries[0], np.argsort(self.router.preferences(queries[1]), axis=1))
        )
        probe_ranks = [
            partition_ranks[row.query_id][row.part]
            for row in rank_matches(matches_df, k).collect()
        ]
        cumulative_hits = np.bincount(
            probe_ranks or [0], minlength=len(self.sizes)
        ).cumsum()
        return cumulative_hits / cumulative_hits[-1]


def _filter_nonzero_vectors(df: DataFrame) -> DataFrame:
    return filter_valid_vectors(df).filter(
        exists("embedding", lambda component: component != 0)
    )


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the indices of each unit vector's nearest neighbours, normally including itself."""
    degree = min(_GRAPH_DEGREE + 1, len(points))
    chunks = np.array_split(points, 1 + len(points) // 256)
    neighbours = (
        np.argpartition(chunk @ points.T, -degree)[:, -degree:].copy()
        for chunk in chunks
    )
    return np.concatenate(list(neighbours))


def partition_graph(graph: np.ndarray, n_partitions: int) -> np.ndarray:
    """Assign each node to one of ``n_partitions`` equal-sized partitions by recursive bisection."""
    rng = np.random.default_rng(0)
    directed_edges = np.stack(
        [np.arange(len(graph)).repeat(graph.shape[1]), graph.ravel()]
    )
    directed_edges = directed_edges[:, directed_edges[0] != directed_edges[1]]
    partition_ids = np.zeros(len(graph), int)
    pending = [
        (
            np.arange(len(graph)),
            np.hstack([directed_edges, directed_edges[::-1]]),
            n_partitions,
        )
    ]
    while pending:
        nodes, edges, count = pending.pop()
        if count == 1:
            continue
        half = count // 2
        is_upper = _bisect_graph(edges, len(nodes), len(nodes) * half // count, rng)
        partition_ids[nodes[is_upper]] += half
        for mask, n_subpartitions in ((~is_upper, half), (is_upper, count - half)):
            local_ids = np.cumsum(mask) - 1
            pending.append(
                (
                    nodes[mask],
                    local_ids[edges[:, mask[edges].all(axis=0)]],
                    n_subpartitions,
                )
            )
    return partition_ids


def _bisect_graph(
    edges: np.ndarray, n_nodes: int, n_lower: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a mask of the upper side of a cut that has exactly ``n_lower`` nodes on the lower side.

    Smoothing random values along the edges approximates the graph's Fiedler vector. The resulting
    cut is refined by moving nodes toward their neighbours' side, rebalancing after each step.
    """
    degree = np.maximum(1, np.bincount(edges[0], minlength=n_nodes))

    def smooth(values: np.ndarray) -> np.ndarray:
        values = values / 4 + np.bincount(edges[0], values[edges[1]], n_nodes) / degree
        return (values - values.mean()) / (values.std() or 1)

    def split_by_rank(values: np.ndarray) -> np.ndarray:
        return np.argsort(np.argsort(values, kind="stable")) >= n_lower

    values = rng.standard_normal(n_nodes)
    for _ in range(_SMOOTHING_STEPS):
        values = smooth(values)
    for _ in range(_REFINING_STEPS):
        values = smooth(split_by_rank(values) - 0.5)
    return split_by_rank(values)


def _train_router(
    points: np.ndarray, neighbour_partitions: np.ndarray, n_partitions: int
) -> Router:
    """Fit the router to the partition distribution of each point's neighbours by momentum SGD."""
    rng = np.random.default_rng(0)
    mean = points.mean(axis=0)
    scale = max(1e-3, np.linalg.norm(points - mean) / math.sqrt(len(points)))
    features = np.column_stack(
        [(points - mean) / scale, np.full(len(points), 0.5, np.float32)]
    )
    targets = np.zeros((len(points), n_partitions), np.float32)
    np.add.at(targets, (np.arange(len(points))[:, None], neighbour_partitions), 1)
    targets /= neighbour_partitions.shape[1]

    weights = np.zeros((features.shape[1], n_partitions), np.float32)
    velocity = np.zeros_like(weights)
    for learning_rate in np.linspace(
        n_partitions, 0, _TRAINING_STEPS, dtype=np.float32
    ):
        batch = rng.integers(len(points), size=_TRAINING_BATCH_SIZE)
        logits = features[batch] @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors = exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets[batch]
        velocity = (
            0.9 * velocity
            - learning_rate * (features[batch].T @ errors) / _TRAINING_BATCH_SIZE
        )
        weights += velocity
    return Router(weights[:-1] / scale, weights[-1] / 2 - mean @ weights[:-1] / scale)
