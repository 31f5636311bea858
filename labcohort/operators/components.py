"""Connected components of a graph represented as an edge list.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of edges never grows, and the number of
iterations is logarithmic in the length of the longest path.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from labcohort.operators.joins import null_safe_join
from labcohort.storage.scratch import stage


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    Nodes are 64-bit integers. Root nodes are omitted from the result.
    """
    edges = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).cast("bigint").alias("high"),
        least(src_col, dst_col).cast("bigint").alias("low"),
    )
    while True:
        edges = stage(_compress_local_paths(edges.distinct()))
        if _has_converged(edges):
            return edges.toDF("node", "root")
        edges = _small_star(stage(_large_star(edges)))


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = null_safe_join(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = null_safe_join(edges, _min_neighbours(edges, "high"), ["high"])
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), F.max("is_high").alias("is_high")
    )
    return degrees.filter((col("is_high") == 1) & (col("edges") > 1)).isEmpty()


def _compress_local_paths(edges: DataFrame) -> DataFrame:
    """Apply path compression within each Arrow batch to reduce the number of iterations."""

    # Nested so that it is pickled by value and executors do not need to import this package.
    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, endpoints = np.unique(
                [batch["high"], batch["low"]], return_inverse=True
            )
            endpoints = endpoints.reshape(2, -1)
            root = np.arange(len(nodes))
            while np.any(root[endpoints[0]] != root[endpoints[1]]):
                np.minimum.at(
                    root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
                )
                while np.any(root != root[root]):
                    root = root[root]
            non_root = nodes != nodes[root]
            yield pa.record_batch(
                [nodes[non_root], nodes[root][non_root]], names=["high", "low"]
            )

    return edges.mapInArrow(compress_batches, "high bigint, low bigint")
