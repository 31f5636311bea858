"""Shared vector search utilities: validation, bounded sampling and exact search within cells."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    exists,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from labcohort.llm.batches import map_groups, lengths_to_offsets

MATCH_SCHEMA = "query_id bigint, vec_id bigint, score {}"
SHARD_ROWS = 4096
_CHUNK_ROWS = 256
_BATCH_ROWS = 2048

Vectors = tuple[np.ndarray, np.ndarray]


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with an id and a non-empty, finite vector."""

    def is_invalid(component: Column) -> Column:
        return component.isNull() | ~(F.abs(component.cast("double")) < float("inf"))

    vectors = df.select(col("vec_id").cast("bigint"), "embedding").dropna()
    return vectors.filter((size("embedding") > 0) & ~exists("embedding", is_invalid))


def get_most_common_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the most common vector dimension (the larger on a tie) and its row count."""
    dim_counts = vectors.groupBy(size("embedding").alias("length")).count()
    return tuple(dim_counts.orderBy(desc("count"), desc("length")).first() or (0, 0))


def sample_vectors(vectors: DataFrame, n_rows: int, max_samples: int) -> Vectors:
    """Deterministically sample a table of ``n_rows`` rows, pre-filtering to limit data transfer."""
    sample_key = pmod(xxhash64("vec_id"), lit(1 << 53)) / (1 << 53)
    pool = vectors.filter(sample_key <= (2 * max_samples + 100) / n_rows)
    sample = (
        (vectors if pool.isEmpty() else pool)
        .orderBy(sample_key, "embedding")
        .limit(max_samples)
    )
    return as_numpy(
        sample.select("vec_id", "embedding").toArrow().combine_chunks().to_batches()[0]
    )


def as_numpy(batch: pa.RecordBatch) -> Vectors:
    """Convert a non-empty batch to an id array and an int64 or float64 embedding matrix."""
    values = batch["embedding"].flatten().to_numpy()
    upcast = values.astype(np.int64 if values.dtype.kind == "i" else np.float64)
    return batch["vec_id"].to_numpy(), upcast.reshape(len(batch), -1)


def l2_norms(matrix: np.ndarray) -> np.ndarray:
    """Compute row-wise L2 norms, summing in a fixed order so equal vectors get equal norms."""
    return np.sqrt(np.square(matrix, dtype=np.float64).cumsum(axis=1)[:, -1])


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit norm, leaving zero vectors unchanged."""
    norms = l2_norms(matrix)
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def add_vector_columns(
    vectors: DataFrame,
    func: Callable[[np.ndarray, np.ndarray], Sequence],
    columns_ddl: str,
) -> DataFrame:
    """Add the columns in ``columns_ddl`` by applying ``func`` to batches of ids and vectors."""
    vectors = vectors.select("vec_id", "embedding")
    schema = StructType([*vectors.schema, *StructType.fromDDL(columns_ddl)])
    names = schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                chunk = batch.slice(start, _BATCH_ROWS)
                yield pa.record_batch(
                    [*chunk.columns, *func(*as_numpy(chunk))], names=names
                )

    return vectors.mapInArrow(process_batches, schema)


def mask_to_cell_lists(mask: np.ndarray) -> pa.ListArray:
    """Return the indices of the true columns for each row of a boolean matrix."""
    cells = np.nonzero(mask)[1].astype(np.int32)
    return pa.ListArray.from_arrays(lengths_to_offsets(mask.sum(axis=1)), cells)


def search_cells(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    cosine: bool,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Rank each query's top ``k`` data rows among those that share a cell with it.

    Both inputs must be staged tables with a ``cells`` column, and a pair may share at most one
    cell. To handle skew, each cell is split into tiles of up to about ``shard_rows`` rows per side.
    """
    score_type = "double" if cosine else get_score_type(data)
    cell_rows = (
        queries.withColumn("is_query", lit(True))
        .unionByName(data.withColumn("is_query", lit(False)))
        .select("vec_id", "embedding", "is_query", explode("cells").alias("cell"))
    )
    is_query = col("is_query")
    # Safe to broadcast: one row per cell, and the cell count is bounded by the fitted sample size.
    shard_counts = cell_rows.groupBy("cell").agg(
        ceil(count_if(is_query) / shard_rows).alias("query_shards"),
        ceil(count_if(~is_query) / shard_rows).alias("data_shards"),
    )

    def assign_shards(is_sharded: Column, count_col: str) -> Column:
        shard = array(pmod(F.hash("vec_id"), col(count_col)))
        return explode(
            when(is_sharded, shard).otherwise(sequence(lit(0), col(count_col) - 1))
        )

    tile_keys = ("cell", "query_shard", "data_shard")
    tiles = (
        cell_rows.join(
            broadcast(shard_counts.filter("query_shards > 0 AND data_shards > 0")),
            "cell",
        )
        .withColumn("query_shard", assign_shards(is_query, "query_shards"))
        .withColumn("data_shard", assign_shards(~is_query, "data_shards"))
        .select(*tile_keys, "is_query", "vec_id", "embedding")
    )
    search_fn = partial(
        _search_tile,
        k,
        cosine,
        np.dtype("int64" if score_type == "bigint" else score_type),
    )
    return rank_matches(
        map_groups(tiles, tile_keys, search_fn, MATCH_SCHEMA.format(score_type)), k
    )


def get_score_type(vectors: DataFrame) -> str:
    """Return the Spark SQL type of the vectors' inner products."""
    element_type = vectors.schema["embedding"].dataType.elementType.simpleString()
    return "bigint" if element_type.endswith("int") else "double"


def rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Keep each query's ``k`` highest scores, breaking ties by the smaller id."""
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = matches.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", *matches.columns[1:])


def create_empty_matches(spark: SparkSession, score: str) -> DataFrame:
    """Return an empty result for a search with no queries or no data."""
    return rank_matches(spark.createDataFrame([], MATCH_SCHEMA.format(score)), 1)


def _search_tile(
    k: int, cosine: bool, score: np.dtype, tile: pa.RecordBatch
) -> list[np.ndarray]:
    is_query = tile["is_query"].to_numpy(zero_copy_only=False)
    if is_query.all() or not is_query.any():
        return [np.empty(0, dtype) for dtype in (np.int64, np.int64, score)]
    ids, matrix = as_numpy(tile)
    return top_k(
        (ids[is_query], matrix[is_query]),
        (ids[~is_query], matrix[~is_query]),
        k,
        cosine,
    )


def top_k(queries: Vectors, data: Vectors, k: int, cosine: bool) -> list[np.ndarray]:
    """Return query ids, data ids and scores of each query's top ``k``, excluding self-matches.

    Rounding error in a matrix product varies by position, so it is only used to select candidates
    within a tolerance. Final scores are then recomputed pair by pair.
    """
    (query_ids, query_matrix), (data_ids, data_matrix) = queries, data
    query_norms = l2_norms(query_matrix)
    data_norms = l2_norms(data_matrix)
    scaled_data = (
        l2_normalize(data_matrix) if cosine else data_matrix / (data_norms.max() or 1)
    ).T
    results = []
    for start in range(0, len(query_ids), _CHUNK_ROWS):
        chunk = slice(start, start + _CHUNK_ROWS)
        not_self = query_ids[chunk, None] != data_ids
        approx_scores = np.where(
            not_self, l2_normalize(query_matrix[chunk]) @ scaled_data, -np.inf
        )
        kth_score = np.partition(approx_scores, -min(k, len(data_ids)))[
            :, -min(k, len(data_ids)), None
        ]
        query_idx, data_idx = np.nonzero(
            not_self & (approx_scores >= kth_score - 1e-11)
        )
        query_idx += start
        scores = _inner_products(
            query_matrix,
            data_matrix,
            query_idx,
            data_idx,
            query_norms.max() * data_norms.max(),
        )
        if cosine:
            scores = scores / (query_norms[query_idx] * data_norms[data_idx])
        order = np.lexsort([data_ids[data_idx], -scores, query_idx])
        top_idx = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        results.append(
            (
                query_ids[query_idx[top_idx]],
                data_ids[data_idx[top_idx]],
                scores[top_idx],
            )
        )
    return [np.concatenate(column) for column in zip(*results)]


def _inner_products(
    left: np.ndarray,
    right: np.ndarray,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    bound: float,
) -> np.ndarray:
    """Sum inner products in component order. Raise ``OverflowError`` on int64 overflow."""
    result_dtype = np.result_type(left, right)
    acc_dtype = object if result_dtype == np.int64 and bound >= 2**62 else result_dtype
    total = np.zeros(len(left_idx), acc_dtype)
    for left_col, right_col in zip(left.T, right.T):
        total += left_col[left_idx].astype(acc_dtype, copy=False) * right_col[right_idx]
    return total.astype(result_dtype)
