"""Tests for exact and approximate vector search, checked against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from labcohort.llm.learned_index import (
    LearnedIndex,
    approximate_neighbours,
    partition_graph,
    build_knn_graph,
)
from labcohort.llm.vectors import top_k, l2_normalize
from labcohort.llm.voronoi_join import assign_groups, exact_top_k
from tests.llm.support import make_embeddings, brute_force_top_k
from tests.support.compare import assert_same_rows, collect_sorted_rows

INVALID_VECTORS = [
    None,
    [],
    [1.0, None],
    [math.nan, 1.0],
    [1.0, -math.inf],
    [1.0, 2.0, 3.0],
]


def inner_product(first, second):
    return np.dot(first, second).item()


def cosine(first, second):
    return inner_product(first, second) / (math.hypot(*first) * math.hypot(*second))


def generate_clustered_vectors(n_rows, spread, dim=16):
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(12, dim))
    return centroids[rng.integers(12, size=n_rows)] + spread * rng.normal(
        size=(n_rows, dim)
    )


def compute_recall(actual, expected):
    retrieved_pairs = {(row[0], row[2]) for row in actual}
    return np.mean([(row[0], row[2]) in retrieved_pairs for row in expected])


@pytest.mark.parametrize("spread", [0.05, 3.0])
def test_exact_search_matches_brute_force(spark, spread):
    vectors = np.floor(20 * generate_clustered_vectors(900, spread)).astype(int)
    vectors[::3], vectors[10], vectors[20] = vectors[0], 0, 3 * vectors[20]
    data_df = make_embeddings(spark, vectors, "bigint")
    result_df = exact_top_k(
        data_df.filter("vec_id % 10 = 0"), data_df, 7, group_queries=8, shard_rows=100
    )
    rows = list(enumerate(vectors))
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        rows[::10], rows, 7, inner_product
    )


def test_group_assignment_limits_replication_without_losing_neighbours(spark):
    vectors = np.floor(
        1024 * l2_normalize(generate_clustered_vectors(1200, 0.05))
    ).astype(int)
    data_df = make_embeddings(spark, vectors, "bigint")
    queries_df, candidates_df = assign_groups(
        data_df.filter("vec_id % 5 = 0"), data_df, 3, 32, group_queries=10
    )
    group_by_query = {row.vec_id: row.cells[0] for row in queries_df.collect()}
    assignments = {
        (row.vec_id, cell) for row in candidates_df.collect() for cell in row.cells
    }
    assert len(assignments) < 0.25 * len(vectors) * len(set(group_by_query.values()))
    rows = list(enumerate(vectors))
    expected = brute_force_top_k(rows[::5], rows, 3, inner_product)
    assert all(
        (vec_id, group_by_query[query_id]) in assignments
        for query_id, _, vec_id, _ in expected
    )


def test_integer_scores_are_exact_beyond_double_precision():
    query = np.array([0]), np.array([[2**31, 1]])
    data = np.array([1, 2, 3]), np.array([[2**31, 0], [2**31, 1], [-(2**62), 0]])
    assert top_k(query, data, 1, cosine=False)[2].tolist() == [2**62 + 1]
    with pytest.raises(OverflowError):
        top_k(query, data, 3, cosine=False)


@pytest.mark.parametrize(
    "search, score", [(exact_top_k, inner_product), (approximate_neighbours, cosine)]
)
def test_handles_invalid_rows_ties_and_fewer_than_k_candidates(spark, search, score):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [0.0, 2.0]),
        (2, [0.0, 2.0]),
        (3, [-1.0, 1.0]),
        (3, [-1.0, 1.0]),
    ]
    zero_row = (4, [0.0, 0.0])
    ids, vectors = zip(
        *valid_rows, zero_row, (None, [1.0, 1.0]), *enumerate(INVALID_VECTORS, 10)
    )
    data_df = make_embeddings(spark, vectors, ids=ids)
    eligible_rows = [*valid_rows, zero_row] if search is exact_top_k else valid_rows
    expected = brute_force_top_k(dict(eligible_rows).items(), eligible_rows, 10, score)
    assert_same_rows(search(data_df, data_df, 10).collect(), expected)


@pytest.mark.parametrize("search", [exact_top_k, approximate_neighbours])
def test_empty_input_or_only_self_match_returns_no_rows(spark, search):
    empty_df = make_embeddings(spark, [])
    single_row_df = make_embeddings(spark, [[1.0, 2.0]])
    for queries_df, data_df in [
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        result_df = search(queries_df, data_df)
        assert (
            result_df.columns == ["query_id", "rank", "vec_id", "score"]
            and result_df.count() == 0
        )


def test_approximate_search_meets_target_recall_on_unclustered_data(spark):
    vectors = np.random.default_rng(6).normal(size=(2000, 32))
    data_df = make_embeddings(spark, vectors)
    queries_df = data_df.filter(col("vec_id") % 10 == 0)
    actual = collect_sorted_rows(
        approximate_neighbours(queries_df, data_df, sample_rows=1000, trial_queries=64)
    )
    rows = list(enumerate(vectors))
    assert (
        len(actual) == 1000
        and compute_recall(actual, brute_force_top_k(rows[::10], rows, 5, cosine))
        >= 0.9
    )
    exact_scores = [
        cosine(vectors[query_id], vectors[vec_id]) for query_id, _, vec_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(exact_scores, abs=1e-14)


def test_index_contains_all_rows_and_needs_few_probes_on_clustered_data(spark):
    vectors = generate_clustered_vectors(2400, 0.3)
    data_df = make_embeddings(spark, vectors)
    index = LearnedIndex.build(data_df, sample_rows=1200)
    assert (
        len(index.sizes) == 24 and index.sizes.sum() == 2400 and index.sizes.max() < 300
    )
    actual = collect_sorted_rows(
        index.search(data_df.filter("vec_id % 50 = 0"), 5, probes=4)
    )
    rows = list(enumerate(vectors))
    assert compute_recall(actual, brute_force_top_k(rows[::50], rows, 5, cosine)) >= 0.9


def test_graph_partitions_are_balanced_with_low_edge_cut():
    graph = build_knn_graph(
        l2_normalize(np.random.default_rng(7).normal(size=(1400, 3)))
    )
    partition_ids = partition_graph(graph, 7)
    assert np.bincount(partition_ids).tolist() == [200] * 7
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.75
