"""Test cover tree search against brute-force scoring of all pairs."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsloom.llm.cover_tree import SCORE_SENTINEL, CoverTree, DualTreeSearch
from newsloom.llm.search import quantize, find_top_inner_products
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import with_clashing_columns

MAGNITUDES = st.sampled_from([1, 3, 300, 10**9])


def brute_force_top_k(queries, data, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def run_search(vectors, n_queries, k, leaf_size):
    ids = np.arange(len(vectors))
    query_tree = CoverTree(ids[:n_queries], vectors[:n_queries], leaf_size)
    search = DualTreeSearch(
        query_tree, CoverTree(ids, vectors, leaf_size), k, skip_own_id=True
    )
    valid_indices = np.argwhere(search.scores != SCORE_SENTINEL)
    actual = [
        (query, rank + 1, search.ids[query, rank], search.scores[query, rank])
        for query, rank in valid_indices
    ]
    rows = list(enumerate(vectors.tolist()))
    assert actual == list(brute_force_top_k(rows[:n_queries], rows, k))
    return search


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.integers(1, 120),
    st.integers(0, 5),
    MAGNITUDES,
    st.integers(1, 9),
    st.integers(0, 99),
)
def test_block_search_matches_brute_force(
    n_vectors, n_dims, max_magnitude, leaf_size, seed
):
    vectors = np.random.default_rng(seed).integers(
        -max_magnitude, max_magnitude + 1, (n_vectors, n_dims)
    )
    run_search(vectors, (n_vectors + 2) // 3, 4, leaf_size)


def generate_clustered_vectors(n_vectors):
    rng = np.random.default_rng(0)
    centroids = rng.choice([-100, 100], (40, 32))
    return centroids[rng.integers(40, size=n_vectors)] + rng.integers(
        -3, 4, (n_vectors, 32)
    )


def test_prunes_most_pairs_of_clustered_vectors():
    assert (
        run_search(generate_clustered_vectors(2_000), 300, 5, leaf_size=4).n_scored
        < 0.05 * 300 * 2_000
    )


def test_children_partition_parent_and_points_lie_within_radius():
    tree = CoverTree(np.arange(2_000), generate_clustered_vectors(2_000), leaf_size=16)
    stack = [tree.root]
    while stack:
        node = stack.pop()
        stack += node.children
        assert (
            np.linalg.norm(
                tree.points[node.rows] - tree.points[node.centre], axis=1
            ).max()
            <= node.radius
        )
        child_rows = sorted(row for child in node.children for row in child.rows)
        assert (
            child_rows == sorted(node.rows) if node.children else len(node.rows) <= 16
        )


def create_embeddings_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    )


def test_quantize_drops_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [None, 1.0],
        [float("nan")],
        [float("inf"), 0.0],
        [-float("inf")],
        [3e38],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0]),
        (10, []),
        (11, [0.5, -0.001, 1e6]),
    ]
    assert_rows(
        quantize(create_embeddings_df(spark, rows)),
        [(10, []), (11, [128, -1, 256_000_000])],
    )


def test_merged_block_results_match_brute_force(spark):
    vectors = np.random.default_rng(1).integers(-2, 3, (400, 4)) / 4
    vectors[::3] = vectors[0]
    rows = [
        *enumerate(vectors.tolist(), -100),
        (500, []),
        (510, [1.0]),
        (511, [1.0] * 5_000),
        (511, [1.0] * 5_000),
    ]
    vectors_df = quantize(create_embeddings_df(spark, rows))
    result_df = find_top_inner_products(
        vectors_df.where("vec_id % 10 = 0"), vectors_df, k=5, block_rows=30, leaf_size=4
    )
    quantized_rows = collect_rows(vectors_df)
    assert_rows(
        result_df,
        brute_force_top_k(
            [row for row in quantized_rows if row[0] % 10 == 0], quantized_rows, 5
        ),
    )


@pytest.mark.parametrize(("n_rows", "n_found"), [(0, 0), (1, 0), (3, 6)])
def test_fewer_than_k_candidates(spark, n_rows, n_found):
    vectors_df = quantize(
        create_embeddings_df(spark, [(n, [1.0]) for n in range(n_rows)])
    )
    assert find_top_inner_products(vectors_df, vectors_df, k=5).count() == n_found
