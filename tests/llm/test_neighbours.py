"""Test the approximate nearest neighbour index against brute-force search."""

from collections import defaultdict

import numpy as np
import pytest

from tests.llm.support import read_recorded_table, with_conflicting_columns
from tests.support import assert_rows
from tierlake.llm import queries
from tierlake.llm.centroids import (
    CentroidGraph,
    squared_distances,
    smallest_k_indices,
    l2_normalize,
)
from tierlake.llm.neighbours import build_index, nearest_neighbours
from tierlake.sources.literals import create_literal_df


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, list(rows), "vec_id long, embedding array<float>")
    )


def generate_clustered_vectors(n_rows, seed=0):
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(60, 16))[rng.integers(60, size=n_rows)] + rng.normal(
        0, 0.3, (n_rows, 16)
    )
    return (points * rng.uniform(0.5, 2, (n_rows, 1))).astype(np.float32)


def compute_recall_at_k(result, matrix, k):
    matrix = matrix.astype(float)
    matches_by_query = defaultdict(list)
    for query_id, rank, match_id, score in sorted(result.collect()):
        assert rank == len(matches_by_query[query_id]) + 1
        assert score == np.cumsum(matrix[query_id] * matrix[match_id])[-1]
        matches_by_query[query_id].append((-score, match_id))
    recalls = []
    for query_id, matches in matches_by_query.items():
        scores = np.cumsum(matrix * matrix[query_id], axis=1)[:, -1]
        exact_top_k = [n for n in np.argsort(-scores, kind="stable") if n != query_id][
            :k
        ]
        assert matches == sorted(matches) and len(matches) == k
        recalls.append(
            len({match_id for _, match_id in matches} & set(exact_top_k)) / k
        )
    assert len(recalls) == len(matrix) // 20
    return np.mean(recalls)


def test_query_recall_on_recorded_embeddings(spark, medium_dir):
    rows = sorted(read_recorded_table(medium_dir, "embeddings", "vec_id", "embedding"))
    matrix = np.array([vector for _, vector in rows])
    assert (
        compute_recall_at_k(queries.vector_neighbours(spark, medium_dir), matrix, 20)
        >= 0.9
    )


def test_inverted_lists_are_balanced_and_pruned_for_unnormalized_vectors(spark):
    matrix = generate_clustered_vectors(8000)
    vectors_df = embeddings(spark, enumerate(matrix.tolist()))
    query_df = vectors_df.filter("vec_id % 20 = 0")
    index = build_index(vectors_df, list_rows=50, sample_rows=4000)
    assert index.own_rows.sum() == len(matrix) < index.all_rows.sum()
    assert index.own_rows.max() < 3 * index.own_rows.mean()
    pruning = index.tune(query_df, 10, recall=0.97, sample_queries=100)
    result = index.search(query_df, 10, pruning, block=40)
    recall = compute_recall_at_k(result, matrix, 10)
    assert recall >= 0.9 and pruning.beam < len(index.own_rows)
    assert index.recall(result, query_df, 10, sample_queries=400) == pytest.approx(
        recall
    )


def test_handles_heavily_duplicated_vector(spark):
    matrix = generate_clustered_vectors(3000)
    matrix[::3] = 3 * matrix[0]
    vectors_df = embeddings(spark, enumerate(matrix.tolist()))
    result = nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 20 = 0"), k=5)
    assert compute_recall_at_k(result, matrix, 5) >= 0.9
    assert_rows(
        result.filter("query_id = 0").select("rank", "vec_id"),
        enumerate([3, 6, 9, 12, 15], 1),
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0] * 3,
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 0.0]),
        (3, [0.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = embeddings(spark, [*rows, *enumerate(invalid_vectors, 10)])
    expected = [
        (1, 1, 3, 0),
        (1, 2, 2, -2),
        (2, 1, 3, 0),
        (2, 2, 1, -2),
        (3, 1, 1, 0),
        (3, 2, 2, 0),
    ]
    assert_rows(nearest_neighbours(vectors_df, vectors_df), expected)


@pytest.mark.parametrize(
    ("rows", "asking"), [([], "true"), ([(1, [1.0])], "true"), ([(1, [1.0])], "false")]
)
def test_returns_no_rows_without_candidates_or_queries(spark, rows, asking):
    vectors_df = embeddings(spark, rows)
    assert_rows(nearest_neighbours(vectors_df, vectors_df.filter(asking)), [])


def test_graph_search_finds_nearest_centroids():
    centroids, points = np.split(
        l2_normalize(generate_clustered_vectors(2100).astype(float)), [2000]
    )
    approx_ids, _ = CentroidGraph.over(centroids).search(points, 32)
    exact_ids = smallest_k_indices(squared_distances(points, centroids), 10)
    recalls = [
        np.isin(exact, approx).mean()
        for exact, approx in zip(exact_ids, approx_ids, strict=True)
    ]
    assert np.mean(recalls) > 0.97
