from collections import defaultdict
from math import inf, nan

import numpy as np
import pytest

from tests.llm.corpus import fetch_sql_rows, with_conflicting_columns
from tests.samples import table
from topicferry.llm import runs, runs_sql
from topicferry.llm.neighbours import PrefixForest, find_nearest_neighbours

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def generate_clustered_vectors(count, seed=7):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(count // 40, 24))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return np.repeat(centroids, 40, axis=0) + rng.normal(scale=0.03, size=(count, 24))


def collect_ranked_neighbours(neighbours_df):
    neighbours_by_query = defaultdict(list)
    for row in sorted(neighbours_df.collect()):
        assert row.rank == len(neighbours_by_query[row.query_id]) + 1
        neighbours_by_query[row.query_id].append((row.vec_id, row.score))
    return neighbours_by_query


def test_candidates_have_longest_common_prefix_in_any_tree():
    matrix = generate_clustered_vectors(400)
    forest = PrefixForest(matrix, trees=5, seed=0)
    queries = matrix[::50] + 0.1
    for query_keys, candidates in zip(
        forest._query_keys(queries).tolist(), forest.candidates(queries, 90)
    ):
        heights = [
            [
                (row_key ^ query_key).bit_length()
                for row_key, query_key in zip(row, query_keys)
            ]
            for row in forest._row_keys.tolist()
        ]
        cutoff_height = sorted(height for row in heights for height in row)[89]
        assert candidates.tolist() == [
            i for i, row in enumerate(heights) if min(row) <= cutoff_height
        ]


def test_efforts_to_find_returns_minimum_search_effort():
    matrix = generate_clustered_vectors(400)
    forest = PrefixForest(matrix, trees=5, seed=0)
    query = matrix[:1]
    rows = np.arange(0, 400, 13)
    for row, effort in zip(rows, forest.efforts_to_find(query[0], rows)):
        assert row in next(forest.candidates(query, effort))
        assert effort == 1 or row not in next(forest.candidates(query, effort - 1))


def test_clustered_vectors_need_few_candidates():
    matrix = generate_clustered_vectors(8000)
    forest = PrefixForest(matrix, trees=32, seed=0)
    all_indices = np.arange(8000)
    efforts = [
        forest.efforts_to_find(query, forest.nearest_among(all_indices, query, 10)[0])
        for query in matrix[::125]
    ]
    candidate_counts = list(
        map(len, forest.candidates(matrix[1::100], np.quantile(efforts, 0.95), 10))
    )
    assert min(candidate_counts) >= 10 and np.mean(candidate_counts) < 400


def test_recall_across_shards_and_blocks_with_varying_norms(spark, many_tasks):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(4000, 16)) * rng.uniform(0.2, 3, size=(4000, 1))
    vectors = table(spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    options = {"shard_size": 1500, "block_size": 60, "trees": 16}

    neighbours = collect_ranked_neighbours(
        find_nearest_neighbours(
            vectors, vectors.filter("vec_id % 40 = 0"), 5, **options
        )
    )

    hits = 0
    for query_id in range(0, 4000, 40):
        scores = matrix @ matrix[query_id]
        scores[query_id] = -inf
        ids, actual_scores = zip(*neighbours[query_id])
        assert list(actual_scores) == pytest.approx(
            sorted(scores[list(ids)], reverse=True), rel=1e-12
        )
        hits += len(set(ids) & set(np.argsort(-scores)[:5]))
    assert hits / 500 >= 0.9


def test_ties_are_broken_by_id(spark):
    rows = [
        (n, [0.1, 0.2, 0.7] if n % 3 == 0 else [-1.0, n / 999, 0.0]) for n in range(900)
    ]
    vectors = table(spark, rows, VECTORS_SCHEMA)
    neighbours = collect_ranked_neighbours(
        find_nearest_neighbours(
            vectors, vectors.filter("vec_id = 6"), 4, shard_size=200
        )
    )
    assert [vec_id for vec_id, _ in neighbours[6]] == [0, 3, 9, 12]


def test_handles_edge_cases_and_empty_input(spark):
    invalid_embeddings = [None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [1.0, -inf]]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [0.5, 0.5]),
        (3, [-1e-200, 0.0]),
    ]
    rows += [
        (None, [9.0, 9.0]),
        (4, [1.0, 1.0, 1.0]),
        *enumerate(invalid_embeddings, 10),
    ]
    vectors = with_conflicting_columns(table(spark, rows, VECTORS_SCHEMA))

    assert collect_ranked_neighbours(find_nearest_neighbours(vectors, vectors)) == {
        1: [(2, 2.0), (3, -1e-200)],
        2: [(1, 2.0), (3, -2e-200)],
        3: [(1, -1e-200), (2, -2e-200)],
    }
    assert find_nearest_neighbours(vectors, vectors.limit(0)).collect() == []
    assert find_nearest_neighbours(vectors.limit(0), vectors).collect() == []


def test_nearest_embeddings_recall_against_exact_search(spark, data_dir):
    exact_scores = {
        row[:2]: row[2]
        for row in fetch_sql_rows(data_dir, runs_sql.EXACT_NEAREST_EMBEDDINGS)
    }
    neighbours = runs.nearest_embeddings(spark, data_dir).collect()
    hits = [row for row in neighbours if (row.query_id, row.vec_id) in exact_scores]
    assert len(neighbours) == len(exact_scores) and len(hits) >= 0.9 * len(exact_scores)
    assert all(
        row.score == pytest.approx(exact_scores[row.query_id, row.vec_id])
        for row in hits
    )
