"""Tests for graph-based nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from starmill.llm import queries
from starmill.llm.neighbours import build_index, search_index
from starmill.llm.pruned_graph import NO_EDGE, build_graph, prune
from tests.llm.corpora import read_table_rows
from tests.support import get_executed_plan, create_df, rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>, score string, shard string"


def brute_force_knn(data, query_id, query_vector, k=10):
    candidates = [
        (n, vector)
        for n, vector in data
        if n != query_id and len(vector) == len(query_vector)
    ]
    ranked = sorted({(math.dist(query_vector, vector), n) for n, vector in candidates})[
        :k
    ]
    return [
        (query_id, rank, n, score) for rank, (score, n) in enumerate(ranked, start=1)
    ]


def test_pruning_prefers_diverse_directions_over_closer_redundant_neighbours():
    vectors = np.array([[0, 0], [1, 0], [1.1, 0], [0, 5], [20, 0]], float)
    node = np.array([0])
    candidates = np.array([[4, 3, 2, 1, NO_EDGE]])
    assert prune(vectors, node, candidates, 3, alpha=1.0).tolist() == [[1, 3, NO_EDGE]]
    assert prune(vectors, node, candidates, 3, alpha=1.2).tolist() == [[1, 3, 4]]


def test_search_on_clustered_vectors_has_high_recall_and_expands_few_nodes():
    rng = np.random.default_rng(0)
    points = 10 * rng.normal(size=(30, 16))[rng.integers(30, size=3_100)]
    points += rng.normal(size=points.shape)
    vectors = points[:3_000]
    query_vectors = points[3_000:]
    beams, expanded_nodes = build_graph(vectors, degree=16, width=32, alpha=1.2).search(
        query_vectors, 32
    )
    ground_truth = np.argsort(((vectors - query_vectors[:, None]) ** 2).sum(axis=2))[
        :, :10
    ]
    assert (
        np.mean(
            [np.isin(nearest, beam[:10]) for nearest, beam in zip(ground_truth, beams)]
        )
        >= 0.95
    )
    assert expanded_nodes.shape[1] < 100


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    valid = [
        (n, [1.0, 1.0] if n % 3 == 0 else [n % 5, n // 5 + 1.0]) for n in range(60)
    ]
    valid += [
        (7, [2.0, 2.0]),
        (70, [1.0, 2.0, 3.0]),
        (71, [1.0, 2.0, 5.0]),
        (72, [4.0]),
    ]
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]
    vectors = create_df(
        spark,
        VECTOR_SCHEMA,
        [*valid, *enumerate(invalid, start=80), (None, [1.0, 1.0])],
    )
    actual = rows(
        search_index(build_index(vectors, shard_size=16), vectors, block_size=20)
    )
    expected = sorted(
        {row for n, vector in valid for row in brute_force_knn(valid, n, vector)}
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-14
    )


def test_id_with_multiple_vectors_is_ranked_once_by_minimum_distance(spark):
    data = [(1, [n, 1.0]) for n in range(1, 9)] + [(2, [20.0, 1.0]), (3, [30.0, 1.0])]
    query_vectors = create_df(
        spark, VECTOR_SCHEMA, [(9, [0.0, 1.0]), (9, [33.0, 1.0]), (1, [0.0, 1.0])]
    )
    neighbours = search_index(
        build_index(create_df(spark, VECTOR_SCHEMA, data)), query_vectors, k=3
    )
    assert (
        "Partial"
        in get_executed_plan(neighbours).partition(
            "Exchange hashpartitioning(query_id"
        )[2]
    )
    assert rows(neighbours) == [
        (1, 1, 2, 20.0),
        (1, 2, 3, 30.0),
        (9, 1, 1, 1.0),
        (9, 2, 3, 3.0),
        (9, 3, 2, 13.0),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = create_df(spark, VECTOR_SCHEMA, [])
    assert rows(search_index(build_index(empty_df), empty_df)) == []


def test_graph_neighbours_query_recall(spark, medium_dir):
    data = read_table_rows(medium_dir, "embeddings", "vec_id", "embedding")
    exact_neighbours = (
        row
        for n, vector in data
        if n % 100 == 0
        for row in brute_force_knn(data, n, vector)
    )
    ground_truth = {
        (query_id, vec_id): score for query_id, _, vec_id, score in exact_neighbours
    }
    actual = rows(queries.graph_neighbours(spark, medium_dir))
    hits = [
        (score, ground_truth[q, n])
        for q, _, n, score in actual
        if (q, n) in ground_truth
    ]
    assert len(actual) == len(ground_truth) and len(hits) >= 0.95 * len(ground_truth)
    assert all(math.isclose(*pair, rel_tol=1e-14) for pair in hits)
