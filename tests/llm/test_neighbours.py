"""Test the random projection forest and nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest

from offblock.llm.neighbours import SearchConfig, nearest_neighbours
from offblock.llm.projection_forest import Forest
from offblock.llm.queries import similar_embeddings
from tests.llm.corpora import table, add_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def validate_and_compute_recall(rows, matrix, query_ids):
    """Validate each query's scores and ranks, then return recall@5 against exact cosine search."""
    unit_vectors = matrix.astype(float) / np.linalg.norm(
        matrix.astype(float), axis=1, keepdims=True
    )
    hits = 0
    for query_id in query_ids:
        scores = unit_vectors @ unit_vectors[query_id]
        scores[query_id] = -2
        neighbours = sorted(row for row in rows if row.query_id == query_id)
        assert [row.rank for row in neighbours] == [1, 2, 3, 4, 5]
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            [scores[row.vec_id] for row in neighbours]
        )
        true_neighbour_ids = np.argsort(-scores.round(12), kind="stable")[:5]
        hits += len({row.vec_id for row in neighbours} & set(true_neighbour_ids))
    return hits / (5 * len(query_ids))


def test_leaf_traversal_starts_with_query_leaves_and_visits_all_leaves():
    sample = np.random.default_rng(9).normal(size=(300, 6))
    forest = Forest.grow(sample, n_trees=4, leaf_size=8, seed=1)
    visited_leaves = list(forest.leaves_near(sample[0]))
    assert visited_leaves[:4] == list(forest.leaves_of(sample[:1])[0])
    assert sorted(visited_leaves) == list(range(4 * 32))
    assert np.bincount(forest.leaves_of(sample).ravel()).min() >= 8


def test_recall_on_data_larger_than_sample_with_one_third_duplicates(spark):
    rng = np.random.default_rng(10)
    matrix = (rng.normal(size=(6000, 24)) * rng.uniform(0.1, 9, (6000, 1))).astype(
        np.float32
    )
    matrix[::3] = matrix[0]
    vectors_df = table(spark, VECTORS_SCHEMA, enumerate(matrix.tolist()))
    config = SearchConfig(
        16, sample_rows=2000, trial_queries=60, shard_rows=1500, block_queries=100
    )
    rows = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 5, config
    ).collect()
    assert validate_and_compute_recall(rows, matrix, range(0, 6000, 60)) == 1
    assert (
        validate_and_compute_recall(
            rows, matrix, [n for n in range(0, 6000, 20) if n % 3]
        )
        >= 0.9
    )


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (0, [1, 0]),
        (3, [0, 1]),
        (2, [0, 2]),
        (2, [0, 2]),
        (4, [-3, 4]),
        (None, [1, 0]),
    ]
    invalid_embeddings = (
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [1, 0, 0],
    )
    vectors_df = add_conflicting_columns(
        table(spark, VECTORS_SCHEMA, [*rows, *enumerate(invalid_embeddings, 10)]),
        "score",
        "leaves",
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 2, 0.0),
        (0, 2, 3, 0.0),
        (0, 3, 4, -0.6),
    ]


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = table(spark, VECTORS_SCHEMA, rows)
    result_df = nearest_neighbours(vectors_df, vectors_df)
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and result_df.collect() == []
    )


def test_handles_empty_shards_and_blocks(spark):
    vectors_df = table(spark, VECTORS_SCHEMA, [(n, [1, n]) for n in range(6)])
    config = SearchConfig(shard_rows=1, block_queries=1)
    assert nearest_neighbours(vectors_df, vectors_df, 5, config).count() == 30


def test_report_meets_recall_target(spark, medium_dir):
    rows = sorted(spark.read.parquet(f"{medium_dir}/embeddings.parquet").collect())
    matrix = np.array([row.embedding for row in rows])
    neighbours = similar_embeddings(spark, medium_dir).collect()
    assert (
        validate_and_compute_recall(neighbours, matrix, range(0, len(rows), 50)) >= 0.9
    )
