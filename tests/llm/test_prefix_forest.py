"""Tests comparing the prefix forest's approximate nearest neighbours with brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from martworks.llm import queries
from martworks.llm.prefix_forest import Forest, ForestConfig, nearest_neighbours
from tests.comparing import assert_rows_equal
from tests.llm.corpus import read_rows, with_conflicting_columns


def embeddings(spark, rows):
    ids, vectors = zip(*rows) if rows else ((), ())
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def recall(neighbours, vectors, query_ids, k):
    scores = vectors.astype(float)[query_ids] @ vectors.astype(float).T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    exact_scores = dict(zip(query_ids, scores))
    thresholds = {
        query: np.sort(row)[-k] - 1e-12 for query, row in exact_scores.items()
    }
    assert (
        len(neighbours)
        == len({(row.query_id, row.vec_id) for row in neighbours})
        == k * len(query_ids)
    )
    assert all(
        row.score == pytest.approx(exact_scores[row.query_id][row.vec_id], rel=1e-12)
        for row in neighbours
    )
    ranked = sorted(neighbours, key=lambda row: (row.query_id, -row.score, row.vec_id))
    assert [row.rank for row in ranked] == list(range(1, k + 1)) * len(query_ids)
    return np.mean([row.score >= thresholds[row.query_id] for row in neighbours])


def test_prunes_full_shard_of_random_unit_vectors_with_high_recall():
    config = ForestConfig()
    vectors = np.random.default_rng(1).standard_normal((config.shard_rows, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    candidates = dict(
        Forest.of(vectors, config.trees, config.seed).candidates(
            vectors[:200], config.candidates
        )
    )
    nearest = np.argsort(-vectors[:200] @ vectors.T, axis=1)[:, 1:21]
    assert (
        np.mean(
            [np.isin(nearest[query], rows).mean() for query, rows in candidates.items()]
        )
        > 0.9
    )
    assert (
        len(candidates) == 200 and max(map(len, candidates.values())) < len(vectors) / 3
    )


def test_merges_shards_and_blocks_with_unequal_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = (
        rng.standard_normal((6000, 12)) * rng.lognormal(0, 0.4, (6000, 1))
    ).astype(np.float32)
    vectors[::3] = vectors[0]
    embeddings_df = embeddings(spark, list(enumerate(vectors)))
    config = ForestConfig(trees=48, candidates=120, shard_rows=2500, block_queries=50)
    neighbours = nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id % 50 = 0"), 10, config
    ).collect()
    assert recall(neighbours, vectors, list(range(0, 6000, 50)), 10) > 0.9


def test_forest_query_finds_neighbours_of_every_twentieth_vector(spark, larger_tables):
    stored_rows = read_rows(larger_tables, "embeddings", "vec_id", "embedding")
    vectors = np.array([vector for _, vector in sorted(stored_rows)])
    result_df = queries.forest_neighbours(spark, larger_tables)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        recall(result_df.collect(), vectors, list(range(0, len(vectors), 20)), 20) > 0.9
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1]]
    valid_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (3, [2, 1]),
        (2, [2, -1]),
        (4, [-1, 0]),
        (4, [5, 0]),
        (5, [1, 1, 1]),
    ]
    embeddings_df = embeddings(
        spark, [*valid_rows, (None, [9, 0]), *enumerate(invalid_vectors, 10)]
    )
    result_df = nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id NOT IN (2, 3, 4)"), 20
    )
    assert_rows_equal(result_df, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)])


def test_empty_corpus_or_query_set_returns_no_rows(spark):
    non_empty_df = embeddings(spark, [(1, [1.0])])
    empty_df = embeddings(spark, [])
    assert (
        nearest_neighbours(empty_df, non_empty_df, 3).isEmpty()
        and nearest_neighbours(non_empty_df, empty_df, 3).isEmpty()
    )
