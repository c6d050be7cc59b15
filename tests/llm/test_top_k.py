"""Tests comparing exact top-k search with brute-force scoring of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywing.llm import queries, sql
from tallywing.llm.top_k import (
    ColumnarVectors,
    quantize,
    find_pairs_reaching_threshold,
    top_inner_products,
)
from tests.llm.corpora import assert_matches_sql
from tests.support import get_physical_plan

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_ids, vectors, k):
    for query_id in query_ids:
        candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
        scores = {
            n: sum(a * b for a, b in zip(vectors[query_id], vectors[n]))
            for n in candidate_ids
        }
        scores = {
            n: max(-(2**63), min(score, 2**63 - 1)) for n, score in scores.items()
        }
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda n: (-scores[n], n))[:k], 1
        ):
            yield query_id, rank, vec_id, scores[vec_id]


def assert_matches_brute_force(spark, vectors, k, every=1, extra=(), **options):
    df = spark.createDataFrame([*vectors.items(), *extra], SCHEMA)
    df = df.withColumns({name: F.lit("x") for name in ("score", "rank", "block_0")})
    top_k_df = top_inner_products(
        df.where(F.col("vec_id") % every == 0), df, k, **options
    )
    query_ids = [vec_id for vec_id in vectors if vec_id % every == 0]
    assert sorted(map(tuple, top_k_df.collect())) == sorted(
        brute_force_top_k(query_ids, vectors, k)
    )


@pytest.mark.parametrize("values_per_block", [2**22, 1500])
def test_handles_ties_and_heavily_duplicated_vector(spark, values_per_block):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-3, 4, (900, 20))
    vectors[rng.random(900) < 1 / 3] = vectors[0]
    vectors[::90] = 0
    vectors_by_id = dict(zip(range(-450, 450), vectors.tolist()))
    assert_matches_brute_force(
        spark, vectors_by_id, 5, every=10, values_per_block=values_per_block
    )


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    vectors = {1: [2, 1], 2: [5], 3: [], 4: [-1, -1, 9]}
    extra = [(5, None), (6, [1, None]), (None, [9, 9]), (1, [2, 1]), (2, [4, 100])]
    assert_matches_brute_force(spark, vectors, 5, extra=extra)
    assert_matches_brute_force(spark, {7: [1]}, 5)
    assert_matches_brute_force(spark, {}, 5)


def test_large_components_are_scored_exactly(spark):
    vectors = {n: [2**30 + n % 7, 2**30 - n, n] for n in range(60)}
    assert_matches_brute_force(
        spark, vectors | {60: [2**62, 2**62], 61: [-(2**62), -(2**62)]}, 3
    )


def test_pruning_keeps_exactly_the_pairs_reaching_threshold():
    rng = np.random.default_rng(1)
    decay = 0.8 ** np.arange(64)[:, None]
    query_vectors, candidate_vectors = (
        np.floor(256 * decay * rng.normal(size=(64, n))) for n in (30, 2000)
    )
    scores = query_vectors.T @ candidate_vectors
    thresholds = np.sort(scores, axis=1)[:, -5]
    query_idx, candidate_idx, pair_scores = find_pairs_reaching_threshold(
        ColumnarVectors(query_vectors), ColumnarVectors(candidate_vectors), thresholds
    )
    assert np.array_equal(
        np.stack([query_idx, candidate_idx]), np.nonzero(scores >= thresholds[:, None])
    )
    assert np.array_equal(pair_scores, scores[query_idx, candidate_idx])


def test_only_finite_vectors_are_quantized(spark):
    vectors = [
        [0.5, -0.001, 0.0],
        [],
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf],
    ]
    df = spark.createDataFrame([(vector,) for vector in vectors], "v array<float>")
    quantized = [row[0] for row in df.select(quantize(F.col("v"))).collect()]
    assert quantized == [[128, -1, 0], [], None, None, None, None, None]


def test_nearest_embeddings_matches_sql_without_cross_join(spark, sample_dir):
    result = queries.nearest_embeddings(spark, sample_dir)
    assert not any(
        node in get_physical_plan(result) for node in ("Cartesian", "NestedLoop")
    )
    assert_matches_sql(result, sample_dir, sql.NEAREST_EMBEDDINGS)
