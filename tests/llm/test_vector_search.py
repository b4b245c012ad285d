"""Test the top-k threshold algorithm against brute-force scoring of all pairs."""

import math
import random

import numpy as np
import pytest

from searchperf.llm.vector_search import quantize, threshold_search, top_k

SCHEMA = "vec_id long, embedding array<float>, score string"


@pytest.mark.parametrize("shard_size, block_size", [(8192, 4096), (25, 7)])
def test_top_scores_and_ties_match_brute_force(spark, shard_size, block_size):
    rng = random.Random(1)
    edge_cases = [
        [0.0] * 4,
        None,
        [],
        [math.nan, 1.0],
        [None, 1.0],
        [-math.inf],
        [0.5],
        [-0.0001] * 6,
        [2.0**60, -(2.0**20)],
    ]
    embeddings = [
        *edge_cases,
        *(
            [rng.choice([-1.0, -0.25, 0.0, 0.5, 1.0]) for _ in range(4)]
            for _ in range(150)
        ),
    ]
    rows = [(vec_id, embedding, "clash") for vec_id, embedding in enumerate(embeddings)]

    def clamp_to_int64(value: int) -> int:
        return max(-(2**63), min(2**63 - 1, value))

    valid_vectors = {
        vec_id: [clamp_to_int64(math.floor(1024 * x)) for x in embedding]
        for vec_id, embedding in enumerate(embeddings)
        if embedding is not None
        and all(x is not None and math.isfinite(x) for x in embedding)
    }
    expected = []
    for query_id in (vec_id for vec_id in valid_vectors if vec_id < 30):
        scores = {
            vec_id: clamp_to_int64(
                math.sumprod(*zip(*zip(valid_vectors[query_id], vector), (0, 0)))
            )
            for vec_id, vector in valid_vectors.items()
        }
        top_ids = sorted(
            set(valid_vectors) - {query_id},
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )[:10]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]

    vectors_df = quantize(
        spark.createDataFrame([*rows, *rows[:20], (None, [9.0], None)], SCHEMA)
    )
    result_df = top_k(
        vectors_df.filter("vec_id < 30"), vectors_df, 10, shard_size, block_size
    )
    assert sorted(map(tuple, result_df.collect())) == expected


@pytest.mark.parametrize("count, matches", [(0, 0), (1, 0), (3, 6)])
def test_top_k_handles_fewer_than_k_vectors(spark, count, matches):
    vectors_df = quantize(
        spark.createDataFrame(
            [(vec_id, [1.0], None) for vec_id in range(count)], SCHEMA
        )
    )
    assert top_k(vectors_df, vectors_df).count() == matches


def test_threshold_search_terminates_early():
    rng = np.random.default_rng(2)
    vectors, queries = (
        rng.normal(0, 1000, (count, 3)).astype(np.int64) for count in (20_000, 20)
    )
    top_matches, num_scored = threshold_search(
        np.full(20, -1), np.arange(20_000), queries, vectors, 5
    )
    assert np.array_equal(
        top_matches.scores.reshape(20, 5), -np.sort(-queries @ vectors.T)[:, :5]
    )
    assert num_scored < len(vectors) / 4
