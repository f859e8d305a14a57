"""Tests for KD-tree top-k vector search, checked against brute force."""

import math
import random
from itertools import zip_longest

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.llm.kd_tree import (
    INNER_PRODUCT,
    NEGATIVE_SQUARED_DISTANCE,
    NO_SCORE,
    KdTree,
    TopKBuffer,
)
from daybook.llm.vector_search import quantize, top_k
from daybook.sources.datasets import create_small_df
from tests.llm.builders import with_conflicting_columns

METRIC_TERMS = {
    INNER_PRODUCT: lambda x, y: x * y,
    NEGATIVE_SQUARED_DISTANCE: lambda x, y: -((x - y) ** 2),
}


def table(spark, rows, element_type="BIGINT"):
    schema = f"vec_id BIGINT, embedding ARRAY<{element_type}>"
    return with_conflicting_columns(create_small_df(spark, rows, schema))


def brute_force_top_k(queries, vectors, k, metric):
    results = []
    for query_id, query in queries:
        scored = sorted(
            (
                -sum(
                    METRIC_TERMS[metric](*pair)
                    for pair in zip_longest(query, vector, fillvalue=0)
                ),
                vec_id,
            )
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    ("metric", "reach"),
    [(INNER_PRODUCT, 2), (NEGATIVE_SQUARED_DISTANCE, 9), (INNER_PRODUCT, 2**29)],
)
def test_results_match_brute_force_across_shards(spark, metric, reach):
    rng = random.Random(reach)
    rows = [
        (n, [rng.randint(-reach, reach) for _ in range(3)]) for n in range(-50, 200)
    ]
    rows += [(n, [1, 1, 1]) for n in range(200, 330)] + [
        (330, []),
        (335, [2]),
        (340, [0, 0, 0, 1]),
    ]
    ignored_rows = [rows[0], (None, [1, 1, 1]), (400, None), (405, [1, None, 1])]
    vectors_df = table(spark, rows + ignored_rows)
    size_options = {"shard_rows": 70, "block_rows": 9, "leaf_size": 4}
    neighbors_df = top_k(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, 6, metric, **size_options
    )
    queries = [row for row in rows if row[0] % 5 == 0]
    assert sorted(map(tuple, neighbors_df.collect())) == brute_force_top_k(
        queries, rows, 6, metric
    )


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, n_rows):
    rows = [(n, [n, -1]) for n in range(n_rows)]
    neighbors_df = top_k(table(spark, rows), table(spark, rows), shard_rows=1)
    assert sorted(map(tuple, neighbors_df.collect())) == brute_force_top_k(
        rows, rows, 10, INNER_PRODUCT
    )


def test_large_component_scores_are_exact_within_int64_range(spark):
    vectors_df = table(spark, [(1, [2**61 + 1, 1]), (2, [3, -1]), (3, [-(2**63), 0])])
    neighbors_df = top_k(vectors_df.filter("vec_id = 1"), vectors_df)
    assert sorted(map(tuple, neighbors_df.collect())) == [
        (1, 1, 2, 3 * 2**61 + 2),
        (1, 2, 3, 1 - 2**63),
    ]


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vectors_df = table(spark, [(1, [0.5, -0.0001, math.nan, -math.inf, None])], "FLOAT")
    assert vectors_df.select(quantize(F.col("embedding"), 1024)).first()[0] == [
        512,
        -1,
        *[None] * 3,
    ]


def test_bounding_boxes_and_score_lower_bound_prune_search():
    points = np.random.default_rng(0).integers(0, 10_000, (20_000, 2))
    tree = KdTree.from_bytes(
        KdTree.build(np.arange(len(points)), points, 16).to_bytes()
    )

    def count_scored_pairs(min_score):
        top_k_buffer = TopKBuffer(np.full(20, min_score), np.zeros(20, int), 50)
        return tree.search(
            np.arange(20), points[:20], top_k_buffer, NEGATIVE_SQUARED_DISTANCE
        )

    assert (
        2 * count_scored_pairs(-100)
        < count_scored_pairs(NO_SCORE)
        < 0.05 * 20 * len(points)
    )
