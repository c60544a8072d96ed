"""Tests for tiled top-k search, checked against a brute-force reference."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_physical_plan
from tierwise.llm.search import INT64_MAX, quantize, top_k_inner_products

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, vectors, k):
    def clamped_dot(left, right):
        return max(
            min(sum(x * y for x, y in zip(left, right, strict=False)), INT64_MAX),
            -INT64_MAX,
        )

    return [
        (query_id, rank, vec_id, -neg_score)
        for query_id, query in queries
        for ranked in [
            sorted(
                (-clamped_dot(query, vector), vec_id)
                for vec_id, vector in vectors
                if vec_id != query_id
            )
        ]
        for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
    ]


@pytest.mark.parametrize("tiling", [{}, {"tile_components": 90, "fan_in": 3}])
def test_top_k_with_ties_is_exact_for_any_tiling(table, tiling):
    rng = random.Random(5)
    vectors = [
        (n, [2, 2, 2] if n % 3 == 0 else [rng.randint(-3, 3) for _ in range(3)])
        for n in range(400)
    ]
    result_df = top_k_inner_products(
        table(VECTORS_SCHEMA, vectors[::7]), table(VECTORS_SCHEMA, vectors), 5, **tiling
    )
    assert_rows_equal(result_df, brute_force_top_k(vectors[::7], vectors, 5))
    assert "Broadcast" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


def test_handles_edge_case_vectors(table):
    valid_rows = [(1, [1, 2]), (2, [3]), (2, [3]), (3, [])]
    valid_rows += [(4, [2**30 + 1, -1]), (5, [2**30 + 3, 9]), (6, [2**62, -(2**62)])]
    df = table(
        VECTORS_SCHEMA, [*valid_rows, (7, None), (8, [1, None]), (None, [5, 5])]
    ).withColumn("count", F.lit("clash"))
    assert_rows_equal(
        top_k_inner_products(df, df),
        brute_force_top_k(dict(valid_rows).items(), valid_rows, 10),
    )


def test_long_vectors_are_scored_without_truncation_or_shard_padding(table):
    """Padding to the longest vector would take about 20 GB for each shard that contains a long one."""
    long_vectors = [(0, [1] * 499_999 + [1_000]), (1, [0] * 499_999 + [1_000, 7])]
    vectors = long_vectors + [
        (n, [n % 89, -1, n % 7][: n % 4]) for n in range(2, 40_000)
    ]
    result_df = top_k_inner_products(
        table(VECTORS_SCHEMA, vectors[:6]), table(VECTORS_SCHEMA, vectors), 3
    )
    assert_rows_equal(result_df, brute_force_top_k(vectors[:6], vectors, 3))


def test_empty_input_or_single_vector_returns_no_rows(table):
    single_row_df = table(VECTORS_SCHEMA, [(1, [1])])
    empty_df = table(VECTORS_SCHEMA, [])
    for inputs in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert top_k_inner_products(*inputs).collect() == []


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(table):
    embeddings = [[0.5, -0.0001, 3e38], [1.0, math.nan], [-math.inf], [None], None]
    result_df = table("n int, embedding array<float>", enumerate(embeddings)).select(
        "n", quantize(F.col("embedding"))
    )
    assert_rows_equal(
        result_df,
        [(0, [512, -1, INT64_MAX]), (1, None), (2, None), (3, None), (4, None)],
    )
