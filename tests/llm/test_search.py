"""Tests for top-k inner product search against a brute-force reference."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millwright.llm.queries import best_inner_products
from millwright.llm.search import SortedLists, find_top_k_rows, quantize, top_k
from millwright.llm.sql import read_reference_sql
from tests.compare import assert_matches_sql, assert_rows
from tests.helpers import make_df
from tests.llm.corpus import with_clashing_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def top_k_pairs(weights, sorted_lists, k):
    batches = find_top_k_rows(weights, sorted_lists, k)
    return sorted(
        pair
        for query_indices, row_indices in batches
        for pair in zip(query_indices.tolist(), row_indices.tolist())
    )


def test_query_matches_reference_sql(spark, data_dir):
    dataset_dir = data_dir / "sf0.1"
    result_df = best_inner_products(spark, str(dataset_dir))
    assert_matches_sql(
        result_df, read_reference_sql("best_inner_products"), dataset_dir
    )


@settings(deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 40),
    st.integers(1, 6),
    st.sampled_from([1, 3, 99]),
)
def test_bound_pruning_preserves_exact_top_k(seed, n_rows, n_dims, max_abs):
    rng = np.random.default_rng(seed)
    vectors, weights = (
        rng.integers(-max_abs, max_abs + 1, (n, n_dims)) for n in (n_rows, 5)
    )
    k = int(rng.integers(1, n_rows + 1))
    top_indices = np.argsort(-(weights @ vectors.T), axis=1, kind="stable")[:, :k]
    expected = sorted(
        (query, row) for query in range(5) for row in top_indices[query].tolist()
    )
    assert top_k_pairs(weights, SortedLists(vectors), k) == expected


def test_scan_stops_early_when_no_other_row_can_reach_top_k():
    vectors = np.ones((100, 4), np.int64)
    vectors[[7, 50]] = 30
    sorted_lists = SortedLists(vectors)
    assert top_k_pairs(np.ones((1, 4), np.int64), sorted_lists, 2) == [(0, 7), (0, 50)]
    assert sorted_lists.depth < sorted_lists.length


@pytest.mark.parametrize("magnitude", [1, 2**10, 2**21])
def test_handles_small_blocks_and_heavily_duplicated_vector(spark, magnitude):
    values = (
        np.random.default_rng(0).uniform(-1, 1, (90, 3)).astype(np.float32) * magnitude
    )
    values[::3] = values[0]
    vectors = quantize(make_df(spark, EMBEDDINGS_SCHEMA, enumerate(values.tolist())))
    quantized = np.floor(64 * values.astype(float)).astype(np.int64)
    expected = []
    for query in range(0, 90, 10):
        ranked = sorted(
            (-int(quantized[query] @ quantized[n]), n) for n in range(90) if n != query
        )
        expected += [
            (query, rank + 1, n, -neg_score)
            for rank, (neg_score, n) in enumerate(ranked[:5])
        ]
    assert_rows(top_k(vectors.filter("vec_id % 10 = 0"), vectors, 5, 2, 11), expected)


def test_handles_edge_case_vectors(spark):
    rows = [
        *[(0, [1.0, -0.01])] * 2,
        (1, [0.5]),
        (2, []),
        (3, [0.5, 0.0]),
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan"), 1.0]),
        (7, [float("-inf"), 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors = quantize(
        with_clashing_columns(
            make_df(spark, EMBEDDINGS_SCHEMA, rows), "vector", "score"
        )
    )
    result_df = top_k(vectors.filter("vec_id = 0"), vectors)
    assert_rows(result_df, [(0, 1, 1, 2048), (0, 2, 3, 2048), (0, 3, 2, 0)])
    assert top_k(vectors, quantize(make_df(spark, EMBEDDINGS_SCHEMA, []))).isEmpty()
    assert top_k(vectors.filter("vec_id > 9"), vectors).isEmpty()
