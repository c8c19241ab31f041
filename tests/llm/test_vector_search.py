"""Tests for vector search recall against brute force and for cosine estimate error bounds."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from playshelf.llm.queries import nearest_vectors
from playshelf.llm.vector_search import build_index, estimate_cosines, search
from tests.llm.corpus import add_conflicting_columns
from tests.support import collect_sorted_tuples


def vectors(spark, rows):
    records = [
        (vec_id, vector.tolist() if isinstance(vector, np.ndarray) else vector)
        for vec_id, vector in rows
    ]
    schema = "vec_id bigint, embedding array<double>"
    return add_conflicting_columns(spark.createDataFrame(records, schema))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def compute_recall(neighbors_df, matrix: np.ndarray, query_ids: range) -> float:
    cosines = normalize_rows(matrix) @ normalize_rows(matrix).T - 3 * np.eye(
        len(matrix)
    )
    rows = collect_sorted_tuples(neighbors_df, "query_id", "rank", "vec_id", "score")
    assert [row[:2] for row in rows] == [
        (n, rank) for n in query_ids for rank in range(1, 6)
    ]
    assert [row[3] for row in rows] == pytest.approx(
        [cosines[query_id, vec_id] for query_id, _, vec_id, _ in rows], 1e-12
    )
    return np.mean(
        [
            vec_id in np.argsort(-cosines[query_id])[:5]
            for query_id, _, vec_id, _ in rows
        ]
    )


def test_recall_on_sample(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    matrix = np.array(table["embedding"].to_pylist())
    assert (
        compute_recall(
            nearest_vectors(spark, sample_dir), matrix, range(0, len(matrix), 50)
        )
        >= 0.98
    )


def test_recall_with_one_bit_quantization_across_many_tiles(spark):
    matrix = np.random.default_rng(0).standard_normal((1500, 128)) + 0.5
    vectors_df = vectors(spark, enumerate(matrix))
    neighbors_df = search(
        build_index(vectors_df, min_bits=1),
        vectors_df.filter("vec_id < 600"),
        5,
        block_rows=400,
    )
    assert compute_recall(neighbors_df, matrix, range(600)) >= 0.99


def test_estimates_are_unbiased_and_within_error_bounds(spark):
    matrix = np.random.default_rng(1).standard_normal((400, 64))
    index = build_index(vectors(spark, enumerate(matrix[100:])))
    (index_batch,) = (
        index.rows.toArrow().sort_by("vec_id").combine_chunks().to_batches()
    )
    estimates, errors = estimate_cosines(index.quantizer, matrix[:100], index_batch)
    residuals = (
        estimates - normalize_rows(matrix[:100]) @ normalize_rows(matrix[100:]).T
    )
    assert abs(residuals.mean()) < 0.002 and errors.max() < 0.06
    assert np.mean(np.abs(residuals) <= 2.5 * errors) >= 0.98


def test_ties_between_duplicate_vectors_are_broken_by_id(spark, large_scale_plans):
    vectors_df = vectors(spark, [(n, [0.3, 0.7, 0.1]) for n in range(90)])
    neighbors_df = search(
        build_index(vectors_df),
        vectors_df.filter("vec_id IN (1, 50)"),
        3,
        block_rows=16,
    )
    assert [
        row[2]
        for row in collect_sorted_tuples(neighbors_df, "query_id", "rank", "vec_id")
    ] == [0, 2, 3, 0, 1, 2]


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [None],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-1e300, 0.0]),
        (3, [1e-300]),
        (4, [3.0, 4.0]),
    ]
    vectors_df = vectors(
        spark, [*enumerate(invalid_vectors, 10), *valid_rows, (None, [1.0, 0.0])]
    )
    neighbors_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id = 1 OR vec_id >= 10"), 5
    )
    assert collect_sorted_tuples(neighbors_df, *neighbors_df.columns) == [
        (1, 1, 3, 1.0),
        (1, 2, 4, 0.6),
        (1, 3, 2, -1.0),
    ]


def test_returns_no_rows_for_empty_index_empty_queries_or_self_match(spark):
    empty_df = vectors(spark, [])
    single_row_df = vectors(spark, [(1, [1.0])])
    for vectors_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert search(build_index(vectors_df), queries_df, 5).isEmpty()
