"""Tests that compare each nearest-neighbor search strategy with the full similarity matrix."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from playshelf import settings
from playshelf.operators import neighbors, tiles
from playshelf.operators.families import find_connected_components, assign_families
from tests.support import override_settings, collect_sorted_tuples
from tests.vectors import make_vectors_df, random_matrix, normalize_rows

MATRIX = random_matrix(400, 60)
TILED_SETTINGS = {
    settings.BROADCAST_ENTRIES: 0,
    settings.TILE_ROWS: 50,
    settings.RUN_ROWS: 40,
}
parametrize_plans = pytest.mark.parametrize(
    "plan", [{}, TILED_SETTINGS], ids=["broadcast", "tiles"]
)


def brute_force_neighbors(
    matrix: np.ndarray, k: int, candidate_mask=True
) -> list[tuple]:
    scores = (matrix @ matrix.T).round(9)
    eligible = candidate_mask & ~np.eye(len(matrix), dtype=bool)
    ranked_ids = np.argsort(-scores, axis=1, kind="stable")
    return [
        (query_id, rank, neighbor_id)
        for query_id, candidate_ids in enumerate(ranked_ids)
        for rank, neighbor_id in enumerate(
            candidate_ids[eligible[query_id, candidate_ids]][:k], 1
        )
    ]


def verify_and_collect_neighbors(neighbors_df, matrix: np.ndarray) -> list[tuple]:
    """Assert that scores match the exact dot products and return sorted `(key, rank, id)` tuples."""
    rows = collect_sorted_tuples(neighbors_df, "key", "rank", "id", "score")
    query_ids, _, neighbor_ids, scores = map(list, zip(*rows))
    assert np.allclose(
        scores,
        (matrix[query_ids] * matrix[neighbor_ids]).sum(axis=1),
        rtol=0,
        atol=1e-12,
    )
    return [row[:3] for row in rows]


@parametrize_plans
def test_exact_search_matches_brute_force(spark, plan):
    vectors = make_vectors_df(spark, MATRIX)
    with override_settings(spark, plan):
        result = neighbors.find_nearest(neighbors.build_queries(vectors, 5), vectors)
    assert verify_and_collect_neighbors(result, MATRIX) == brute_force_neighbors(
        MATRIX, 5
    )


def test_duplicate_vectors_respect_per_query_k(spark):
    vectors = make_vectors_df(spark, MATRIX)
    queries = neighbors.build_queries(vectors, 2).withColumn(
        "depth", expr("IF(key = 3, 300, 2)")
    )
    with override_settings(spark, TILED_SETTINGS):
        result = neighbors.find_nearest(queries, vectors)
    expected = [
        row for row in brute_force_neighbors(MATRIX, 300) if row[0] == 3 or row[1] <= 2
    ]
    assert verify_and_collect_neighbors(result, MATRIX) == expected


def test_exact_search_with_multi_block_tiles_matches_brute_force(spark):
    matrix = random_matrix(4000, 150)
    vectors = make_vectors_df(spark, matrix)
    with override_settings(spark, {settings.BROADCAST_ENTRIES: 0}):
        result = neighbors.find_nearest(neighbors.build_queries(vectors, 3), vectors)
    assert verify_and_collect_neighbors(result, matrix) == brute_force_neighbors(
        matrix, 3
    )


@parametrize_plans
def test_filters_apply_before_top_k_selection(spark, plan):
    prices = np.arange(len(MATRIX)) * 7 % 101
    vectors = make_vectors_df(spark, MATRIX, price=prices)
    with override_settings(spark, plan):
        result = neighbors.find_nearest(
            neighbors.build_queries(vectors, 8), vectors, {"price": np.less}
        )
    assert verify_and_collect_neighbors(result, MATRIX) == brute_force_neighbors(
        MATRIX, 8, prices < prices[:, None]
    )


def test_approximate_search_meets_recall_target_and_is_deterministic(spark):
    matrix = random_matrix(3000, 300)
    vectors = make_vectors_df(spark, matrix)

    def search(df) -> list[tuple]:
        result = neighbors.find_approximate_nearest(neighbors.build_queries(df, 5), df)
        return verify_and_collect_neighbors(result, matrix)

    with override_settings(
        spark, {settings.BROADCAST_ENTRIES: 20_000, settings.RUN_ROWS: 128}
    ):
        approx = search(vectors)
        assert approx == search(vectors.repartition(3))
    scores = matrix @ matrix.T
    exact = brute_force_neighbors(matrix, 5)
    kth_scores = {
        query_id: scores[query_id, neighbor_id]
        for query_id, rank, neighbor_id in exact
        if rank == 5
    }
    n_hits = sum(
        scores[query_id, neighbor_id] >= kth_scores[query_id] - 1e-6
        for query_id, _, neighbor_id in approx
    )
    assert 0.9 * len(exact) <= n_hits < len(exact)


def test_tile_size_is_bounded_under_term_skew(spark):
    vectors = make_vectors_df(spark, np.ones((600, 1)))
    points = vectors.withColumns({"floor": lit(0.0), "lot": xxhash64("id")})
    with override_settings(spark, TILED_SETTINGS):
        for tiled in (
            tiles.term_tiles(points),
            tiles.build_signature_tiles(points, range(2)),
        ):
            assert tiled.groupBy("tile").count().agg(F.max("count")).first()[0] < 150


def test_score_threshold_prunes_common_query_terms(spark):
    vectors = make_vectors_df(spark, normalize_rows(np.array([[1.0, 1.0, 3.0, 5.0]])))
    tiled = tiles.term_tiles(vectors.withColumns({"floor": lit(0.5), "lot": lit(0)}))
    assert collect_sorted_tuples(tiled, "terms") == [([0, 1, 2],), ([0, 1, 2, 3],)]


@pytest.mark.parametrize("task_edges", [20, 10_000])
def test_long_chain_forms_one_connected_component(spark, task_edges):
    ids = np.random.default_rng(0).permutation(300).tolist()
    edges = [*zip(ids, ids[1:200]), *[(ids[200], leaf) for leaf in ids[201:]]]
    with override_settings(spark, {settings.TASK_EDGES: task_edges}):
        roots = dict(
            find_connected_components(
                spark.createDataFrame(edges, "a bigint, b bigint")
            ).collect()
        )
    chain_roots, star_roots = (
        {roots.get(node, node) for node in nodes} for nodes in (ids[:200], ids[200:])
    )
    assert len(chain_roots) == len(star_roots) == 1 and chain_roots != star_roots


def test_families_are_transitive_and_empty_vectors_are_singletons(spark):
    angles = np.radians([0, 20, 40, 40, 85])
    matrix = np.vstack(
        [np.column_stack([np.cos(angles), np.sin(angles)]), np.zeros((2, 2))]
    )
    result = collect_sorted_tuples(
        assign_families(make_vectors_df(spark, matrix), 0.9),
        "id",
        "family_id",
        "family_size",
    )
    assert result == [
        (0, 0, 4),
        (1, 0, 4),
        (2, 0, 4),
        (3, 0, 4),
        (4, 4, 1),
        (5, 5, 1),
        (6, 6, 1),
    ]


def test_unmet_recall_target_falls_back_to_exact_search(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "ORDERING_STEPS", [range(1)])
    vectors = make_vectors_df(spark, MATRIX)
    with override_settings(
        spark, {settings.BROADCAST_ENTRIES: 1500, settings.RUN_ROWS: 10}
    ):
        result = neighbors.find_approximate_nearest(
            neighbors.build_queries(vectors, 5), vectors
        )
    assert verify_and_collect_neighbors(result, MATRIX) == brute_force_neighbors(
        MATRIX, 5
    )


@parametrize_plans
def test_dense_search_returns_full_top_k_for_signed_vectors(spark, plan):
    matrix = normalize_rows(np.random.default_rng(0).standard_normal((120, 3)))
    matrix[::40] = 0
    vectors = make_vectors_df(spark, matrix)
    with override_settings(spark, plan):
        result = neighbors.find_nearest_dense(
            neighbors.build_queries(vectors, 100), vectors
        )
    assert verify_and_collect_neighbors(result, matrix) == brute_force_neighbors(
        matrix, 100
    )


def test_large_k_query_does_not_increase_work_for_other_queries(spark, monkeypatch):
    point_counts = []

    def term_tiles_spy(points):
        point_counts.append(points.count())
        return tiles.term_tiles(points)

    monkeypatch.setattr(neighbors, "term_tiles", term_tiles_spy)
    vectors = make_vectors_df(spark, np.ones((1100, 1)))
    queries = neighbors.build_queries(vectors, 2).withColumn(
        "depth", expr("IF(key = 3, 1000, 2)")
    )
    with override_settings(spark, {settings.BROADCAST_ENTRIES: 0}):
        result = neighbors.find_nearest(queries, vectors)
        neighbors.find_nearest(queries.filter("key <> 3"), vectors)
    assert collect_sorted_tuples(result.filter("key = 9"), "id") == [(0,), (1,)]
    assert result.count() == 1099 * 2 + 1000
    _, count_with_large_k, count_without_large_k = point_counts
    assert count_with_large_k == count_without_large_k < 10


def test_low_norm_candidate_is_paired_only_with_low_threshold_queries(spark):
    """Candidate 0 has a prefix norm of 0.1 at term 0, so it can only meet query 1's score threshold."""
    vectors = make_vectors_df(
        spark, normalize_rows(np.array([[0.1, 0.99]] + [[1.0, 0.0]] * 200))
    )
    min_score = expr("CASE id WHEN 0 THEN NULL WHEN 1 THEN 0.05D ELSE 0.9D END")
    with override_settings(spark, TILED_SETTINGS):
        tiled = tiles.term_tiles(
            vectors.withColumns({"floor": min_score, "lot": col("id")})
        )
    (low_norm_tile,), unit_norm_tiles = (
        collect_sorted_tuples(tiled.filter(f"id = {n}"), "tile") for n in (0, 2)
    )
    assert len(unit_norm_tiles) == 4 and low_norm_tile in collect_sorted_tuples(
        tiled.filter("floor < 0.1"), "tile"
    )
