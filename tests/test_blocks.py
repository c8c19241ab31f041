"""Tests that searches with more candidates than fit in a tile are exact and replicate neither side."""

import numpy as np
import pytest

from playshelf import settings
from playshelf.operators import neighbors, similar_lists
from playshelf.sources.scratch import estimate_input_bytes, materialize
from tests.support import track_checkpoint_sizes, override_settings
from tests.test_neighbors import brute_force_neighbors, verify_and_collect_neighbors
from tests.vectors import make_vectors_df, random_matrix, normalize_rows


@pytest.fixture
def in_small_blocks(spark, monkeypatch):
    def fail_on_tiling(*_):
        pytest.fail("vectors were copied into tiles")

    monkeypatch.setattr(neighbors, "for_each_tile", fail_on_tiling)
    overrides = {
        settings.BROADCAST_ENTRIES: 0,
        settings.TILE_ROWS: 20,
        settings.BLOCK_ENTRIES: 1500,
    }
    with override_settings(spark, overrides):
        yield


def test_searches_large_catalog_without_tiling(spark, in_small_blocks):
    matrix = random_matrix(500, 300)
    prices = np.arange(len(matrix)) * 7 % 101
    vectors_df = make_vectors_df(spark, matrix, price=prices).repartition(16)
    neighbors_df = neighbors.find_nearest(
        neighbors.build_queries(vectors_df, 8), vectors_df, {"price": np.less}
    )
    assert verify_and_collect_neighbors(neighbors_df, matrix) == brute_force_neighbors(
        matrix, 8, prices < prices[:, None]
    )


def test_searches_block_spanning_multiple_packed_rows(spark, in_small_blocks):
    matrix = random_matrix(5000, 150)
    vectors_df = make_vectors_df(spark, matrix)
    with override_settings(spark, {settings.BLOCK_ENTRIES: 10**6}):
        neighbors_df = neighbors.find_nearest(
            neighbors.build_queries(vectors_df, 3), vectors_df
        )
    assert verify_and_collect_neighbors(neighbors_df, matrix) == brute_force_neighbors(
        matrix, 3
    )


def test_refreshes_large_catalog_lists_without_tiling(spark, in_small_blocks):
    old_matrix = random_matrix(300, 60)
    new_matrix = np.vstack([old_matrix[:270], old_matrix[100:130]])
    old_vectors_df = make_vectors_df(spark, old_matrix)
    new_vectors_df = make_vectors_df(spark, new_matrix)
    neighbors_df = neighbors.find_nearest(
        neighbors.build_queries(old_vectors_df, 5), old_vectors_df
    )
    changed_ids = similar_lists.find_changed_vector_ids(old_vectors_df, new_vectors_df)
    refreshed_df = similar_lists.refresh_similar_lists(
        neighbors_df, new_vectors_df, changed_ids, 5
    )
    assert verify_and_collect_neighbors(
        refreshed_df, new_matrix
    ) == brute_force_neighbors(new_matrix, 5)


def test_refreshes_many_lists_for_few_changed_games_without_tiling(
    spark, in_small_blocks
):
    old_matrix = random_matrix(300, 60)
    new_matrix = np.vstack([old_matrix[:290], old_matrix[100:106]])
    old_vectors_df = make_vectors_df(spark, old_matrix)
    new_vectors_df = make_vectors_df(spark, new_matrix)
    neighbors_df = materialize(
        neighbors.find_nearest(
            neighbors.build_queries(old_vectors_df, 5), old_vectors_df
        )
    )
    changed_ids = similar_lists.find_changed_vector_ids(old_vectors_df, new_vectors_df)
    with override_settings(
        spark, {settings.SMALL_INPUT_BYTES: 0, settings.KEY_FILTER_BITS: 200}
    ):
        refreshed_df = similar_lists.refresh_similar_lists(
            neighbors_df, new_vectors_df, changed_ids, 5
        )
    assert verify_and_collect_neighbors(
        refreshed_df, new_matrix
    ) == brute_force_neighbors(new_matrix, 5)


def test_queries_are_checkpointed_only_once(spark, in_small_blocks):
    vectors_df = make_vectors_df(
        spark, normalize_rows(np.random.default_rng(0).random((2000, 40)))
    )
    with override_settings(
        spark, {settings.BLOCK_ENTRIES: 10**6}
    ), track_checkpoint_sizes(spark) as sizes:
        neighbors_df = neighbors.find_nearest(
            neighbors.build_queries(vectors_df, 3), vectors_df.filter("id < 30")
        )
        assert neighbors_df.count() == 2000 * 3
    assert sum(sizes) < 1.25 * estimate_input_bytes(vectors_df)


def test_ranks_embeddings_indistinguishable_in_float32(spark, in_small_blocks):
    rng = np.random.default_rng(0)
    matrix = normalize_rows(
        rng.standard_normal(8) + 3e-4 * rng.standard_normal((1200, 8))
    )
    vectors_df = make_vectors_df(spark, matrix).repartition(16)
    neighbors_df = neighbors.find_nearest_dense(
        neighbors.build_queries(vectors_df.filter("id < 200"), 5), vectors_df
    )
    assert (
        verify_and_collect_neighbors(neighbors_df, matrix)
        == brute_force_neighbors(matrix, 5)[:1000]
    )
