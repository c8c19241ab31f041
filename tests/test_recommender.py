"""Tests for the recommender's incremental refresh, saved model reuse and approximate recall."""

from pathlib import Path

import numpy as np
import pytest

from playshelf import settings
from playshelf.plans.features.jobs import tfidf_weights
from playshelf.plans.similarity import jobs as similarity
from playshelf.sources.warehouse import Warehouse
from tests.rows import make_games, october, make_staged_row, write_tables
from tests.support import (
    assert_same_rows,
    override_settings,
    run_duckdb_query,
    collect_sorted_tuples,
)
from tests.vectors import compute_tfidf_matrix


def test_refreshes_are_incremental_and_do_not_refit_model(spark, tmp_path, store):
    staged_rows = [
        make_staged_row(1, 3, october(14), tags=["owl"]),
        make_staged_row(2, 1, october(15), tags=["elk"]),
    ]
    data_dir = write_tables(
        tmp_path, game_versions=make_games(["owl"], ["elk"]), staged_games=staged_rows
    )
    similarity.similar_games_all(spark, data_dir, store)
    for day in (14, 15):
        neighbors = similarity.similar_games_refresh(
            spark, data_dir, october(day), store
        )
    top_matches = collect_sorted_tuples(
        neighbors.filter("rank = 1"),
        "appid",
        "similar_appid",
        "similarity_score",
        "changed",
    )
    assert top_matches == [(1, 2, 1.0, True), (2, 1, 1.0, False), (3, 1, 0.0, False)]
    assert Warehouse(spark, store).find("model/vocabulary").revision.number == 1


def test_refresh_rebuilds_neighbors_after_model_changes(spark, tmp_path, store):
    data_dir = write_tables(
        tmp_path, game_versions=make_games(["owl", "elk"], ["owl"], ["owl", "elk"])
    )
    similarity.similar_games_all(spark, data_dir, store)
    tfidf_weights(spark, data_dir, size=1, store=store)
    neighbors = similarity.similar_games_refresh(spark, data_dir, store=store)
    assert collect_sorted_tuples(neighbors, "similarity_score") == [(1.0,)] * 6


def test_approximate_search_meets_recall_target_regardless_of_broadcast_limit(
    spark, sample_dir
):
    _, vectorized_appids, _ = compute_tfidf_matrix(sample_dir)
    exact = run_duckdb_query("similar_games_all", sample_dir).to_pylist()
    kth_scores = {
        row["appid"]: row["similarity_score"] for row in exact if row["rank"] == 5
    }
    approx = similarity.similar_games_approx(spark, sample_dir).toArrow()
    hits = [
        row["similarity_score"] >= kth_scores[row["appid"]] - 1e-6
        for row in approx.to_pylist()
    ]
    assert sum(hits) >= 0.9 * 5 * len(vectorized_appids)
    with override_settings(spark, {settings.BROADCAST_ENTRIES: 0}):
        assert_same_rows(
            similarity.similar_games_approx(spark, sample_dir).toArrow(), approx
        )
