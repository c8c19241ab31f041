"""Tests that validate clustering and embeddings against the dense TF-IDF matrix."""

import numpy as np
import pytest

from playshelf.operators import segments
from playshelf.plans.features import jobs
from playshelf.sources.warehouse import Warehouse
from tests.rows import october, make_version, write_tables
from tests.support import collect_sorted_tuples
from tests.vectors import (
    make_vectors_df,
    random_matrix,
    normalize_rows,
    compute_tfidf_matrix,
)

parametrize_datasets = pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])


@parametrize_datasets
def test_clusters_converge_and_scores_match_centroid_similarity(
    spark, request, store, tables
):
    data_dir = request.getfixturevalue(tables)
    matrix, appids, _ = compute_tfidf_matrix(data_dir)
    assignments = jobs.game_clusters(spark, data_dir, store=store)
    assigned_appids, labels, scores = map(
        np.array, zip(*collect_sorted_tuples(assignments, *assignments.columns))
    )
    assert list(assigned_appids) == appids and set(labels) == set(range(20))
    centroids = np.array(
        [matrix[labels == cluster_id].mean(axis=0) for cluster_id in range(20)]
    )
    similarities = matrix @ normalize_rows(centroids).T
    assert np.allclose(
        scores, similarities[np.arange(len(labels)), labels], rtol=0, atol=1e-9
    )
    assert (similarities.max(axis=1) <= scores + 1e-6).mean() >= 0.95
    stored_centroids = Warehouse(spark, store).find("model/cluster_centers").read()
    assert stored_centroids.select("cluster_id").distinct().count() == 20


def test_small_input_gets_one_cluster_per_distinct_vector(spark, tmp_path):
    tag_lists = [
        ["owl"],
        ["owl", "owl"],
        ["elk"],
        ["elk", "owl"],
        ["owl", "elk"] * 3,
        [],
    ]
    versions = [
        make_version(n, n, october(1), genre=[], tags=tags)
        for n, tags in enumerate(tag_lists)
    ]
    assignments = jobs.game_clusters(
        spark, write_tables(tmp_path, game_versions=versions)
    )
    cluster_by_appid = dict(collect_sorted_tuples(assignments, "appid", "cluster_id"))
    assert set(cluster_by_appid) == {0, 1, 2, 3, 4} and set(
        cluster_by_appid.values()
    ) == {0, 1, 2}
    assert (
        cluster_by_appid[0] == cluster_by_appid[1]
        and cluster_by_appid[3] == cluster_by_appid[4]
    )


def test_centroids_do_not_depend_on_partitioning(spark):
    vectors = make_vectors_df(spark, random_matrix(4000, 80)).filter("size(terms) > 0")
    first_model, second_model = (
        segments.fit_segments(vectors.repartition(n), 80, 6, 0.03) for n in (1, 5)
    )
    assert np.array_equal(first_model.centers, second_model.centers)


@parametrize_datasets
def test_embeddings_are_orthonormal_and_nearly_optimal(spark, request, store, tables):
    data_dir = request.getfixturevalue(tables)
    matrix, appids, terms = compute_tfidf_matrix(data_dir)
    embedding_by_term = dict(
        jobs.term_embeddings(spark, data_dir, store=store).collect()
    )
    basis = np.array([embedding_by_term.pop(term) for term in terms])
    n_components = min(32, len(terms))
    assert not embedding_by_term and np.allclose(
        basis.T @ basis, np.eye(n_components), atol=1e-9
    )
    top_eigenvalue_sum = np.linalg.eigvalsh(matrix @ matrix.T)[-n_components:].sum()
    assert ((matrix @ basis) ** 2).sum() >= 0.95 * top_eigenvalue_sum
    embedding_by_appid = dict(
        Warehouse(spark, store).find("model/game_embeddings").read().collect()
    )
    assert np.allclose([embedding_by_appid[appid] for appid in appids], matrix @ basis)
