"""Jobs that vectorize genres and tags, and derive clusters and embeddings from the vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from playshelf.functions.text import build_feature_text
from playshelf.operators import embeddings, segments, tfidf
from playshelf.operators.families import FAMILY_THRESHOLD, assign_families
from playshelf.operators.tfidf import VOCABULARY_SIZE
from playshelf.plans.features.model import (
    fit_and_save,
    read_game_documents,
    fit_game_model,
    build_game_vectors,
    read_games,
    stop_words,
)
from playshelf.sources.warehouse import Warehouse


def combined_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each current game's genres and tags into one cleaned text feature."""
    feature_text = build_feature_text(col("genre"), col("tags"))
    games = read_games(spark, data_dir, "genre", "tags")
    return games.select(
        col("id").alias("appid"), feature_text.alias("combined_features")
    )


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequencies for each current game's text, excluding stop words."""
    counts = tfidf.count_terms(
        read_game_documents(spark, data_dir), stop_words(spark, data_dir)
    )
    return counts.select(col("id").alias("appid"), "term", "tf")


def vocabulary(
    spark: SparkSession, data_dir: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the most frequent terms with their inverse document frequencies."""
    return tfidf.fit_vocabulary(
        read_game_documents(spark, data_dir), stop_words(spark, data_dir), size
    )


def tfidf_weights(
    spark: SparkSession,
    data_dir: str,
    size: int = VOCABULARY_SIZE,
    store: str | None = None,
) -> DataFrame:
    """Fit the TF-IDF model, save it for later scoring, and return the saved weights."""
    model = fit_and_save(Warehouse(spark, store), data_dir, size)
    return tfidf.explode_term_weights(model).withColumnRenamed("id", "appid")


def game_families(
    spark: SparkSession, data_dir: str, threshold: float = FAMILY_THRESHOLD
) -> DataFrame:
    """Group near-duplicate games, such as sequels, that dominate each other's recommendations."""
    return assign_families(
        build_game_vectors(spark, data_dir), threshold
    ).withColumnRenamed("id", "appid")


def game_clusters(
    spark: SparkSession,
    data_dir: str,
    count: int = 20,
    tolerance: float = 0.03,
    store: str | None = None,
) -> DataFrame:
    """Cluster games with non-empty vectors, save the centroids, and return the assignments."""
    model = fit_game_model(spark, data_dir)
    vectors = model.vectors.filter(F.size("terms") > 0)
    cluster_model = segments.fit_segments(
        vectors, model.vocabulary.count(), count, tolerance
    )
    term_weights = embeddings.matrix_to_term_rows(
        cluster_model.centers, model.vocabulary, "weights"
    )
    centroids = term_weights.select(
        "term", posexplode("weights").alias("cluster_id", "weight")
    )
    Warehouse(spark, store).save(
        "model/cluster_centers", centroids.filter("weight > 0")
    )
    return segments.assign_segments(vectors, cluster_model).withColumnRenamed(
        "id", "appid"
    )


def term_embeddings(
    spark: SparkSession, data_dir: str, dimensions: int = 32, store: str | None = None
) -> DataFrame:
    """Fit dense term and game embeddings, save both, and return the term embeddings."""
    warehouse = Warehouse(spark, store)
    model = fit_game_model(spark, data_dir)
    embedding_matrix = embeddings.fit_term_vectors(
        model.vectors, model.vocabulary.count(), dimensions
    )
    warehouse.save(
        "model/game_embeddings",
        embeddings.embed_vectors(model.vectors, embedding_matrix),
    )
    term_vectors = embeddings.matrix_to_term_rows(
        embedding_matrix, model.vocabulary, "embedding"
    )
    return warehouse.save("model/term_embeddings", term_vectors)
