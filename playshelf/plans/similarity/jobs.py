"""Batch jobs for game similarity search."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from playshelf.operators import similar_lists, tfidf
from playshelf.operators.neighbors import (
    DEFAULT_RECALL,
    find_approximate_nearest,
    build_queries,
    find_nearest,
)
from playshelf.operators.relational import get_latest_per_key
from playshelf.operators.temporal import get_current_games
from playshelf.plans.dates import MERGE_DATE
from playshelf.plans.features import model as models
from playshelf.plans.recommender.requests import matched_requests
from playshelf.plans.versions.publishing import (
    is_day_merged,
    read_live_versions,
    merge_daily_snapshots,
    get_or_create_versions_table,
)
from playshelf.sources.inputs import has_input, read_input
from playshelf.sources.scratch import materialize
from playshelf.sources.warehouse import Warehouse

LIST_LENGTH = 5
LISTS_TABLE = "similar_games"

# Mapping from internal search column names to output column names, and its inverse.
OUTPUT_COLUMN_NAMES = {
    "key": "appid",
    "id": "similar_appid",
    "score": "similarity_score",
}
SEARCH_COLUMN_NAMES = {
    output: internal for internal, output in OUTPUT_COLUMN_NAMES.items()
}


def similar_games_all(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Fit the model and store each current game's exact top five similar games for serving."""
    warehouse = Warehouse(spark, store)
    return _save_lists(
        warehouse,
        _compute_exact_lists(models.fit_and_save(warehouse, data_dir).vectors),
    )


def similar_games_approx(
    spark: SparkSession, data_dir: str, recall: float = DEFAULT_RECALL
) -> DataFrame:
    """Find each game's approximate nearest neighbors, for when exact search is too expensive."""
    vectors = models.build_game_vectors(spark, data_dir)
    queries = build_queries(vectors.filter(size("terms") > 0), LIST_LENGTH)
    return find_approximate_nearest(queries, vectors, recall=recall).withColumnsRenamed(
        OUTPUT_COLUMN_NAMES
    )


def recommend_new_games(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Use the saved model to find similar games for staged games that have no version yet."""
    warehouse = Warehouse(spark, store)
    model = models.load_or_fit_model(warehouse, data_dir)
    order_by = ["load_date", "row_id"]
    staged = read_input(spark, data_dir, "staged_games").select(
        "appid", "genre", "tags", *order_by
    )
    existing_ids = read_live_versions(warehouse, data_dir).select("appid").distinct()
    new_games = get_latest_per_key(staged, ["appid"], order_by).join(
        existing_ids, "appid", "anti"
    )
    queries = build_queries(_vectorize_records(model, new_games), LIST_LENGTH)
    return find_nearest(queries, model.vectors).withColumnsRenamed(OUTPUT_COLUMN_NAMES)


def similar_games_refresh(
    spark: SparkSession,
    data_dir: str,
    run_date: date = MERGE_DATE,
    store: str | None = None,
) -> DataFrame:
    """Incrementally refresh the stored lists from the stored versions, without refitting.

    If the input has a staging table, its rows for `run_date` are merged first, unless already merged.
    The refresh covers all changes since the lists were built, including those from other merges.
    """
    warehouse = Warehouse(spark, store)
    model, old_lists = _load_or_build_model_and_lists(warehouse, data_dir)
    if has_input(spark, data_dir, "staged_games") and not is_day_merged(
        warehouse, run_date
    ):
        staged = read_input(spark, data_dir, "staged_games")
        merge_daily_snapshots(
            warehouse,
            get_or_create_versions_table(warehouse, data_dir),
            staged,
            run_date,
        )
    current = get_current_games(
        read_live_versions(warehouse, data_dir), "genre", "tags"
    )
    vectors = materialize(_vectorize_records(model, current))
    changed_ids = materialize(
        similar_lists.find_changed_vector_ids(model.vectors, vectors)
    )
    lists = old_lists.withColumnsRenamed(SEARCH_COLUMN_NAMES)
    refreshed = similar_lists.refresh_similar_lists(
        lists, vectors, changed_ids, LIST_LENGTH
    )

    # Save the vectors last, so that a retry after an earlier failure redoes the whole refresh.
    new_lists = _save_lists(warehouse, refreshed)
    models.save_derived(warehouse, models.VECTORS_TABLE, vectors)
    join_keys = ["appid", "rank", "similar_appid"]
    unchanged = old_lists.select(*join_keys, lit(False).alias("changed"))
    return new_lists.join(unchanged, join_keys, "left").fillna(True, "changed")


def similar_games_explained(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Explain each stored recommendation by its shared terms, highest contribution first."""
    model, lists = _load_or_build_model_and_lists(Warehouse(spark, store), data_dir)
    explained = similar_lists.with_shared_terms(
        lists.withColumnsRenamed(SEARCH_COLUMN_NAMES), model
    )
    return explained.withColumnsRenamed(OUTPUT_COLUMN_NAMES)


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each game is recommended, including games that never are."""
    vectors = models.build_game_vectors(spark, data_dir)
    counts = similar_lists.compute_coverage(
        materialize(_compute_exact_lists(vectors)), vectors.select("id")
    )
    return counts.withColumnRenamed("id", "appid")


def vocabulary_size_tuning(
    spark: SparkSession, data_dir: str, sizes: tuple[int, ...] = (100, 500, 1000, 5000)
) -> DataFrame:
    """Compare vocabulary sizes by token coverage and effect on recommendations."""
    documents = materialize(models.read_game_documents(spark, data_dir))
    return similar_lists.compare_vocabulary_sizes(
        models.fit_materialized_model(documents, data_dir, max(sizes)),
        tfidf.compute_term_totals(documents, models.stop_words(spark, data_dir)),
        matched_requests(spark, data_dir).select("id").distinct(),
        sizes,
        LIST_LENGTH,
    )


def _vectorize_records(model: tfidf.TfidfModel, records: DataFrame) -> DataFrame:
    documents = tfidf.to_documents(
        records.select(col("appid").alias("id"), "genre", "tags")
    )
    return tfidf.vectorize(documents, model.vocabulary)


def _compute_exact_lists(vectors: DataFrame) -> DataFrame:
    return find_nearest(build_queries(vectors, LIST_LENGTH), vectors)


def _save_lists(warehouse: Warehouse, lists: DataFrame) -> DataFrame:
    return models.save_derived(
        warehouse, LISTS_TABLE, lists.withColumnsRenamed(OUTPUT_COLUMN_NAMES)
    )


def _load_or_build_model_and_lists(
    warehouse: Warehouse, data_dir: str
) -> tuple[tfidf.TfidfModel, DataFrame]:
    """Load the model and similar-game lists, computing and saving whichever is missing."""
    model = models.load_or_fit_model(warehouse, data_dir)
    lists = models.load_derived(warehouse, LISTS_TABLE)
    return model, (
        _save_lists(warehouse, _compute_exact_lists(model.vectors))
        if lists is None
        else lists
    )
