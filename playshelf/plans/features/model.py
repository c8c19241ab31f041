"""The TF-IDF model of the current games: fitted on the spot, or saved in the warehouse."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from playshelf.concurrency import run_concurrently
from playshelf.operators import tfidf
from playshelf.operators.temporal import get_current_games
from playshelf.operators.tfidf import VOCABULARY_SIZE, TfidfModel
from playshelf.plans.versions.publishing import read_live_versions
from playshelf.sources.inputs import fingerprint_input_files, has_input, read_input
from playshelf.sources.scratch import materialize
from playshelf.sources.warehouse import Warehouse

VOCABULARY_TABLE = "model/vocabulary"
VECTORS_TABLE = "model/vectors"


def select_current_games(versions: DataFrame, *attributes: str) -> DataFrame:
    """These attributes of the current games, with the appid as `id`."""
    return get_current_games(versions, *attributes).withColumnRenamed("appid", "id")


def read_games(spark: SparkSession, data_dir: str, *attributes: str) -> DataFrame:
    return select_current_games(
        read_input(spark, data_dir, "game_versions"), *attributes
    )


def read_game_documents(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    """The current games as documents that carry these attributes along."""
    return tfidf.to_documents(read_games(spark, data_dir, "genre", "tags", *attributes))


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The input's stop words, or MLlib's English ones if it has no such table."""
    if has_input(spark, data_dir, "stop_words"):
        return read_input(spark, data_dir, "stop_words")
    english = StopWordsRemover.loadDefaultStopWords("english")
    return spark.range(1).select(explode(lit(english)).alias("word"))


def fit_and_vectorize(documents: DataFrame, data_dir: str) -> DataFrame:
    """The materialized vectors of `documents`, under a vocabulary that is fitted on them."""
    tokenized = materialize(documents)
    vocabulary = tfidf.fit_vocabulary(
        tokenized, stop_words(documents.sparkSession, data_dir)
    )
    return materialize(tfidf.vectorize(tokenized, vocabulary))


def build_game_vectors(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    """The materialized vectors of the current games, with these attributes."""
    return fit_and_vectorize(
        read_game_documents(spark, data_dir, *attributes), data_dir
    )


def fit_materialized_model(
    documents: DataFrame, data_dir: str, size: int = VOCABULARY_SIZE
) -> TfidfModel:
    """The model of materialized `documents`, for a job that reads both its parts several times."""
    ignored = stop_words(documents.sparkSession, data_dir)
    vocabulary = materialize(tfidf.fit_vocabulary(documents, ignored, size))
    return TfidfModel(vocabulary, materialize(tfidf.vectorize(documents, vocabulary)))


def fit_game_model(spark: SparkSession, data_dir: str) -> TfidfModel:
    return fit_materialized_model(
        materialize(read_game_documents(spark, data_dir)), data_dir
    )


def fit_and_save(
    warehouse: Warehouse, data_dir: str, size: int = VOCABULARY_SIZE
) -> TfidfModel:
    """Fit the model on the live versions, save it, and return the saved copy."""
    versions = read_live_versions(warehouse, data_dir)
    documents, source = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            tfidf.to_documents(select_current_games(versions, "genre", "tags"))
        ),
        lambda: fingerprint_input_files(versions),
    )
    fitted = tfidf.fit_vocabulary(
        documents, stop_words(warehouse.spark, data_dir), size
    )
    vocabulary = warehouse.save(VOCABULARY_TABLE, fitted, source)
    vectors = save_derived(
        warehouse, VECTORS_TABLE, tfidf.vectorize(documents, vocabulary)
    )
    return TfidfModel(vocabulary, vectors)


def load_or_fit_model(warehouse: Warehouse, data_dir: str) -> TfidfModel:
    """The saved model. It is fitted only if the warehouse has no complete one."""
    vectors = load_derived(warehouse, VECTORS_TABLE)
    if vectors is None:
        return fit_and_save(warehouse, data_dir)
    return TfidfModel(warehouse.find(VOCABULARY_TABLE).read(), vectors)


def load_or_refresh_model(warehouse: Warehouse, data_dir: str) -> TfidfModel:
    """The saved model, after fitting it again if the versions have changed since its fit."""
    if warehouse.is_made_from(
        VOCABULARY_TABLE,
        fingerprint_input_files(read_live_versions(warehouse, data_dir)),
    ):
        return load_or_fit_model(warehouse, data_dir)
    return fit_and_save(warehouse, data_dir)


def save_derived(warehouse: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Save rows that are only meaningful under the saved vocabulary, and note its revision."""
    fit = warehouse.find(VOCABULARY_TABLE).revision.number
    table = warehouse.table(name, rows.schema)
    table.publish(table.draft(rows).holding(VOCABULARY_TABLE, fit))
    return table.read()


def load_derived(warehouse: Warehouse, name: str) -> DataFrame | None:
    """What `save_derived` saved, unless the vocabulary has been fitted again since."""
    table = warehouse.find(name)
    vocabulary = warehouse.find(VOCABULARY_TABLE)
    is_current = table and table.revision.holds(
        VOCABULARY_TABLE, vocabulary.revision.number
    )
    return table.read() if is_current else None
