"""Build TF-IDF vectors for documents with an `id` and an array of `words`.

Vectors are sparse: `terms` holds ascending vocabulary indices, where 0 is the most frequent term,
and `weights` is L2-normalized unless it is empty.

MLlib is used to apply the model but not to fit it: its vocabulary breaks ties nondeterministically,
and its IDF omits the +1 that gives a non-zero weight to terms that occur in every document.
"""

from typing import NamedTuple

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    arrays_zip,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    first,
    inline,
    isnotnull,
    lit,
    ln,
    posexplode,
    row_number,
    sqrt,
    transform,
    unwrap_udt,
)

from playshelf.functions.text import build_feature_text, tokenize_words

VOCABULARY_SIZE = 5000
# Sentinel token added to every document, so its count is the document count. No real word is empty.
MARKER = ""


class TfidfModel(NamedTuple):
    """A fitted vocabulary and the vectors of its training documents."""

    vocabulary: DataFrame
    vectors: DataFrame


def to_documents(games: DataFrame) -> DataFrame:
    """Replace `genre` and `tags` with `words`, their cleaned and tokenized text."""
    text = build_feature_text(col("genre"), col("tags"))
    return games.withColumn("words", tokenize_words(text)).drop("genre", "tags")


def count_terms(documents: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Compute term frequencies per document, excluding stop words."""
    occurrences = documents.select("id", explode_outer("words").alias("term"))
    counts = occurrences.groupBy("id", "term").agg(count("*").alias("tf"))
    return _remove_stop_words(counts.filter(isnotnull("term")), stop_words)


def compute_term_totals(documents: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Compute each term's corpus frequency and document frequency, excluding stop words."""
    # Emit each document's words twice: as is for `total_count`, and deduplicated for `doc_count`.
    word_lists = posexplode(array("words", array_distinct("words"))).alias(
        "list", "words"
    )
    totals = (
        documents.select(word_lists)
        .select("list", explode("words").alias("term"))
        .groupBy("term")
        .agg(
            count_if(col("list") == 0).alias("total_count"),
            count_if(col("list") == 1).alias("doc_count"),
        )
    )
    return _remove_stop_words(totals, stop_words)


def idf(n_documents: Column, doc_freq: Column) -> Column:
    return ln((1 + n_documents) / (1 + doc_freq)) + 1


def fit_vocabulary(
    documents: DataFrame, stop_words: DataFrame, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the `size` most frequent terms, ranked from 1, with their smoothed IDF."""
    with_sentinel = documents.withColumn("words", array_append("words", MARKER))
    totals = compute_term_totals(
        with_sentinel, stop_words.filter(col("word") != MARKER)
    )
    sort_keys = (col("term") != MARKER, desc("total_count"), "term")
    # The unpartitioned window is safe: its input is only the sentinel and the top `size` terms.
    rank_window = Window.orderBy(*sort_keys)
    n_documents = first("doc_count").over(rank_window)
    return (
        totals.orderBy(*sort_keys)
        .limit(size + 1)
        .select(
            "term",
            (row_number().over(rank_window) - 1).alias("rank"),
            "total_count",
            "doc_count",
            idf(n_documents, col("doc_count")).alias("idf"),
        )
        .filter("rank > 0")
    )


def vectorize(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace `words` with a normalized TF-IDF vector and its `norm` before normalization.

    The fixed-size vocabulary is sent to every task, so documents are not shuffled.
    """
    vocab = (
        vocabulary.select("rank", "term", "idf").toArrow().sort_by("rank").to_pydict()
    )
    # MLlib rejects an empty vocabulary, so fall back to the sentinel, which matches nothing.
    terms = vocab["term"] or [MARKER]
    idf_weights = DenseVector(vocab["idf"] or [1.0])
    vectorizer = CountVectorizerModel.from_vocabulary(
        terms, inputCol="words", outputCol="tf"
    )
    scaler = ElementwiseProduct(scalingVec=idf_weights, inputCol="tf", outputCol="raw")
    raw_vector = unwrap_udt("raw")
    tfidf = scaler.transform(vectorizer.transform(documents))
    vectors = tfidf.withColumns(
        {"terms": raw_vector["indices"], "weights": raw_vector["values"]}
    )
    return normalize_vectors(vectors.drop("words", "tf", "raw"))


def normalize_vectors(vectors: DataFrame) -> DataFrame:
    """L2-normalize the non-zero `weights` and store their original norm in `norm`."""
    squared_norm = aggregate(
        "weights", lit(0.0), lambda acc, weight: acc + weight * weight
    )
    return vectors.withColumn("norm", sqrt(squared_norm)).withColumn(
        "weights", transform("weights", lambda weight: weight / col("norm"))
    )


def restrict_to_vocabulary_size(vectors: DataFrame, size: int) -> DataFrame:
    """Truncate vectors to the top `size` vocabulary terms and renormalize them.

    No refit is needed, because a smaller vocabulary is a prefix with the same IDF values.
    """
    truncated = vectors.withColumn("terms", F.filter("terms", lambda term: term < size))
    return normalize_vectors(
        truncated.withColumn("weights", F.slice("weights", 1, F.size("terms")))
    )


def explode_term_weights(model: TfidfModel) -> DataFrame:
    """Explode the model's vectors into one row per document and term."""
    term_lookup = model.vocabulary.select("term", (col("rank") - 1).alias("terms"))
    entries = model.vectors.select("id", "norm", inline(arrays_zip("terms", "weights")))
    return entries.join(broadcast(term_lookup), "terms").select(
        "id", "term", col("weights").alias("weight"), "norm"
    )


def _remove_stop_words(terms: DataFrame, stop_words: DataFrame) -> DataFrame:
    return terms.join(stop_words.toDF("term"), "term", "anti")
