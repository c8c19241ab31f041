"""Dense term and game embeddings, from a truncated SVD of the weights or pretrained vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    forall,
    lit,
    sort_array,
    transform,
    when,
    zip_with,
)

from playshelf.functions.vector_kernels import Vectors, iter_blocks
from playshelf.operators.relational import lookup_join, union_by_name
from playshelf.operators.term_sums import sum_over_vectors
from playshelf.operators.tfidf import idf, normalize_vectors, count_terms
from playshelf.sources.scratch import materialize

# Convergence tolerance: the minimum relative gain in the captured sum of squares per pass.
MIN_GAIN = 0.01
MAX_PASSES = 30


def fit_term_vectors(vectors: DataFrame, n_terms: int, dimensions: int) -> np.ndarray:
    """Fit an orthonormal basis of the vectors' dominant subspace, as a matrix with a row per term.

    Uses randomized subspace iteration (Halko, Martinsson and Tropp, SIAM Review 2011) with 2x
    oversampling. Each pass multiplies the basis by the Gram matrix in one scan.
    """
    dimensions = min(dimensions, n_terms)
    if dimensions == 0:
        return np.zeros((n_terms, 0))
    sketch = np.random.default_rng(0).standard_normal(
        (n_terms, min(2 * dimensions, n_terms))
    )
    energy = 0.0
    for _ in range(MAX_PASSES):
        basis = np.linalg.qr(sketch).Q
        sketch = _multiply_by_gram_matrix(vectors, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
        previous_energy = energy
        energy = eigenvalues[-dimensions:].sum()
        if energy - previous_energy <= MIN_GAIN * energy:
            return np.linalg.qr(sketch @ eigenvectors[:, ::-1][:, :dimensions]).Q
    raise RuntimeError(f"the term vectors did not settle in {MAX_PASSES} passes")


def embed_vectors(vectors: DataFrame, term_vectors: np.ndarray) -> DataFrame:
    """Project each sparse vector to a dense `embedding`, the weighted sum of its term vectors."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_blocks(batches):
            dense = Vectors.of(batch).times(term_vectors)
            offsets = np.arange(len(dense) + 1) * dense.shape[1]
            embeddings = pa.ListArray.from_arrays(offsets, dense.ravel())
            yield pa.record_batch([batch["id"], embeddings], ["id", "embedding"])

    return vectors.mapInArrow(project, "id bigint, embedding array<double>")


def to_search_vectors(embeddings: DataFrame) -> DataFrame:
    """Normalize embeddings, using dimension indices as terms. Zero embeddings become empty."""
    is_zero = forall("embedding", lambda value: value == 0)
    weights = when(is_zero, array()).otherwise(col("embedding"))
    vectors = embeddings.select("id", weights.alias("weights"))
    return normalize_vectors(
        vectors.withColumn("terms", transform("weights", lambda _, index: index))
    )


def embed_documents(
    documents: DataFrame, stop_words: DataFrame, word_vectors: DataFrame
) -> DataFrame:
    """Compute each document's `embedding` as the TF-IDF-weighted sum of all its word vectors."""
    term_counts = materialize(count_terms(documents, stop_words))
    idf_weights = term_counts.groupBy("term").agg(
        idf(lit(documents.count()), count("*")).alias("idf")
    )
    deduplicated_vectors = word_vectors.groupBy("term").agg(
        F.min("embedding").alias("embedding")
    )
    matched_vectors = materialize(deduplicated_vectors.join(idf_weights, "term"))
    if matched_vectors.isEmpty() and not term_counts.isEmpty():
        raise ValueError("the word vectors cover none of the games' words")

    def add_vectors(acc: Column, vector: Column) -> Column:
        return zip_with(acc, vector, lambda a, b: coalesce(a + b, b))

    weighted = transform("embedding", lambda value: value * col("tf") * col("idf"))
    terms = lookup_join(term_counts, matched_vectors, ["term"], "inner", spread_by="id")
    # Sort so that the floating-point sum is deterministic regardless of row order.
    vectors = sort_array(collect_list("weighted"))
    return (
        union_by_name(
            documents.select("id"), terms.select("id", weighted.alias("weighted"))
        )
        .groupBy("id")
        .agg(
            aggregate(vectors, array().cast("array<double>"), add_vectors).alias(
                "embedding"
            )
        )
    )


def matrix_to_term_rows(
    matrix: np.ndarray, vocabulary: DataFrame, output_column: str
) -> DataFrame:
    """Convert a matrix with a row per vocabulary term to `term` and an array `output_column`."""
    arrow_table = pa.table(
        {
            "rank": pa.array(range(1, len(matrix) + 1), pa.int32()),
            output_column: pa.array(list(matrix), pa.list_(pa.float64())),
        }
    )
    vectors_by_rank = vocabulary.sparkSession.createDataFrame(arrow_table)
    return vocabulary.join(vectors_by_rank, "rank").select("term", output_column)


def _multiply_by_gram_matrix(vectors: DataFrame, basis: np.ndarray) -> np.ndarray:
    def multiply_block(block: Vectors) -> np.ndarray:
        return block.transposed_times(block.times(basis), len(basis))

    return sum_over_vectors(vectors, multiply_block, np.zeros_like(basis))
