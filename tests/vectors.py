"""Small dense matrices used as a brute-force reference in sparse vector tests."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from playshelf.sources.scratch import materialize
from tests.support import run_duckdb_query


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def random_matrix(n_rows: int, n_terms: int) -> np.ndarray:
    """Generate TF-IDF-like rows, of which a third are duplicates of one row and a few are all zeros."""
    rng = np.random.default_rng(3)
    term_probs = 0.8 / np.arange(1, n_terms + 1) ** 0.7
    matrix = (rng.random((n_rows, n_terms)) < term_probs) * (1 - np.log(term_probs))
    matrix[::3] = matrix[1]
    matrix[5::40] = 0
    return normalize_rows(matrix)


def make_vectors_df(
    spark: SparkSession, matrix: np.ndarray, **extra_columns
) -> DataFrame:
    """Convert `matrix` to a DataFrame of sparse vectors, using the row index as `id`."""
    table = pa.table(
        {
            "id": pa.array(range(len(matrix)), pa.int64()),
            "terms": pa.array(
                [np.flatnonzero(row) for row in matrix], pa.list_(pa.int32())
            ),
            "weights": pa.array(
                [row[row != 0] for row in matrix], pa.list_(pa.float64())
            ),
            **extra_columns,
        }
    )
    return materialize(spark.createDataFrame(table))


def compute_tfidf_matrix(data_dir: str) -> tuple[np.ndarray, list[int], list[str]]:
    """Compute TF-IDF weights in DuckDB and return the dense matrix with its sorted appids and terms."""
    weights = run_duckdb_query("tfidf_weights", data_dir)
    appids, row_indices = np.unique(weights["appid"], return_inverse=True)
    terms, col_indices = np.unique(weights["term"], return_inverse=True)
    matrix = np.zeros((len(appids), len(terms)))
    matrix[row_indices, col_indices] = weights["weight"]
    return matrix, list(appids), list(terms)
