"""Aggregate vectors into a small matrix in a single distributed pass."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playshelf.functions.vector_kernels import Vectors, iter_blocks


def sum_over_vectors(
    vectors: DataFrame,
    block_fn: Callable[[Vectors], np.ndarray],
    zero_value: np.ndarray,
) -> np.ndarray:
    """Sum `block_fn(block)` over all blocks of `vectors`, with the shape and dtype of `zero_value`.

    Each task emits one partial matrix, and Spark sums these by row index. Only the total is
    collected to the driver; its size depends on the vocabulary, not on the number of vectors.
    """
    shape, dtype = zero_value.shape, zero_value.dtype
    value_cols = [f"c{index}" for index in range(shape[1])]
    sql_type = "double" if dtype.kind == "f" else "bigint"
    schema = ", ".join(["row bigint", *[f"{name} {sql_type}" for name in value_cols]])

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape, dtype)
        for block in iter_blocks(batches):
            partial_sum += block_fn(Vectors.of(block))
        nonzero_rows = np.flatnonzero(partial_sum.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *partial_sum[nonzero_rows].T], ["row", *value_cols]
        )

    partial_sums = vectors.select("terms", "weights").mapInArrow(sum_partition, schema)
    rows, *columns = map(
        np.asarray, partial_sums.groupBy("row").sum(*value_cols).toArrow().columns
    )
    result = zero_value.copy()
    result[rows] = np.column_stack(columns)
    return result
