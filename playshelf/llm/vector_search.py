"""Approximate cosine nearest-neighbor search with binary quantization (Gao and Long, SIGMOD 2024).

Each vector is normalized, centered, randomly rotated and encoded as its sign bits. Popcounts
against a coarsely quantized query, combined with a per-vector correction factor, give an unbiased
estimate of the cosine similarity and an error bound. Only vectors whose upper bound reaches the
exact scores already computed are reranked at full precision.

Query blocks are paired with index blocks in tiles of bounded size. Each tile emits only the top k
results per query, so duplicate vectors cannot inflate the shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from playshelf.llm.arrays import (
    binary_to_matrix,
    matrix_to_binary,
    parent_indices,
    concat_ranges,
    to_contiguous_array,
)
from playshelf.llm.frames import (
    Columns,
    map_batches,
    map_groups,
    deduplicate_by_id,
    settle,
)

QUERY_BITS = 4
VALUE_BATCH_SIZE = 2**19
# Allows for rounding error in the single-precision estimates.
ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Quantizer:
    """The centroid of the unit vectors and a random rotation into `n_bits` dimensions."""

    center: np.ndarray
    rotation: np.ndarray

    @property
    def n_bits(self) -> int:
        return self.rotation.shape[1]


@dataclass(frozen=True)
class BitIndex:
    """An index whose `rows` hold `vec_id`, `embedding`, packed `code`, `scale`, `bias`, `spread`."""

    rows: DataFrame
    size: int
    quantizer: Quantizer


def build_index(
    vectors: DataFrame, min_bits: int = 256, sample_size: int = 4096, seed: int = 0
) -> BitIndex:
    """Build a quantized index from the valid rows of `vectors` (`vec_id`, `embedding`).

    The centroid is fitted on at most `sample_size` rows. Codes have one bit per dimension, with a
    minimum of `min_bits`. Vectors that are null, empty, zero, or contain a null or non-finite
    component are dropped, and shorter vectors are zero-padded. Null and duplicate ids are handled
    by `deduplicate_by_id`, and other columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    size, n_dimensions = valid_vectors.select(
        count("*"), F.max(F.size("embedding"))
    ).first()
    n_dimensions = n_dimensions or 1
    sample = (
        valid_vectors.orderBy(xxhash64("vec_id"), "vec_id").limit(sample_size).toArrow()
    )
    center = _l2_normalize(_to_scaled_matrix(sample["embedding"], n_dimensions)).sum(
        axis=0
    ) / max(len(sample), 1)
    n_bits = 64 * math.ceil(max(n_dimensions, min_bits) / 64)
    gaussian = np.random.default_rng(seed).standard_normal((n_bits, n_dimensions))
    quantizer = Quantizer(center, np.linalg.qr(gaussian).Q.T)
    schema = "vec_id bigint, embedding array<double>, code binary, scale float, bias float, spread float"
    encoded = settle(
        map_batches(valid_vectors, partial(_encode, quantizer=quantizer), schema)
    )
    return BitIndex(encoded, size, quantizer)


def search(
    index: BitIndex,
    queries: DataFrame,
    k: int,
    deviations: float = 2.5,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id`, exact `score`.

    `queries` (`vec_id`, `embedding`) are validated as in `build_index` and never match their own
    id. Ties go to the smaller id, and with fewer than `k` candidates all are returned. The error
    bound is `deviations` standard errors: at 2.5, even a neighbor tied with the k-th result is
    reranked with over 99% probability.
    """
    queries = settle(_filter_valid_vectors(queries))
    n_query_blocks = max(1, math.ceil(queries.count() / block_rows))
    n_index_blocks = max(1, math.ceil(index.size / block_rows))

    def assign_tiles(
        df: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
    ) -> DataFrame:
        replica_ids = explode(sequence(lit(0), lit(n_replicas - 1).cast("bigint")))
        return df.withColumn(block_col, pmod(xxhash64("vec_id"), n_blocks)).withColumn(
            replica_col, replica_ids
        )

    index_rows = assign_tiles(
        index.rows, "index_block", n_index_blocks, "query_block", n_query_blocks
    )
    query_rows = assign_tiles(
        queries, "query_block", n_query_blocks, "index_block", n_index_blocks
    )
    tile_id = col("query_block") * n_index_blocks + col("index_block")
    tiles = index_rows.unionByName(query_rows, allowMissingColumns=True).withColumn(
        "tile", tile_id
    )
    kernel = partial(
        _search_tiles, quantizer=index.quantizer, k=k, deviations=deviations
    )
    neighbors = map_groups(
        tiles, "tile", kernel, "query_id bigint, vec_id bigint, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return neighbors.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def estimate_cosines(
    quantizer: Quantizer, queries: np.ndarray, index_batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the cosine and its standard error for each (query, index row) pair from the codes."""
    truncated = _l2_normalize(queries)[:, : len(quantizer.center)]
    rotated = ((truncated - quantizer.center) @ quantizer.rotation).astype(np.float32)
    minimum = rotated.min(axis=1, keepdims=True)
    step = np.maximum(
        np.ptp(rotated, axis=1, keepdims=True) / (2**QUERY_BITS - 1), 1e-30
    )
    levels = np.rint((rotated - minimum) / step).astype(np.uint8)

    codes = binary_to_matrix(index_batch["code"], np.uint64)
    code_words = np.ascontiguousarray(codes.T)
    quantized_dots = np.zeros((len(queries), len(codes)), np.int32)
    for bit in reversed(range(QUERY_BITS)):
        quantized_dots *= 2
        bit_plane = np.packbits(levels >> bit & 1, axis=1).view(np.uint64)
        for query_word, code_word in zip(bit_plane.T, code_words):
            quantized_dots += np.bitwise_count(query_word[:, None] & code_word)
    n_set_bits = np.bitwise_count(codes).sum(axis=1, dtype=np.float32)
    masked_sums = step * quantized_dots.astype(np.float32) + minimum * n_set_bits
    query_sums = (step * levels + minimum).sum(axis=1, keepdims=True)
    dot_products = (2 * masked_sums - query_sums) / math.sqrt(quantizer.n_bits)

    scale, bias, spread = (
        np.asarray(index_batch[name]) for name in ("scale", "bias", "spread")
    )
    estimates = (
        scale * dot_products
        + bias
        + (truncated @ quantizer.center).astype(np.float32)[:, None]
    )
    norms = np.linalg.norm(rotated, axis=1, keepdims=True)
    return estimates, np.sqrt((norms * spread) ** 2 + (step * scale) ** 2 / 12)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = col("embedding")
    typed = vectors.select(
        col("vec_id").cast("bigint"), embedding.cast("array<double>")
    )
    # Spark orders NaN above infinity.
    max_abs = greatest(array_max(embedding), -array_min(embedding))
    has_no_nulls = F.size(array_compact(embedding)) == F.size(embedding)
    is_valid = has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    return deduplicate_by_id(typed, "vec_id", "embedding").filter(is_valid)


def _to_scaled_matrix(
    embeddings: pa.Array | pa.ChunkedArray, min_width: int
) -> np.ndarray:
    """Stack the vectors, scaling each by a power of two to avoid overflow and preserve cosines."""
    embeddings = to_contiguous_array(embeddings)
    lengths = np.asarray(embeddings.value_lengths())
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)))
    matrix[parent_indices(lengths), concat_ranges(0, lengths)] = np.asarray(
        embeddings.flatten()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _encode(
    batches: Iterator[pa.RecordBatch], quantizer: Quantizer
) -> Iterator[Columns]:
    for batch in batches:
        residuals = (
            _l2_normalize(_to_scaled_matrix(batch["embedding"], len(quantizer.center)))
            - quantizer.center
        )
        rotated = residuals @ quantizer.rotation
        squared_norms = (residuals**2).sum(axis=1)
        code_projection = np.abs(rotated).sum(axis=1) / math.sqrt(quantizer.n_bits)
        scale = squared_norms / np.maximum(code_projection, 1e-30)
        spread = np.sqrt(
            np.maximum(scale**2 - squared_norms, 0) / (quantizer.n_bits - 1)
        )
        scalars = np.array([scale, residuals @ quantizer.center, spread], np.float32)
        codes = matrix_to_binary(np.packbits(rotated > 0, axis=1))
        yield batch["vec_id"], batch["embedding"], codes, *scalars


def _search_tiles(
    tiles: pa.RecordBatch, quantizer: Quantizer, k: int, deviations: float
) -> Iterator[Columns]:
    _, starts, sizes = np.unique(tiles["tile"], return_index=True, return_counts=True)
    for start, size in zip(starts, sizes):
        yield from _search_tile(tiles.slice(start, size), quantizer, k, deviations)


def _search_tile(
    tile: pa.RecordBatch, quantizer: Quantizer, k: int, deviations: float
) -> Iterator[Columns]:
    is_indexed = np.asarray(tile["code"].is_valid())
    candidates = np.flatnonzero(is_indexed)
    all_queries = np.flatnonzero(~is_indexed)
    if not len(candidates):
        return
    ids = np.asarray(tile["vec_id"])
    vectors = _to_scaled_matrix(tile["embedding"], len(quantizer.center))
    index_batch = tile.drop_columns("embedding").take(candidates)
    norms = np.linalg.norm(vectors, axis=1)

    def compute_cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        chunks = np.array_split(
            np.arange(len(a)), 1 + len(a) * vectors.shape[1] // VALUE_BATCH_SIZE
        )
        dots = np.concatenate(
            [(vectors[a[chunk]] * vectors[b[chunk]]).sum(axis=1) for chunk in chunks]
        )
        return np.where(ids[a] == ids[b], -np.inf, dots / (norms[a] * norms[b]))

    n_seeds = min(2 * k + 1, len(candidates))
    batch_size = max(1, VALUE_BATCH_SIZE // len(candidates))
    for start in range(0, len(all_queries), batch_size):
        queries = all_queries[start : start + batch_size]
        estimates, errors = estimate_cosines(quantizer, vectors[queries], index_batch)
        # Score the top estimates exactly to set the pruning threshold for the other candidates.
        seeds = np.argpartition(estimates, -n_seeds, axis=1)[:, -n_seeds:]
        seed_scores = compute_cosines(
            np.repeat(queries, n_seeds), candidates[seeds.ravel()]
        )
        thresholds = np.sort(seed_scores.reshape(seeds.shape), axis=1)[
            :, [-min(k, n_seeds)]
        ]
        should_rerank = (
            estimates + deviations * errors + ROUNDING_TOLERANCE >= thresholds
        )
        np.put_along_axis(should_rerank, seeds, True, axis=1)

        rows, columns = np.nonzero(should_rerank)
        query_idx = queries[rows]
        candidate_idx = candidates[columns]
        scores = compute_cosines(query_idx, candidate_idx)
        order = np.lexsort((ids[candidate_idx], -scores, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        top_k = top_k[np.isfinite(scores[top_k])]
        yield ids[query_idx[top_k]], ids[candidate_idx[top_k]], scores[top_k]
