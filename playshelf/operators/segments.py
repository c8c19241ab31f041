"""Segment the catalog with spherical k-means on the non-empty TF-IDF vectors.

Centers are matrices with a row per term and a unit-length column per segment. They are summed
in fixed point, so the result does not depend on partitioning or row order.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import rint, transform, xxhash64

from playshelf.functions.vector_kernels import (
    SCORE_TOLERANCE,
    Vectors,
    iter_blocks,
    nearest_center,
)
from playshelf.operators.term_sums import sum_over_vectors

# Number of distinct vectors sampled to initialize the centers, and of refinement passes over them.
SEED_SAMPLE_SIZE = 2048
SEED_PASSES = 8
MAX_PASSES = 100


class SegmentModel(NamedTuple):
    """Vectors are assigned to the nearest of `anchors`; `centers` are the normalized cluster means."""

    anchors: np.ndarray
    centers: np.ndarray


def fit_segments(
    vectors: DataFrame, n_terms: int, n_segments: int, tolerance: float
) -> SegmentModel:
    """Fit up to `n_segments` segments, until the reassigned fraction is at most `tolerance`."""
    sample = _sample_distinct_vectors(vectors)
    centers = anchors = _init_centers(sample, n_terms, min(n_segments, sample.count))
    n_vectors = vectors.count()
    if n_vectors == 0:
        return SegmentModel(anchors, centers)
    centers_are_means = False
    for _ in range(MAX_PASSES):
        sums, n_reassigned = _assign_and_sum(vectors, anchors, centers, n_vectors)
        if centers_are_means and n_reassigned <= tolerance * n_vectors:
            return SegmentModel(anchors, centers)
        centers_are_means = sums.any(axis=0).all()
        anchors = centers
        centers = _compute_centers(sums, sample)
    raise RuntimeError(f"the segments did not settle in {MAX_PASSES} passes")


def assign_segments(vectors: DataFrame, model: SegmentModel) -> DataFrame:
    """Return each vector's `cluster_id` and its cosine similarity to that segment's center."""
    anchors, centers = model

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_blocks(batches):
            block = Vectors.of(batch)
            labels = nearest_center(block.times(anchors))
            scores = block.times(centers)[np.arange(block.count), labels]
            columns = [batch["id"], labels.astype(np.int32), np.minimum(scores, 1.0)]
            yield pa.record_batch(columns, ["id", "cluster_id", "center_score"])

    return vectors.mapInArrow(assign, "id bigint, cluster_id int, center_score double")


def _assign_and_sum(
    vectors: DataFrame, anchors: np.ndarray, centers: np.ndarray, n_vectors: int
) -> tuple[np.ndarray, int]:
    """Sum the vectors by nearest center, and count those reassigned from their anchor's segment."""
    scale = 2.0 ** (62 - n_vectors.bit_length())
    shape = (centers.shape[0] + 1, centers.shape[1])

    def sum_block(block: Vectors) -> np.ndarray:
        scores = block.times(centers)
        assigned_scores = scores[
            np.arange(block.count), nearest_center(block.times(anchors))
        ]
        sums = np.zeros(shape, np.int64)
        indices = (block.terms, nearest_center(scores)[block.rows])
        np.add.at(sums, indices, np.rint(block.weights * scale).astype(np.int64))
        sums[-1, 0] = np.count_nonzero(
            scores.max(axis=1) > assigned_scores + SCORE_TOLERANCE
        )
        return sums

    totals = sum_over_vectors(vectors, sum_block, np.zeros(shape, np.int64))
    return totals[:-1] / scale, totals[-1, 0]


def _sample_distinct_vectors(vectors: DataFrame) -> Vectors:
    """Sample distinct vectors deterministically, rounding weights to ignore floating-point noise."""
    rounded = transform("weights", lambda weight: rint(weight * 1e12) / 1e12)
    distinct = vectors.select("terms", rounded.alias("weights")).distinct()
    hash_ordered = distinct.orderBy(xxhash64("terms", "weights"), "terms", "weights")
    return Vectors.of(hash_ordered.limit(SEED_SAMPLE_SIZE).toArrow())


def _init_centers(sample: Vectors, n_terms: int, n_segments: int) -> np.ndarray:
    """Initialize centers with k-means++ (Arthur and Vassilvitskii, SODA 2007), then refine them."""
    rng = np.random.default_rng(0)
    centers = np.zeros((n_terms, n_segments))
    distances = np.ones(sample.count)
    for segment in range(n_segments):
        seed_row = np.argmax(distances / rng.exponential(size=sample.count))
        centers[:, segment] = _dense(sample, seed_row, n_terms)
        distances = np.minimum(distances, 1 - sample.times(centers[:, [segment]])[:, 0])
    for _ in range(SEED_PASSES if n_segments else 0):
        sums = np.zeros_like(centers)
        labels = nearest_center(sample.times(centers))
        np.add.at(sums, (sample.terms, labels[sample.rows]), sample.weights)
        centers = _compute_centers(sums, sample)
    return centers


def _compute_centers(sums: np.ndarray, sample: Vectors) -> np.ndarray:
    """Normalize `sums` into centers, reseeding empty segments with the farthest sample vector."""
    norms = np.linalg.norm(sums, axis=0)
    centers = sums / np.where(norms > 0, norms, 1)
    for segment in np.flatnonzero(norms == 0):
        farthest_row = sample.times(centers).max(axis=1).argmin()
        centers[:, segment] = _dense(sample, farthest_row, len(centers))
    return centers


def _dense(sample: Vectors, row: int, n_terms: int) -> np.ndarray:
    row_mask = sample.rows == row
    return np.bincount(sample.terms[row_mask], sample.weights[row_mask], n_terms)
