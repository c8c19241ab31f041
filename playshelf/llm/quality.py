"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link.

One weight vector over hashed text features gives each document a score, and ordered thresholds
turn it into P(grade >= g) = sigmoid(score - threshold[g]) (McCullagh, 1980). Sharing the weights
keeps these probabilities ordered, and lets every rating inform every threshold.
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, xxhash64

from playshelf.llm.arrays import (
    Ragged,
    to_ragged_bytes,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    iter_text_slices,
)
from playshelf.llm.frames import (
    Columns,
    prepare_corpus,
    map_batches,
    release_memory,
    with_text_fields,
)
from playshelf.llm.words import (
    deduplicate_lists,
    hash_shingles,
    hash_words,
    build_separator_table,
)

FEATURE_BITS = 22
N_FEATURES = 2**FEATURE_BITS
WORD_SEPARATORS = build_separator_table(string.whitespace + string.punctuation)
# Map letters (in any language) and digits to their character class; leave other bytes unchanged.
SHAPE_OF_BYTE = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)
# Prefix lengths used as approximate stems, so that inflections of a word share features.
STEM_BYTES = (4, 6)
# Ratios are thermometer-encoded, with one feature per threshold exceeded.
FRACTION_THRESHOLDS = (0.01, 0.03, 0.1, 0.3, 0.5, 0.7)
N_SHAPE_PAIRS = 2**16


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and optimizer settings.

    Rated documents are sampled in order of their id hash, up to `max_documents` and a total of
    `max_bytes` of untruncated text. `l1` is the regularization strength, relative to the gradient
    noise for a sample of that size.
    """

    max_documents: int = 10_000
    max_bytes: int = 32 * 2**20
    steps: int = 800
    batch_documents: int = 64
    learning_rate: float = 0.5
    l1: float = 0.05


@dataclass(frozen=True)
class OrdinalModel:
    """Hashed feature indices, their nonzero `weights`, and the `thresholds` for grades 1 and up."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


class Features(NamedTuple):
    """A sparse matrix with one row per text."""

    columns: Ragged
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        lengths = self.columns.lengths
        products = weights[self.columns.values] * self.values
        return np.bincount(parent_indices(lengths), products, len(lengths))

    def rows(self, row_indices: np.ndarray) -> "Features":
        starts = self.columns.offsets[row_indices]
        lengths = self.columns.offsets[row_indices + 1] - starts
        indices = concat_ranges(starts, lengths)
        return Features(
            Ragged(self.columns.values[indices], lengths_to_offsets(lengths)),
            self.values[indices],
        )


def fit_ordinal_model(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    config: TrainingConfig = TrainingConfig(),
) -> OrdinalModel:
    """Fit a model on the documents in `ratings` (`doc_id`, `grade` from 0 to `n_grades` - 1).

    Null and out-of-range grades are ignored, and each document's lowest rating is used. Null text
    is treated as empty, and ids are handled as in `deduplicate_by_id`. If there are no rated
    documents, the model assigns the top grade to every text.
    """
    valid_ratings = ratings.filter(col("grade").between(0, n_grades - 1))
    grades = valid_ratings.groupBy("doc_id").agg(
        F.min("grade").cast("int").alias("grade")
    )
    sample = _bounded_sample(prepare_corpus(docs), grades, config)
    model = _fit(*_collect_examples(sample), n_grades, config)
    release_memory()
    return model


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` = P(grade >= `min_grade`), and `kept`.

    `kept` is true when `tail_probability` >= `min_probability`. Each row is graded independently
    on its full text, with null treated as empty, so duplicates are preserved and empty input gives
    empty output. Existing columns with the same names are replaced.
    """
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must be from 1 to {len(model.thresholds)}")

    def grade_batch(texts: pa.Array, weights: np.ndarray) -> Columns:
        tail_probs = _sigmoid(
            extract_text_features(texts).times(weights)[:, None] - model.thresholds
        )
        min_grade_probs = tail_probs[:, min_grade - 1]
        return (
            tail_probs.sum(axis=1),
            min_grade_probs,
            min_grade_probs >= min_probability,
        )

    def make_kernel() -> Callable[[pa.Array], Columns]:
        return partial(
            grade_batch, weights=np.bincount(model.features, model.weights, N_FEATURES)
        )

    schema = "expected_grade double, tail_probability double, kept boolean"
    return with_text_fields(docs, make_kernel, schema)


def select_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that `grade_documents` marks as `kept`, with their original columns."""
    nested_df = docs.select("text", struct("*").alias("document"))
    graded_df = grade_documents(nested_df, model, min_grade, min_probability)
    return graded_df.filter("kept").select("document.*")


def extract_text_features(texts: pa.Array) -> Features:
    """Extract hashed word, stem and style features.

    A count n saturates as 3n / (n + 2), so no word dominates. There is no length normalization,
    so an abusive word has the same weight in a long text as in a short one.
    """
    keys = [_style_feature_keys(texts)]
    for stem_bytes in (0, *STEM_BYTES):
        words = hash_words(texts, WORD_SEPARATORS, stem_bytes)
        keys.append(_keys(parent_indices(words.lengths), words.values + stem_bytes))
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    columns = Ragged((keys & N_FEATURES - 1).astype(np.int32), offsets)
    return Features(columns, (3 * counts / (counts + 2)).astype(np.float16))


def _style_feature_keys(texts: pa.Array) -> np.ndarray:
    """Return thermometer-encoded feature keys for character-shape bigram and repetition ratios."""
    text_bytes = to_ragged_bytes(texts)
    shapes = np.frombuffer(
        text_bytes.values.tobytes().translate(SHAPE_OF_BYTE), np.uint8
    )
    next_shapes = np.append(shapes[1:], np.uint8(0))
    next_shapes[text_bytes.offsets[1:] - 1] = 0
    bigram_keys = (
        parent_indices(text_bytes.lengths) << 16
        | shapes.astype(np.int64) << 8
        | next_shapes[: len(shapes)]
    )
    bigrams, counts = np.unique(bigram_keys, return_counts=True)
    repeat_ratios = _repetition_ratios(texts)

    rows = np.append(bigrams >> 16, np.tile(np.arange(len(texts)), len(repeat_ratios)))
    ratio_ids = np.append(
        bigrams & 0xFFFF,
        N_SHAPE_PAIRS + np.arange(len(repeat_ratios)).repeat(len(texts)),
    )
    n_exceeded = np.searchsorted(
        FRACTION_THRESHOLDS,
        np.append(counts / text_bytes.lengths[bigrams >> 16], repeat_ratios),
    )
    feature_ids = np.repeat(ratio_ids, n_exceeded) * len(
        FRACTION_THRESHOLDS
    ) + concat_ranges(0, n_exceeded)
    return _keys(np.repeat(rows, n_exceeded), mix64(feature_ids))


def _repetition_ratios(texts: pa.Array) -> np.ndarray:
    """Return each text's per-word rates of duplicate trigrams and consecutive repeated words."""
    words = hash_words(texts)
    trigrams = hash_shingles(texts, 3)
    rows = parent_indices(words.lengths)
    n_repeated_words = np.bincount(
        rows[~run_start_mask(rows, words.values)], minlength=len(texts)
    )
    n_duplicate_trigrams = trigrams.lengths - deduplicate_lists(trigrams).lengths
    return np.array([n_duplicate_trigrams, n_repeated_words]) / np.maximum(
        words.lengths, 1
    )


def _keys(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return rows << FEATURE_BITS | hashes.view(np.int64) & N_FEATURES - 1


def _bounded_sample(
    corpus: DataFrame, grades: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample by id and length, then fetch texts with a broadcast join to avoid shuffling them."""
    sizes_df = corpus.select("doc_id", octet_length("text").alias("n_bytes"))
    rated_df = sizes_df.filter(col("n_bytes") <= config.max_bytes).join(
        grades, "doc_id"
    )
    candidates = (
        rated_df.orderBy(xxhash64("doc_id"), "doc_id")
        .limit(config.max_documents)
        .toArrow()
    )
    sample = candidates[
        : np.searchsorted(np.cumsum(candidates["n_bytes"]), config.max_bytes, "right")
    ]
    return corpus.join(broadcast(corpus.sparkSession.createDataFrame(sample)), "doc_id")


def _collect_examples(sample: DataFrame) -> tuple[Features, np.ndarray]:
    """Collect the sample's features and grades to the driver, sorted by `doc_id`."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in iter_text_slices(batches):
            columns, values = extract_text_features(batch["text"])
            serialized = (
                columns.to_binary(),
                Ragged(values, columns.offsets).to_binary(),
            )
            yield batch["doc_id"], batch["grade"], *serialized

    schema = "doc_id bigint, grade int, columns binary, values binary"
    examples = map_batches(sample, featurize, schema).toArrow().sort_by("doc_id")
    release_memory()
    columns, values = (
        to_ragged_bytes(examples["columns"]),
        to_ragged_bytes(examples["values"]).values,
    )
    columns = Ragged(columns.values.view(np.int32), columns.offsets // 4)
    return Features(columns, values.view(np.float16)), np.asarray(examples["grade"])


def _fit(
    features: Features, grades: np.ndarray, n_grades: int, config: TrainingConfig
) -> OrdinalModel:
    """Maximize the likelihood using AdaGrad dual averaging, with an L1 penalty for sparsity.

    Thresholds are parameterized as an initial value plus positive increments to keep them ordered.
    """
    if not len(grades):
        return OrdinalModel(
            np.empty(0, np.int64), np.empty(0), np.full(n_grades - 1, -np.inf)
        )
    scales = _feature_log_ratios(features, grades)
    penalty = config.l1 / np.sqrt(len(grades))
    grad_sums, grad_sq_sums = np.zeros((2, N_FEATURES), np.float32)
    threshold_params, param_grad_sq_sums = np.zeros(n_grades - 1), np.zeros(
        n_grades - 1
    )

    def compute_weights(columns: np.ndarray, step: int) -> np.ndarray:
        excess = np.maximum(
            np.abs(grad_sums[columns]) - penalty * (step + config.steps) / 2, 0
        )
        rates = config.learning_rate / (
            1 / config.batch_documents + np.sqrt(grad_sq_sums[columns])
        )
        return -np.sign(grad_sums[columns]) * excess * rates

    def compute_thresholds() -> np.ndarray:
        return np.cumsum(np.append(threshold_params[0], np.exp(threshold_params[1:])))

    rng = np.random.default_rng(0)
    for step in range(config.steps):
        sampled_rows = rng.integers(len(grades), size=config.batch_documents)
        # Read each sampled document only once, as it may be very long.
        unique_rows, row_inverse = np.unique(sampled_rows, return_inverse=True)
        batch = features.rows(unique_rows)
        columns, column_inverse = np.unique(batch.columns.values, return_inverse=True)
        scaled_values = batch.values * scales[batch.columns.values]
        batch = Features(Ragged(column_inverse, batch.columns.offsets), scaled_values)
        scores = batch.times(compute_weights(columns, step))
        sample_grad, threshold_grad = _loss_gradients(
            scores[row_inverse], grades[sampled_rows], compute_thresholds()
        )
        score_grad = np.bincount(row_inverse, sample_grad)
        weight_grad = np.bincount(
            column_inverse, np.repeat(score_grad, batch.columns.lengths) * batch.values
        )
        grad_sums[columns] += weight_grad
        grad_sq_sums[columns] += weight_grad**2
        param_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.exp(threshold_params[1:])
        )
        param_grad_sq_sums += param_grad**2
        threshold_params -= (
            config.learning_rate * param_grad / np.sqrt(param_grad_sq_sums + 1e-12)
        )
    active_columns = np.flatnonzero(grad_sums)
    weights = compute_weights(active_columns, config.steps) * scales[active_columns]
    return OrdinalModel(
        active_columns[weights != 0], weights[weights != 0], compute_thresholds()
    )


def _feature_log_ratios(features: Features, grades: np.ndarray) -> np.ndarray:
    """Return each feature's largest absolute one-vs-rest log-count ratio, net of standard error.

    Scaling by this ratio lets the model learn rare but predictive words from few examples, and
    keeps neutral words from fitting noise (Wang and Manning, ACL 2012).
    """

    def count_features(columns: np.ndarray) -> np.ndarray:
        counts = np.zeros(N_FEATURES, np.int32)
        np.add.at(counts, columns, np.int32(1))
        return counts

    total_counts = count_features(features.columns.values)
    active_columns = np.flatnonzero(total_counts)
    scales = np.zeros(N_FEATURES, np.float32)
    for grade in np.unique(grades):
        grade_columns = features.columns.values[
            np.repeat(grades == grade, features.columns.lengths)
        ]
        prior = (len(grade_columns) + 1) / (len(features.values) + 2)
        grade_counts = count_features(grade_columns)[active_columns] + 2 * prior
        rest_counts = total_counts[active_columns] + 2 - grade_counts
        log_ratio = np.abs(
            np.log(grade_counts / prior) - np.log(rest_counts / (1 - prior))
        )
        scales[active_columns] = np.maximum(
            scales[active_columns],
            log_ratio - np.sqrt(1 / grade_counts + 1 / rest_counts),
        )
    return scales


def _loss_gradients(
    scores: np.ndarray, grades: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of mean -log P(grade) with respect to the scores and thresholds."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    low, high = bounds[grades], bounds[grades + 1]
    width_term = np.exp(low - high) / -np.expm1(low - high)
    low_grad = (_sigmoid(low - scores) + width_term) / len(scores)
    high_grad = (-_sigmoid(scores - high) - width_term) / len(scores)
    bound_grad = np.bincount(
        np.append(grades, grades + 1), np.append(low_grad, high_grad), len(bounds)
    )
    return -(low_grad + high_grad), bound_grad[1:-1]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
