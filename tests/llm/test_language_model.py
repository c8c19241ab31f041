"""Tests for distributed n-gram scoring against an in-memory reference, and for mixture weight fitting."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from playshelf.llm.language_model import fit_mixture_weights, score_documents
from playshelf.llm.queries import language_model_scores
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    split_lowercase_words,
    add_edge_case_rows,
)

COLUMNS = "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"


def compute_reference_scores(
    texts: dict[int, str], held_out_ids: set[int], weights: np.ndarray
) -> dict:
    def extract_ngrams(text: str) -> list[list[tuple]]:
        tokens = ["begin"] * len(weights) + split_lowercase_words(text) + ["end"]
        ends = range(len(weights) + 1, len(tokens) + 1)
        return [
            [tuple(tokens[end - n - 1 : end]) for n in range(len(weights))]
            for end in ends
        ]

    train_texts = [texts[doc_id] for doc_id in texts.keys() - held_out_ids]
    counts = Counter(
        ngram
        for text in train_texts
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    )
    context_counts = Counter()
    for ngram, count in counts.items():
        context_counts[ngram[:-1]] += count
    vocab_size = 1 + sum(len(ngram) == 1 for ngram in counts)
    scores = {}
    for doc_id, text in texts.items():
        score, unigram_counts = 0.0, [
            counts[ngrams[0]] for ngrams in extract_ngrams(text)
        ]
        for ngrams in extract_ngrams(text):
            probability = 1 / vocab_size
            for ngram, bucket_weights in zip(ngrams, weights):
                if context_count := context_counts[ngram[:-1]]:
                    weight = bucket_weights[context_count.bit_length()]
                    probability = (
                        weight * counts[ngram] / context_count
                        + (1 - weight) * probability
                    )
            score += math.log10(probability)
        base_score = sum(
            math.log10((count + 0.5) / (context_counts[()] + 0.5 * vocab_size))
            for count in unigram_counts
        )
        row = (
            doc_id in held_out_ids,
            len(unigram_counts),
            np.count_nonzero(unigram_counts),
            context_counts[()],
            base_score,
            score,
        )
        scores[doc_id] = pytest.approx(row, rel=1e-9)
    return scores


def generate_markov_texts(successor_prob: float) -> dict[int, str]:
    """Generate texts from a 40-word Markov chain: the next word with `successor_prob`, else a random one."""
    rng, texts = random.Random(0), {}
    for doc_id in range(200):
        word_ids = [rng.randrange(40)]
        while len(word_ids) < 30:
            word_ids.append(
                (word_ids[-1] + 1) % 40
                if rng.random() < successor_prob
                else rng.randrange(40)
            )
        texts[doc_id] = " ".join(f"w{word_id}" for word_id in word_ids)
    return texts


def test_sample_baseline_metrics_match_reference(spark, sample_dir, sample_texts):
    held_out_ids = {n for n in sample_texts if zlib.crc32(str(n).encode()) % 5 == 1}
    expected = compute_reference_scores(sample_texts, held_out_ids, np.zeros((1, 64)))
    actual = collect_by_doc_id(language_model_scores(spark, sample_dir), *COLUMNS)
    assert {n: row[:-1] for n, row in actual.items()} == {
        n: pytest.approx(row.expected[:-1]) for n, row in expected.items()
    }
    assert sum(actual[n][-1] - actual[n][-2] for n in held_out_ids) > 0


@pytest.mark.parametrize("order", [1, 3])
def test_scores_edge_case_rows_across_blocks_and_shards(
    spark, large_scale_plans, order
):
    rows, texts = add_edge_case_rows(
        generate_markov_texts(0.5) | {300: "The the THE " * 30_000}
    )
    is_held_out = when(col("doc_id") % 3 == 0, True)
    result = score_documents(documents(spark, rows), is_held_out, order, 2_000, 9_000)
    expected = compute_reference_scores(
        texts, {n for n in texts if n % 3 == 0}, result.weights
    )
    assert collect_by_doc_id(result.scores, *COLUMNS) == expected


def test_bigrams_are_weighted_only_if_they_generalize(spark):
    def fit_bigram_weight(successor_prob: float) -> float:
        docs_df = documents(spark, generate_markov_texts(successor_prob).items())
        return score_documents(docs_df, lit(False), order=2).weights[
            1, (150).bit_length()
        ]

    assert fit_bigram_weight(0.9) > 0.85
    assert fit_bigram_weight(0.0) < 0.1


def test_expectation_maximization_finds_maximum_likelihood_weight():
    """The log-likelihood 30 log(1 + 9 w) + 70 log(1 - w) is maximized at w = 2 / 9."""
    weights = fit_mixture_weights(
        np.array([3, 3]), np.array([10.0, 0.0]), np.array([30e6, 70e6])
    )
    assert weights[3] == weights[4] == pytest.approx(2 / 9)
    assert weights[0] == 0


def test_empty_training_set_and_empty_input(spark):
    scores_df = score_documents(documents(spark, [(1, "a b")]), lit(True)).scores
    assert collect_by_doc_id(scores_df, *COLUMNS) == {1: (True, 3, 0, 0, 0.0, 0.0)}
    assert score_documents(documents(spark, []), lit(False)).scores.isEmpty()
