"""Tests for the ordinal quality model, including its accuracy on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from playshelf.llm.quality import (
    TrainingConfig,
    fit_ordinal_model,
    grade_documents,
    select_documents,
)
from playshelf.llm.queries import CLEAN, fit_quality_model
from playshelf.llm.tables import read_table
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    generate_text,
    add_edge_case_rows,
    generate_words,
)


def make_ratings_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, grade int")


def generate_graded_text(doc_id: int) -> str:
    """Generate a synthetic text whose grade (0 to 3) equals its number of positive words."""
    rng = random.Random(doc_id)
    positive_words = rng.sample(
        ["lucid", "sound", "cited", "novel", "exact"], doc_id % 4
    )
    return " ".join(
        rng.sample(generate_words(0, 60), 20 - len(positive_words)) + positive_words
    )


@pytest.fixture(scope="module")
def model(spark):
    rows, _ = add_edge_case_rows({n: generate_graded_text(n) for n in range(800)})
    edge_case_ratings = [(1, 3), (2, None), (3, 9), (None, 0), (5000, 0)]
    ratings_df = make_ratings_df(
        spark, [(n, n % 4) for n in range(800)] + edge_case_ratings
    )
    return fit_ordinal_model(documents(spark, rows), ratings_df, 4)


def test_keep_rates_match_held_out_sample_labels(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    graded_df = grade_documents(
        docs_df, fit_quality_model(docs_df, labels_df.filter(~is_held_out)), CLEAN
    )
    by_label = graded_df.join(labels_df.filter(is_held_out), "doc_id").groupBy(
        "quality", "toxic"
    )
    keep_rates = {
        row[:2]: row[2] for row in by_label.agg(avg(col("kept").cast("int"))).collect()
    }
    assert keep_rates.pop((1, 0)) >= 0.97
    assert max(keep_rates.values()) <= 0.15


def test_expected_grade_predicts_unseen_ratings(spark, model):
    unseen_df = documents(
        spark, [(n, generate_graded_text(n)) for n in range(1000, 1200)]
    )
    predictions = collect_by_doc_id(
        grade_documents(unseen_df, model, 2),
        "expected_grade",
        "tail_probability",
        "kept",
    )
    assert (np.diff(model.thresholds) > 0).all()
    assert np.mean([round(row[0]) == n % 4 for n, row in predictions.items()]) >= 0.95
    assert np.mean([row[2] == (n % 4 >= 2) for n, row in predictions.items()]) >= 0.97
    assert all(
        is_kept == (tail_probability >= 0.5)
        for _, tail_probability, is_kept in predictions.values()
    )


def test_edge_case_rows_are_graded_independently(spark, model):
    rows, _ = add_edge_case_rows({3: generate_graded_text(3)})
    docs_df = documents(spark, rows)
    graded_df = grade_documents(docs_df, model, 3)
    assert graded_df.columns.count("kept") == 1
    grades = {row.text: row.expected_grade for row in graded_df.collect()}
    assert graded_df.count() == len(rows) and all(
        0 <= grade <= 3 for grade in grades.values()
    )
    assert grades[None] == grades[""]
    selected_df = select_documents(docs_df, model, 3)
    assert selected_df.dtypes == docs_df.dtypes
    assert selected_df.count() == graded_df.filter("kept").count() > 0
    assert collect_by_doc_id(
        grade_documents(documents(spark, [(1, None)]), model, 1), "expected_grade"
    ) == {1: (grades[""],)}
    assert grade_documents(documents(spark, []), model, 1).isEmpty()


def test_trains_on_few_very_long_documents(spark):
    docs_df = documents(spark, [(1, generate_text(1, 20_000)), (2, "spam " * 20_000)])
    model = fit_ordinal_model(docs_df, make_ratings_df(spark, [(1, 1), (2, 0)]), 2)
    assert collect_by_doc_id(grade_documents(docs_df, model, 1), "kept") == {
        1: (True,),
        2: (False,),
    }


def test_keeps_all_documents_when_training_data_is_missing_or_over_byte_limit(spark):
    docs_df = documents(spark, [(1, "twelve bytes")])
    for ratings, config in (
        ([], TrainingConfig()),
        ([(1, 0)], TrainingConfig(max_bytes=11)),
    ):
        untrained_model = fit_ordinal_model(
            docs_df, make_ratings_df(spark, ratings), 3, config
        )
        graded_df = grade_documents(docs_df, untrained_model, 2)
        assert collect_by_doc_id(graded_df, "expected_grade", "tail_probability") == {
            1: (2.0, 1.0)
        }
