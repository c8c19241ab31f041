"""End-to-end tests that each pipeline stage is applied and clean documents are retained."""

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES, run
from playshelf.llm.decontamination import find_contamination
from playshelf.llm.near_duplicates import near_duplicate_groups
from playshelf.llm.personal_data import find_spans
from playshelf.llm.tables import read_table
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    generate_text,
    add_edge_case_rows,
)

STAGE_NAMES = [name for name, _ in STAGES]


def write_pipeline_inputs(spark, input_dir, rows, items) -> str:
    tables = {
        "documents": documents(spark, rows).withColumn(
            "n_chars", lit(None).cast("bigint")
        ),
        "labels": spark.createDataFrame(
            [(1, None, None)], "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": spark.createDataFrame(items, "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{input_dir}/{name}.parquet")
    return str(input_dir)


def test_applies_every_stage_to_sample(spark, sample_dir, store):
    pieces_df = run(spark, sample_dir, store)
    filtered_df, deduped_df, clean_df, redacted_df = (
        spark.read.parquet(f"{store}/{name}") for name in STAGE_NAMES[:-1]
    )
    labels = collect_by_doc_id(
        read_table(spark, sample_dir, "labels"), "quality", "toxic"
    )
    retained_ids = collect_by_doc_id(filtered_df).keys()
    n_misclassified = sum(
        (doc_id in retained_ids) != (label == (1, 0))
        for doc_id, label in labels.items()
    )
    assert n_misclassified <= 0.02 * len(labels)
    assert collect_by_doc_id(deduped_df) == collect_by_doc_id(
        near_duplicate_groups(filtered_df).filter("kept")
    )
    contamination_df = find_contamination(
        deduped_df, read_table(spark, sample_dir, "benchmark")
    )
    assert collect_by_doc_id(clean_df) == collect_by_doc_id(
        contamination_df.filter("n_hit = 0")
    )
    assert len(retained_ids) > deduped_df.count() > clean_df.count()

    before = collect_by_doc_id(clean_df, "text")
    after = collect_by_doc_id(redacted_df, "text", "n_chars")
    assert before.keys() == after.keys() == {row.doc_id for row in pieces_df.collect()}
    for doc_id, (text, n_chars) in after.items():
        assert n_chars == len(text) and not find_spans(text)
        assert (text != before[doc_id][0]) == bool(find_spans(before[doc_id][0]))
    assert redacted_df.dtypes == read_table(spark, sample_dir, "documents").dtypes


def test_handles_edge_case_rows_and_extra_columns(spark, tmp_path, store):
    # The email address is synthetic test data.
    input_texts = {
        1: generate_text(1, 40),
        2: generate_text(1, 41),
        3: generate_text(2, 40),
        4: "ask jo [at] example.org",
    }
    rows, texts = add_edge_case_rows(input_texts)
    input_dir = write_pipeline_inputs(
        spark, tmp_path, rows, [(1, generate_text(2, 12))]
    )
    pieces_df = run(spark, input_dir, store)
    redacted_df = spark.read.parquet(f"{store}/{STAGE_NAMES[-2]}")
    assert redacted_df.dtypes == read_table(spark, input_dir, "documents").dtypes
    assert {row.doc_id for row in pieces_df.collect()} == texts.keys() - {2, 3}
    assert collect_by_doc_id(redacted_df, "text", "n_chars")[4] == ("ask [EMAIL]", 11)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_and_null_text(spark, tmp_path, rows):
    assert run(spark, write_pipeline_inputs(spark, tmp_path, rows, [])).count() == len(
        rows
    )
