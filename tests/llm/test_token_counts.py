"""Tests that token counts from the compiled transducers exactly match the tokenizer library."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playshelf.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, token_counts
from playshelf.llm.token_counts import (
    TextTokenCounter,
    compile_tokenizer,
    with_token_counts,
)
from playshelf.llm.tokenizer_files import tokenizer_path
from tests.llm.corpus import collect_by_doc_id, documents, add_edge_case_rows

FRAGMENTS = [
    *"''  \n\tstrvelLd1.é\u00a0\x1c\x85中😀",
    "<|endoftext|>",
    "<|",
    "the",
    "ing",
    "'ll",
]


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(tokenizer_path(COUNTING_TOKENIZER))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    return TextTokenCounter(
        compile_tokenizer(Path(tokenizer_path(COUNTING_TOKENIZER)).read_text())
    )


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
@settings(database=None, deadline=None, max_examples=400)
def test_counts_match_library_on_arbitrary_texts(counter, library_count, texts):
    assert counter.count(pa.array(texts)).tolist() == list(map(library_count, texts))


def test_counts_match_library_on_pretokens_spanning_many_chunks(counter, library_count):
    rng = random.Random(0)
    texts = [
        prefix + pattern * 20_001
        for prefix in ("", "b")
        for pattern in (*"a= 0é", "abc")
    ]
    texts += [
        "".join(rng.choices(alphabet, k=30_000))
        for alphabet in ("ab", "-=*", "etaoinshr")
    ]
    texts += ["".join(chr(rng.choice(range(0xE000, 0x32000))) for _ in range(20_000))]
    assert counter.count(pa.array(texts)).tolist() == list(map(library_count, texts))


def test_counts_match_library_on_sample(spark, sample_dir, sample_texts, library_count):
    expected_counts = {
        n: (len(text.encode()), library_count(text)) for n, text in sample_texts.items()
    }
    actual = collect_by_doc_id(
        token_counts(spark, sample_dir), "n_bytes", "n_tokens", "over_limit"
    )
    assert actual == {n: (*row, row[1] > 512) for n, row in expected_counts.items()}


def test_handles_edge_case_rows_and_empty_input(spark, library_count):
    path, (rows, _) = tokenizer_path(COUNTING_TOKENIZER), add_edge_case_rows({})
    result_rows = with_token_counts(documents(spark, rows), path).collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        assert row.n_bytes == len((row.text or "").encode())
        assert row.n_tokens == library_count(row.text)
    assert with_token_counts(documents(spark, []), path).isEmpty()


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError):
        compile_tokenizer(Path(tokenizer_path(PACKING_TOKENIZER)).read_text())
