"""Tests that words and shingles map one-to-one to hashes and that varint counts round-trip."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from playshelf.llm.arrays import (
    Ragged,
    decode_varints,
    lengths_to_offsets,
    encode_varints,
)
from playshelf.llm.words import deduplicate_lists, hash_shingles, hash_words
from tests.llm.corpus import split_lowercase_words

TEXTS = st.lists(st.text("aAbÉé\x00 \n", max_size=40), min_size=1, max_size=6)


def assert_one_to_one(expected: list[list], hashes) -> None:
    assert hashes.lengths.tolist() == [len(items) for items in expected]
    all_items = [item for items in expected for item in items]
    assert (
        len(set(all_items))
        == len(set(hashes.values))
        == len(set(zip(all_items, hashes.values)))
    )


@given(TEXTS)
@settings(database=None, deadline=None)
def test_words_map_one_to_one_to_hashes(texts):
    sliced_texts = pa.array(["skipped", *texts])[1:]
    assert_one_to_one(
        [split_lowercase_words(text) for text in texts], hash_words(sliced_texts)
    )


@given(TEXTS)
@settings(database=None, deadline=None)
def test_shingles_do_not_cross_text_boundaries(texts):
    expected = [
        [tuple(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))]
        for words in map(split_lowercase_words, texts)
    ]
    hashes = hash_shingles(pa.array(texts), 3)
    assert_one_to_one(expected, hashes)
    assert deduplicate_lists(hashes).lengths.tolist() == [
        len(set(shingles)) for shingles in expected
    ]


@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1)), min_size=1))
@settings(database=None, deadline=None)
def test_varint_encoding_round_trips_each_list(count_lists):
    counts = Ragged(
        np.array(sum(count_lists, []), np.int64),
        lengths_to_offsets(list(map(len, count_lists))),
    )
    encoded = encode_varints(counts)
    assert [
        decode_varints(encoded[n : n + 1]).tolist() for n in range(len(count_lists))
    ] == count_lists
