"""Tests that sequence packing preserves every document's token ids and adds little padding."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from playshelf.llm.packing import (
    assemble_sequences,
    cut_into_pieces,
    pack_documents,
    place_pieces,
)
from playshelf.llm.packing_plan import (
    find_exact_fit_combinations,
    overpadded_fractions,
    plan_sequences,
    solve_repeats,
)
from playshelf.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, packed_pieces
from playshelf.llm.tokenizer_files import tokenizer_path
from playshelf.llm.word_encoder import WordEncoder
from tests.llm.corpus import (
    documents,
    generate_text,
    add_conflicting_columns,
    add_edge_case_rows,
)

FRAGMENTS = [*"aSs'..,!?^ \n1éΣ\u0301\xa0\x1c", "'ll", "<|endoftext|>", "<|", "the"]


@pytest.fixture(scope="module")
def encoders():
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    return WordEncoder(tokenizer.to_str()), tokenizer


def reference_token_ids(
    texts: dict[int, str], tokenizer_name: str
) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in texts.values()
    )
    return {doc_id: [*encoding.ids, 2] for doc_id, encoding in zip(texts, encodings)}


@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**10]), min_size=1, max_size=24)
)
@settings(database=None, deadline=None, max_examples=300)
def test_plan_places_each_piece_once_within_capacity(counts):
    placed_counts = Counter()
    for combination, repeats in plan_sequences(np.array([0, *counts])):
        assert 0 < sum(combination.elements()) <= len(counts)
        placed_counts.update({length: n * repeats for length, n in combination.items()})
    assert placed_counts == Counter(dict(enumerate(counts, 1)))


def test_least_squares_outperforms_greedy_packing():
    """Greedy longest-first packing would pair the length-4 pieces and need 117 sequences."""
    histogram = np.bincount([4] * 100 + [3] * 200, minlength=11)
    assert plan_sequences(histogram) == [(Counter({4: 1, 3: 2}), 100)]


def test_least_squares_solution_is_optimal():
    histogram = np.append(0, np.random.default_rng(0).integers(1, 1000, 32))
    lengths, piece_counts = find_exact_fit_combinations(histogram > 0)
    repeats = solve_repeats(lengths, piece_counts, histogram)
    residual = histogram - np.bincount(
        lengths.ravel(), (piece_counts * repeats[:, None]).ravel()
    )
    neg_gradient = (piece_counts * lengths**2 * residual[lengths]).sum(axis=1)
    assert ((lengths * piece_counts).sum(axis=1) == 32).all() and repeats.min() >= 0
    assert neg_gradient.max() < 1 and np.abs(neg_gradient[repeats > 0]).max() < 1


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
@settings(database=None, deadline=None, max_examples=300)
def test_word_encoder_matches_full_text_tokenization(encoders, texts):
    word_encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = word_encoder.encode(pa.array(texts)).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == expected


def test_sample_packing_covers_all_tokens_with_little_padding(
    spark, sample_dir, sample_texts
):
    expected = reference_token_ids(sample_texts, PACKING_TOKENIZER)
    seq_lengths, doc_lengths = Counter(), Counter()
    pieces = packed_pieces(spark, sample_dir).collect()
    for piece in sorted(pieces, key=lambda row: row.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    for piece in sorted(pieces, key=lambda row: row.start):
        ids = np.array(expected[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (doc_lengths[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(ids[piece.start :][: piece.length])
        doc_lengths[piece.doc_id] += piece.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= 4096
    )
    assert seq_lengths.total() / (4096 * len(seq_lengths)) > 0.985


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, COUNTING_TOKENIZER])
def test_edge_case_documents_round_trip_through_sequences(spark, name):
    special_text = (
        "^ x^2 a<|endoftext|>b <|ENDOFTEXT|> e\u0301 \u0301ΟΔΟΣ it 's\x1c\u2003x"
    )
    duplicate_texts = {n: "same text" for n in range(10, 90)}
    rows, texts = add_edge_case_rows(
        {1: special_text, 2: "a " * 999, 3: generate_text(1, 300)} | duplicate_texts
    )
    pieces_df = cut_into_pieces(documents(spark, rows), tokenizer_path(name), 2, 1000)
    placed_df = place_pieces(pieces_df, 1000)
    pieces_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(placed_df, 1000, 7).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [7] * (1000 - sequence.n_tokens)
        for piece in sequence.pieces:
            pieces_by_doc[piece.doc_id][piece.start] = ids[piece.offset :][
                : piece.length
            ]
    reassembled = {
        n: [i for start in sorted(pieces) for i in pieces[start]]
        for n, pieces in pieces_by_doc.items()
    }
    assert reassembled == reference_token_ids(texts, name)


def test_flags_only_overpadded_pieces_of_inefficient_plans():
    def get_nonzero_fractions(lengths: list[int]) -> dict[int, float]:
        fractions = overpadded_fractions(
            plan_sequences(np.bincount(lengths, minlength=11)), 10, 0.02
        )
        return {
            length: fraction for length, fraction in enumerate(fractions) if fraction
        }

    assert get_nonzero_fractions([7] * 100 + [3] * 25 + [10] * 5) == {7: 0.75}
    assert (
        get_nonzero_fractions([7] * 100 + [3] * 95)
        == get_nonzero_fractions([7])
        == get_nonzero_fractions([7, 7])
        == {}
    )


@pytest.mark.parametrize("n_words", [22, 33, 48])
def test_poorly_fitting_documents_are_split_at_most_once(spark, n_words):
    texts = {n: " ".join(f"{7**n:0{n_words}}"[:n_words]) for n in range(2000)} | {
        -1: ""
    }
    docs_df = documents(spark, texts.items())
    path = tokenizer_path(PACKING_TOKENIZER)
    pieces = pack_documents(docs_df, path, 2, 64).collect()
    reassembled = defaultdict(list)
    seq_lengths = Counter()
    for piece in sorted(pieces, key=lambda row: row.start):
        assert (piece.start, piece.ids_crc32) == (
            len(reassembled[piece.doc_id]),
            zlib.crc32(piece.ids),
        )
        assert len(piece.ids) == 4 * piece.length > 0
        reassembled[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    for piece in sorted(pieces, key=lambda row: row.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert reassembled == reference_token_ids(texts, PACKING_TOKENIZER)
    assert max(Counter(piece.doc_id for piece in pieces).values()) == 2
    assert (
        max(seq_lengths.values()) <= 64
        and seq_lengths.total() / (64 * len(seq_lengths)) > 0.98
    )


def test_max_padding_can_disable_extra_splits(spark):
    docs_df = documents(spark, [(n, "a " * 40) for n in range(50)])
    pieces_df = pack_documents(
        docs_df, tokenizer_path(PACKING_TOKENIZER), 2, 64, max_padding=1
    )
    assert [row.length for row in pieces_df.collect()] == [41] * 50


def test_place_pieces_preserves_extra_columns_and_rejects_oversized_pieces(spark):
    pieces_df = spark.range(9).selectExpr(
        "id AS doc_id", "0 AS start", "3 AS length", "1 AS bin"
    )
    pieces_df = add_conflicting_columns(pieces_df).withColumn("offset", lit("old"))
    placed_df = place_pieces(pieces_df, 9)
    assert placed_df.columns == [*pieces_df.columns[:-1], "sequence_id", "offset"]
    assert Counter(row.offset for row in placed_df.collect()) == {0: 3, 3: 3, 6: 3}
    with pytest.raises(ValueError):
        place_pieces(pieces_df, 2)


def test_empty_input(spark):
    pieces_df = cut_into_pieces(
        documents(spark, []), tokenizer_path(PACKING_TOKENIZER), 2, 8
    )
    assert assemble_sequences(place_pieces(pieces_df, 8), 8, 0).isEmpty()
