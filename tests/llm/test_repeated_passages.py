"""Tests that all exact and near-duplicate passages are detected, with no false positives."""

import random
from collections import defaultdict
from itertools import product
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from playshelf.llm import alignment, repeated_passages, shared_regions
from playshelf.llm.alignment import align_passages
from playshelf.llm.arrays import Ragged, lengths_to_offsets
from playshelf.llm.frames import settle
from playshelf.llm.prospects import SourceIndex
from playshelf.llm.queries import texts_without_repeats
from playshelf.llm.repeated_passages import (
    CompactWindows,
    compact_windows,
    find_repeated_passages,
    remove_repeated_passages,
)
from playshelf.llm.tables import read_table
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    split_lowercase_words,
    generate_text,
    add_edge_case_rows,
    generate_words,
)
from tests.support import collect_sorted_tuples


def expected_exact_repeats(texts: dict[int, str]) -> set[tuple[int, int]]:
    first_doc_by_hash, repeated_positions = {}, set()
    for doc_id in sorted(texts):
        words = split_lowercase_words(texts[doc_id])
        for start in range(len(words) - 49):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[start : start + 50])), doc_id
                )
                < doc_id
            ):
                repeated_positions.update((doc_id, n) for n in range(start, start + 50))
    return repeated_positions


def expected_near_repeats(texts: dict[int, str]) -> set[tuple[int, int]]:
    """Find near duplicates by brute force, trying every shingle chain in every earlier document."""
    shingle_index = defaultdict(list)
    repeated_positions = set()
    for doc_id in sorted(texts):
        words, matches_by_source = split_lowercase_words(texts[doc_id]), defaultdict(
            set
        )
        shingles = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
        for i, shingle in enumerate(shingles):
            for source_id, j in shingle_index[shingle]:
                matches_by_source[source_id].add((i, j))
        for matches in matches_by_source.values():
            for i, j in (
                match
                for match in matches
                if (match[0] - 1, match[1] - 1) not in matches
            ):
                repeated_positions.update(
                    (doc_id, n) for n in range(i, find_max_match_end(matches, i, j))
                )
        for i, shingle in enumerate(shingles):
            shingle_index[shingle].append((doc_id, i))
    return repeated_positions


def find_max_match_end(
    matches: set[tuple[int, int]], start: int, source_start: int
) -> int:
    chain_lengths = {(start, source_start): 1}
    end = start
    for i, j in sorted(matches):
        if n := chain_lengths.get((i, j)):
            if i - start >= 45 and n / (i - start + j - source_start + 2 - n) >= 0.75:
                end = i + 5
            lookahead = 2 if (i + 1, j + 1) in matches else 14
            for next_match in matches.intersection(
                product(*(range(k + 1, k + lookahead) for k in (i, j)))
            ):
                chain_lengths[next_match] = max(chain_lengths.get(next_match, 0), n + 1)
    return end


def detect_repeated_positions(
    spark, texts: dict[int, str], **method: int
) -> set[tuple[int, int]]:
    docs_df = documents(spark, texts.items())
    passages = find_repeated_passages(docs_df, CompactWindows(**method)).collect()
    assert_passages_match_sources(passages, texts)
    return {(row.doc_id, n) for row in passages for n in range(row.start, row.end)}


def wrap_in_documents(passages: list[list[str]]) -> dict[int, str]:
    """Place each passage in a separate document, starting at word offset 60."""
    return {
        n: " ".join(
            [
                *generate_words(10**6 + n, 60),
                *passage,
                *generate_words(2 * 10**6 + n, 60),
            ]
        )
        for n, passage in enumerate(passages)
    }


def generate_fragmented_passages(n_passages: int) -> dict[int, str]:
    """Generate two fragments, a full copy and a one-word edit of each synthetic passage."""
    passages = []
    for original in (generate_words(n, 60) for n in range(n_passages)):
        passages += (
            original[:40],
            original[20:],
            original,
            [*original[:30], "changed", *original[31:]],
        )
    return wrap_in_documents(passages)


def generate_shifted_passages(n_passages: int) -> dict[int, str]:
    """Generate passages of 50 to 70 words, each with a copy that has words inserted or deleted."""
    rng, passages = random.Random(0), []
    for n in range(n_passages):
        original = generate_words(n, rng.randint(50, 70))
        position = rng.randint(5, len(original) - 8)
        size = rng.randint(1, 3)
        suffix = (
            ["inserted"] * size + original[position:]
            if n % 2
            else original[position + size :]
        )
        passages += original, original[:position] + suffix
    return wrap_in_documents(passages)


def assert_passages_match_sources(passages: list, texts: dict[int, str]) -> None:
    def build_shingles(words: list[bytes]) -> list[tuple]:
        return [tuple(words[n : n + 5]) for n in range(len(words) - 4)]

    covered_positions = {
        (row.doc_id, n) for row in passages for n in range(row.start, row.end)
    }
    assert expected_exact_repeats(texts) <= covered_positions
    for row in passages:
        shingles = build_shingles(
            split_lowercase_words(texts[row.doc_id])[row.start : row.end]
        )
        source_shingles = set(
            build_shingles(
                split_lowercase_words(texts[row.source_id])[row.source_start :]
            )
        )
        assert (
            row.source_id < row.doc_id
            and len(shingles) == row.end - row.start - 4 >= 46
        )
        assert (
            sum(shingle in source_shingles for shingle in shingles) / len(shingles)
            >= row.similarity
            >= 0.75
        )


@given(st.lists(st.lists(st.integers(0, 9), max_size=30), min_size=1, max_size=4))
@settings(database=None, deadline=None)
def test_each_long_subsequence_maps_to_one_window_rooted_at_its_min_hash(hash_lists):
    hashes = Ragged(
        np.array(sum(hash_lists, []), np.uint32),
        lengths_to_offsets(list(map(len, hash_lists))),
    )
    starts, roots, ends = compact_windows(hashes, 4)
    for low, high in zip(hashes.offsets, hashes.offsets[1:]):
        for i, j in ((i, j) for i in range(low, high) for j in range(i + 4, high + 1)):
            (root,) = roots[(starts <= i) & (i <= roots) & (roots < j) & (j <= ends)]
            assert hashes.values[root] == hashes.values[i:j].min()


def test_alignment_of_periodic_texts_matches_brute_force():
    rng = random.Random(0)

    def generate_periodic_shingles(period: int) -> Ragged:
        values = [1 + n % period for n in range(rng.randint(50, 110))]
        for _ in range(rng.randint(0, 3)):
            position = rng.randrange(len(values))
            values[position : position + rng.randint(0, 14)] = [0] * rng.randint(0, 14)
        return Ragged(np.array(values, np.uint32), lengths_to_offsets([len(values)]))

    for period in range(10, 60):
        target = generate_periodic_shingles(period)
        source = generate_periodic_shingles(period)
        is_match = (target.values[:, None] == source.values) & (source.values > 0)
        matches = set(map(tuple, np.argwhere(is_match).tolist()))
        run_starts = [(i, j) for i, j in matches if (i - 1, j - 1) not in matches]
        expected = {
            n
            for i, j in run_starts
            for n in range(i, find_max_match_end(matches, i, j) - 4)
        }
        for run_threshold in (0, 10**6):
            with patch("playshelf.llm.alignment.FEW_RUNS", run_threshold):
                alignments = list(align_passages(target, source, 46, 12, 0.75))
            assert {
                n for _, start, end, *_ in alignments for n in range(start, end)
            } == expected


def test_removes_repeated_passages_from_sample(spark, sample_dir, sample_texts):
    passages = find_repeated_passages(
        read_table(spark, sample_dir, "documents")
    ).collect()
    assert_passages_match_sources(passages, sample_texts)
    removed_positions = {
        (row.doc_id, n) for row in passages for n in range(row.start, row.end)
    }
    cleaned_texts = collect_by_doc_id(texts_without_repeats(spark, sample_dir), "text")
    assert removed_positions and cleaned_texts.keys() == sample_texts.keys()
    for doc_id, text in sample_texts.items():
        expected = [
            word
            for n, word in enumerate(split_lowercase_words(text))
            if (doc_id, n) not in removed_positions
        ]
        assert split_lowercase_words(cleaned_texts[doc_id][0]) == expected


def test_handles_minimum_length_passages_edits_and_edge_case_rows(spark):
    edited = generate_words(2, 200)
    edited[40], edited[80:80], edited[120:123], edited[160] = (
        "changed",
        ["two", "more"],
        [],
        "too",
    )
    rows, texts = add_edge_case_rows(
        {
            1: f"{generate_text(10, 7)} {generate_text(1, 50)} {generate_text(11, 9)} {generate_text(2, 200)}",
            2: f"Before:\n{generate_text(1, 50).title().replace('É', 'é')}  after.",
            3: f"{generate_text(12, 20)} {generate_text(1, 49)} {generate_text(13, 20)}",
            4: " ".join(edited),
            5: f"{generate_text(3, 60)} {generate_text(3, 60)}",
            6: "again " * 3000,
            7: "once " + "again " * 70,
        }
    )
    columns = "n_words", "removed_words", "has_repeats", "source_ids", "text"
    expected = {
        n: (len(split_lowercase_words(text)), 0, False, [], text)
        for n, text in texts.items()
    }
    expected[2] = 52, 50, True, [1], "Before:\nafter."
    expected[4] = 199, 199, True, [1], ""
    expected[7] = 71, 70, True, [6], "once "
    assert (
        collect_by_doc_id(remove_repeated_passages(documents(spark, rows)), *columns)
        == expected
    )


def test_earlier_fragments_do_not_mask_exact_duplicate(spark):
    passage = generate_words(1, 60)
    fragments = passage[:40], passage[20:], passage, passage
    texts = [
        [*generate_words(10 + n, 60), *words, *generate_words(20 + n, 60)]
        for n, words in enumerate(fragments)
    ]
    repeats = find_repeated_passages(
        documents(spark, enumerate(map(" ".join, texts)))
    ).collect()
    covered_positions = {
        (row.doc_id, row.source_id, n)
        for row in repeats
        for n in range(row.start, row.end)
    }
    assert covered_positions == {(3, 2, n) for n in range(60, 120)}


def test_earlier_fragments_do_not_mask_near_duplicate(spark):
    expected = set(product(range(3, 200, 4), range(60, 120)))
    assert (
        detect_repeated_positions(spark, generate_fragmented_passages(50)) == expected
    )


def test_chained_variants_match_brute_force(spark, large_scale_plans):
    # Build synthetic clusters in which each text is a mutated copy of an earlier one.
    rng, passages = random.Random(0), []
    for n in range(25):
        cluster = [generate_words(n, rng.randint(45, 130))]
        for _ in range(12):
            variant = rng.choice(cluster)[rng.randint(0, 6) :]
            for _ in range(rng.randint(0, 3)):
                position = rng.randrange(len(variant) + 1)
                replacement = rng.choice(
                    [
                        variant[max(position - 6, 0) :],
                        generate_words(rng.getrandbits(40), 9),
                    ]
                )
                variant[position : position + rng.choice([0, 1, 2, 8, 9])] = (
                    replacement[: rng.choice([0, 1, 6, 9])]
                )
            cluster.append(variant)
        passages += rng.sample(cluster, len(cluster))
    texts = wrap_in_documents(passages)
    assert detect_repeated_positions(spark, texts) == expected_near_repeats(texts)


def test_detects_edited_passages_without_exact_fifty_word_match(spark):
    texts = {}
    for n in range(200):
        edited = [
            word if position % 45 != 30 else "edit"
            for position, word in enumerate(generate_words(n, 100))
        ]
        texts[n] = (
            f"{generate_text(1000 + n, 80)} {generate_text(n, 100)} {generate_text(2000 + n, 80)}"
        )
        texts[200 + n] = " ".join(
            [*generate_words(3000 + n, 70), *edited, *generate_words(4000 + n, 70)]
        )
    passages = find_repeated_passages(documents(spark, texts.items())).collect()
    assert_passages_match_sources(passages, texts)
    assert not expected_exact_repeats(texts)
    assert len({row.doc_id for row in passages}) >= 0.99 * 200


def test_detects_short_passages_across_insertion_or_deletion(spark):
    texts = generate_shifted_passages(300)
    expected = expected_near_repeats(texts)
    assert len({doc_id for doc_id, _ in expected}) > 250
    assert (
        detect_repeated_positions(spark, texts)
        == detect_repeated_positions(spark, texts, n_hashes=1)
        == expected
    )


def test_high_frequency_passage_is_attributed_to_earliest_document(
    spark, large_scale_plans
):
    texts = {
        n: f"{generate_text(100 + n, n)} {generate_text(1, 70)} {generate_text(200 + n, 9)}"
        for n in range(1, 40)
    }
    method = CompactWindows(task_shingles=300)
    passages_df = find_repeated_passages(documents(spark, texts.items()), method)
    expected = [(n, n, n + 70, 1, 1, 1.0) for n in range(2, 40)]
    assert collect_sorted_tuples(passages_df, *passages_df.columns) == expected


def test_near_duplicate_pairs_are_not_materialized(spark, monkeypatch):
    # Synthetic near duplicates with two edits each. Only the last is similar enough to match another.
    passages = []
    for n, (first_edit, second_edit) in enumerate(product(range(9, 26), range(32, 49))):
        passages.append(generate_words(1, 58))
        passages[n][first_edit], passages[n][second_edit] = f"early{n}", f"late{n}"
    passages.append([word.replace("late150", "changed") for word in passages[150]])
    row_counts = []

    def materialize_and_count(df):
        materialized_df = settle(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(repeated_passages, "settle", materialize_and_count)
    positions = detect_repeated_positions(
        spark, wrap_in_documents(passages), tile_shingles=5000
    )
    assert positions == set(product([289], range(60, 118)))
    assert max(row_counts) < 50 * len(passages)


def test_candidate_spans_cover_all_aligned_passages():
    rng = random.Random(0)
    rule = CompactWindows().rule
    n_passages = 0

    def generate_variant(period: int) -> np.ndarray:
        values = [1 + n % period for n in range(130)]
        for _ in range(rng.randint(0, 5)):
            position = rng.randrange(len(values))
            size = rng.randint(0, 14)
            copied_span = values[rng.randrange(len(values)) :][:size]
            values[position : position + rng.randint(0, 14)] = rng.choice(
                [[0] * size, copied_span]
            )
        return np.array(values, np.uint32)

    def to_ragged(arrays: list[np.ndarray]) -> Ragged:
        return Ragged(
            np.concatenate(arrays), lengths_to_offsets(list(map(len, arrays)))
        )

    for period in range(15, 200, 2):
        target = generate_variant(period)
        sources = to_ragged([generate_variant(period) for _ in range(20)])
        bounds = np.hstack(
            list(SourceIndex(sources).prospects(target, np.arange(20), rule))
        )
        for n, start, end, *_ in align_passages(
            to_ragged([target] * 20), sources, *rule
        ):
            assert ((bounds[0] == n) & (bounds[1] <= start) & (end <= bounds[2])).any()
            n_passages += 1
    assert n_passages > 1000


def test_shingle_encoding_is_compact_and_preserves_doc_ids():
    doc_ids = [2**63 - 1, -(2**63), 0, -1, *range(5, 50)]
    batch = pa.record_batch(
        {"doc_id": doc_ids, "text": [generate_text(1, 304)] * len(doc_ids)}
    )
    (columns,) = shared_regions._shard_shingles([batch], 5, 16)
    encoded = pa.record_batch(
        list(columns), ["shard", "first_id", "id_steps", "places", "shingles"]
    )
    assert sorted(shared_regions._decode_doc_ids(encoded).tolist()) == sorted(
        doc_ids * 300
    )
    assert encoded.nbytes < 8 * 300 * len(doc_ids)


def test_windows_are_computed_once_per_text(spark, monkeypatch):
    n_texts = spark.sparkContext.accumulator(0)
    original_windows = repeated_passages._windows

    def compute_windows_and_count(batches, method):
        for batch in batches:
            n_texts.add(batch.num_rows)
            yield from original_windows([batch], method)

    monkeypatch.setattr(repeated_passages, "_windows", compute_windows_and_count)
    assert detect_repeated_positions(
        spark, wrap_in_documents([generate_words(1, 60)] * 3)
    ) == set(product([1, 2], range(60, 120)))
    assert n_texts.value == 3


def test_batched_probe_selection_matches_row_by_row():
    rng, rows = random.Random(0), []
    for doc_id in range(200):
        n_earlier = np.array(
            rng.choices([0, 1, 7], [1, 2, 2], k=rng.randint(34, 150)), np.uint32
        )
        keys = (
            (1 + np.arange(len(n_earlier), dtype=np.uint32)) * (n_earlier > 0)
        ).tobytes()
        spans = [
            {"start": n, "end": n + 90}
            for n in rng.sample(range(300), rng.randint(0, 3))
        ]
        binary_columns = {
            "shingles": keys,
            "shards": keys,
            "n_earlier": n_earlier.tobytes(),
        }
        rows.append(
            {"doc_id": doc_id, "start": 100, "spans": spans or None, **binary_columns}
        )

    def collect_probes(batches: list[pa.RecordBatch]) -> list[tuple]:
        outputs = repeated_passages._select_probes(batches, CompactWindows())
        return [
            row
            for columns in outputs
            for row in zip(*(pa.array(c).to_pylist() for c in columns))
        ]

    batch = pa.RecordBatch.from_pylist(rows)
    original_search = repeated_passages.possible_passages
    with patch.object(
        repeated_passages, "possible_passages", wraps=original_search
    ) as search_spy:
        batched_probes = collect_probes([batch])
    assert batched_probes == collect_probes(
        [batch[n : n + 1] for n in range(len(rows))]
    )
    assert 50 < len(batched_probes) < len(rows) and search_spy.call_count == 1


@given(
    st.lists(st.tuples(st.integers(0, 60), st.integers(1, 20), st.integers(-30, 30)))
)
@settings(database=None, deadline=None)
def test_run_links_match_brute_force(run_specs):
    runs = sorted((start + size, start, shift) for start, size, shift in run_specs)
    expected = []
    for (n, (end, start, shift)), (prev_index, (prev_end, _, prev_shift)) in product(
        enumerate(runs), repeat=2
    ):
        prev_ends = prev_end, prev_end + prev_shift - shift
        resume_position = max(start, *prev_ends)
        if resume_position < end and resume_position - min(prev_ends) <= 12:
            expected.append([prev_index, n, end - resume_position])
    with patch.object(alignment, "PAIRS_AT_ONCE", 5):
        links = alignment._find_run_links(np.array(runs, np.int32).reshape(-1, 3), 12)
    assert sorted(links.T.tolist()) == sorted(expected)
    assert links[1].tolist() == [n for _, n, _ in expected]


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
