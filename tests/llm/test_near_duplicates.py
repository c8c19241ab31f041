"""Tests that near-duplicate groups match a brute-force all-pairs comparison."""

import math
import random
from itertools import combinations

from playshelf.llm.near_duplicates import (
    RANDOM_COLLISION_PROBABILITY,
    MinHash,
    drop_near_duplicates,
    near_duplicate_groups,
)
from playshelf.llm.queries import near_duplicates
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    split_lowercase_words,
    generate_text,
    add_edge_case_rows,
    generate_words,
)

COLUMNS = "n_shingles", "component_id", "kept"


def brute_force_components(texts: dict[int, str]) -> dict[int, tuple]:
    shingles = {
        doc_id: {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }
        for doc_id, words in zip(texts, map(split_lowercase_words, texts.values()))
    }
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and 4 * n_shared >= 3 * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {
        n: (len(shingles[n]), min(components[n]), min(components[n]) == n)
        for n in texts
    }


def test_sample_groups_match_brute_force(spark, sample_dir, sample_texts):
    actual = collect_by_doc_id(near_duplicates(spark, sample_dir), *COLUMNS)
    assert actual == brute_force_components(sample_texts)
    assert not all(is_kept for _, _, is_kept in actual.values())


def test_handles_threshold_transitive_matches_short_texts_and_edge_case_rows(spark):
    base_words = generate_words(1, 44)
    chain_words = generate_words(2, 200)
    rows, texts = add_edge_case_rows(
        {
            1: " ".join(base_words),
            2: " ".join(base_words[:34]),
            3: generate_text(3, 44),
            4: generate_text(3, 33),
            5: "Two  Words",
            6: "two\nwords",
            7: "words two",
            8: "ÉÀ",
            9: "éà",
            **{20 + n: " ".join(chain_words[10 * n : 10 * n + 100]) for n in range(10)},
        }
    )
    actual = collect_by_doc_id(near_duplicate_groups(documents(spark, rows)), *COLUMNS)
    assert actual == brute_force_components(texts)
    assert [actual[n][1] for n in (2, 4, 6, 7, 9, 29)] == [1, 4, 5, 7, 9, 20]


def test_skewed_buckets_do_not_drop_edges(spark, large_scale_plans):
    """Variants of one text, mostly just below the similarity threshold, share buckets whose pivot matches few."""
    rng = random.Random(0)
    base_words = generate_words(4, 120)

    def replace_random_words(words: list[str], n_edits: int) -> list[str]:
        positions = rng.sample(range(len(words)), n_edits)
        return [
            f"edit{rng.random()}" if n in positions else word
            for n, word in enumerate(words)
        ]

    variants = [replace_random_words(base_words, 3) for _ in range(70)]
    variants += [replace_random_words(variant, 3) for variant in variants[30:]]
    texts = {n: " ".join(words) for n, words in enumerate(variants)}
    texts |= {200 + n: generate_text(5, 30) for n in range(60)}
    texts |= {300 + n: f"{generate_text(6, 60)} tail{n}" for n in range(60)}
    minhash = MinHash(tile_rows=6, cell_shingles=500)
    groups_df = near_duplicate_groups(documents(spark, texts.items()), minhash)
    assert collect_by_doc_id(groups_df, *COLUMNS) == brute_force_components(texts)


def test_false_negative_rate_at_threshold_is_within_miss_probability():
    for minhash in (MinHash(), MinHash(threshold=0.9, miss_probability=1e-2)):
        match_prob, n = (
            minhash.threshold + (1 - minhash.threshold) * RANDOM_COLLISION_PROBABILITY,
            minhash.batch_hashes,
        )
        prune_prob = sum(
            math.comb(n * batch, m)
            * match_prob**m
            * (1 - match_prob) ** (n * batch - m)
            for batch, min_matches in enumerate(minhash.least_matches(), 1)
            for m in range(min_matches)
        )
        lsh_miss_prob = (1 - minhash.threshold**minhash.band_rows) ** minhash.n_bands
        assert 0 < prune_prob and prune_prob + lsh_miss_prob <= minhash.miss_probability


def test_deduplication_keeps_one_full_row_per_group(spark, large_scale_plans):
    rows = [
        (3, generate_text(1, 30)),
        (2, generate_text(1, 31)),
        (2, generate_text(1, 31)),
        (4, None),
        (5, None),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_by_doc_id(deduped_df, "text") == {
        2: (generate_text(1, 31),),
        4: (None,),
        5: (None,),
    }


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
