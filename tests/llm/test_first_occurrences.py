"""Tests that each key is matched to its first occurrence, regardless of block partitioning."""

import random

import numpy as np
import pyarrow as pa

from playshelf.llm import first_occurrences
from playshelf.llm.arrays import stable_argsort
from playshelf.llm.first_occurrences import match_first_occurrences, unpack_matches
from playshelf.llm.frames import prepare_corpus, map_groups
from tests.llm.corpus import documents


def parse_number_batches(batches):
    for batch in batches:
        rows = [
            (int(word), row["doc_id"], position)
            for row in batch.to_pylist()
            for position, word in enumerate(row["text"].split())
        ]
        yield np.array(rows, np.int64).reshape(-1, 3).T


def test_matches_across_blocks_equal_brute_force(spark, large_scale_plans):
    rng = random.Random(0)
    keys = [-(2**63), 2**63 - 1, *[7] * 200, *range(-300, 300)]
    doc_ids = [-(2**63), *range(-150, 150), 2**63 - 1]
    keys_by_doc = {
        doc_id: rng.choices(keys, k=rng.randint(0, 12)) for doc_id in doc_ids
    }
    first_seen, expected = {}, []
    for doc_id, doc_keys in keys_by_doc.items():
        expected += [
            (doc_id, n, *first_seen[key])
            for n, key in enumerate(doc_keys)
            if key in first_seen
        ]
        first_seen = {key: (doc_id, n) for n, key in enumerate(doc_keys)} | first_seen

    rows = [
        (n, " ".join(map(str, keys_by_doc[n])))
        for n in rng.sample(doc_ids, len(doc_ids))
    ]
    blocks_df = match_first_occurrences(
        prepare_corpus(documents(spark, rows)), parse_number_batches
    )
    schema = "doc_id bigint, place bigint, source_id bigint, source_place bigint"
    matches_df = map_groups(
        blocks_df, "block", lambda batch: [unpack_matches(batch)], schema
    )
    assert sorted(map(tuple, matches_df.collect())) == expected


def test_hot_key_is_sent_to_its_shard_once_per_block():
    batch = pa.record_batch({"doc_id": range(1000, 0, -1), "text": ["7"] * 1000})
    (_, payloads, _, is_local), _ = first_occurrences._shard_occurrences(
        [batch], parse_number_batches, 16
    )
    assert not is_local.any()
    assert np.frombuffer(b"".join(payloads.to_pylist()), np.int64).tolist() == [7, 1, 0]


def test_texts_without_keys_have_no_matches(spark):
    corpus = prepare_corpus(documents(spark, [(1, ""), (2, None)]))
    assert match_first_occurrences(corpus, parse_number_batches).isEmpty()


def test_stable_argsort_preserves_order_of_ties():
    values = np.array(
        random.Random(0).choices([0, 1, 2**31, 2**32 - 1], k=500), np.uint32
    )
    assert stable_argsort(values).tolist() == np.argsort(values, kind="stable").tolist()
