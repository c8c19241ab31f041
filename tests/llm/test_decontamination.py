"""Tests that winnowing finds exactly the same matches as a brute-force n-gram lookup."""

import hashlib
import random
import re
from collections import defaultdict

from playshelf.llm.decontamination import drop_contaminated, find_contamination
from playshelf.llm.queries import contamination_report
from playshelf.llm.tables import read_table
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    generate_text,
    add_conflicting_columns,
    add_edge_case_rows,
)


def make_benchmark_df(spark, items):
    return add_conflicting_columns(
        spark.createDataFrame(items, "item_id bigint, text string")
    )


def expected_contamination(
    texts: dict[int, str], items: list[tuple]
) -> dict[int, tuple]:
    def tokenize(text: str | None) -> tuple:
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    ngram_index, expected = defaultdict(set), {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(item_id)
    for doc_id, words in zip(texts, map(tokenize, texts.values())):
        hit_positions, item_ids = set(), set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    hit_positions.update(range(start, start + length))
                    item_ids |= ngram_index[words[start : start + length]]
        expected[doc_id] = len(words), len(hit_positions), sorted(item_ids - {None})
    return expected


def test_sample_report_matches_brute_force(spark, sample_dir, sample_texts):
    items = (
        read_table(spark, sample_dir, "benchmark").select("item_id", "text").collect()
    )
    expected = {}
    for doc_id, (n_words, n_hit, item_ids) in expected_contamination(
        sample_texts, items
    ).items():
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected[doc_id] = n_words, n_hit, len(item_ids), digest, n_hit > 0
    report_df = contamination_report(spark, sample_dir)
    assert collect_by_doc_id(report_df, *report_df.columns[1:]) == expected
    assert any(row[-1] for row in expected.values())


def test_handles_boundaries_short_items_and_edge_case_rows(spark):
    items = [
        (1, generate_text(1, 30)),
        (1, generate_text(1, 30)),
        (2, "Lone"),
        (3, "a b c"),
        (4, None),
        (5, "?!"),
    ]
    items += [
        (None, "without an id"),
        (6, generate_text(2, 9)),
        (7, generate_text(7, 40_000)),
    ]
    rows, texts = add_edge_case_rows(
        {
            1: generate_text(1, 10),
            2: f"{generate_text(1, 9)} other",
            3: "LONE, a-b_c; a b; alone",
            4: f"without an id {generate_text(2, 8)}",
            5: f"{generate_text(3, 5)} {generate_text(2, 9)}",
        }
    )
    result_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items)
    )
    counts = collect_by_doc_id(result_df, "n_words", "n_hit", "item_ids")
    assert counts == expected_contamination(texts, items)
    assert [counts[n][1] for n in range(1, 6)] == [10, 0, 4, 3, 9]
    assert collect_by_doc_id(result_df, "spans")[3] == ([(0, 1), (1, 4)],)


def test_handles_ties_and_hot_fingerprints_from_two_word_vocabulary(
    spark, large_scale_plans
):
    rng = random.Random(0)
    items = [(n, " ".join(rng.choices("ab", k=n))) for n in range(4, 16)] + [
        (20, "a " * 40)
    ]
    texts = {n: " ".join(rng.choices("aab", k=3 * n)) for n in range(40)} | {
        50: "a " * 500
    }
    result_df = find_contamination(
        documents(spark, texts.items()), make_benchmark_df(spark, items)
    )
    assert collect_by_doc_id(
        result_df, "n_words", "n_hit", "item_ids"
    ) == expected_contamination(texts, items)


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = documents(
        spark, [(1, generate_text(1, 12)), (2, generate_text(2, 12)), (3, None)]
    )
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(1, generate_text(1, 20))])
    )
    assert clean_df.columns == docs_df.columns
    assert collect_by_doc_id(clean_df, "text") == {
        2: (generate_text(2, 12),),
        3: (None,),
    }


def test_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
    result_df = find_contamination(
        documents(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert collect_by_doc_id(result_df, "n_words", "n_hit", "item_ids") == {
        1: (2, 0, [])
    }
