"""Tests that plain PII matches reference regexes and obfuscated PII maps back to its source offsets.

All addresses and numbers are synthetic test data.
"""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, size

from playshelf.llm.personal_data import (
    PII_TYPES,
    find_spans,
    redact,
    with_personal_data,
)
from playshelf.llm.queries import personal_data_report
from tests.llm.corpus import collect_by_doc_id, documents, add_edge_case_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
OBFUSCATED_PII_CASES = [
    ("email", "jo [at] example [dot] org"),
    ("email", "jo dot lee AT mail DOT example dot org"),
    ("email", "jo(@)example.org"),
    ("email", "jо＠exаmple.\u200borg"),
    ("ip", "one nine two dot zero dot two dot 17"),
    ("ip", "192[.]0[.]2[.]١٧"),
    ("card", "four triple one 1111 １１１１‑double one, one-one"),
    ("phone", "plus one (202) five five five dash zero one 4\U0001d7da"),
]


def find_reference_matches(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = re.sub("[^0-9]", "", candidate)
        luhn_digits = "".join(
            str(int(d) * (1 + n % 2)) for n, d in enumerate(reversed(digits))
        )
        if kind == "card":
            return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, m) for kind in PII_TYPES for m in re.finditer(PATTERNS[kind], text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


FRAGMENTS = [
    *"a_@@..+ -(é",
    "b.c",
    "0",
    "0255",
    "256",
    "1.2",
    "4111 1111",
    "555",
    " dot ",
    "two",
]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@settings(database=None, deadline=None, max_examples=1500)
def test_plain_spans_match_reference_regexes(text):
    assert [
        span[:3] for span in find_spans(text) if not span.disguised
    ] == find_reference_matches(text)


def test_obfuscated_spans_map_to_exact_source_offsets(spark):
    prefix = "😀\u200b nine\u00ad lives; "
    docs_df = documents(
        spark,
        [
            (n, f"{prefix}{text}; end")
            for n, (_, text) in enumerate(OBFUSCATED_PII_CASES)
        ],
    )
    assert collect_by_doc_id(with_personal_data(docs_df), "personal_data") == {
        n: ([(kind, len(prefix), len(prefix + text), True)],)
        for n, (kind, text) in enumerate(OBFUSCATED_PII_CASES)
    }


@pytest.mark.parametrize(
    "text",
    [
        "look at example.org",
        "at six on the dot we go",
        "one, two, three",
        "999 dot 1 dot 1 dot 1",
    ],
)
def test_no_false_positives_in_prose(text):
    assert find_spans(text) == []


def test_reports_both_plain_span_and_enclosing_obfuscated_span():
    assert find_spans("jоhn@example.org") == [
        ("email", 0, 16, True),
        ("email", 2, 16, False),
    ]


def test_very_long_runs_take_linear_time():
    for fragment in ("a", "1", "1 ", "a@", "1.", " at a", "+1"):
        assert {
            span.kind for span in find_spans(fragment * 100_000 + " jo@example.org")
        } >= {"email"}


def test_sample_report_matches_reference(spark, sample_dir, sample_texts):
    report_df = personal_data_report(spark, sample_dir)
    actual = collect_by_doc_id(report_df, *report_df.columns[1:])
    for doc_id, text in sample_texts.items():
        spans = find_reference_matches(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_TYPES]
        assert actual[doc_id] == (
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )


def test_redacts_pii_obscured_by_adjacent_match(spark):
    expected = {
        "from 192.0.2.7 4111 1111 1111 1111 paid": "from [IP] [CARD] paid",
        "4111 1111 1111 1111 7jo@example.org": "[CARD] [EMAIL]",
        "4111111111111111.192.0.2.7 4111111111111111": "[CARD].[IP] [CARD]",
    }
    actual = collect_by_doc_id(redact(documents(spark, enumerate(expected))), "text")
    assert actual == {n: (text,) for n, text in enumerate(expected.values())}


@pytest.mark.parametrize(
    "link", ["4111111111111111.192.0.2.7 ", "4111111111111111.192.0.two.7 "]
)
def test_redacts_long_chain_of_adjacent_pii_in_few_passes(spark, link):
    chain = "paid by " + link * 5000
    text = redact(documents(spark, [(1, chain)])).first().text
    assert text.startswith("paid by [CARD].[IP] [CARD].[IP] ")
    assert not any(map(str.isdigit, text)) and text.count("[") < 40


def test_redaction_merges_overlaps_and_preserves_edge_case_rows(spark):
    pii_text = "to jоhn@example.org, 192.0.2.1@example.org or +1 202 555 0142."
    rows, _ = add_edge_case_rows({1: pii_text})
    docs_df = documents(spark, rows)
    pairs = (
        redact(docs_df.withColumn("changed", col("text")))
        .select("changed", "text")
        .collect()
    )
    assert len(pairs) == with_personal_data(docs_df).count() == len(rows)
    assert [(a, b) for a, b in pairs if a != b] == [
        (pii_text, "to [EMAIL], [EMAIL] or [PHONE].")
    ]
    assert with_personal_data(docs_df).filter(size("personal_data") > 0).count() == 1
    assert with_personal_data(documents(spark, [])).isEmpty()
