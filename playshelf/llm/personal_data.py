"""Detect plain and obfuscated PII and locate it in the original text.

A cascade of transducers normalizes homoglyphs, spelled-out digits and "at"/"dot" spellings.
Each step records its edits, so a span in the normalized text can be mapped back to source
offsets. The original text is searched as well, and its matches are always retained.
"""

import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from playshelf.functions.columns import unique_column_name
from playshelf.llm.frames import Columns, with_text_fields

PII_TYPES = ("email", "ip", "card", "phone")
SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, disguised: boolean>>"
)
# Redaction passes that mask exact matches only, before falling back to whole numeric runs.
MAX_EXACT_PASSES = 8

# Identifier patterns. Email matching is anchored at the @ sign and IP matching at the start of a
# number, so search time stays linear on very long words.
MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER_RUN_PATTERN = re.compile(r"[+0-9][ ().+0-9-]*")

# Map Cyrillic and Greek letters, and the ideographic full stop, to their ASCII look-alikes.
HOMOGLYPHS = {
    **dict(zip("АВЕЅІЈКМНОРСТУХаеѕіјорсух", "ABESIJKMHOPCTYXaesijopcyx")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαινορυ", "ABEZHIKMNOPTYXaivopu")),
    "。": ".",
}
DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
DIGIT_MULTIPLIERS = {"double": 2, "triple": 3}

NON_LATIN_PATTERN = "[^\x00-\x7f\xc0-\u024f]"
SPELLED_DIGIT_PATTERN = (
    rf"(?:({'|'.join(DIGIT_MULTIPLIERS)}) )?({'|'.join(DIGIT_NAMES)})\b"
)
BRACKETED_TEMPLATE = r" {0,3}[(\[{<] {0,3}(?:%s) {0,3}[)\]}>] {0,3}"
OBFUSCATED_DOT_PATTERN = rf"(?:{BRACKETED_TEMPLATE % 'dot|[.]'}| dot )"
# A bare "at" is common in prose, so match it only before a domain with an obfuscated dot.
OBFUSCATED_AT_PATTERN = rf"{BRACKETED_TEMPLATE % 'at|@'}| @ | at (?=[a-z0-9.-]{{1,253}}+{OBFUSCATED_DOT_PATTERN})"
# Every identifier, plain or obfuscated, contains a match; other texts are skipped in bulk.
PREFILTER_PATTERN = (
    rf"[0-9@(\[{{<]|{NON_LATIN_PATTERN}|(?i:\b(?:dot|{'|'.join(DIGIT_NAMES)})\b)"
)


class Span(NamedTuple):
    """A PII match at code points [`start`, `end`); `disguised` if found only after normalizing."""

    kind: str
    start: int
    end: int
    disguised: bool


def with_personal_data(docs: DataFrame) -> DataFrame:
    """Add a `personal_data` column with the `Span`s found in each full `text`.

    Spans are sorted in `PII_TYPES` order, then by position. Spans of different types may overlap,
    as may an obfuscated span and a plain match within it. Null text has no spans. Rows are
    processed independently, so duplicates are preserved and empty input gives empty output. Any
    existing `personal_data` column is replaced.
    """

    def detect_batch(texts: pa.Array) -> Columns:
        return [[find_spans(text) if text else [] for text in _prefilter_texts(texts)]]

    return with_text_fields(docs, lambda: detect_batch, f"personal_data {SPANS_TYPE}")


def redact(docs: DataFrame) -> DataFrame:
    """Replace each group of overlapping PII spans in `text` with a placeholder such as `[EMAIL]`.

    Redacted text is rescanned until no spans remain. If more than `MAX_EXACT_PASSES` consecutive
    numbers each prevent detection of the next, the rest of the run gets a single placeholder.
    Texts without PII, null texts and all other columns are unchanged.
    """

    def redact_batch(texts: pa.Array) -> Columns:
        return [[text and _redact_text(text) for text in _prefilter_texts(texts)]]

    redacted_col = unique_column_name("changed", docs.columns)
    redacted_df = with_text_fields(docs, lambda: redact_batch, f"{redacted_col} string")
    return redacted_df.withColumn("text", coalesce(redacted_col, "text")).drop(
        redacted_col
    )


def find_spans(text: str, whole_runs: bool = False) -> list[Span]:
    """Find PII spans. `whole_runs` extends numeric spans over adjacent digits and separators."""
    detect = _find_identifier_runs if whole_runs else _find_identifiers
    plain_matches, steps = set(detect(text)), []
    for pattern, replace in TRANSDUCERS:
        step = _NormalizedText(text, pattern, replace)
        if step.text != text:
            steps.append(step)
            text = step.text
    all_matches = set(plain_matches)
    for kind, start, end in detect(text) if steps else ():
        for step in reversed(steps):
            start = step.source_of(start)[0]
            end = step.source_of(end - 1)[1]
        all_matches.add((kind, start, end))
    spans = (Span(*span, disguised=span not in plain_matches) for span in all_matches)
    return sorted(
        spans, key=lambda span: (PII_TYPES.index(span.kind), span.start, span.end)
    )


class _NormalizedText:
    """The output of one transducer, with an offset mapping back to its source text."""

    def __init__(
        self, source: str, pattern: re.Pattern, replace: Callable[[re.Match], str]
    ):
        self._starts, self._edits = [0], [(0, 0, 0)]

        def replace_and_record(match: re.Match) -> str:
            replacement = replace(match)
            if len(match[0]) != 1 or len(replacement) != 1:
                last_end, _, last_source_end = self._edits[-1]
                self._starts.append(last_end + match.start() - last_source_end)
                self._edits.append((self._starts[-1] + len(replacement), *match.span()))
            return replacement

        self.text = pattern.sub(replace_and_record, source)

    def source_of(self, position: int) -> tuple[int, int]:
        """Return the source span that produced the character at `position`."""
        end, source_start, source_end = self._edits[
            bisect_right(self._starts, position) - 1
        ]
        if position < end:
            return source_start, source_end
        return source_end + position - end, source_end + position - end + 1


def _normalize_character(match: re.Match) -> str:
    character = match[0]
    category = unicodedata.category(character)
    if category == "Nd":
        return str(unicodedata.decimal(character))
    if category in ("Cf", "Pd"):
        return "-" if category == "Pd" else ""
    normalized = unicodedata.normalize("NFKC", character)
    is_super_or_subscript = unicodedata.decomposition(character).startswith(
        ("<super>", "<sub>")
    )
    if len(normalized) == 1 and normalized.isascii() and not is_super_or_subscript:
        return normalized
    return HOMOGLYPHS.get(character, character)


def _normalize_spelled_digit(match: re.Match) -> str:
    return str(DIGIT_NAMES.index(match[2].lower())) * DIGIT_MULTIPLIERS.get(
        (match[1] or "").lower(), 1
    )


def _compile_ignore_case(pattern: str) -> re.Pattern:
    return re.compile(pattern, re.IGNORECASE | re.ASCII)


TRANSDUCERS = (
    (re.compile(NON_LATIN_PATTERN), _normalize_character),
    (
        _compile_ignore_case(
            rf"\b{SPELLED_DIGIT_PATTERN}(?:[ ,-]{{1,2}}(?={SPELLED_DIGIT_PATTERN}))?"
        ),
        _normalize_spelled_digit,
    ),
    (_compile_ignore_case(r"\bplus ?(?=[0-9])|\+ (?=[0-9])"), lambda _: "+"),
    (_compile_ignore_case(r" dash (?=[0-9])"), lambda _: "-"),
    (_compile_ignore_case(OBFUSCATED_AT_PATTERN), lambda _: "@"),
    (_compile_ignore_case(OBFUSCATED_DOT_PATTERN), lambda _: "."),
)


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each PII type, skipping invalid ones."""
    cursor = 0
    for match in DOMAIN_PATTERN.finditer(text):
        start = cursor + len(text[cursor : match.start()].rstrip(MAILBOX_CHARACTERS))
        cursor = match.start()
        if start < match.start():
            cursor = match.end()
            yield "email", start, match.end()
    for kind, pattern, is_valid in (
        ("ip", IP_PATTERN, _is_ip_address),
        ("card", CARD_PATTERN, _is_card_number),
        ("phone", PHONE_PATTERN, _is_phone_number),
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_identifier_runs(text: str) -> Iterator[tuple[str, int, int]]:
    runs = [match.span() for match in NUMBER_RUN_PATTERN.finditer(text)]
    for kind, start, end in _find_identifiers(text):
        if kind != "email":
            start, end = runs[bisect_right(runs, (start, len(text))) - 1]
        yield kind, start, end


def _is_ip_address(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card_number(text: str) -> bool:
    digits = [int(character) for character in reversed(text) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(text: str) -> bool:
    return 9 <= sum(map(str.isdigit, text)) <= 15


def _prefilter_texts(texts: pa.Array) -> Iterator[str | None]:
    candidate_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    return (
        text.as_py() if is_candidate else None
        for text, is_candidate in zip(texts, candidate_mask)
    )


def _redact_text(text: str) -> str:
    """Redact until no spans remain, as a number may validate only once its neighbor is masked."""
    n_passes = 0
    while spans := find_spans(text, whole_runs=n_passes >= MAX_EXACT_PASSES):
        text = _mask_spans(text, spans)
        n_passes = n_passes + 1
    return text


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
