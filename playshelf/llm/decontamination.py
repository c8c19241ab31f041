"""Detect benchmark contamination in training documents by winnowing, using only DataFrame functions.

Winnowing selects the minimum of each run of consecutive k-gram hashes (Schleimer, Wilkerson and
Aiken, SIGMOD 2003). A run spans exactly one window of words, so a document containing a benchmark
window selects the same fingerprint, at the same offset in that window, as the benchmark does. After
a join on fingerprint, each candidate is expanded to its full window and verified word for word, so
there are no false negatives or false positives.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from playshelf.functions.columns import bind_expression
from playshelf.llm.frames import prepare_corpus, settle, text_or_empty, exclude_ids
from playshelf.operators.relational import lookup_join, prefilter_by_keys

# A word is a run of ASCII letters, digits and non-ASCII characters. Separators are listed one by
# one so that Java uses a lookup table, which is many times faster than testing ranges.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
# The low bits of a k-gram hash are replaced by its position, so each minimum carries its location.
POSITION_MASK = 2**28 - 1


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return each document's `n_words`, contaminated spans and matching benchmark items.

    A window is `window_words` consecutive words of an item (`item_id`, `text`), or all words of a
    shorter item. Matching ignores ASCII case. `spans` lists the window matches as word offsets
    (`start`, exclusive `end`), `n_hit` counts the words they cover, and `item_ids` is sorted.

    Texts are searched in full, and a null text in either input has no words. Duplicate items count
    once, and an item with a null id matches but is not listed. Null and duplicate document ids are
    handled by `deduplicate_by_id`. Other columns are ignored. An empty benchmark matches nothing.
    """
    corpus = prepare_corpus(docs)
    n_words = regexp_count("text", lit(WORD_PATTERN)).cast("bigint").alias("n_words")
    matches = _find_window_matches(corpus, benchmark, window_words)
    spans = coalesce("spans", array())
    matched_positions = flatten(
        transform(spans, lambda span: sequence(span.start, span.end - 1))
    )
    return (
        corpus.select("doc_id", n_words)
        .join(matches, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            size(array_distinct(matched_positions)).cast("bigint").alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            spans.alias("spans"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop documents that contain a benchmark window, preserving all columns."""
    return exclude_ids(
        docs, _find_window_matches(prepare_corpus(docs), benchmark, window_words)
    )


def winnow(words: Column, span: int) -> Column:
    """Select distinct position-tagged fingerprints so that any `span` consecutive words have one."""
    gram_size = span // 2 + 1

    def start_positions(n_words: int) -> Column:
        return sequence(lit(0), size(words) - n_words)

    def hash_with_position(start: Column) -> Column:
        gram_hash = xxhash64(*_get_elements(words, start, gram_size))
        return gram_hash.bitwiseAND(~POSITION_MASK).bitwiseOR(start)

    def sliding_min(hashes: Column) -> Column:
        def window_min(start: Column) -> Column:
            return reduce(least, _get_elements(hashes, start, span - gram_size + 1))

        return transform(start_positions(span), window_min)

    fingerprints = array_distinct(
        bind_expression(
            transform(start_positions(gram_size), hash_with_position), sliding_min
        )
    )
    return when(size(words) >= span, fingerprints).otherwise(array())


def _find_window_matches(
    corpus: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return `doc_id`, `spans` and `item_ids` for documents that contain a benchmark window."""
    windows, spans = _build_benchmark_windows(benchmark, window_words)
    n_windows = windows.count()
    fingerprint_index = windows.groupBy("fingerprint").agg(
        collect_set(struct("position", "length")).alias("shapes")
    )
    fingerprints = bind_expression(
        _words(), lambda words: concat(*(winnow(words, span) for span in spans))
    )
    doc_fingerprints = corpus.select("doc_id", explode(fingerprints).alias("selected"))
    prefiltered = settle(
        prefilter_by_keys(
            _unpack_fingerprints(doc_fingerprints), windows, "fingerprint"
        )
    )
    candidates = settle(
        lookup_join(
            prefiltered,
            fingerprint_index,
            ["fingerprint"],
            "inner",
            spread_by="doc_id",
            lookup_size=n_windows,
        )
        .select("doc_id", "position", explode("shapes").alias("shape"))
        .selectExpr("doc_id", "position - shape.position AS start", "shape.length")
        .filter("start >= 0")
        .groupBy("doc_id")
        .agg(collect_set(struct("start", "length")).alias("candidates"))
    )

    def expand_candidates(words: Column) -> Column:
        def expand(candidate: Column) -> Column:
            return struct(
                candidate.start,
                array_join(
                    _extract_window(words, candidate.start, candidate.length), " "
                ),
            )

        return transform("candidates", expand)

    candidate_windows = settle(
        prefilter_by_keys(corpus, candidates, "doc_id")
        .join(candidates, "doc_id")
        .select(
            "doc_id",
            inline(bind_expression(_words(), expand_candidates)).alias(
                "start", "window"
            ),
        )
        .groupBy("doc_id", "window")
        .agg(collect_set("start").alias("starts"))
    )
    matches = lookup_join(
        candidate_windows,
        windows,
        ["window"],
        "inner",
        spread_by="doc_id",
        lookup_size=n_windows,
    )

    def make_span(start: Column) -> Column:
        return struct(start.alias("start"), (start + col("length")).alias("end"))

    return matches.groupBy("doc_id").agg(
        sort_array(flatten(collect_set(transform("starts", make_span)))).alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, list[int]]:
    """Return each item's windows with their fingerprints, and the span lengths used for winnowing.

    For a short item, `window_words` is halved until it fits. This keeps the number of distinct
    spans small, and documents are winnowed only at the spans that some item needs.
    """
    length = least(size("words"), lit(window_words))
    starts = sequence(lit(0), size("words") - length)
    allowed_spans = lit([window_words >> n for n in range(window_words.bit_length())])
    items = settle(benchmark.select("item_id", _words(text_or_empty()).alias("words")))
    windows = items.filter("size(words) > 0").select(
        "item_id",
        length.alias("length"),
        array_max(F.filter(allowed_spans, lambda span: span <= length)).alias("span"),
        explode(
            transform(starts, lambda start: _extract_window("words", start, length))
        ).alias("own"),
    )
    spans = sorted(row.span for row in windows.select("span").distinct().collect())
    spans = spans or [window_words]
    fingerprint = coalesce(
        *(when(col("span") == span, winnow(col("own"), span)[0]) for span in spans)
    )
    fingerprinted = windows.select(
        "item_id",
        "length",
        array_join("own", " ").alias("window"),
        fingerprint.alias("selected"),
    )
    return settle(_unpack_fingerprints(fingerprinted.distinct())), spans


def _get_elements(items: Column, start: Column, length: int) -> list[Column]:
    """Get consecutive elements by index. In a lambda, `slice` would copy the whole array per call."""
    return [items[start + offset] for offset in range(length)]


def _extract_window(words: Column | str, start: Column, length: Column) -> Column:
    return transform(
        sequence(start, start + length - 1), lambda position: get(words, position)
    )


def _unpack_fingerprints(df: DataFrame) -> DataFrame:
    packed = col("selected")
    position = packed.bitwiseAND(POSITION_MASK).cast("int")
    columns = {"fingerprint": packed.bitwiseAND(~POSITION_MASK), "position": position}
    return df.withColumns(columns).drop("selected")


def _words(text: Column | str = "text") -> Column:
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)
