"""Unicode-aware text expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    trim,
)

# Unicode whitespace, plus the four ASCII separator controls, as a regex character class body.
SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
# Letters, numbers and the underscore, as a regex character class body.
WORD_CHARS = r"\p{L}\p{N}_"


def is_blank(text: Column) -> Column:
    return ~text.rlike(f"[^{SPACE}]")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return trim(regexp_replace(text, f"[{SPACE}]+", " "))


def split_comma_list(text: Column) -> Column:
    """Split comma-separated text into trimmed items, keeping empty ones."""
    leading = f"(?<![^,])[{SPACE}]+"
    # Match only from the start of a whitespace run, so a long run inside an item is scanned once.
    trailing = f"[{SPACE}](?<![{SPACE}]{{2}})[{SPACE}]*+(?![^,])"
    return split(regexp_replace(text, f"{leading}|{trailing}", ""), ",")


def build_feature_text(genre: Column, tags: Column) -> Column:
    """Concatenate genres and tags into lowercase text without punctuation: 'Co-op' becomes 'coop'."""
    joined = concat_ws(" ", array_join(genre, " "), array_join(tags, " "))
    # The first character class is a fast path that skips the slow Unicode checks for a-z.
    return regexp_replace(lower(joined), f"[[^a-z]&&[^{WORD_CHARS}{SPACE}]]", "")


def tokenize_words(text: Column) -> Column:
    """Split text on whitespace, keeping tokens of at least two characters."""
    return regexp_extract_all(text, lit(f"[^{SPACE}]{{2,}}"), 0)
