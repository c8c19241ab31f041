"""Compute exact token counts with a compiled tokenizer, without materializing tokens.

The tokenizer's split pattern and merges are compiled once into the tables defined in `transducers`.
Each task applies them to its own partition, so no shuffle is needed.
"""

import json
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import pre_tokenizers

from playshelf.llm.arrays import SLICE_BYTES, Ragged, to_ragged_bytes, iter_slices
from playshelf.llm.frames import Columns, with_text_fields
from playshelf.llm.tokenizer_files import read_tokenizer
from playshelf.llm.transducers import N_BYTES, Char, Splitter, TokenCounter, Vocabulary

# Pre-tokenized pieces are deduplicated within batches of this size before counting.
COUNT_BATCH_BYTES = 8 * SLICE_BYTES
# A task resets its transducer once it exceeds this many transitions (about 100 MB).
MAX_TRANSITIONS = 1_000_000
N_CODE_POINTS = 0x110000
UNCLASSIFIED = 255
# Characters that appear as literals in the split pattern.
NAMED_CHARS = {
    " ": Char.SPACE,
    "'": Char.APOSTROPHE,
    "dmst": Char.SUFFIX,
    "e": Char.E,
    "l": Char.L,
    "rv": Char.BEFORE_E,
}


@dataclass(frozen=True)
class CompiledTokenizer:
    splitter: Splitter
    vocabulary: Vocabulary
    special_strings: tuple[str, ...]


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_bytes` and `n_tokens` for each full `text`, overwriting those columns if present.

    The count matches the length of the `tokenizers` encoding with no special tokens inserted; a
    special token within the text counts as one. Null text is treated as empty and has zero tokens.
    Rows are counted independently, so duplicates are kept and empty input produces empty output.
    """
    compiled = compile_tokenizer(read_tokenizer(docs.sparkSession, tokenizer_path))
    schema = "n_bytes bigint, n_tokens bigint"
    return with_text_fields(
        docs, lambda: TextTokenCounter(compiled), schema, COUNT_BATCH_BYTES
    )


def compile_tokenizer(definition: str) -> CompiledTokenizer:
    """Compile a plain byte-level BPE tokenizer. Raise on any other kind to avoid miscounting."""
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        model.get("ignore_merges"),
        *(
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers can be compiled")

    # The tokenizer file stores printable bytes as is and maps the rest to U+0100 onward.
    non_printable = [
        byte
        for byte in range(N_BYTES)
        if not chr(byte).isprintable() or chr(byte) == " "
    ]
    byte_decoder = {N_BYTES + i: byte for i, byte in enumerate(non_printable)}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        tuple(symbol.translate(byte_decoder).encode("latin-1") for symbol in pair)
        for pair in pairs
    ]
    special_tokens = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    return CompiledTokenizer(Splitter(), Vocabulary(merges), tuple(special_tokens))


class TextTokenCounter:
    """Per-task token counter that caches character classes and transitions across batches."""

    def __init__(self, compiled: CompiledTokenizer):
        self._compiled = compiled
        self._counter = TokenCounter(compiled.vocabulary)
        self._char_of = np.full(N_CODE_POINTS, UNCLASSIFIED, np.uint8)
        for characters, char_class in NAMED_CHARS.items():
            self._char_of[list(characters.encode())] = char_class

    def __call__(self, texts: pa.Array) -> Columns:
        return to_ragged_bytes(texts).lengths, self.count(texts)

    def count(self, texts: pa.Array) -> np.ndarray:
        if not self._compiled.special_strings:
            return self._count_plain(texts)
        special_pattern = "|".join(map(re.escape, self._compiled.special_strings))
        segments = pc.split_pattern_regex(texts, special_pattern)
        counts_with_separator = self._count_plain(segments.flatten()) + 1
        return Ragged(counts_with_separator, np.asarray(segments.offsets)).sums() - 1

    def _count_plain(self, texts: pa.Array) -> np.ndarray:
        raw = to_ragged_bytes(texts)
        if not len(raw.values):
            return np.zeros(len(texts), np.int64)
        if self._counter.n_transitions > MAX_TRANSITIONS:
            self._counter = TokenCounter(self._compiled.vocabulary)
        starts = np.concatenate(
            [
                raw.offsets[chunk.start] + self._piece_starts(texts[chunk])
                for chunk in iter_slices(raw.offsets)
            ]
        )
        pieces = Ragged(raw.values, np.append(starts, len(raw.values))).to_binary()
        encoded = pieces.dictionary_encode()
        counts = self._counter.count(to_ragged_bytes(encoded.dictionary))[
            np.asarray(encoded.indices)
        ]
        return Ragged(counts, np.searchsorted(starts, raw.offsets)).sums()

    def _piece_starts(self, texts: pa.Array) -> np.ndarray:
        raw = to_ragged_bytes(texts)
        code_points = np.frombuffer(
            raw.values.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        char_classes = self._char_of[code_points]
        if len(unclassified := np.unique(code_points[char_classes == UNCLASSIFIED])):
            self._char_of[unclassified] = [
                _classify_character(chr(code_point)) for code_point in unclassified
            ]
            char_classes = self._char_of[code_points]
        char_offsets = np.flatnonzero(raw.values & 0xC0 != 0x80)
        ends = np.searchsorted(char_offsets, raw.offsets[1:])
        is_start = self._compiled.splitter.piece_starts(
            np.insert(char_classes, ends, Char.END)
        )
        return char_offsets[np.delete(is_start, ends + np.arange(len(ends)))]


def _classify_character(character: str) -> Char:
    """Classify a character using `tokenizers`, whose Unicode version may differ from Python's."""
    pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    for example, char_class in (
        ("a", Char.LETTER),
        ("1", Char.DIGIT),
        ("!", Char.OTHER),
    ):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return Char.BLANK
