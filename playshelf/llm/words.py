"""Compute 64-bit word and shingle hashes for a batch of texts, ignoring ASCII case."""

import string

import numpy as np
import pyarrow as pa

from playshelf.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    to_ragged_bytes,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

SPACE = ord(" ")


def build_separator_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII `separators` to spaces."""
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


WHITESPACE_TABLE = build_separator_table(string.whitespace)


def word_bounds(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each word's start and end byte offsets, relative to the start of the first text."""
    return _bounds(_translate_bytes(texts, WHITESPACE_TABLE))


def hash_words(
    texts: pa.Array, separators: bytes = WHITESPACE_TABLE, stem_bytes: int = 0
) -> Ragged:
    """Hash each text's words or their stems, reading 8-byte blocks regardless of word length."""
    normalized = _translate_bytes(texts, separators)
    starts, ends = _bounds(normalized)
    if stem_bytes:
        ends = np.minimum(ends, starts.values + stem_bytes)
    n_blocks = (ends - starts.values + 7) // 8
    word_idx = parent_indices(n_blocks)
    block_starts = starts.values[word_idx] + 8 * concat_ranges(0, n_blocks)
    remaining = (ends[word_idx] - block_starts).astype(np.uint64)
    padded = np.append(normalized.values, np.zeros(8, np.uint8))
    uint64_windows = np.ndarray(len(normalized.values), "<u8", padded, strides=1)
    blocks = uint64_windows[block_starts] << 8 * (8 - np.minimum(remaining, 8))
    hashes = Ragged(
        mix64(blocks + remaining * GOLDEN_GAMMA), lengths_to_offsets(n_blocks)
    ).sums()
    return Ragged(hashes, starts.offsets)


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return one hash for each n-gram of `size` consecutive items."""
    n_ngrams = max(len(hashes) - size + 1, 0)
    combined = hashes[:n_ngrams].copy()
    for offset in range(1, size):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + n_ngrams]
    return mix64(combined)


def hash_shingles(texts: pa.Array, size: int) -> Ragged:
    """Hash each text's `size`-word shingles in order. A shorter text with any words yields one."""
    words = hash_words(texts)
    starts = lengths_to_offsets(words.lengths + size - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.lengths)] = words.values
    counts = np.maximum(words.lengths - size + 1, words.lengths > 0)
    return Ragged(
        hash_ngrams(padded, size)[concat_ranges(starts[:-1], counts)],
        lengths_to_offsets(counts),
    )


def deduplicate_lists(lists: Ragged) -> Ragged:
    """Return the distinct values of each list in ascending order."""
    sorted_lists = Ragged(lists.values.copy(), lists.offsets)
    for i in range(len(lists.offsets) - 1):
        sorted_lists.row(i).sort()
    is_first = np.ones(len(lists.values) + 1, bool)
    is_first[1:-1] = sorted_lists.values[1:] != sorted_lists.values[:-1]
    is_first[lists.offsets] = True
    return Ragged(
        sorted_lists.values[is_first[:-1]],
        lengths_to_offsets(is_first[:-1])[lists.offsets],
    )


def _translate_bytes(texts: pa.Array, table: bytes) -> Ragged:
    raw = to_ragged_bytes(texts)
    return Ragged(
        np.frombuffer(raw.values.tobytes().translate(table), np.uint8), raw.offsets
    )


def _bounds(normalized: Ragged) -> tuple[Ragged, np.ndarray]:
    in_word = normalized.values != SPACE
    is_boundary = np.ones(len(in_word) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[normalized.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    start_idx = np.flatnonzero(in_word[boundaries[:-1]])
    starts = boundaries[start_idx]
    return (
        Ragged(starts, np.searchsorted(starts, normalized.offsets)),
        boundaries[start_idx + 1],
    )
