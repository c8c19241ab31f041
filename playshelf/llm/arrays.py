"""Vectorized NumPy helpers for processing Arrow batches in Spark tasks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Intermediate arrays are tens of times larger than their text, so batches are split to this size.
SLICE_BYTES = 2**20
# 2^64 divided by the golden ratio: an odd multiplier that spreads small integers over 64 bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
VARINT_LIMITS = 0x80 ** np.arange(1, 9)


class Ragged(NamedTuple):
    """A ragged array stored flat: row `n` is `values[offsets[n] : offsets[n + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, n: int) -> np.ndarray:
        return self.values[self.offsets[n] : self.offsets[n + 1]]

    def take(self, indices: np.ndarray) -> "Ragged":
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        return Ragged(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def sums(self) -> np.ndarray:
        """Sum each row of integers in the dtype of `values`, wrapping around on overflow."""
        prefix_sums = np.zeros(len(self.values) + 1, self.values.dtype)
        np.cumsum(self.values, out=prefix_sums[1:])
        return np.diff(prefix_sums[self.offsets])

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one value per row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self.offsets) - 1, [None, offsets, data]
        )


def to_ragged_bytes(values: pa.Array | pa.ChunkedArray) -> Ragged:
    """Convert string or binary values to a ragged byte array. Values must not be null."""
    binary = to_contiguous_array(values).cast(pa.large_binary())
    if not len(binary):
        return Ragged(np.empty(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    data = np.frombuffer(data or b"", np.uint8)
    return Ragged(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def to_contiguous_array(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_binary()


def binary_to_matrix(
    values: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> np.ndarray:
    """Convert a non-empty array of equal-length binary values to a matrix, one row per value."""
    return to_ragged_bytes(values).values.view(dtype).reshape(len(values), -1)


def encode_varints(counts: Ragged) -> pa.Array:
    """Varint-encode each row as one binary value: 7 data bits and a continuation bit per byte."""
    n_bytes = 1 + np.searchsorted(VARINT_LIMITS, counts.values, "right")
    offsets = lengths_to_offsets(n_bytes)
    data = np.empty(offsets[-1], np.uint8)
    positions, remaining = offsets[:-1], counts.values
    while len(positions):
        has_more = remaining >= 0x80
        data[positions] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    return Ragged(data, offsets[counts.offsets]).to_binary()


def decode_varints(packed: pa.Array) -> np.ndarray:
    """Decode varint-encoded binary values into one flat array of counts."""
    data = to_ragged_bytes(packed).values
    positions = np.flatnonzero(data < 0x80)
    counts = data[positions].astype(np.int64)
    indices = np.arange(len(positions))
    while (has_more := data[positions - 1] >= 0x80).any():
        positions = positions[has_more] - 1
        indices = indices[has_more]
        counts[indices] = counts[indices] << 7 | data[positions] & 0x7F
    return counts


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element of a ragged array with the given row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return changed


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable `argsort` of uint32 values, sorting packed (value, index) pairs for speed."""
    packed = values.astype(np.uint64) << 32 | np.arange(len(values), dtype=np.uint64)
    packed.sort()
    return packed.view(np.int64) & 0xFFFFFFFF


def iter_slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most `limit` elements in total. A longer row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `limit` bytes of `text`."""
    for batch in batches:
        for chunk in iter_slices(to_ragged_bytes(batch["text"]).offsets, limit):
            yield batch[chunk]
