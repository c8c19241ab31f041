"""Match each occurrence of a key to its first occurrence in the corpus.

Each block of documents shuffles only its local first occurrence of each key to that key's shard,
which reports those that have an earlier occurrence. Texts are therefore scanned once, and a hot key
present in every document adds only one entry per block to its shard. Entries are shuffled as packed
rows of 64-bit integers.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playshelf.llm.arrays import Ragged, run_start_mask, mix64, iter_text_slices
from playshelf.llm.frames import Columns, map_batches, map_groups
from playshelf.llm.shared_regions import unpack_numbers, shard_count

# Text slices per block, and approximate input bytes per shard.
BLOCK_SLICES = 5
SHARD_BYTES = 2**24
# An occurrence is (key, doc id, position). A match appends the doc id and position of its source.
OCCURRENCE_WIDTH, MATCH_WIDTH = 3, 5

OccurrenceExtractor = Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]]


def match_first_occurrences(
    corpus: DataFrame, occurrences: OccurrenceExtractor
) -> DataFrame:
    """Return packed matches for the keys, ids and positions `occurrences` extracts from `corpus`.

    All matches for a document are in the same `block`. Decode them with `unpack_matches`.
    """
    shard_kernel = partial(
        _shard_occurrences,
        occurrences=occurrences,
        n_shards=shard_count(corpus, SHARD_BYTES),
    )
    sharded = map_batches(
        corpus,
        shard_kernel,
        "shard bigint, entries binary, block bigint, is_own boolean",
    )
    return map_groups(
        sharded, "shard", _match_within_shards, "block bigint, entries binary"
    )


def unpack_matches(blocks: pa.RecordBatch) -> np.ndarray:
    """Unpack complete blocks into id, position, source id (always smaller) and source position."""
    matches = _unpack_entries(blocks, MATCH_WIDTH)
    _, duplicate_idx, source_idx = _split_first_occurrences(
        matches[:, 0], matches[:, 3]
    )
    matches = matches[:, 1:].copy()
    matches[duplicate_idx, 2:] = matches[source_idx, 2:]
    return matches[matches[:, 0] > matches[:, 2]].T


def _shard_occurrences(
    batches: Iterator[pa.RecordBatch], occurrences: OccurrenceExtractor, n_shards: int
) -> Iterator[Columns]:
    """Hash-partition each block's first occurrences by key, and its local matches by block id.

    A block's id is its first `doc_id`. Local matches pass through their shard unchanged.
    """
    for text_slices in batched(iter_text_slices(batches), BLOCK_SLICES):
        block_id = text_slices[0]["doc_id"][0].as_py()
        entries = np.vstack(
            [np.column_stack(columns) for columns in occurrences(text_slices)]
        )
        first_idx, duplicate_idx, source_idx = _split_first_occurrences(
            entries[:, 0], entries[:, 1]
        )
        for is_local, shard_keys, rows in (
            (False, entries[first_idx, 0], entries.take(first_idx, axis=0)),
            (
                True,
                np.full(len(duplicate_idx), block_id),
                np.hstack([entries[duplicate_idx], entries[source_idx, 1:]]),
            ),
        ):
            shards = (mix64(shard_keys) % n_shards).astype(np.min_scalar_type(n_shards))
            shards, packed = _pack_entries(shards, rows)
            yield shards, packed, np.full(len(shards), block_id), np.full(
                len(shards), is_local
            )


def _match_within_shards(shards: pa.RecordBatch) -> Iterator[Columns]:
    local_matches = shards.filter(shards["is_own"])
    candidates = shards.filter(~np.asarray(shards["is_own"]))
    yield local_matches["block"], local_matches["entries"]
    entries = _unpack_entries(candidates, OCCURRENCE_WIDTH)
    entry_counts = (
        unpack_numbers(candidates["entries"], np.int64).lengths // OCCURRENCE_WIDTH
    )
    block_ids = np.repeat(np.asarray(candidates["block"]), entry_counts)
    _, duplicate_idx, source_idx = _split_first_occurrences(
        entries[:, 0], entries[:, 1]
    )
    yield _pack_entries(
        block_ids[duplicate_idx],
        np.hstack([entries[duplicate_idx], entries[source_idx, 1:]]),
    )


def _split_first_occurrences(
    keys: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of first occurrences, of duplicates, and of each duplicate's source.

    A key's first occurrence is the entry with the smallest id. On a tie, the last entry is used.
    """
    order = np.argsort(keys)
    ids = ids[order]
    is_group_start = run_start_mask(keys[order])
    starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    is_min_id = ids == np.minimum.reduceat(ids, starts)[group_ids]
    first_idx = np.maximum.reduceat(order * is_min_id, starts)
    duplicates = np.flatnonzero(order != first_idx[group_ids])
    return first_idx, order[duplicates], first_idx[group_ids[duplicates]]


def _pack_entries(keys: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Group entries by key and return the distinct keys with one packed binary value each."""
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(run_start_mask(keys[order]))
    offsets = np.append(group_starts, len(order)) * entries.shape[1]
    packed = Ragged(entries.take(order, axis=0).ravel(), offsets).to_binary()
    return keys[order[group_starts]].astype(np.int64), packed


def _unpack_entries(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return unpack_numbers(batch["entries"], np.int64).values.reshape(-1, width)
