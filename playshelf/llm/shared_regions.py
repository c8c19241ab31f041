"""Find the regions of each text whose shingles also occur in other documents."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playshelf.llm.arrays import (
    Ragged,
    to_ragged_bytes,
    run_start_mask,
    decode_varints,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    stable_argsort,
    iter_text_slices,
    encode_varints,
)
from playshelf.llm.frames import Columns, map_batches, map_groups, settle
from playshelf.llm.words import hash_shingles
from playshelf.sources.scratch import estimate_input_bytes

# Target input size per shard. Shingles are packed by shard for the shuffle.
SHARD_BYTES = 2**22
# Cap the shard count, since Spark assumes an input of unknown size is huge.
MAX_SHARDS = 2**20


def find_shared_regions(
    corpus: DataFrame, shingle_words: int, max_gap: int, min_shared: int
) -> DataFrame:
    """Return one row per run of at least `min_shared` shared shingles with gaps up to `max_gap`.

    Each position from `start` onward has three 32-bit values, all 0 within a gap: `shingles` and
    `shards` are the low and high halves of the shingle key, and `n_earlier` counts the documents
    with a smaller id that contain the shingle.
    """
    n_shards = shard_count(corpus, SHARD_BYTES)
    schema = (
        "shard bigint, first_id bigint, id_steps binary, places binary, shingles binary"
    )
    sharded = map_batches(
        corpus, partial(_shard_shingles, size=shingle_words, n_shards=n_shards), schema
    )
    extra_fields = "shards binary, n_earlier binary"
    shared_shingles = map_groups(
        sharded,
        "shard",
        partial(_find_shared_shingles, n_shards=n_shards),
        f"{schema}, {extra_fields}",
    )
    build_regions = partial(_build_regions, max_gap=max_gap, min_shared=min_shared)
    schema = f"doc_id bigint, start bigint, shingles binary, {extra_fields}"
    return settle(map_groups(shared_shingles, "shard", build_regions, schema))


def shard_count(corpus: DataFrame, shard_bytes: int) -> int:
    """Return a shard count that keeps all cores busy and targets `shard_bytes` of input each."""
    cores = corpus.sparkSession.sparkContext.defaultParallelism
    return min(max(estimate_input_bytes(corpus) // shard_bytes, 8 * cores), MAX_SHARDS)


def unpack_numbers(packed: pa.Array, dtype: type = np.uint32) -> Ragged:
    """Reinterpret each binary value as a list of `dtype` numbers."""
    data = to_ragged_bytes(packed)
    return Ragged(data.values.view(dtype), data.offsets // np.dtype(dtype).itemsize)


def get_region_keys(regions: pa.RecordBatch) -> Ragged:
    """Return the full 64-bit shingle key at each position of each region."""
    low = unpack_numbers(regions["shingles"])
    high = unpack_numbers(regions["shards"])
    return Ragged(high.values.astype(np.int64) << 32 | low.values, low.offsets)


def _shard_shingles(
    batches: Iterator[pa.RecordBatch], size: int, n_shards: int
) -> Iterator[Columns]:
    for batch in iter_text_slices(batches, SHARD_BYTES):
        chunks = [
            hash_shingles(chunk["text"], size) for chunk in iter_text_slices([batch])
        ]
        hashes = np.concatenate([chunk.values for chunk in chunks])
        lengths = np.concatenate([chunk.lengths for chunk in chunks])
        id_order = np.argsort(batch["doc_id"])
        hashes = Ragged(hashes, lengths_to_offsets(lengths)).take(id_order).values
        lengths = lengths[id_order]
        doc_ids = np.repeat(np.asarray(batch["doc_id"])[id_order], lengths)
        values = hashes.astype(np.uint32) | 1
        yield _pack_by_shard(
            hashes >> 32, n_shards, doc_ids, concat_ranges(0, lengths), values
        )


def _find_shared_shingles(batch: pa.RecordBatch, n_shards: int) -> Iterator[Columns]:
    doc_ids = _decode_doc_ids(batch)
    shingles = unpack_numbers(batch["shingles"])
    shards = np.repeat(np.asarray(batch["shard"]), shingles.lengths)
    indices = _duplicate_indices(shingles.values)
    indices = indices[np.argsort(doc_ids[indices], kind="stable")]
    order = np.argsort(shards[indices], kind="stable")
    order = order[stable_argsort(shingles.values[indices[order]])]
    key_order = indices[order]
    is_new_key = run_start_mask(shingles.values[key_order], shards[key_order])
    is_new_doc = is_new_key | run_start_mask(doc_ids[key_order])
    group_idx = np.cumsum(is_new_key) - 1
    rank = np.cumsum(is_new_doc)
    is_shared = np.bincount(group_idx[is_new_doc])[group_idx] > 1
    n_earlier = np.empty_like(indices)
    n_earlier[order] = np.where(is_shared, rank - rank[is_new_key][group_idx], -1)
    n_earlier, indices = n_earlier[n_earlier >= 0], indices[n_earlier >= 0]
    columns = (
        decode_varints(batch["places"])[indices],
        shingles.values[indices],
        shards[indices],
        n_earlier,
    )
    yield _pack_by_shard(mix64(doc_ids[indices]), n_shards, doc_ids[indices], *columns)


def _duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of all 32-bit values that occur more than once."""
    order = stable_argsort(values)
    duplicates = np.flatnonzero(~run_start_mask(values[order]))
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[duplicates]] = is_duplicate[order[duplicates - 1]] = True
    return np.flatnonzero(is_duplicate)


def _build_regions(
    batch: pa.RecordBatch, max_gap: int, min_shared: int
) -> Iterator[Columns]:
    doc_ids = _decode_doc_ids(batch)
    positions = decode_varints(batch["places"])
    doc_ranks = np.searchsorted(np.unique(doc_ids[run_start_mask(doc_ids)]), doc_ids)
    order = stable_argsort(positions)
    order = order[stable_argsort(doc_ranks[order])]
    is_region_start = run_start_mask(doc_ids[order]) | (
        np.diff(positions[order], prepend=0) > max_gap + 1
    )
    sizes = np.diff(np.flatnonzero(is_region_start), append=len(order))
    order, sizes = (
        order[np.repeat(sizes >= min_shared, sizes)],
        sizes[sizes >= min_shared],
    )
    bounds = lengths_to_offsets(sizes)
    first_idx = order[bounds[:-1]]
    last_idx = order[bounds[1:] - 1]
    offsets = lengths_to_offsets(positions[last_idx] - positions[first_idx] + 1)
    output_idx = positions[order] + np.repeat(
        offsets[:-1] - positions[first_idx], sizes
    )

    def pack_by_region(column: np.ndarray) -> pa.Array:
        values = np.zeros(offsets[-1], np.uint32)
        values[output_idx] = column[order]
        return Ragged(values, offsets).to_binary()

    extra_columns = (
        pack_by_region(decode_varints(batch[name])) for name in ("shards", "n_earlier")
    )
    yield doc_ids[first_idx], positions[first_idx], pack_by_region(
        unpack_numbers(batch["shingles"]).values
    ), *extra_columns


def _pack_by_shard(
    hashes: np.ndarray,
    n_shards: int,
    doc_ids: np.ndarray,
    positions: np.ndarray,
    shingles: np.ndarray,
    *extra_columns: np.ndarray,
) -> Columns:
    """Hash-partition the columns and pack each non-empty shard into one row.

    The ascending `doc_ids` are delta-encoded starting from the row's first id, and small integers
    are stored as varints. Negative ids go in separate rows so that deltas cannot overflow.
    """
    shards = (hashes % n_shards).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shards, kind="stable")
    shards, doc_ids = shards[order], doc_ids[order]
    row_starts = np.flatnonzero(run_start_mask(shards, doc_ids < 0))
    offsets = np.append(row_starts, len(order))
    deltas = np.diff(doc_ids, prepend=0)
    deltas[row_starts] = 0
    return (
        shards[row_starts].astype(np.int64),
        doc_ids[row_starts],
        encode_varints(Ragged(deltas, offsets)),
        encode_varints(Ragged(positions[order], offsets)),
        Ragged(shingles[order], offsets).to_binary(),
        *(encode_varints(Ragged(column[order], offsets)) for column in extra_columns),
    )


def _decode_doc_ids(packed: pa.RecordBatch) -> np.ndarray:
    shingles = unpack_numbers(packed["shingles"])
    prefix_sums = np.cumsum(decode_varints(packed["id_steps"]))
    base_ids = np.asarray(packed["first_id"]) - prefix_sums[shingles.offsets[:-1]]
    return prefix_sums + np.repeat(base_ids, shingles.lengths)
