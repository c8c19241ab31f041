"""Local alignment of shingle sequences, to find similar passages at any relative offset."""

from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np

from playshelf.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    iter_slices,
)

# Maximum number of runs chained in a single pass. Affects performance, not coverage.
FEW_RUNS = 200
# Number of candidate run pairs tested for a link per batch.
PAIRS_AT_ONCE = 2**16

Passage = tuple[int, int, int, float]


def align_passages(
    query: Ragged, other: Ragged, min_length: int, max_gap: int, threshold: float
) -> Iterator[tuple[int, *Passage]]:
    """Yield (pair, start, end, start in `other`, similarity) tuples covering all similar passages.

    A passage is a chain of runs of matching shingles, each extended to its end, with gaps of at
    most `max_gap` in either sequence. Shingles are 32-bit integers, and 0 never matches.
    """
    pair_ids, starts, ends, shifts = _find_matching_runs(query, other)
    offsets = lengths_to_offsets(np.bincount(pair_ids, minlength=len(query.lengths)))
    order = np.argsort(pair_ids << 32 | ends, kind="stable")
    runs = Ragged(
        np.stack([ends, starts, shifts], axis=1, dtype=np.int32)[order], offsets
    )
    for pair_id in np.flatnonzero(
        Ragged(ends - starts, offsets).sums() / min_length >= threshold
    ):
        covered_end = 0
        chains = _find_covering_chains(
            runs.row(pair_id), min_length, max_gap, threshold
        )
        for passage in sorted(
            chains, key=lambda chain: (chain[0], -chain[1], -chain[3], chain[2])
        ):
            if passage[1] > covered_end:
                covered_end = passage[1]
                yield pair_id, *passage


def _find_matching_runs(query: Ragged, other: Ragged) -> tuple[np.ndarray, ...]:
    """Return the pair, start, end and shift of every run of matching shingles, sorted by pair.

    Only run boundaries are enumerated, as texts that repeat one word match at all position pairs.
    """
    pair_ids = parent_indices(query.lengths)
    other_pair_ids = parent_indices(other.lengths)
    keys = np.append(pair_ids << 32 | query.values, other_pair_ids << 32 | other.values)
    codes, other_codes = np.split(
        np.unique(keys, return_inverse=True)[1] + 2, [len(pair_ids)]
    )
    codes[query.values == 0] = 0

    def find_boundaries(step: int) -> tuple[np.ndarray, ...]:
        def with_neighbor(
            ids: np.ndarray, offsets: np.ndarray, sentinel: int
        ) -> np.ndarray:
            neighbors = np.roll(ids, step)
            neighbors[offsets[:-1] if step > 0 else offsets[1:] - 1] = sentinel
            return ids << 32 | neighbors

        query_keys = with_neighbor(codes, query.offsets, 0)
        other_keys = with_neighbor(other_codes, other.offsets, 1)
        order, bounds = np.argsort(other_keys), lengths_to_offsets(
            np.bincount(other_codes, minlength=len(keys) + 2)
        )
        low, high = (
            np.searchsorted(other_keys[order], query_keys, side)
            for side in ("left", "right")
        )
        counts = np.append(low - bounds[codes], bounds[codes + 1] - high)
        idx = parent_indices(counts) % len(codes)
        other_idx = order[concat_ranges(np.append(bounds[codes], high), counts)]
        positions = idx - query.offsets[pair_ids[idx]]
        shifts = other_idx - other.offsets[pair_ids[idx]] - positions
        order = np.lexsort((positions, shifts, pair_ids[idx]))
        return pair_ids[idx][order], positions[order], shifts[order]

    run_pair_ids, starts, shifts = find_boundaries(1)
    return run_pair_ids, starts, find_boundaries(-1)[1] + 1, shifts


def _find_covering_chains(
    runs: np.ndarray, min_length: int, max_gap: int, threshold: float
) -> Iterator[Passage]:
    """Chain growing subsets of the runs until all are tried or no coverable position remains.

    Repetitive texts match at many shifts, but a few of those usually provide most of the coverage.
    """
    if len(runs) <= FEW_RUNS:
        yield from _chain_runs(runs, min_length, max_gap, threshold)
        return
    ends, starts, _ = runs.T
    min_starts = np.minimum.accumulate(starts[::-1])[::-1]
    breaks = np.flatnonzero(min_starts[1:] - ends[:-1] > max_gap)
    is_uncovered = np.zeros(ends[-1], bool)
    for low, high in zip(
        min_starts[np.append(0, breaks + 1)], ends[np.append(breaks, -1)]
    ):
        is_uncovered[low:high] = high - low >= min_length
    for run_mask in _iter_run_masks(runs, is_uncovered, min_length):
        for passage in _chain_runs(runs[run_mask], min_length, max_gap, threshold):
            is_uncovered[passage[0] : passage[1]] = False
            yield passage


def _iter_run_masks(
    runs: np.ndarray, is_uncovered: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield masks of the runs to chain next. The caller updates `is_uncovered` between yields.

    Selects runs near the best shift while coverage improves, then runs near uncovered positions.
    """
    ends, starts, shifts = runs.T
    shifts = shifts - shifts.min()
    n_uncovered = np.inf
    while 0 < (prefix_sums := lengths_to_offsets(is_uncovered))[-1] < n_uncovered:
        n_uncovered = prefix_sums[-1]
        yield abs(
            shifts
            - np.bincount(shifts, prefix_sums[ends] - prefix_sums[starts]).argmax()
        ) <= radius
    while (prefix_sums := lengths_to_offsets(is_uncovered))[-1]:
        is_near = (
            prefix_sums.take(ends + radius, mode="clip")
            > prefix_sums[(starts - radius).clip(0)]
        )
        if is_near.mean() > 0.5:
            yield np.ones(len(runs), bool)
            return
        yield is_near
        radius *= 8


def _chain_runs(
    runs: np.ndarray, min_length: int, max_gap: int, threshold: float
) -> Iterator[Passage]:
    """Yield the longest qualifying passage that ends with each run, ordered by end position.

    A chain is pruned if it can no longer reach the threshold, or if it is dominated by one that
    starts no later and has no greater deficit against the threshold.
    """
    predecessors, successors, added = _find_run_links(runs, max_gap)
    extents = 2 * runs[:, 0] + runs[:, 2]
    gains = added - threshold * (extents[successors] - extents[predecessors] - added)
    # Upper bound on the deficit that a run's successors can recover, plus a rounding tolerance.
    max_gains = array("d", [1e-6]) * len(runs)
    for prev_idx, run_idx, gain in zip(
        *(memoryview(column[::-1]) for column in (predecessors, successors, gains))
    ):
        if (total_gain := gain + max_gains[run_idx]) > max_gains[prev_idx]:
            max_gains[prev_idx] = total_gain

    out_degree, in_degree = (
        np.bincount(side, minlength=len(runs)) for side in (predecessors, successors)
    )
    active = np.flatnonzero(
        (out_degree + in_degree > 0) | (runs[:, 0] - runs[:, 1] >= min_length)
    )
    chains_by_run = {}
    incoming_links = zip(memoryview(predecessors), memoryview(added))
    out_degree = out_degree.tolist()
    columns = (active, in_degree[active], *runs[active].T)
    for run_idx, n_links, end, start, shift in zip(*map(memoryview, columns)):
        length, extent = end - start, 2 * end + shift
        candidates = [
            (start, threshold * length - length, start + shift, length, length)
        ]
        for prev_idx, n_added in islice(incoming_links, n_links):
            for i, j, intersection in chains_by_run[prev_idx]:
                intersection += n_added
                union = extent - i - j - intersection
                candidates.append(
                    (i, threshold * union - intersection, j, intersection, union)
                )
            out_degree[prev_idx] -= 1
            if not out_degree[prev_idx]:
                del chains_by_run[prev_idx]

        frontier = []
        min_deficit = max_gains[run_idx]
        longest = None
        for i, deficit, j, intersection, union in sorted(candidates):
            if deficit < min_deficit:
                min_deficit = deficit
                frontier.append((i, j, intersection))
            if (
                not longest
                and end - i >= min_length
                and intersection / union >= threshold
            ):
                longest = i, end, j, intersection / union
        if out_degree[run_idx]:
            chains_by_run[run_idx] = frontier
        if longest:
            yield longest


def _find_run_links(runs: np.ndarray, max_gap: int) -> np.ndarray:
    """Return the predecessor, successor and added shingle count of each chainable pair of runs.

    Links are ordered by successor. Each run is compared only with runs that end near it, in the
    same band of shifts or the two adjacent bands.
    """
    ends, starts, shifts = runs.T.astype(np.int64, order="C")
    bands = shifts // (max_gap + 1) << 32
    order = np.argsort(bands + ends)
    sorted_keys = (bands + ends)[order]
    nearby_bands = bands[:, None] + (-(1 << 32), 0, 1 << 32)
    lower_bounds = sorted_keys.searchsorted(nearby_bands + (starts - max_gap)[:, None])
    counts = sorted_keys.searchsorted(nearby_bands + ends[:, None]) - lower_bounds
    totals = counts.sum(axis=1)
    links = [np.empty((3, 0), np.int32)]
    for chunk in iter_slices(lengths_to_offsets(totals), PAIRS_AT_ONCE):
        predecessors = order[
            concat_ranges(lower_bounds[chunk].ravel(), counts[chunk].ravel())
        ]
        successors = np.arange(chunk.start, chunk.stop).repeat(totals[chunk])
        query_ends = ends[predecessors]
        other_ends = query_ends + shifts[predecessors] - shifts[successors]
        trimmed_starts = np.maximum(
            starts[successors], np.maximum(query_ends, other_ends)
        )
        added = ends[successors] - trimmed_starts
        is_valid = (added > 0) & (
            trimmed_starts - np.minimum(query_ends, other_ends) <= max_gap
        )
        links.append(
            np.array(
                [predecessors[is_valid], successors[is_valid], added[is_valid]],
                np.int32,
            )
        )
    return np.concatenate(links, axis=1)
