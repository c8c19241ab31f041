"""Cheap bounds on candidate passages that prune most alignments with no false negatives."""

from collections.abc import Iterator

import numpy as np

from playshelf.llm.arrays import (
    Ragged,
    run_start_mask,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    stable_argsort,
)

# Cells per batch: positions in a region times the number of sources it is compared with.
CELL_BATCH_SIZE = 2**18
# Shingles that occur in more than this fraction of the sources get a dense column.
DENSE_FRACTION = 1 / 8

# Minimum length, maximum gap and minimum similarity of a passage.
MatchCriteria = tuple[int, int, float]


class SourceIndex:
    """Inverted index for looking up each shingle of a region in all sources at once."""

    def __init__(self, source_shingles: Ragged):
        self.lists = source_shingles
        self._count = len(source_shingles.lengths)
        indices = np.flatnonzero(source_shingles.values)
        indices = indices[stable_argsort(source_shingles.values[indices])]
        values = source_shingles.values[indices]
        source_ids = parent_indices(source_shingles.lengths)[indices]
        pair_starts = np.flatnonzero(run_start_mask(values, source_ids))
        counts = np.diff(pair_starts, append=len(indices))
        self._holders = source_ids[pair_starts]
        positions = indices[pair_starts] - source_shingles.offsets[self._holders] + 1
        self._places = np.where(counts == 1, positions, -counts).astype(np.int32)
        shingle_starts = np.flatnonzero(run_start_mask(values[pair_starts]))
        self._shingles = values[pair_starts[shingle_starts]]
        self._bounds = np.append(shingle_starts, len(pair_starts))

        posting_counts = np.diff(self._bounds)
        is_dense = posting_counts > max(
            DENSE_FRACTION * self._count, 1 / DENSE_FRACTION
        )
        self._columns = np.cumsum(is_dense) * is_dense
        self._dense = np.zeros((self._count, is_dense.sum() + 1), np.int32)
        self._dense[self._holders, np.repeat(self._columns, posting_counts)] = (
            self._places
        )
        self._dense[:, 0] = 0

    def holding(self, shingles: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the sources that contain any of the given shingles."""
        source_ids = Ragged(self._holders, self._bounds).take(self._find(shingles)[1])
        return np.bincount(source_ids.values, minlength=self._count) > 0

    def prospects(
        self, region: np.ndarray, source_ids: np.ndarray, criteria: MatchCriteria
    ) -> Iterator[np.ndarray]:
        """Yield candidate passages in `region`, one (source, start, end, max matches) per column."""
        shingles, inverse, counts = np.unique(
            region, return_inverse=True, return_counts=True
        )
        matched, entries = self._find(shingles)
        columns = np.zeros(len(shingles), np.int64)
        columns[matched] = self._columns[entries]
        sparse_indices = matched[columns[matched] == 0]
        entries = entries[columns[matched] == 0]
        posting_counts = self._bounds[entries + 1] - self._bounds[entries]
        postings = concat_ranges(self._bounds[entries], posting_counts)
        sparse_indices = np.repeat(sparse_indices, posting_counts)
        posting_sources = self._holders[postings]
        batch_size = max(CELL_BATCH_SIZE // len(region), 1)
        for batch in np.split(
            source_ids, range(batch_size, len(source_ids), batch_size)
        ):
            positions = self._dense[batch].take(columns, axis=1)
            rows = np.searchsorted(batch, posting_sources)
            in_batch = batch.take(rows, mode="clip") == posting_sources
            positions[rows[in_batch], sparse_indices[in_batch]] = self._places[
                postings[in_batch]
            ]
            repeat_matches = (-positions[:, counts > 1]).clip(1, counts[counts > 1]) - 1
            n_shared = np.count_nonzero(positions, axis=1) + repeat_matches.sum(axis=1)
            candidates = np.flatnonzero(n_shared / criteria[0] >= criteria[2])
            rows, starts, ends = possible_passages(
                positions[candidates].take(inverse, axis=1), *criteria
            )
            yield np.stack(
                [batch[candidates[rows]], starts, ends, n_shared[candidates[rows]]]
            )

    def _find(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        entries = np.searchsorted(self._shingles, shingles)
        matched = np.flatnonzero(self._shingles.take(entries, mode="clip") == shingles)
        return matched, entries[matched]


def possible_passages(
    places: np.ndarray, min_length: int, max_gap: int, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return the rows, starts and ends of candidate intervals.

    Every passage from a row's source lies within one of that row's intervals. `places` has one
    column per shingle of a region: 0 if the shingle is absent from the source, its 1-based position
    if it occurs once, and a negative number if its position is ambiguous. The intervals are exact
    where shingles are unique and in the same order on both sides.
    """
    is_match = places != 0
    continues_run = (np.diff(places) == (places[:, :-1] > 0)) & is_match[:, 1:]
    is_run_start = is_match.copy()
    is_run_end = is_match
    is_run_start[:, 1:] ^= continues_run
    is_run_end[:, :-1] ^= continues_run
    rows, starts = np.divmod(np.flatnonzero(is_run_start), places.shape[1])
    ends = np.flatnonzero(is_run_end) - rows * places.shape[1] + 1
    if not len(rows):
        return rows, starts, ends
    lengths = ends - starts
    source_starts = places[rows, starts]
    gaps = starts[1:] - ends[:-1]
    source_gaps = source_starts[1:] - (source_starts + lengths)[:-1]
    is_break = (rows[1:] != rows[:-1]) | (gaps > max_gap)
    segment_ids = lengths_to_offsets(is_break)
    is_unordered = (source_starts < 0) | np.append(False, ~is_break & (source_gaps < 0))
    in_ordered_segment = (np.bincount(segment_ids, is_unordered) == 0)[segment_ids]
    is_break |= in_ordered_segment[1:] & (source_gaps > max_gap)

    # In unordered segments a chain may skip a short run, so cap adjacent gap costs at its length.
    gap_limits = np.where(
        in_ordered_segment | (lengths > max_gap), max_gap, lengths // 2
    ) * (source_starts > 0)
    cum_misses = lengths_to_offsets(
        gaps.clip(0) + source_gaps.clip(0, np.minimum(gap_limits[1:], gap_limits[:-1]))
    )
    cum_matches = lengths_to_offsets(lengths)
    segment_ids = lengths_to_offsets(is_break)
    # Add a penalty at each segment boundary, large enough that no passage can cross it.
    segment_offsets = lengths_to_offsets(
        np.bincount(segment_ids, lengths).astype(np.int64)
    )
    penalties = (
        threshold * cum_misses
        + (segment_offsets[1:] + segment_offsets[:-1])[segment_ids]
        + segment_ids
    )
    start_costs, end_costs = (
        penalties - (1 - threshold) * count
        for count in (cum_matches[:-1], cum_matches[1:])
    )
    last_runs = (
        np.searchsorted(
            np.minimum.accumulate(end_costs[::-1])[::-1], start_costs + 1e-6
        )
        - 1
    )
    meets_min_length = ends[last_runs] - starts >= min_length
    return (
        rows[meets_min_length],
        starts[meets_min_length],
        ends[last_runs[meets_min_length]],
    )
