"""NumPy kernels for the bounded-size blocks of sparse vectors processed in Spark tasks.

A vector is a pair of list columns, `terms` and `weights`. The module is pickled by value with
the tasks that use it, so executors do not need this package installed.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Scores are quantized before comparison, so that summation order cannot affect ties.
SCORE_SCALE = 1e9
# Bounds are relaxed by this much to retain every score that quantizes to the same value.
SCORE_TOLERANCE = 2 / SCORE_SCALE

# Vectors per block, and cells per score matrix, which should fit in a CPU core's cache.
BLOCK_ROWS = 1024
MATRIX_CELLS = 100_000
# Queries per dense matrix, and queries per prefiltering step.
DENSE_ROWS = 16_384
SCREENED_ROWS = 192
# Terms in more than this fraction of a block's vectors are cheaper to multiply as dense columns.
DENSE_FRACTION = 0.1

Limits = Mapping[str, Callable[[np.ndarray, np.ndarray], np.ndarray]]
# Parallel arrays of query rows, candidate ids and scores.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


class Vectors:
    """A block of sparse vectors in coordinate (COO) format, ordered by row."""

    def __init__(self, sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray):
        self.count = len(sizes)
        self.rows = np.repeat(np.arange(self.count), sizes)
        self.terms, self.weights = terms, weights
        self._sizes, self._ends = sizes, np.cumsum(sizes)

    @classmethod
    def of(cls, block: pa.Table | pa.RecordBatch) -> "Vectors":
        terms, weights = block["terms"], block["weights"]
        columns = (
            pc.list_value_length(terms),
            pc.list_flatten(terms),
            pc.list_flatten(weights),
        )
        return cls(*map(np.asarray, columns))

    def take(self, rows: np.ndarray) -> "Vectors":
        entries = _span_indices(self._ends[rows], self._sizes[rows])
        return Vectors(self._sizes[rows], self.terms[entries], self.weights[entries])

    def parts(self, entries: np.ndarray) -> "Vectors":
        """Return the vector prefix up to and including each of the given entries."""
        sizes = (
            entries
            + 1
            - (self._ends[self.rows[entries]] - self._sizes[self.rows[entries]])
        )
        prefix_entries = _span_indices(entries + 1, sizes)
        return Vectors(sizes, self.terms[prefix_entries], self.weights[prefix_entries])

    def by_term(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Build an inverted index from each term to its entries and their prefix norms, rounded up."""
        cum_squares = np.append(0, np.cumsum(self.weights**2))
        prefix_norms = np.sqrt(
            cum_squares[1:] - cum_squares[self._ends - self._sizes][self.rows] + 1e-6
        )
        order = np.argsort(self.terms, kind="stable")
        term_starts = np.flatnonzero(np.diff(self.terms[order], prepend=-1))
        columns = (
            np.split(column, term_starts[1:]) for column in (order, prefix_norms[order])
        )
        return dict(zip(self.terms[order[term_starts]].tolist(), zip(*columns)))

    def dense(self, width: int) -> np.ndarray:
        matrix = np.zeros((self.count, width))
        matrix[self.rows, self.terms] = self.weights
        return matrix

    def norms(self) -> np.ndarray:
        return np.sqrt(np.bincount(self.rows, self.weights**2, self.count))

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the block by a matrix with one row per term."""
        return _sum_by_group(
            self.rows, self.weights[:, None] * matrix[self.terms], self.count
        )

    def transposed_times(self, matrix: np.ndarray, n_terms: int) -> np.ndarray:
        """Multiply the block's transpose by a matrix with one row per vector."""
        return _sum_by_group(
            self.terms, self.weights[:, None] * matrix[self.rows], n_terms
        )


class BlockScorer:
    """Scores a candidate block using dense columns for common terms and posting lists for the rest."""

    def __init__(self, candidates: Vectors):
        # The extra, empty slot represents all terms above the block's maximum term id.
        term_counts = np.append(np.bincount(candidates.terms), 0)
        self._is_common = term_counts > DENSE_FRACTION * candidates.count
        self._column = np.cumsum(self._is_common) - 1
        self._dense = self._dense_part(candidates, candidates.terms).T
        order = np.argsort(candidates.terms)
        self._rows = candidates.rows[order]
        self._weights = candidates.weights[order]
        self._ends = np.cumsum(term_counts)
        self._sizes = np.where(self._is_common, 0, term_counts)

    def scores(self, queries: Vectors) -> np.ndarray:
        """Return the dot products, with one row per query and one column per candidate."""
        terms = np.minimum(queries.terms, len(self._ends) - 1)
        scores = self._dense_part(queries, terms) @ self._dense
        sizes = self._sizes[terms]
        postings = _span_indices(self._ends[terms], sizes)
        flat_indices = (
            np.repeat(queries.rows * scores.shape[1], sizes) + self._rows[postings]
        )
        products = np.repeat(queries.weights, sizes) * self._weights[postings]
        np.add.at(scores.reshape(-1), flat_indices, products)
        return scores

    def _dense_part(self, vectors: Vectors, terms: np.ndarray) -> np.ndarray:
        is_common = self._is_common[terms]
        dense = np.zeros((vectors.count, self._column[-1] + 1))
        dense[vectors.rows[is_common], self._column[terms[is_common]]] = (
            vectors.weights[is_common]
        )
        return dense


class TopKMatches:
    """Running top-k matches per query. With k matches, a query's threshold rises to the k-th score."""

    def __init__(self, queries: pa.Table, limits: Limits):
        self._queries, self._limits = queries, limits
        self.keep = np.asarray(queries["keep"])
        self.floors = np.asarray(queries["floor"]).copy()
        self._starts, self._sizes = np.cumsum(self.keep) - self.keep, np.zeros_like(
            self.keep
        )
        self._ids, self._scores = np.empty(self.keep.sum(), np.int64), np.empty(
            self.keep.sum()
        )

    def contenders(
        self, rows: np.ndarray, candidates: pa.RecordBatch, scores: np.ndarray
    ) -> Iterator[Matches]:
        """Yield matches that could enter the top k of these query `rows`. Candidates must be id-sorted."""
        for name, predicate in self._limits.items():
            allowed = _within_limit(
                self._queries[name].take(rows), candidates[name], predicate
            )
            scores[~allowed] = -np.inf
        ids = np.asarray(candidates["id"])
        for selected, columns in _top_k_candidate_cells(
            scores, self.keep[rows], self.floors[rows] - SCORE_TOLERANCE
        ):
            yield rows[selected], ids[columns], scores[selected, columns]

    def add(self, matches: list[Matches]) -> None:
        """Merge matches into the top k, keeping the highest score for each query-candidate pair."""
        if not any(len(query_rows) for query_rows, _, _ in matches):
            return
        rows = np.unique(np.concatenate([query_rows for query_rows, _, _ in matches]))
        query_rows, ids, scores = map(np.concatenate, zip(self._listed(rows), *matches))
        order = np.lexsort((ids, query_rows))
        is_new_pair = np.append(
            True, (np.diff(query_rows[order]) != 0) | (np.diff(ids[order]) != 0)
        )
        max_scores = np.maximum.reduceat(scores[order], np.flatnonzero(is_new_pair))
        distinct = query_rows[order[is_new_pair]], ids[order[is_new_pair]], max_scores
        query_rows, ids, scores = _merged([distinct], self.keep, self.floors)
        self._sizes[rows] = np.diff(
            np.searchsorted(query_rows, rows), append=len(query_rows)
        )
        slots = self._slots(rows)
        self._ids[slots], self._scores[slots] = ids, scores

    def to_table(self, echo: list[str]) -> pa.Table:
        return _matches_to_table(
            self._queries.select(echo), self._listed(np.arange(len(self.keep)))
        )

    def _slots(self, rows: np.ndarray) -> np.ndarray:
        return _span_indices(self._starts[rows] + self._sizes[rows], self._sizes[rows])

    def _listed(self, rows: np.ndarray) -> Matches:
        slots = self._slots(rows)
        return np.repeat(rows, self._sizes[rows]), self._ids[slots], self._scores[slots]


def quantize_scores(scores: np.ndarray) -> np.ndarray:
    return np.rint(scores * SCORE_SCALE)


def iter_blocks(
    batches: Iterable[pa.RecordBatch], size: int = BLOCK_ROWS
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield batch.slice(start, size)


def split_tile(tile: pa.Table) -> tuple[pa.Table, Iterator[pa.RecordBatch]]:
    """Split a tile into queries and candidate blocks, with the largest norms in the first blocks."""
    candidates = tile.filter(tile["id"].is_valid())
    if candidates.num_rows > BLOCK_ROWS:
        candidates = candidates.take(np.argsort(-Vectors.of(candidates).norms()))
    return tile.filter(tile["floor"].is_valid()), iter_blocks(candidates.to_batches())


def top_k_matches(
    queries: pa.Table, blocks: Iterable[pa.RecordBatch], limits: Limits, echo: list[str]
) -> pa.Table:
    """Return each query's top `keep` candidates that score at least `floor` and satisfy `limits`.

    The result passes through the query's `echo` columns and adds the candidate's `id` and `score`.
    Ties go to the smaller id. Thresholds rise as the top-k lists fill, which prunes later blocks.
    """
    query_vectors = Vectors.of(queries)
    k = np.asarray(queries["keep"])
    thresholds = np.asarray(queries["floor"]).copy()
    top_matches = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    for unsorted_block in blocks:
        block = unsorted_block.select(["id", "terms", "weights", *limits]).sort_by("id")
        block_ids = np.asarray(block["id"])
        matches = [top_matches]
        for chunk, scores in _score_eligible_queries(
            query_vectors, Vectors.of(block), thresholds
        ):
            for name, predicate in limits.items():
                scores[
                    ~_within_limit(queries[name].take(chunk), block[name], predicate)
                ] = -np.inf
            for rows, columns in _top_k_candidate_cells(
                scores, k[chunk], thresholds[chunk] - SCORE_TOLERANCE
            ):
                matches.append((chunk[rows], block_ids[columns], scores[rows, columns]))
        if len(matches) > 1:
            top_matches = _merged(matches, k, thresholds)
    return _matches_to_table(queries.select(echo), top_matches)


def top_k_matches_by_term(
    queries: pa.Table, blocks: Iterable[pa.RecordBatch], limits: Limits, echo: list[str]
) -> pa.Table:
    """Like `top_k_matches`, for large blocks with non-negative weights.

    Uses the same pruning as `term_tiles`. Rare terms are processed first, which raises the score
    thresholds for the common terms.
    """
    query_vectors = Vectors.of(queries)
    top_k = TopKMatches(queries, limits)
    query_index = query_vectors.by_term()
    max_k = top_k.keep.max()
    for block in blocks:
        block = _first_copies(block, ["terms", "weights", *limits], max_k)
        block_vectors = Vectors.of(block)
        metadata = block.select(["id", *limits])
        block_index = block_vectors.by_term()
        for term in sorted(query_index.keys() & block_index.keys(), reverse=True):
            (query_entries, query_norms), (block_entries, block_norms) = (
                query_index[term],
                block_index[term],
            )
            for batch in _chunks(np.argsort(-block_norms), BLOCK_ROWS):
                is_eligible = (
                    query_norms * block_norms[batch[0]]
                    >= top_k.floors[query_vectors.rows[query_entries]] - SCORE_TOLERANCE
                )
                query_entries = query_entries[is_eligible]
                query_norms = query_norms[is_eligible]
                entries = np.sort(block_entries[batch])
                if not query_entries.size:
                    break
                scorer = BlockScorer(block_vectors.parts(entries))
                matches = []
                candidates = metadata.take(block_vectors.rows[entries])
                for chunk in _chunks(query_entries, MATRIX_CELLS // len(entries)):
                    scores = scorer.scores(query_vectors.parts(chunk))
                    matches += top_k.contenders(
                        query_vectors.rows[chunk], candidates, scores
                    )
                top_k.add(matches)

        unfilled_rows = np.flatnonzero(top_k.floors <= SCORE_TOLERANCE)
        for padding_block in iter_blocks(
            [_first_copies(metadata, list(limits), max_k)]
        ):
            for rows in _chunks(unfilled_rows, MATRIX_CELLS // padding_block.num_rows):
                zero_scores = np.zeros((len(rows), padding_block.num_rows))
                top_k.add(list(top_k.contenders(rows, padding_block, zero_scores)))
    return top_k.to_table(echo)


def top_k_dense_matches(
    queries: pa.Table, blocks: Iterable[pa.RecordBatch], limits: Limits, echo: list[str]
) -> pa.Table:
    """Like `top_k_matches`, for large blocks of embeddings.

    A float32 prefilter prunes nearly all pairs. Only float64 scores are used for the top k.
    """
    query_vectors = Vectors.of(queries)
    top_k = TopKMatches(queries, limits)
    for block in blocks:
        block = _first_copies(block, ["terms", "weights", *limits], top_k.keep.max())
        width = 1 + max(
            vectors.terms.max(initial=0)
            for vectors in (query_vectors, Vectors.of(block))
        )
        for rows in _chunks(np.arange(query_vectors.count), DENSE_ROWS):
            query_matrix = query_vectors.take(rows).dense(width)
            queries_f32 = query_matrix.astype(np.float32)
            for candidates in iter_blocks([block]):
                candidate_matrix = Vectors.of(candidates).dense(width)
                matches = []
                eligible = np.flatnonzero(
                    _score_bounds(queries_f32, candidate_matrix)
                    >= top_k.floors[rows] - SCORE_TOLERANCE
                )
                for chunk in _chunks(eligible, MATRIX_CELLS // len(candidate_matrix)):
                    matches += top_k.contenders(
                        rows[chunk],
                        candidates,
                        query_matrix[chunk] @ candidate_matrix.T,
                    )
                top_k.add(matches)
    return top_k.to_table(echo)


def find_spanning_edges(
    queries: pa.Table, blocks: Iterable[pa.RecordBatch]
) -> pa.Table:
    """Return at most one edge per id, connecting each `key` to all ids scoring at least its `floor`."""
    query_vectors = Vectors.of(queries)
    keys = np.asarray(queries["key"])
    thresholds = np.asarray(queries["floor"])
    members = roots = np.empty(0, np.int64)
    for block in blocks:
        for chunk, scores in _score_eligible_queries(
            query_vectors, Vectors.of(block), thresholds
        ):
            rows, columns = np.nonzero(
                scores >= thresholds[chunk, None] - 0.5 / SCORE_SCALE
            )
            members, roots = find_component_roots(
                np.append(members, keys[chunk[rows]]),
                np.append(roots, np.asarray(block["id"])[columns]),
            )
    return pa.table({"a": members, "b": roots})


def find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root ids and their roots, the smallest id in each connected component."""
    ids, edges = np.unique(np.append(src, dst), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(ids))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
    is_non_root = roots != np.arange(len(ids))
    return ids[is_non_root], ids[roots[is_non_root]]


def nearest_center(scores: np.ndarray) -> np.ndarray:
    return quantize_scores(scores).argmax(axis=1)


def _score_bounds(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return an upper bound on each query's scores. All input rows must have a norm of at most 1."""
    approx_candidates = candidates.astype(queries.dtype)
    max_scores = [
        (approx_candidates @ chunk.T).max(axis=0)
        for chunk in _chunks(queries, SCREENED_ROWS)
    ]
    rounding_error = (queries.shape[1] + 2) * float(np.finfo(queries.dtype).eps)
    return np.concatenate(max_scores, dtype=np.float64) + rounding_error


def _matches_to_table(queries: pa.Table, matches: Matches) -> pa.Table:
    query_rows, ids, scores = matches
    table = queries.take(query_rows).append_column("id", pa.array(ids))
    return table.append_column("score", pa.array(np.minimum(scores, 1.0)))


def _first_copies(
    block: pa.RecordBatch, key_cols: Sequence[str], max_copies: int
) -> pa.RecordBatch:
    """Sort the block by id and keep the first `max_copies` rows per distinct value of `key_cols`."""

    def encode_column(column: pa.Array) -> np.ndarray:
        if pa.types.is_list(column.type):
            values = np.asarray(column.flatten())
            offsets = np.asarray(column.offsets, np.int64)
            buffers = map(
                pa.py_buffer, ((offsets - offsets[0]) * values.itemsize, values)
            )
            column = pa.Array.from_buffers(
                pa.large_binary(), len(column), [None, *buffers]
            )
        return np.asarray(column.dictionary_encode(null_encoding="encode").indices)

    block, group_ids = block.sort_by("id"), np.zeros(block.num_rows, np.int64)
    for name in key_cols:
        group_ids = np.unique(
            group_ids << 32 | encode_column(block[name]), return_inverse=True
        )[1]
    order = np.argsort(group_ids, kind="stable")
    rank_in_group = np.arange(len(order)) - np.searchsorted(
        group_ids[order], group_ids[order]
    )
    return block.take(np.sort(order[rank_in_group < max_copies]))


def _chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))


def _score_eligible_queries(
    queries: Vectors, candidates: Vectors, thresholds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Score candidates against the queries whose norm-based upper bound meets their threshold."""
    eligible = np.flatnonzero(
        queries.norms() * candidates.norms().max() >= thresholds - SCORE_TOLERANCE
    )
    if eligible.size:
        scorer = BlockScorer(candidates)
        chunk_size = MATRIX_CELLS // candidates.count
        for chunk in np.split(eligible, range(chunk_size, eligible.size, chunk_size)):
            yield chunk, scorer.scores(queries.take(chunk))


def _top_k_candidate_cells(
    scores: np.ndarray, k: np.ndarray, thresholds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row and column indices of cells that could be in their row's top `k`.

    Once the thresholds have risen, few cells meet them, so all of those are yielded. Until then,
    each row's maximum is selected, leftmost first, `k` times or until it falls below the threshold.
    """
    meets_threshold = scores >= thresholds[:, None]
    if np.count_nonzero(meets_threshold) <= k.sum():
        yield np.divmod(np.flatnonzero(meets_threshold), scores.shape[1])
        return
    rows = np.flatnonzero(meets_threshold.any(axis=1))
    remaining = quantize_scores(scores[rows])
    n_selected = 0
    while rows.size:
        columns = remaining.argmax(axis=1)
        max_cells = np.arange(rows.size), columns
        is_match = np.isfinite(remaining[max_cells]) & meets_threshold[rows, columns]
        remaining[max_cells] = -np.inf
        yield rows[is_match], columns[is_match]
        n_selected += 1
        is_active = is_match & (np.minimum(k[rows], scores.shape[1]) > n_selected)
        if not is_active.all():
            rows = rows[is_active]
            remaining = remaining[is_active]


def _merged(matches: list[Matches], k: np.ndarray, thresholds: np.ndarray) -> Matches:
    """Return each query's top `k` matches, raising `thresholds` in place for queries that reach `k`."""
    query_rows, ids, scores = map(np.concatenate, zip(*matches))
    order = np.lexsort((ids, -quantize_scores(scores), query_rows))
    query_rows = query_rows[order]
    ids = ids[order]
    scores = scores[order]
    slots_left = k[query_rows] - (
        np.arange(len(query_rows)) - np.searchsorted(query_rows, query_rows)
    )
    thresholds[query_rows[slots_left == 1]] = scores[slots_left == 1]
    return query_rows[slots_left > 0], ids[slots_left > 0], scores[slots_left > 0]


def _within_limit(
    limits: pa.ChunkedArray, values: pa.Array, predicate: Callable
) -> np.ndarray:
    """Check each value against each limit. A null limit accepts all values; others reject nulls."""
    mask = predicate(
        np.asarray(values.fill_null(0)), np.asarray(limits.fill_null(0))[:, None]
    )
    return np.asarray(limits.is_null())[:, None] | (
        mask & np.asarray(values.is_valid())
    )


def _span_indices(ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the half-open ranges `[end - size, end)`."""
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def _sum_by_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    width = values.shape[1]
    flat_indices = (groups * width)[:, None] + np.arange(width)
    return np.bincount(flat_indices.ravel(), values.ravel(), n_groups * width).reshape(
        n_groups, width
    )
