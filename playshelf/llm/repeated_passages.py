"""Find passages that are exact or near duplicates of a passage in a document with a smaller id.

For a given hash function, each node of the Cartesian tree over a text's shingles is a compact
window: all subsequences inside its subtree that contain the node have it as their min-hash (Peng,
Wang and Deng, SIGMOD 2023). Only subtrees of at least passage length matter, about two per passage
length. Each window is matched to the first window in the corpus with the same min-hash, so a common
passage costs one match per occurrence. Where the matches of enough hash functions overlap in both
documents, the candidate is verified by comparing shingles.

This finds most duplicates cheaply, but a first occurrence may mask the true source, and min-hashes
may miss a passage or one side of an edit. Every passage and its source lie in regions of shingles
shared by several documents. Regions with uncovered words are therefore aligned, at all shifts,
with the earlier regions that could still cover one of those words. Alignment runs in tiles, so
region pairs are never shuffled or stored. This second stage eliminates false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    expr,
    flatten,
    isnull,
    sha2,
    sort_array,
    struct,
    when,
    xxhash64,
)

from playshelf.llm.alignment import align_passages
from playshelf.llm.arrays import (
    Ragged,
    to_ragged_bytes,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    iter_slices,
    iter_text_slices,
)
from playshelf.llm.first_occurrences import match_first_occurrences, unpack_matches
from playshelf.llm.frames import (
    Columns,
    prepare_corpus,
    map_batches,
    map_groups,
    settle,
)
from playshelf.llm.prospects import MatchCriteria, SourceIndex, possible_passages
from playshelf.llm.shared_regions import (
    get_region_keys,
    unpack_numbers,
    find_shared_regions,
)
from playshelf.llm.words import deduplicate_lists, hash_shingles, word_bounds
from playshelf.operators.relational import (
    lookup_join,
    prefilter_by_keys,
    sparse_join,
    union_by_name,
)

# Hash ties are broken by position times this odd multiplier, which keeps the tree balanced.
TIE_BREAKER = 0x9E3779B1
MATCH_BATCH_SIZE = 2**16
ALIGNMENT_BATCH_SIZE = 2**14
PROBE_BATCH_SIZE = 2**17
REGION_KEY = ["doc_id", "start"]
SOURCE_KEY = ["source_id", "source_start"]
SEGMENTS_TYPE = "array<struct<start: bigint, length: bigint, shift: bigint>>"
PASSAGES_SCHEMA = (
    "doc_id bigint, start bigint, end bigint, source_id bigint, source_start bigint,"
    " similarity double"
)


@dataclass(frozen=True)
class CompactWindows:
    """Match criteria and search settings for repeated passage detection.

    A passage has at least `min_words` words, and its aligned shingles have a Jaccard similarity of
    at least `threshold` to its source's. It may span edits of up to `max_edit_words` words. A task
    extracts about `task_shingles` shingles from one source text at a time; this does not affect
    the result. A tile contains about `tile_shingles` region shingles and as many source shingles;
    this does not affect which words are found.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.75
    n_hashes: int = 4
    min_agreeing_hashes: int = 2
    max_edit_words: int = 8
    task_shingles: int = 250_000
    tile_shingles: int = 2**20

    def __post_init__(self) -> None:
        if not 0 < self.min_shingles < 2**16:
            raise ValueError("a shortest passage must hold from 1 to 65,535 shingles")

    @property
    def min_shingles(self) -> int:
        return self.min_words - self.shingle_words + 1

    @property
    def max_gap(self) -> int:
        """Maximum number of shingles affected by a single edit."""
        return self.max_edit_words + self.shingle_words - 1

    @property
    def rule(self) -> MatchCriteria:
        return self.min_shingles, self.max_gap, self.threshold


def find_repeated_passages(
    docs: DataFrame, method: CompactWindows = CompactWindows()
) -> DataFrame:
    """Return one row per passage with its word range [`start`, `end`), source and `similarity`.

    The source always has a smaller id, so first occurrences and repeats within a document are not
    reported. Passages from different sources may overlap. Texts are searched in full; null and
    short texts have no passages. Null and duplicate ids are handled as in `deduplicate_by_id`,
    other columns are ignored, and empty input produces empty output.
    """
    return _find_passages(prepare_corpus(docs), method)


def remove_repeated_passages(
    docs: DataFrame, method: CompactWindows = CompactWindows()
) -> DataFrame:
    """Remove the passages reported by `find_repeated_passages` from each document.

    Returns `n_words`, `removed_words`, `has_repeats`, `source_ids` and the cleaned `text` per
    document. Words are removed with their trailing whitespace; all other characters are preserved.
    A null text becomes an empty string.
    """
    corpus = prepare_corpus(docs)
    removal_spans = (
        _find_passages(corpus, method)
        .groupBy("doc_id")
        .agg(_collect_spans(), sort_array(collect_set("source_id")).alias("source_ids"))
    )
    docs_with_spans = sparse_join(corpus, settle(removal_spans), "doc_id")
    schema = (
        "doc_id bigint, n_words bigint, removed_words bigint, has_repeats boolean,"
        " source_ids array<bigint>, text string"
    )
    no_sources = array().cast("array<bigint>")
    filled = docs_with_spans.withColumn(
        "source_ids", coalesce("source_ids", no_sources)
    )
    return map_batches(filled, _remove_spans, schema)


def compact_windows(
    hashes: Ragged, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, root and end of each Cartesian subtree of at least `min_length` hashes.

    Hashes are 32-bit. The trees for all lists are built together, one level at a time. Positions
    index into the flattened values.
    """
    tie_breakers = np.arange(len(hashes.values) + 1, dtype=np.uint32) * np.uint32(
        TIE_BREAKER
    )
    sort_keys = (
        np.append(hashes.values, np.uint32(0)).astype(np.uint64) << 32 | tie_breakers
    )
    tie_breaker_inverse = np.uint32(pow(TIE_BREAKER, -1, 2**32))
    starts = hashes.offsets[:-1]
    ends = hashes.offsets[1:]
    levels = [np.empty((3, 0), np.int64)]
    while (is_long := ends - starts >= min_length).any():
        starts, ends = starts[is_long], ends[is_long]
        minima = np.minimum.reduceat(sort_keys, _interleave(starts, ends))[::2]
        roots = (minima.astype(np.uint32) * tie_breaker_inverse).astype(np.int64)
        levels.append(np.stack([starts, roots, ends]))
        starts = _interleave(starts, roots + 1)
        ends = _interleave(roots, ends)
    return tuple(np.hstack(levels))


def _find_passages(corpus: DataFrame, method: CompactWindows) -> DataFrame:
    min_shared = int(method.threshold * method.min_shingles)
    regions = find_shared_regions(
        corpus, method.shingle_words, method.max_gap, min_shared
    )
    verified = _verify_candidates(_candidates(corpus, method), corpus, method)
    return _drop_nested_passages(
        _add_missed_passages(verified, regions, method), "doc_id", "source_id"
    )


def _candidates(corpus: DataFrame, method: CompactWindows) -> DataFrame:
    """Return document-source pairs with the segments (`stretches`) where enough hashes agree."""
    matches = match_first_occurrences(corpus, partial(_windows, method=method))
    schema = (
        f"doc_id bigint, source_id bigint, n_shingles bigint, stretches {SEGMENTS_TYPE}"
    )
    pairs = map_groups(
        matches, "block", partial(_join_intervals, method=method), schema
    )
    # A retried task may read its texts in a different order and assign a pair to a second block.
    return settle(pairs.dropDuplicates(["doc_id", "source_id"]))


def _verify_candidates(
    candidates: DataFrame, corpus: DataFrame, method: CompactWindows
) -> DataFrame:
    """Extract and compare each pair's segments, without joining the full texts to each other."""
    n_buckets = ceil(F.sum("n_shingles") / method.task_shingles).alias("n_lots")
    bucket_counts = candidates.groupBy("source_id").agg(n_buckets)
    requests = settle(
        lookup_join(
            candidates, bucket_counts, ["source_id"], "inner", spread_by="doc_id"
        )
        .selectExpr(
            "struct(doc_id, source_id, stretches) AS pair",
            "stack(2, doc_id, 0L, source_id, pmod(xxhash64(doc_id), n_lots)) AS (owner, lot)",
        )
        .groupBy(col("owner").alias("doc_id"), "lot")
        .agg(collect_list("pair").alias("pairs"))
    )
    texts = prefilter_by_keys(corpus, requests, "doc_id")
    requests_with_text = lookup_join(
        requests, texts, ["doc_id"], "inner", spread_by="lot"
    )
    schema = (
        f"doc_id bigint, source_id bigint, stretches {SEGMENTS_TYPE}, shingles binary"
    )
    segments = map_batches(
        requests_with_text, partial(_extract_segments, method=method), schema
    )
    return settle(
        map_groups(
            segments,
            "doc_id",
            partial(_compare_segments, method=method),
            PASSAGES_SCHEMA,
        )
    )


def _add_missed_passages(
    passages: DataFrame, regions: DataFrame, method: CompactWindows
) -> DataFrame:
    """Extend `passages` until every word in any repeated passage is covered.

    Source regions are deduplicated, keeping the first occurrence. The first pass checks only the
    first source containing each probe, which resolves common passages. The second pass checks all
    sources for the words that remain uncovered.
    """
    sources = regions.selectExpr(
        "doc_id AS source_id", "start AS source_start", "shingles", "shards"
    )
    first = F.min(struct(*SOURCE_KEY)).alias("first")
    distinct = sources.groupBy(sha2(concat("shingles", "shards"), 256)).agg(first)
    sources = settle(sources.join(distinct.select("first.*"), SOURCE_KEY, "semi"))

    for use_all_sources in (False, True):
        regions_with_spans = regions.join(
            passages.groupBy("doc_id").agg(_collect_spans()), "doc_id", "left"
        )
        schema = "doc_id bigint, start bigint, is_open binary, probes array<bigint>, key bigint"
        region_probes = settle(
            map_batches(
                regions_with_spans, partial(_select_probes, method=method), schema
            )
        )
        if region_probes.isEmpty():
            break
        regions = prefilter_by_keys(regions, region_probes, "doc_id")
        schema = "source_id bigint, source_start bigint, size bigint, key bigint"
        probe_keys = region_probes.select(explode("probes").alias("key"))
        postings = prefilter_by_keys(
            map_batches(sources, _distinct_source_keys, schema), probe_keys, "key"
        )
        postings = settle(
            postings if use_all_sources else _first_source_per_key(postings)
        )
        tiles = _assign_tiles(region_probes, postings, regions, sources, method)
        new_passages = map_groups(
            tiles, "tile", partial(_align_tiles, method=method), PASSAGES_SCHEMA
        )
        passages = passages.union(settle(_drop_nested_passages(new_passages, "doc_id")))
    return passages


def _first_source_per_key(postings: DataFrame) -> DataFrame:
    first = F.min(struct(*SOURCE_KEY, "size")).alias("first")
    return postings.groupBy("key").agg(first).select("key", "first.*")


def _assign_tiles(
    region_probes: DataFrame,
    postings: DataFrame,
    regions: DataFrame,
    sources: DataFrame,
    method: CompactWindows,
) -> DataFrame:
    """Assign tiles so each region is co-located once with every source matching one of its probes.

    Regions are grouped into a `family` by the first source of their most frequent probe. A source
    is added to a family once, however many of its regions match. Large families are partitioned
    into a grid of tiles.
    """
    family_ids = _first_source_per_key(postings).select(
        "key", xxhash64(*SOURCE_KEY).alias("family")
    )
    family_regions = settle(
        lookup_join(
            region_probes, family_ids, ["key"], "inner", spread_by="doc_id"
        ).drop("key")
    )
    families_by_probe = (
        family_regions.select("family", explode("probes").alias("key"))
        .groupBy("key")
        .agg(collect_set("family").alias("families"))
    )
    family_sources = settle(
        lookup_join(
            postings, families_by_probe, ["key"], "inner", spread_by="source_id"
        )
        .groupBy(*SOURCE_KEY, "size")
        .agg(explode(array_distinct(flatten(collect_set("families")))).alias("family"))
    )
    members = union_by_name(family_regions, family_sources).withColumn(
        "lot", xxhash64(*REGION_KEY, *SOURCE_KEY)
    )
    grids = members.groupBy("family").agg(
        ceil(F.sum(F.length("is_open")) / method.tile_shingles).alias("height"),
        ceil(F.sum("size") / method.tile_shingles).alias("width"),
    )
    row_cells = expr(
        "sequence(pmod(lot, height) * width, (pmod(lot, height) + 1) * width - 1)"
    )
    column_cells = expr("sequence(pmod(lot, width), height * width - 1, width)")
    assigned = lookup_join(members, grids, ["family"], "inner", spread_by="lot")
    assigned = assigned.withColumn(
        "cells", when(isnull("size"), row_cells).otherwise(column_cells)
    )
    source_shingles = prefilter_by_keys(
        sources.drop("shards"), family_sources, "source_id"
    )
    with_shingles = union_by_name(
        assigned.join(regions.select(*REGION_KEY, "shingles"), REGION_KEY),
        assigned.join(source_shingles, SOURCE_KEY),
    )
    tile = xxhash64("family", "cell").alias("tile")
    replicated = with_shingles.withColumn("cell", explode("cells"))
    return replicated.select(
        tile, *REGION_KEY, *SOURCE_KEY, "shingles", "is_open", "probes"
    )


def _drop_nested_passages(passages: DataFrame, *keys: str) -> DataFrame:
    """Drop passages contained in another passage with the same `keys`."""
    order = "start", desc("end"), "source_id", desc("similarity"), "source_start"
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_end = passages.withColumn("reached", F.max("end").over(preceding))
    return with_max_end.filter("reached IS NULL OR reached < end").drop("reached")


def _collect_spans() -> Column:
    return collect_list(struct("start", "end")).alias("spans")


def _windows(
    batches: Iterator[pa.RecordBatch], method: CompactWindows
) -> Iterator[Columns]:
    """Yield the min-hash key, document id and bit-packed position of each compact window.

    A position encodes the root and the first and last start of a minimum-length passage around it.
    """
    min_length = method.min_shingles
    for batch in iter_text_slices(batches):
        shingles = hash_shingles(batch["text"], method.shingle_words)
        for seed in mix64(np.arange(1, method.n_hashes + 1)) | 1:
            keys = shingles.values * seed
            hashes = Ragged((keys >> 32).astype(np.uint32), shingles.offsets)
            starts, roots, ends = compact_windows(hashes, min_length)
            first = np.maximum(starts, roots - min_length + 1)
            last = np.minimum(roots, ends - min_length)
            doc_idx = np.searchsorted(shingles.offsets, roots, "right") - 1
            positions = (
                (roots - shingles.offsets[doc_idx]) << 32
                | (roots - first) << 16
                | (roots - last)
            )
            yield keys[roots].view(np.int64), np.asarray(batch["doc_id"])[
                doc_idx
            ], positions


def _unpack_positions(
    positions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    roots = positions >> 32
    return roots, roots - (positions >> 16 & 0xFFFF), roots - (positions & 0xFFFF)


def _join_intervals(
    blocks: pa.RecordBatch, method: CompactWindows
) -> Iterator[Columns]:
    """Keep matches that overlap, in both texts, with matches from enough other hash functions.

    Windows of the same hash function share no subsequence, so overlapping matches always come
    from different functions.
    """
    for pair_ids, pair_idx, positions, source_positions in _iter_match_slices(
        blocks, method.min_agreeing_hashes
    ):
        order = np.lexsort(
            (positions, source_positions, _unpack_positions(positions)[1], pair_idx)
        )
        roots, first, last = _unpack_positions(positions[order])
        source_roots, source_first, source_last = _unpack_positions(
            source_positions[order]
        )

        next_idx = np.arange(1, len(pair_idx) + 1)
        n_overlaps = (
            np.searchsorted(pair_idx << 32 | first, pair_idx << 32 | last, "right")
            - next_idx
        )
        a = parent_indices(n_overlaps)
        b = concat_ranges(next_idx, n_overlaps)
        overlap = (source_first[a] <= source_last[b]) & (
            source_first[b] <= source_last[a]
        )
        a, b = a[overlap], b[overlap]
        keep_mask = (
            np.bincount(b, minlength=len(pair_idx)) + 1 >= method.min_agreeing_hashes
        )
        keep_mask[a[keep_mask[b]]] = True
        if not keep_mask.any():
            continue

        ends = last + method.min_shingles
        shifts = source_roots - roots
        pair_idx, *segments = _merged(
            pair_idx[keep_mask], first[keep_mask], ends[keep_mask], shifts[keep_mask]
        )
        rows, counts = np.unique(pair_idx, return_counts=True)
        offsets = lengths_to_offsets(counts)
        structs = pa.StructArray.from_arrays(segments, ["start", "length", "shift"])
        segment_lists = pa.ListArray.from_arrays(offsets, structs)
        n_shingles = Ragged(segments[1], offsets)
        yield *pair_ids[:, rows], n_shingles.sums(), segment_lists


def _iter_match_slices(
    blocks: pa.RecordBatch, min_matches: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield chunks of id pairs, with each match's pair index, position and source position."""
    doc_ids, positions, source_ids, source_positions = unpack_matches(blocks)
    order = np.lexsort((source_ids, doc_ids))
    pair_starts = np.flatnonzero(run_start_mask(doc_ids[order], source_ids[order]))
    sizes = np.diff(pair_starts, append=len(order))
    pair_starts = pair_starts[sizes >= min_matches]
    sizes = sizes[sizes >= min_matches]
    pair_ids = np.stack([doc_ids[order[pair_starts]], source_ids[order[pair_starts]]])
    for chunk in iter_slices(lengths_to_offsets(sizes), MATCH_BATCH_SIZE):
        indices = order[concat_ranges(pair_starts[chunk], sizes[chunk])]
        yield pair_ids[:, chunk], parent_indices(sizes[chunk]), positions[
            indices
        ], source_positions[indices]


def _merged(
    pair_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray, shifts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping intervals per pair and shift into (pair index, start, length, shift)."""
    order = np.lexsort((starts, shifts, pair_idx))
    pair_idx = pair_idx[order]
    starts = starts[order]
    ends = ends[order]
    shifts = shifts[order]
    group_offsets = np.cumsum(run_start_mask(pair_idx, shifts)) << 32
    max_ends = np.maximum.accumulate(group_offsets + ends)
    first_idx = np.flatnonzero(group_offsets + starts > np.append(0, max_ends[:-1]))
    lengths = np.maximum.reduceat(ends, first_idx) - starts[first_idx]
    return pair_idx[first_idx], starts[first_idx], lengths, shifts[first_idx]


def _extract_segments(
    batches: Iterator[pa.RecordBatch], method: CompactWindows
) -> Iterator[Columns]:
    """Extract segments as odd 32-bit hashes, padded out of bounds with 0, which matches no hash."""
    for batch in iter_text_slices(batches):
        shingles = hash_shingles(batch["text"], method.shingle_words)
        values = shingles.values.astype(np.uint32) | 1
        doc_ids, source_ids, segments = batch["pairs"].flatten().flatten()
        row_idx = np.asarray(batch["pairs"].value_parent_indices())
        is_source = np.asarray(batch["doc_id"])[row_idx] == np.asarray(source_ids)
        counts = np.asarray(segments.value_lengths())
        pair_idx = parent_indices(counts)
        bounds = lengths_to_offsets(counts)
        starts, lengths, shifts = map(np.asarray, segments.flatten().flatten())
        low = shingles.offsets[row_idx[pair_idx]]
        high = shingles.offsets[row_idx[pair_idx] + 1]
        starts = low + starts + shifts * is_source[pair_idx]
        sizes = Ragged(lengths, bounds).sums()
        for chunk in iter_slices(lengths_to_offsets(sizes), method.task_shingles):
            segment_slice = slice(bounds[chunk.start], bounds[chunk.stop])
            indices = concat_ranges(starts[segment_slice], lengths[segment_slice])
            segment_idx = parent_indices(lengths[segment_slice])
            in_bounds = (low[segment_slice][segment_idx] <= indices) & (
                indices < high[segment_slice][segment_idx]
            )
            extracted = Ragged(
                values.take(indices, mode="clip") * in_bounds,
                lengths_to_offsets(sizes[chunk]),
            )
            yield doc_ids[chunk], source_ids[chunk], segments[
                chunk
            ], extracted.to_binary()


def _compare_segments(
    cuts: pa.RecordBatch, method: CompactWindows
) -> Iterator[Columns]:
    """Chain matching shingle runs across small edits, then filter by length and similarity."""
    order = np.lexsort((cuts["source_id"], cuts["doc_id"]))
    pairs = cuts.take(order[::2])
    other_shingles = cuts["shingles"].take(order[1::2])
    pair_idx, starts, lengths, shifts = _find_matching_runs(pairs, other_shingles)
    if not len(pair_idx):
        return
    ends = starts + lengths
    gaps = np.stack(
        [starts[1:] - ends[:-1], (starts + shifts)[1:] - (ends + shifts)[:-1]]
    )
    is_edit = ((gaps >= 0) & (gaps < method.max_edit_words + method.shingle_words)).all(
        axis=0
    )

    def score_chains(is_chain_start: np.ndarray) -> tuple[np.ndarray, ...]:
        first_runs = np.flatnonzero(is_chain_start)
        last_runs = np.append(first_runs[1:], len(pair_idx)) - 1
        n_shared = np.add.reduceat(lengths, first_runs)
        length = ends[last_runs] - starts[first_runs]
        similarity = n_shared / (
            2 * length + shifts[last_runs] - shifts[first_runs] - n_shared
        )
        accepted = (length >= method.min_shingles) & (similarity >= method.threshold)
        return first_runs, last_runs, similarity, accepted

    # Split chains with too many edits into individual runs, since long runs still qualify.
    is_chain_start = run_start_mask(pair_idx) | ~np.append(False, is_edit)
    is_rejected = ~score_chains(is_chain_start)[-1][np.cumsum(is_chain_start) - 1]
    first_runs, last_runs, similarity, accepted = score_chains(
        is_chain_start | is_rejected
    )
    first_runs, last_runs = first_runs[accepted], last_runs[accepted]
    yield (
        pairs["doc_id"].take(pair_idx[first_runs]),
        starts[first_runs],
        ends[last_runs] + method.shingle_words - 1,
        pairs["source_id"].take(pair_idx[first_runs]),
        starts[first_runs] + shifts[first_runs],
        similarity[accepted],
    )


def _find_matching_runs(
    pairs: pa.RecordBatch, other_shingles: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return the pair index, start, length and shift of each matching run, in text order."""
    starts, lengths, shifts = map(np.asarray, pairs["stretches"].flatten().flatten())
    a, b = (
        to_ragged_bytes(side).values.view(np.uint32)
        for side in (pairs["shingles"], other_shingles)
    )
    is_equal = a == b
    segment_by_position = parent_indices(lengths)
    boundaries = np.flatnonzero(run_start_mask(is_equal, segment_by_position))
    is_match = is_equal[boundaries]
    run_lengths = np.diff(boundaries, append=len(a))[is_match]
    boundaries = boundaries[is_match]
    segment_idx = segment_by_position[boundaries]
    pair_idx = np.asarray(pairs["stretches"].value_parent_indices())[segment_idx]
    run_starts = (
        starts[segment_idx] + boundaries - lengths_to_offsets(lengths)[segment_idx]
    )
    order = np.lexsort((run_starts, pair_idx))
    return (
        pair_idx[order],
        run_starts[order],
        run_lengths[order],
        shifts[segment_idx][order],
    )


def _select_probes(
    batches: Iterator[pa.RecordBatch], method: CompactWindows
) -> Iterator[Columns]:
    """Yield each region's probes and a mask of words outside `spans` that could be in a passage.

    The source of any passage with such a word contains at least one probe. The most frequent probe
    is also emitted as a separate column.
    """
    shingle_overlap = method.shingle_words - 1
    for batch in _iter_region_slices(batches):
        keys, results = get_region_keys(batch), []
        rows, uncovered_words, n_earlier = _find_uncovered_words(batch, method)
        for i in rows:
            region_keys = keys.row(i)
            is_uncovered = uncovered_words.row(i)[: len(region_keys) + shingle_overlap]
            doc_counts = n_earlier.row(i)[: len(region_keys)]
            is_probe = _probe_mask(doc_counts, is_uncovered, method)
            most_frequent = region_keys[(doc_counts * is_probe).argmax()]
            results.append(
                (
                    is_uncovered.tobytes(),
                    np.unique(region_keys[is_probe]),
                    most_frequent,
                )
            )
        if results:
            yield batch["doc_id"].take(rows), batch["start"].take(rows), *map(
                list, zip(*results)
            )


def _iter_region_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_slices(
            unpack_numbers(batch["shingles"]).offsets, PROBE_BATCH_SIZE
        ):
            yield batch[chunk]


def _find_uncovered_words(
    regions: pa.RecordBatch, method: CompactWindows
) -> tuple[np.ndarray, Ragged, Ragged]:
    """Find uncovered words in candidate passages.

    Returns the indices of regions with such words, a mask of those words, and `n_earlier` within
    those passages. Regions are searched as one concatenated array, each padded with a gap that no
    passage can span.
    """
    shingle_overlap = method.shingle_words - 1
    counts = unpack_numbers(regions["n_earlier"])
    offsets = lengths_to_offsets(counts.lengths + shingle_overlap + method.max_gap + 1)
    size = offsets[-1]
    n_earlier = np.zeros(size, np.uint32)
    n_earlier[concat_ranges(offsets[:-1], counts.lengths)] = counts.values
    _, starts, ends = possible_passages(
        -(n_earlier[None] > 0).astype(np.int8), *method.rule
    )

    row_idx = parent_indices(np.asarray(regions["spans"].value_lengths().fill_null(0)))
    spans = (
        np.stack(regions["spans"].flatten().flatten())
        - np.asarray(regions["start"])[row_idx]
    )
    is_uncovered = ~_interval_mask(
        *(offsets[row_idx] + spans.clip(0, counts.lengths[row_idx] + shingle_overlap)),
        size,
    )
    prefix_sums = lengths_to_offsets(is_uncovered)
    has_uncovered = prefix_sums[ends + shingle_overlap] > prefix_sums[starts]
    starts = starts[has_uncovered]
    ends = ends[has_uncovered]
    is_uncovered &= _interval_mask(starts, ends + shingle_overlap, size)
    n_earlier *= _interval_mask(starts, ends, size)
    rows = np.unique(np.searchsorted(offsets, starts, "right") - 1)
    return rows, Ragged(is_uncovered, offsets), Ragged(n_earlier, offsets)


def _interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by any interval."""
    start_counts, end_counts = (
        np.bincount(bounds[bounds < size], minlength=size) for bounds in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts) > 0


def _probe_mask(
    n_earlier: np.ndarray, is_uncovered: np.ndarray, method: CompactWindows
) -> np.ndarray:
    """Select rare shingles as probes so every passage with an uncovered word matches at least one.

    A passage has a match in every block of `max_gap + 1` positions that it overlaps. One block is
    therefore enough for each minimum-length subsequence that has an uncovered word and could be
    part of a passage.
    """
    min_length = method.min_shingles
    gap = method.max_gap
    has_earlier = n_earlier > 0
    surplus = lengths_to_offsets(has_earlier) - method.threshold * np.arange(
        len(has_earlier) + 1
    )
    prefix_min = np.minimum.accumulate(surplus)
    suffix_max = np.maximum.accumulate(surplus[::-1])[::-1]
    is_dense = (suffix_max[min_length:] - prefix_min[:-min_length]).round(6) >= 0
    starts = np.flatnonzero(
        is_dense & (_moving_sums(is_uncovered, method.min_words) > 0)
    )
    costs = _moving_sums(np.pad(n_earlier, gap), gap + 1)
    is_probe = np.zeros(len(n_earlier), bool)
    while len(starts):
        last = (
            starts[0]
            + min_length
            + gap
            - 1
            - costs[starts[0] :][: min_length + gap][::-1].argmin()
        )
        is_probe[max(last - gap, 0) : last + 1] = True
        starts = starts[np.searchsorted(starts, last, "right") :]
    return is_probe & has_earlier


def _moving_sums(values: np.ndarray, size: int) -> np.ndarray:
    prefix_sums = lengths_to_offsets(values)
    return prefix_sums[size:] - prefix_sums[:-size]


def _distinct_source_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each source region's distinct keys, along with its length in shingles."""
    for batch in batches:
        keys = get_region_keys(batch)
        distinct = deduplicate_lists(keys)
        indices = np.flatnonzero(distinct.values)
        row_idx = parent_indices(distinct.lengths)[indices]
        source_columns = batch["source_id"].take(row_idx), batch["source_start"].take(
            row_idx
        )
        yield *source_columns, keys.lengths[row_idx], distinct.values[indices]


def _align_tiles(tiles: pa.RecordBatch, method: CompactWindows) -> Iterator[Columns]:
    tiles = tiles.sort_by([(name, "ascending") for name in ("tile", *SOURCE_KEY)])
    is_source = tiles["source_id"].is_valid()
    regions = tiles.filter(~np.asarray(is_source))
    sources = tiles.filter(is_source)
    region_shingles = unpack_numbers(regions["shingles"])
    is_uncovered = unpack_numbers(regions["is_open"], bool)
    source_shingles = unpack_numbers(sources["shingles"])
    source_tiles = np.asarray(sources["tile"])
    source_ids, source_starts = (np.asarray(sources[name]) for name in SOURCE_KEY)
    indexed_tile, passages = None, []
    region_rows = zip(*(regions[name].to_pylist() for name in ("tile", *REGION_KEY)))
    for i, (tile, doc_id, region_start) in enumerate(region_rows):
        if tile != indexed_tile:
            low, high = (
                np.searchsorted(source_tiles, tile, side) for side in ("left", "right")
            )
            indexed_tile = tile
            source_index = SourceIndex(source_shingles.take(np.arange(low, high)))
        probes = np.asarray(regions["probes"][i].values).astype(np.uint32)
        earlier_sources = np.flatnonzero(
            source_index.holding(probes) & (source_ids[low:high] < doc_id)
        )
        for source_row, start, end, source_start, similarity in _find_covering_passages(
            region_shingles.row(i),
            is_uncovered.row(i).copy(),
            source_index,
            earlier_sources,
            method,
        ):
            source_location = (
                source_ids[low + source_row],
                source_starts[low + source_row] + source_start,
            )
            passages.append(
                (
                    doc_id,
                    region_start + start,
                    region_start + end,
                    *source_location,
                    similarity,
                )
            )
    if passages:
        yield list(map(np.array, zip(*passages)))


def _find_covering_passages(
    shingles: np.ndarray,
    is_uncovered: np.ndarray,
    source_index: SourceIndex,
    earlier_sources: np.ndarray,
    method: CompactWindows,
) -> Iterator[tuple]:
    """Greedily align a region with its best candidate sources until none can cover more words."""
    shingle_overlap = method.shingle_words - 1
    region = Ragged(shingles, lengths_to_offsets([len(shingles)]))
    for candidates in (
        source_index.prospects(shingles, earlier_sources, method.rule)
        if len(earlier_sources)
        else ()
    ):
        top_k = 1
        while candidates.size:
            source_rows, starts, ends, n_shared = candidates
            prefix_sums = lengths_to_offsets(is_uncovered)
            gains = prefix_sums[ends + shingle_overlap] - prefix_sums[starts]
            if not gains.any():
                break
            best = np.lexsort((-n_shared, -gains))[
                : min(top_k, np.count_nonzero(gains))
            ]
            selected = np.unique(source_rows[best])
            sizes = (
                len(shingles)
                + source_index.lists.offsets[selected + 1]
                - source_index.lists.offsets[selected]
            )
            for chunk in (
                selected[chunk]
                for chunk in iter_slices(
                    lengths_to_offsets(sizes), ALIGNMENT_BATCH_SIZE
                )
            ):
                sequences = region.take(np.zeros_like(chunk)), source_index.lists.take(
                    chunk
                )
                for i, start, end, *rest in align_passages(*sequences, *method.rule):
                    if is_uncovered[start : end + shingle_overlap].any():
                        is_uncovered[start : end + shingle_overlap] = False
                        yield chunk[i], start, end + shingle_overlap, *rest
            candidates = candidates[:, (gains > 0) & ~np.isin(source_rows, selected)]
            top_k = top_k + 1
        if not is_uncovered.any():
            return


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in iter_text_slices(batches):
        text, (word_starts, _) = to_ragged_bytes(batch["text"]), word_bounds(
            batch["text"]
        )
        doc_idx = np.asarray(batch["spans"].value_parent_indices())
        starts, ends = map(np.asarray, batch["spans"].flatten().flatten())
        is_removed = np.zeros(len(word_starts.values), bool)
        is_removed[
            concat_ranges(word_starts.offsets[doc_idx] + starts, ends - starts)
        ] = True
        removed = np.flatnonzero(is_removed)
        doc_idx = parent_indices(word_starts.lengths)[removed]
        next_starts = np.append(word_starts.values, len(text.values))[removed + 1]
        n_bytes = (
            np.minimum(next_starts, text.offsets[doc_idx + 1])
            - word_starts.values[removed]
        )
        n_removed = np.bincount(doc_idx, minlength=batch.num_rows)
        remaining = np.delete(
            text.values, concat_ranges(word_starts.values[removed], n_bytes)
        )
        offsets = (
            text.offsets - lengths_to_offsets(n_bytes)[lengths_to_offsets(n_removed)]
        )
        texts = Ragged(remaining, offsets).to_binary()
        yield batch["doc_id"], word_starts.lengths, n_removed, n_removed > 0, batch[
            "source_ids"
        ], texts


def _interleave(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.column_stack([a, b]).ravel()
