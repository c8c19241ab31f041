"""Detect near-duplicate documents using MinHash LSH with sequential Bayesian pruning.

Documents whose signatures match on a band are candidates. A candidate pair's signatures are
compared batch by batch, and the pair is pruned once the posterior probability that it reaches the
threshold is negligible (Satuluri and Parthasarathy, VLDB 2012). Remaining candidates are verified
on their full shingle sets, so there are no false positives.

Buckets are never capped or exploded into all pairs. Identical shingle sets are deduplicated first.
Each bucket's members are then compared only with its pivot (smallest id), which connects a large
cluster of near duplicates in linear time. Members left outside their bucket's largest connected
component are compared with all other members, in bounded-size tiles that emit only a spanning
forest.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    signum,
    substring,
    when,
    xxhash64,
)

from playshelf.functions.vector_kernels import find_component_roots
from playshelf.llm.arrays import (
    Ragged,
    binary_to_matrix,
    run_start_mask,
    matrix_to_binary,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    iter_slices,
    iter_text_slices,
)
from playshelf.llm.frames import (
    Columns,
    prepare_corpus,
    map_batches,
    map_groups,
    settle,
    exclude_ids,
)
from playshelf.llm.words import deduplicate_lists, hash_shingles
from playshelf.operators.families import find_connected_components
from playshelf.operators.relational import lookup_join, prefilter_by_keys

# Signatures store one byte per MinHash value, so unrelated values collide at this rate.
RANDOM_COLLISION_PROBABILITY = 1 / 256
PAIRS_AT_ONCE = 2**16
SHINGLE_BATCH_SIZE = 2**18

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class MinHash:
    """Similarity and recall settings for near-duplicate detection.

    `miss_probability` bounds the false negative rate for a pair exactly at `threshold`: half of it
    sets the number of bands, and half the pruning bounds. `tile_rows` (signatures) and
    `cell_shingles` (full sets) set the average size of one side of a task's comparison; they never
    affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    miss_probability: float = 1e-6
    band_rows: int = 5
    batch_hashes: int = 32
    tile_rows: int = 512
    cell_shingles: int = 250_000

    @property
    def n_bands(self) -> int:
        band_miss_prob = max(
            1 - self.threshold**self.band_rows, self.miss_probability / 2
        )
        return math.ceil(math.log(self.miss_probability / 2, band_miss_prob))

    @property
    def n_batches(self) -> int:
        return math.ceil(self.n_bands * self.band_rows / self.batch_hashes)

    def least_matches(self) -> list[int]:
        """Return the minimum cumulative matches a pair needs after each batch to avoid pruning.

        After m matches in n hashes, a uniform prior on the match rate becomes
        Beta(m + 1, n - m + 1), whose mass above t is P(Binomial(n + 1, t) <= m). Scaling the
        tolerance by 1 - t makes it also bound the probability of pruning a pair at t.
        """
        match_rate = (
            self.threshold + (1 - self.threshold) * RANDOM_COLLISION_PROBABILITY
        )
        tolerance = (1 - match_rate) * self.miss_probability / 2 / self.n_batches
        pmf, min_matches = np.array([1 - match_rate, match_rate]), []
        for n in range(1, self.n_batches * self.batch_hashes + 1):
            pmf = np.convolve(pmf, [1 - match_rate, match_rate])
            if n % self.batch_hashes == 0:
                min_matches.append(
                    sum(cdf < tolerance for cdf in accumulate(pmf.tolist()))
                )
        return min_matches


def near_duplicate_groups(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return each document's `n_shingles`, `component_id` (its component's smallest id) and `kept`.

    Documents are connected if the Jaccard similarity of their word shingle sets is at least the
    threshold. Texts are never truncated; one with too few words forms a single shingle. Null or
    blank text has no shingles and no edges. Null and duplicate ids are handled by
    `deduplicate_by_id`, other columns are ignored, and empty input gives empty output.
    """
    corpus = prepare_corpus(docs)
    schema = "doc_id bigint, n_shingles bigint, set_key binary, signature binary"
    sketches = settle(
        map_batches(corpus, partial(_compute_signatures, method=method), schema)
    )
    sets = settle(
        sketches.filter("n_shingles > 0")
        .groupBy("set_key", "n_shingles")
        .agg(F.min("doc_id").alias("id"), first("signature").alias("signature"))
    )
    members = _assign_lsh_buckets(sets, method)
    edges = _verify_pivot_candidates(
        _find_pivot_candidates(members, sets, method), corpus, method
    )
    extra_edges = _find_remaining_edges(
        members, settle(find_connected_components(edges)), sets, corpus, method
    )
    roots = settle(find_connected_components(edges.union(extra_edges)))

    min_ids = roots.groupBy("root").agg(least(F.min("id"), "root").alias("smallest"))
    set_roots = _with_root(sets.select("set_key", "id"), roots)
    set_components = lookup_join(set_roots, min_ids, ["root"], "left", spread_by="id")
    doc_components = lookup_join(
        sketches, set_components, ["set_key"], "left", spread_by="doc_id"
    )
    return doc_components.select(
        "doc_id",
        "n_shingles",
        coalesce("smallest", "id", "doc_id").alias("component_id"),
    ).withColumn("kept", col("doc_id") == col("component_id"))


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns."""
    return exclude_ids(docs, near_duplicate_groups(docs, method).filter("NOT kept"))


def _assign_lsh_buckets(sets: DataFrame, method: MinHash) -> DataFrame:
    """Return `bucket`, `id` and `pivot` (the bucket's smallest id) for sets that share a band."""
    band_hashes = [
        xxhash64(
            lit(n), substring("signature", n * method.band_rows + 1, method.band_rows)
        )
        for n in range(method.n_bands)
    ]
    banded = sets.select("id", explode(array(band_hashes)).alias("bucket"))
    id_ranges = banded.groupBy("bucket").agg(
        F.min("id").alias("pivot"), F.max("id").alias("last")
    )
    shared_buckets = settle(id_ranges.filter("pivot < last").drop("last"))
    prefiltered = prefilter_by_keys(banded, shared_buckets, "bucket")
    return settle(
        lookup_join(prefiltered, shared_buckets, ["bucket"], "inner", spread_by="id")
    )


def _find_pivot_candidates(
    members: DataFrame, sets: DataFrame, method: MinHash
) -> DataFrame:
    def alias_signatures(side: str) -> DataFrame:
        names = side, f"{side}_shingles", f"{side}_signature"
        return sets.select("id", "n_shingles", "signature").toDF(*names)

    pairs = settle(
        members.filter("id <> pivot").select("pivot", "id").toDF("a", "b").distinct()
    )
    with_pivots = lookup_join(
        pairs, alias_signatures("a"), ["a"], "inner", spread_by="b"
    )
    with_signatures = with_pivots.join(alias_signatures("b"), "b")
    schema = "a bigint, a_shingles bigint, b bigint, b_shingles bigint"
    return map_batches(with_signatures, partial(_prune_pairs, method=method), schema)


def _verify_pivot_candidates(
    candidates: DataFrame, corpus: DataFrame, method: MinHash
) -> DataFrame:
    """Verify candidate pairs of a pivot `a` and a member `b`. Each member has few pivots.

    Members with the same smallest pivot are similar. They are co-located in one cell, or a grid of
    cells, so a text is shuffled once per cell rather than once per pair.
    """
    min_pivot = F.min("a").over(Window.partitionBy("b"))
    pairs = settle(candidates.withColumn("anchor", min_pivot))
    endpoints = pairs.selectExpr(
        "anchor", "stack(2, 'a', a, a_shingles, 'b', b, b_shingles)"
    )
    grid_sizes = (
        endpoints.toDF("anchor", "end", "id", "n_shingles")
        .distinct()
        .groupBy("anchor")
        .pivot("end", ["a", "b"])
        .agg(ceil(F.sum(_cell_fraction(method))))
        .toDF("anchor", "a_blocks", "b_blocks")
    )
    cell = xxhash64(
        "anchor", _hash_bucket("a", col("a_blocks")), _hash_bucket("b", col("b_blocks"))
    )
    tiles = (
        lookup_join(pairs, grid_sizes, ["anchor"], "inner", spread_by="b")
        .select(cell.alias("tile"), expr("stack(2, b, a, a, NULL) AS (id, partner)"))
        .groupBy("tile", "id")
        .agg(collect_list("partner").alias("partners"))
    )
    return _verify_candidates(
        tiles, corpus, partial(_verify_pivot_pairs, method=method)
    )


def _find_remaining_edges(
    members: DataFrame,
    roots: DataFrame,
    sets: DataFrame,
    corpus: DataFrame,
    method: MinHash,
) -> DataFrame:
    """Find edges between members of a bucket that are not yet connected.

    The number of such pairs can be quadratic in the group size, so they are never shuffled.
    Signature tiles emit only candidate groups, which are then verified in tiles of full texts.
    """
    signatures = sets.drop("set_key")
    buckets = settle(
        _with_root(_merged(members.withColumnRenamed("bucket", "group")), roots)
    )
    tiles = _assign_tiles(buckets, lit(1 / method.tile_rows)).join(signatures, "id")
    schema = "group bigint, id bigint, root bigint, n_shingles bigint"
    candidates = map_groups(
        tiles, "tile", partial(_group_candidates, method=method), schema
    )
    groups = settle(_merged(_with_nearby_pivot(candidates.distinct())))
    tiles = _assign_tiles(groups, _cell_fraction(method)).join(signatures, "id")
    return _verify_candidates(tiles, corpus, partial(_verify_tiles, method=method))


def _merged(members: DataFrame) -> DataFrame:
    """Merge groups with the same `pivot` into one `group`, unless that increases the pair count.

    Near duplicates share dozens of bands and would otherwise be compared again in each one.
    """
    sizes = members.groupBy("pivot", "group").count()
    unmerged_cost = sizes.groupBy("pivot").agg(F.sum(F.pow("count", 2)).alias("apart"))
    merged_cost = members.groupBy("pivot").agg(
        F.pow(count_distinct("id"), 2).alias("together")
    )
    mergeable = unmerged_cost.join(merged_cost, "pivot").filter("together <= apart")
    mapping = settle(
        sizes.join(mergeable, "pivot").selectExpr("group", "xxhash64(pivot) AS merged")
    )
    joined = lookup_join(
        members.drop("pivot"), mapping, ["group"], "left", spread_by="id"
    )
    return (
        joined.withColumn("group", coalesce("merged", "group"))
        .drop("merged")
        .distinct()
    )


def _with_nearby_pivot(members: DataFrame) -> DataFrame:
    """Add `pivot`, the smallest group id among the groups that share a member with each `group`."""
    labeled = settle(
        members.withColumn("pivot", F.min("group").over(Window.partitionBy("id")))
    )
    pivots = labeled.groupBy("group").agg(F.min("pivot").alias("pivot"))
    return lookup_join(
        labeled.drop("pivot"), pivots, ["group"], "inner", spread_by="id"
    )


def _assign_tiles(members: DataFrame, block_fraction: Column) -> DataFrame:
    """Assign tiles that cover all pairs in a `group`, except those within its largest component.

    Within a tile, `side` -1 is compared with side 1, and side 0 with itself.
    """
    block_counts = (
        members.groupBy("group", "root")
        .agg(F.sum(block_fraction).alias("size"))
        .groupBy("group")
        .agg(
            max_by("root", "size").alias("main_root"),
            ceil(F.max("size")).alias("main_blocks"),
            ceil(F.sum("size") - F.max("size")).alias("other_blocks"),
        )
        .filter("other_blocks > 0")
    )
    # Blocks outside the main (largest) component are numbered first and pair with every block.
    # Main blocks pair only with those, not with each other.
    is_main = col("root") == col("main_root")
    n_main = col("main_blocks")
    n_other = col("other_blocks")
    block = when(is_main, n_other + _hash_bucket("id", n_main)).otherwise(
        _hash_bucket("id", n_other)
    )
    last_partner = when(is_main, n_other).otherwise(n_other + n_main) - 1
    tile = xxhash64("group", least("block", "partner"), greatest("block", "partner"))
    side = signum(col("block") - col("partner"))
    return (
        lookup_join(members, settle(block_counts), ["group"], "inner", spread_by="id")
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), last_partner)))
        .select(tile.alias("tile"), side.alias("side"), "id", "root")
    )


def _verify_candidates(
    tiles: DataFrame, corpus: DataFrame, verify_fn: Callable
) -> DataFrame:
    tiles = settle(tiles)
    if tiles.isEmpty():
        return tiles.selectExpr("id AS a", "id AS b")
    texts = prefilter_by_keys(corpus.withColumnRenamed("doc_id", "id"), tiles, "id")
    tiles_with_text = lookup_join(tiles, texts, ["id"], "inner", spread_by="tile")
    return settle(map_groups(tiles_with_text, "tile", verify_fn, "a bigint, b bigint"))


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "id", "left").withColumn("root", coalesce("root", "id"))


def _cell_fraction(method: MinHash) -> Column:
    return greatest(col("n_shingles") / method.cell_shingles, lit(1 / method.tile_rows))


def _hash_bucket(col_name: str, n_buckets: Column) -> Column:
    return pmod(xxhash64(col_name), n_buckets)


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], method: MinHash
) -> Iterator[Columns]:
    n_hashes = method.n_batches * method.batch_hashes
    multipliers = mix64(np.arange(1, n_hashes + 1)).astype(np.uint32) | 1
    for batch in iter_text_slices(batches):
        sets = deduplicate_lists(hash_shingles(batch["text"], method.shingle_words))
        nonempty = np.flatnonzero(sets.lengths)
        shingles = sets.values.astype(np.uint32)
        starts = sets.offsets[nonempty]
        min_hashes = np.zeros((n_hashes, batch.num_rows), np.uint32)
        for row, multiplier in zip(min_hashes, multipliers):
            row[nonempty] = np.minimum.reduceat(shingles * multiplier, starts)
        set_keys = np.column_stack(
            [sets.sums(), Ragged(mix64(sets.values), sets.offsets).sums()]
        )
        signatures = matrix_to_binary(mix64(min_hashes.T).astype(np.uint8))
        yield batch["doc_id"], sets.lengths, matrix_to_binary(set_keys), signatures


class _PairPruner:
    """Prune candidate pairs with a sequential test on the rows of a signature matrix."""

    def __init__(self, signatures: np.ndarray, sizes: np.ndarray, method: MinHash):
        batches = np.hsplit(signatures, method.n_batches)
        self._steps = list(
            zip(map(np.ascontiguousarray, batches), method.least_matches())
        )
        self._sizes = sizes
        self._threshold = method.threshold

    def survivors(self, a: np.ndarray, b: np.ndarray) -> Pairs:
        pair_sizes = self._sizes[a], self._sizes[b]
        is_candidate = np.minimum(*pair_sizes) >= np.floor(
            self._threshold * np.maximum(*pair_sizes)
        )
        matches = np.zeros(len(a), np.int64)
        for batch, min_matches in self._steps:
            a, b = a[is_candidate], b[is_candidate]
            matches = matches[is_candidate] + np.count_nonzero(
                batch[a] == batch[b], axis=1
            )
            is_candidate = matches >= min_matches
        return a[is_candidate], b[is_candidate]


def _prune_pairs(
    batches: Iterator[pa.RecordBatch], method: MinHash
) -> Iterator[Columns]:
    for pairs in batches:
        ids = np.concatenate([pairs[side] for side in "ab"])
        sizes = np.concatenate([pairs[f"{side}_shingles"] for side in "ab"])
        signatures = np.vstack(
            [binary_to_matrix(pairs[f"{side}_signature"]) for side in "ab"]
        )
        a, b = _PairPruner(signatures, sizes, method).survivors(
            *np.arange(len(ids)).reshape(2, -1)
        )
        yield ids[a], sizes[a], ids[b], sizes[b]


def _tile_candidate_pairs(tiles: pa.RecordBatch, method: MinHash) -> Iterator[Pairs]:
    """Yield each tile's row index pairs that have different roots and are not pruned."""
    roots = np.asarray(tiles["root"])
    sizes = np.asarray(tiles["n_shingles"])
    pruner = _PairPruner(binary_to_matrix(tiles["signature"]), sizes, method)
    order = np.lexsort((tiles["side"], tiles["tile"]))
    tile = np.asarray(tiles["tile"])[order]
    side = np.asarray(tiles["side"])[order]
    run_ids = np.cumsum(run_start_mask(tile, side))
    starts = np.where(
        side == 0, np.arange(len(order)) + 1, np.searchsorted(run_ids, run_ids, "right")
    )
    n_pairs = np.searchsorted(tile, tile, "right") - starts
    for chunk in iter_slices(lengths_to_offsets(n_pairs), PAIRS_AT_ONCE):
        a = np.repeat(order[chunk], n_pairs[chunk])
        b = order[concat_ranges(starts[chunk], n_pairs[chunk])]
        roots_differ = roots[a] != roots[b]
        yield pruner.survivors(a[roots_differ], b[roots_differ])


def _group_candidates(tiles: pa.RecordBatch, method: MinHash) -> Iterator[Columns]:
    """Yield the rows in candidate pairs, labeled with the smallest connected id in their tile.

    This keeps group ids deterministic across task retries, regardless of row order or batching.
    """
    tiles = tiles.sort_by("id")
    labels = np.arange(tiles.num_rows)
    is_candidate = np.zeros(tiles.num_rows, bool)
    for a, b in _tile_candidate_pairs(tiles, method):
        is_candidate[a] = is_candidate[b] = True
        _union_labels(labels, a, b)
    members = tiles.select(["id", "root", "n_shingles"]).filter(is_candidate)
    yield tiles["id"].take(labels[is_candidate]), *members.columns


def _verify_tiles(tiles: pa.RecordBatch, method: MinHash) -> Iterator[Columns]:
    return _build_spanning_forest(
        tiles["text"],
        np.array(tiles["root"]),
        _tile_candidate_pairs(tiles, method),
        method,
    )


def _verify_pivot_pairs(visits: pa.RecordBatch, method: MinHash) -> Iterator[Columns]:
    partners = visits["partners"]
    row_indices = (
        pc.index_in(partners.flatten(), visits["id"]),
        partners.value_parent_indices(),
    )
    pairs = tuple(np.asarray(indices, np.int64) for indices in row_indices)
    return _build_spanning_forest(
        visits["text"], np.array(visits["id"]), [pairs], method
    )


def _build_spanning_forest(
    texts: pa.Array, labels: np.ndarray, pairs: Iterable[Pairs], method: MinHash
) -> Iterator[Columns]:
    """Yield a spanning forest over `labels` from the row pairs that meet the Jaccard threshold."""
    sets = deduplicate_lists(hash_shingles(texts, method.shingle_words))
    sizes = sets.lengths
    threshold = Fraction(method.threshold).limit_denominator()
    ranks = np.unique(sets.values, return_inverse=True)[1]
    keys = parent_indices(sizes) << 32 | ranks
    for all_a, all_b in pairs:
        for chunk in iter_slices(lengths_to_offsets(sizes[all_a]), SHINGLE_BATCH_SIZE):
            labels_differ = labels[all_a[chunk]] != labels[all_b[chunk]]
            a = all_a[chunk][labels_differ]
            b = all_b[chunk][labels_differ]
            probes = (
                np.repeat(b, sizes[a]) << 32
                | ranks[concat_ranges(sets.offsets[a], sizes[a])]
            )
            is_found = keys.take(np.searchsorted(keys, probes), mode="clip") == probes
            intersection = Ragged(
                is_found.astype(np.int64), lengths_to_offsets(sizes[a])
            ).sums()
            union = sizes[a] + sizes[b] - intersection
            is_similar = (
                intersection * threshold.denominator >= union * threshold.numerator
            )
            yield _union_labels(labels, a[is_similar], b[is_similar])


def _union_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> Pairs:
    """Relabel connected rows in place with their smallest label; return the old and new labels."""
    old, new = find_component_roots(labels[a], labels[b])
    needs_relabel = np.isin(labels, old)
    labels[needs_relabel] = new[np.searchsorted(old, labels[needs_relabel])]
    return old, new
