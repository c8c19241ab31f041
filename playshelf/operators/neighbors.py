"""Top-k cosine similarity search over L2-normalized sparse vectors.

Candidates have an `id`, `terms` and `weights`. Queries have a `key` of any type, `terms`,
`weights` and `depth`, the number of results to return. A query may also set `own_id`, a
candidate to exclude, and `floor`, a score threshold below which matches can be pruned.

Results are rows of `key`, `rank`, `id` and `score`. They are ranked by the score rounded to
9 decimals and then by id. Candidates with a zero or negative score are still eligible.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    rint,
    row_number,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from playshelf.functions.columns import digest, total
from playshelf.functions.vector_kernels import (
    SCORE_TOLERANCE,
    SCORE_SCALE,
    Limits,
    top_k_dense_matches,
    top_k_matches,
    top_k_matches_by_term,
    iter_blocks,
    split_tile,
)
from playshelf.operators.blocks import for_each_block
from playshelf.operators.relational import (
    lookup_join,
    union_by_name,
    ensure_parallelism,
)
from playshelf.operators.tiles import for_each_tile, build_signature_tiles, term_tiles
from playshelf.schemas import BIGINT, DOUBLE, build_schema
from playshelf.settings import BROADCAST_ENTRIES, TILE_ROWS
from playshelf.sources.scratch import materialize

# Signature orderings used to find score floors before an exact join.
FLOOR_ORDERINGS = range(2)
# The approximate search adds orderings in these steps, and checks its recall on this many queries.
ORDERING_STEPS = (
    range(0, 10),
    range(10, 16),
    range(16, 28),
    range(28, 52),
    range(52, 100),
)
RECALL_SAMPLE_SIZE = 1000
DEFAULT_RECALL = 0.93
# Spark's default for spark.sql.optimizer.windowGroupLimitThreshold.
SMALL_LIMIT = 1000


def quantize_score(score: str = "score") -> Column:
    """Round a score to 9 decimals and return it as a scaled integer."""
    return rint(col(score) * SCORE_SCALE).cast("bigint")


def build_queries(vectors: DataFrame, depth: int) -> DataFrame:
    """Build a query for each vector's `depth` nearest neighbors, excluding itself."""
    query_columns = {"key": col("id"), "own_id": col("id"), "depth": lit(depth)}
    return vectors.withColumns(query_columns).drop("id")


def rank_matches(matches: DataFrame, depth: Column) -> DataFrame:
    """Return the top `depth` matches per key, with their `rank`."""
    rank = row_number().over(
        Window.partitionBy("key").orderBy(quantize_score().desc(), "id")
    )
    return matches.withColumn("rank", rank).filter(col("rank") <= depth)


def find_nearest(
    queries: DataFrame, candidates: DataFrame, limits: Limits | None = None
) -> DataFrame:
    """Find the exact nearest neighbors of each query. Weights must be non-negative.

    `candidates` are read several times, so they should be stored or materialized.
    `limits` maps a column present on both sides to a predicate that compares the candidate's
    value with the query's, such as `{"price": numpy.less_equal}`.

    A small query set is broadcast to a single scan of the candidates. A large one uses a pruned
    join, after a cheap first pass finds a lower bound on each query's top-k scores. That join
    replicates both sides heavily in the shuffle, so it is used only while each side fits one tile.
    Beyond that, blocks of queries read the candidates in place and prune within their tasks.
    """

    def join(search: _NeighborSearch) -> DataFrame:
        if max(search.n_queries, search.n_candidates) > TILE_ROWS.get(
            queries.sparkSession
        ):
            return search.sweep(top_k_matches_by_term)
        initial_matches = (
            None
            if "floor" in queries.columns
            else search.likely_matches(FLOOR_ORDERINGS)
        )
        return search.results(search.exact_matches(initial_matches))

    return _scan_or_join(queries, candidates, dict(limits or {}), join)


def find_nearest_dense(
    queries: DataFrame, candidates: DataFrame, limits: Limits | None = None
) -> DataFrame:
    """Like `find_nearest`, for signed embeddings. Large query sets use blockwise brute force."""

    def join(search: _NeighborSearch) -> DataFrame:
        return search.sweep(top_k_dense_matches)

    return _scan_or_join(queries, candidates, dict(limits or {}), join)


def find_approximate_nearest(
    queries: DataFrame,
    candidates: DataFrame,
    limits: Limits | None = None,
    recall: float = DEFAULT_RECALL,
) -> DataFrame:
    """Find approximate nearest neighbors with exact scores, using one algorithm at every size.

    Each signature ordering takes linear time. Orderings are added until the target `recall` is
    reached on a fixed query sample, where a hit is any result that scores at least as high as the
    last exact match. If the target is never reached, the search falls back to the pruned join of
    `find_nearest`, starting from the score floors found so far.
    """
    search = _NeighborSearch(queries, candidates, dict(limits or {}))
    sample = search.asked.orderBy(xxhash64("key"), "key").limit(RECALL_SAMPLE_SIZE)
    exact = (
        search.scan(sample)
        .groupBy("key")
        .agg(
            count("*").alias("n_wanted"),
            (F.min("score") - SCORE_TOLERANCE).alias("good_enough"),
        )
    )
    ground_truth = broadcast(materialize(exact))
    (n_expected,) = ground_truth.agg(total("n_wanted")).first()

    matches = None
    for orderings in ORDERING_STEPS:
        matches = materialize(search.likely_matches(orderings, matches))
        sample_results = search.results(matches, only=ground_truth).join(
            ground_truth, "key"
        )
        if sample_results.filter("score >= good_enough").count() >= recall * n_expected:
            return search.results(matches)
    return search.results(search.exact_matches(matches))


def _scan_or_join(
    queries: DataFrame,
    candidates: DataFrame,
    limits: Limits,
    join: Callable[..., DataFrame],
) -> DataFrame:
    """Use a broadcast scan if the queries fit, otherwise `join`. Both return the same rows.

    Queries with a very large depth are joined separately, as they need every duplicate candidate.
    """
    search = _NeighborSearch(queries, candidates, limits)
    if search.fits_broadcast:
        return search.scan(search.asked)
    if search.shallowest < SMALL_LIMIT <= search.deepest:
        is_large_k = col("keep") >= SMALL_LIMIT
        input_columns = set(queries.columns)
        prepared_queries = search.asked.drop(*{"floor"} - input_columns)
        splits = prepared_queries.filter(is_large_k), prepared_queries.filter(
            ~is_large_k
        )
        return union_by_name(
            *(_scan_or_join(split, candidates, limits, join) for split in splits)
        )
    return join(search)


class _NeighborSearch:
    """The stages of a nearest-neighbor search. Tiled stages deduplicate identical vectors.

    Queries with the same vector and limits share one point, whose `key` is their digest. Among
    duplicate candidates, only those with the smallest ids can appear in a result, up to the
    largest `keep` of any query.
    """

    def __init__(self, queries: DataFrame, candidates: DataFrame, limits: Limits):
        self._limits = limits
        self._vector = ("terms", "weights", *limits)
        self._candidates = candidates.select("id", *self._vector)
        self.asked = materialize(self._with_defaults(queries))
        stats = self.asked.agg(
            count("*"), total(size("terms") + 1), F.min("keep"), F.max("keep")
        ).first()
        self.n_queries, n_entries, self.shallowest, self.deepest = (
            stat or 0 for stat in stats
        )
        self.fits_broadcast = n_entries <= BROADCAST_ENTRIES.get(queries.sparkSession)

    def scan(self, queries: DataFrame) -> DataFrame:
        """Broadcast a bounded subset of `asked` and merge the top matches from each partition."""
        bc_queries = queries.sparkSession.sparkContext.broadcast(
            queries.toArrow().combine_chunks()
        )
        limits = self._limits
        passthrough = ["key", "own_id", "depth"]

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from top_k_matches(
                bc_queries.value, iter_blocks(batches), limits, passthrough
            ).to_batches()

        candidates = ensure_parallelism(self._candidates)
        return _finalize_results(
            candidates.mapInArrow(
                search_partition, _match_schema(self.asked, passthrough)
            )
        )

    def sweep(self, kernel: Callable[..., pa.Table]) -> DataFrame:
        """Run all queries in blocks and merge the top matches from each stripe of candidates."""
        keep = least("keep", lit(self.n_candidates))
        queries = self.asked.withColumn("keep", keep).filter("keep > 0")
        sizes = queries.agg(count("*"), total(size("terms") + col("keep"))).first()
        limits = self._limits
        passthrough = ["key", "own_id", "depth"]

        def search_block(
            block: pa.Table, candidates: Iterator[pa.RecordBatch]
        ) -> pa.Table:
            return kernel(block, candidates, limits, passthrough)

        schema = _match_schema(queries, passthrough)
        return _finalize_results(
            for_each_block(queries, self._candidates, *sizes, search_block, schema)
        )

    @cached_property
    def n_candidates(self) -> int:
        return self._candidates.count()

    def likely_matches(
        self, orderings: Sequence[int], prior_matches: DataFrame | None = None
    ) -> DataFrame:
        """Find approximate top matches with these signature orderings, merging `prior_matches`."""
        if prior_matches is None:
            return _merge_top_matches(
                self._search_tiles(build_signature_tiles(self._points, orderings))
            )
        new_matches = self._search_tiles(
            build_signature_tiles(self._with_floors(prior_matches), orderings)
        )
        return _merge_top_matches(new_matches.unionByName(prior_matches.drop("rank")))

    def exact_matches(self, prior_matches: DataFrame | None) -> DataFrame:
        """Search all candidates that can reach each query's floor, as raised by `prior_matches`.

        A query without a positive floor may need to pad its results with candidates that share no
        term with it. To cover that case, it is also matched against the candidates with the
        smallest ids, with both sides treated as empty vectors.
        """
        points = (
            self._points
            if prior_matches is None
            else materialize(self._with_floors(prior_matches))
        )
        empty_vector = {name: F.slice(name, 1, 0) for name in ("terms", "weights")}
        empty_points = points.filter(size("terms") > 0).withColumns(empty_vector)
        queries_to_pad = empty_points.filter(col("floor") <= SCORE_TOLERANCE).drop("id")
        padding = self._first_copies(
            empty_points.filter(isnotnull("id")).drop("floor"), self._limits
        )
        tiles = term_tiles(union_by_name(points, queries_to_pad, padding.drop("copy")))
        return _merge_top_matches(self._search_tiles(tiles))

    def results(self, matches: DataFrame, only: DataFrame | None = None) -> DataFrame:
        """Join each point's matches back to its queries, restricted to the keys in `only` if given.

        A point holds enough matches for its largest `keep`; each query is truncated to its own.
        """
        point = digest(*self._vector).alias("point")
        queries = self.asked.select("key", "own_id", "depth", "keep", point)
        if only is not None:
            queries = queries.join(only, "key", "semi")
        point_matches = matches.select(col("key").alias("point"), "rank", "id", "score")
        joined = lookup_join(
            queries, point_matches, ["point"], "inner", spread_by="key"
        )
        return _finalize_results(joined.filter("rank <= keep"))

    def _with_defaults(self, queries: DataFrame) -> DataFrame:
        """Fill in the optional columns and add `keep`: `depth`, plus one for a possible self-match."""
        defaults = {"own_id": lit(None).cast("bigint"), "floor": lit(-1.0)}
        missing = {
            name: value
            for name, value in defaults.items()
            if name not in queries.columns
        }
        keep = col("depth") + isnotnull("own_id").cast("bigint")
        return queries.withColumns(missing).select(
            "key", "depth", "own_id", "floor", keep.alias("keep"), *self._vector
        )

    @cached_property
    def _points(self) -> DataFrame:
        """Eligible candidates and distinct queries, each query merged into its vector's first copy."""
        key = digest(*self._vector)
        candidates = self._first_copies(
            self._candidates.withColumn("key", key), ["key"]
        )
        queries = self.asked.withColumns({"key": key, "copy": lit(1)})
        points = union_by_name(candidates, queries).groupBy("key", "copy")
        return materialize(
            points.agg(
                *[first(name).alias(name) for name in self._vector],
                F.max("id").alias("id"),
                F.max("keep").alias("keep"),
                F.min("floor").alias("floor"),
                xxhash64("key", "copy").alias("lot"),
            ).drop("copy")
        )

    def _with_floors(self, matches: DataFrame) -> DataFrame:
        """Return the points, raising each query's floor to its score at rank `keep`, if any."""
        kth_scores = matches.filter("rank = keep").select("key", "score")
        new_floor = when(isnotnull("floor"), greatest("floor", "score"))
        return (
            self._points.join(kth_scores, "key", "left")
            .withColumn("floor", new_floor)
            .drop("score")
        )

    def _first_copies(
        self, candidates: DataFrame, group_keys: Sequence[str]
    ) -> DataFrame:
        """Keep the duplicates per `group_keys` that can appear in a result, identified by `copy`.

        Spark also applies a small window limit before the shuffle, so many duplicates cause no
        skew. It does not do so for larger limits, in which case all duplicates are kept.
        """
        if self.deepest >= SMALL_LIMIT:
            return candidates.withColumn("copy", col("id"))
        copy_number = row_number().over(Window.partitionBy(*group_keys).orderBy("id"))
        return candidates.withColumn("copy", copy_number).filter(
            col("copy") <= self.deepest
        )

    def _search_tiles(self, tiles: DataFrame) -> DataFrame:
        limits = self._limits
        passthrough = ["key", "keep"]

        def search_tile(tile: pa.Table) -> pa.Table:
            return top_k_matches(*split_tile(tile), limits, passthrough)

        return for_each_tile(tiles, search_tile, _match_schema(tiles, passthrough))


def _match_schema(queries: DataFrame, passthrough: list[str]) -> StructType:
    passthrough_types = {name: queries.schema[name].dataType for name in passthrough}
    return build_schema(**passthrough_types, id=BIGINT, score=DOUBLE)


def _merge_top_matches(matches: DataFrame) -> DataFrame:
    """Merge each point's top matches across tiles. Each tile is already truncated to `keep`."""
    pairs = matches.repartition("key").groupBy("key", "keep", "id")
    return rank_matches(pairs.agg(F.max("score").alias("score")), col("keep"))


def _finalize_results(matches: DataFrame) -> DataFrame:
    non_self_matches = matches.filter(~col("id").eqNullSafe(col("own_id")))
    return rank_matches(non_self_matches, col("depth")).select(
        "key", "rank", "id", "score"
    )
