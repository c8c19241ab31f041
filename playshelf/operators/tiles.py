"""Blocking strategies that group similar vectors into tiles of bounded size, keyed by `tile`.

Each takes points: vectors (`terms`, `weights`) with a deterministic pseudorandom salt, `lot`. A
point with a score threshold (`floor`) is a query, one with an `id` is a candidate, and a row can
be both.
"""

from collections.abc import Callable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    expr,
    floor,
    get,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    shiftleft,
    sort_array,
    sqrt,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from playshelf.functions.columns import bind_expression
from playshelf.functions.vector_kernels import SCORE_TOLERANCE
from playshelf.operators.relational import number_rows, repartition_for_compute
from playshelf.settings import RUN_ROWS, TILE_ROWS
from playshelf.sources.scratch import materialize

# Sentinel term used as the blocking key for empty vectors.
NO_TERM = -1
# Prefix norms are quantized into this many steps from 0 to 1 for comparison.
N_LEVELS = 32
# Number of terms packed into one integer signature, and the bits per term.
SIGNATURE_TERMS = 4
TERM_BITS = 14
# Range of the hashes used to sample terms. A weighted hash and a term must fit together in 63 bits.
MINHASH_RANGE = 2**24
MINHASH_WEIGHT_FLOOR = 1e-6


def term_tiles(points: DataFrame) -> DataFrame:
    """Build tiles that pair each query with all candidates whose score can reach its `floor`.

    This is prefix filtering with L2 bounds (Anastasiu and Karypis, ICDE 2014), for non-negative
    weights. A pair's entire score comes from its rarest shared term and the more frequent ones.
    Each vector therefore emits one prefix per term, ending at that term, and two prefixes need
    comparing only if the product of their norms reaches the threshold. This prunes most queries
    and candidates from the most frequent terms. A pair may also be compared under another shared
    term, which gives a partial score; the maximum score is exact.
    """

    def append_squared_norm(acc: Column, weight: Column) -> Column:
        return array_append(acc, element_at(acc, -1) + weight * weight)

    prefix_size = coalesce(col("place") + 1, lit(0))
    norm = sqrt(col("squares")[prefix_size])
    threshold = col("floor") - SCORE_TOLERANCE
    min_level = when(threshold <= 0, 0).when(
        threshold <= norm, floor(N_LEVELS * threshold / norm)
    )
    prefixes = (
        points.withColumn(
            "squares", aggregate("weights", array(lit(0.0)), append_squared_norm)
        )
        .select("*", posexplode_outer("terms").alias("place", "term"))
        .withColumns(
            {
                "term": coalesce("term", lit(NO_TERM)),
                "needs": min_level.cast("int"),
                "offers": least(floor(N_LEVELS * norm), lit(N_LEVELS)).cast("int"),
                "terms": F.slice("terms", 1, prefix_size),
                "weights": F.slice("weights", 1, prefix_size),
            }
        )
    )
    return _assign_grid_tiles(prefixes).select("tile", *points.drop("lot").columns)


def build_signature_tiles(points: DataFrame, seeds: Sequence[int]) -> DataFrame:
    """Build tiles that are likely to pair each query with its nearest neighbors, at linear cost.

    For each seed, a few terms are sampled from every vector by weighted MinHash and used as a sort
    key, as in an LSH forest (Bawa, Condie and Ganesan, WWW 2005). Similar vectors tend to yield
    the same terms. The sorted rows are split into equal-sized tiles to avoid hot-signature skew.
    """
    signatures = transform(lit(list(seeds)), _minhash_signature)
    # Encode the sign in the lowest bit, so a term gets a different id if its weight is negative.
    feature_ids = zip_with(
        "terms", "weights", lambda term, weight: 2 * term + (weight < 0).cast("int")
    )
    hash_scales = transform(
        "weights", lambda weight: 1 / (weight * weight + MINHASH_WEIGHT_FLOOR)
    )
    hash_inputs = points.withColumns({"runners": feature_ids, "paces": hash_scales})
    hashed = materialize(
        hash_inputs.select(*points.columns, signatures.alias("signature"))
    )
    exploded = hashed.withColumn("signature", explode("signature"))
    numbered = number_rows(
        exploded.orderBy("signature", "lot").drop("signature", "lot"), "place"
    )
    tile = expr(f"(place - 1) div {RUN_ROWS.get(points.sparkSession)}")
    return numbered.rows.withColumn("tile", tile).drop("place")


def for_each_tile(
    tiles: DataFrame, tile_fn: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    return (
        repartition_for_compute(tiles, "tile")
        .groupBy("tile")
        .applyInArrow(tile_fn, schema)
    )


def _assign_grid_tiles(prefixes: DataFrame) -> DataFrame:
    """Distribute each `term`'s prefixes over a grid of tiles, so no task has to hold them all.

    Queries fill the grid rows in order of `needs`, the minimum norm level they require of a
    candidate. A candidate is replicated down its column only as far as the last query that its own
    level, `offers`, satisfies. A few low-threshold queries therefore cause low-norm candidates to
    be copied to the first row only.
    """
    tile_size = TILE_ROWS.get(prefixes.sparkSession)
    n_below = array([count_if(col("needs") < level) for level in range(N_LEVELS + 2)])
    grids = prefixes.groupBy("term").agg(
        n_below.alias("n_below"), ceil(count("id") / tile_size).alias("width")
    )
    width = col("width")
    cell = col("cell")
    n_cells = col("n_cells")
    level_start, level_end = (
        get("n_below", col("needs") + offset) for offset in (0, 1)
    )
    row_start = (
        floor((level_start + pmod("lot", level_end - level_start)) / tile_size) * width
    )
    n_rows = when(isnotnull("id"), ceil(get("n_below", col("offers") + 1) / tile_size))
    grid_column = pmod("lot", width)
    empty_array = array().cast("array<bigint>")
    assigned_cells = array_union(
        coalesce(sequence("row_start", col("row_start") + width - 1), empty_array),
        when(n_cells > 0, sequence(grid_column, n_cells - 1, width)).otherwise(
            empty_array
        ),
    )
    tile_exprs = {
        "tile": shiftleft(col("term").cast("bigint"), 40) + cell,
        "floor": when(cell - cell % width == col("row_start"), col("floor")),
        "id": when((cell % width == grid_column) & (cell < n_cells), col("id")),
    }
    # There is at most one grid per vocabulary term, so the grids are safe to broadcast.
    return (
        prefixes.join(broadcast(grids.filter("width > 0")), "term")
        .withColumns({"row_start": row_start, "n_cells": n_rows * width})
        .withColumn("cell", explode(assigned_cells))
        .withColumns(tile_exprs)
    )


def _minhash_signature(ordering: Column) -> Column:
    """Pack the seed `ordering` and the terms with the lowest weighted hashes into one integer.

    Each term's hash is scaled by the inverse of its squared weight.
    """
    base = 2**TERM_BITS

    def hash_feature(feature_id: Column, scale: Column) -> Column:
        hash_value = pmod(F.hash(feature_id, ordering), MINHASH_RANGE)
        return (hash_value * scale).cast("bigint") * base + feature_id % base

    def pack_signature(sorted_hashes: Column) -> Column:
        min_hashes = (get(sorted_hashes, index) for index in range(SIGNATURE_TERMS))
        terms = (coalesce(pmod(entry, base), lit(0)) for entry in min_hashes)
        return reduce(
            lambda acc, term: acc * base + term, terms, ordering.cast("bigint")
        )

    return bind_expression(
        sort_array(zip_with("runners", "paces", hash_feature)), pack_signature
    )
