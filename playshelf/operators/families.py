"""Cluster games into families: the connected components of the vector similarity graph."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    min_by,
    size,
    struct,
    when,
    xxhash64,
)

from playshelf.functions.columns import digest
from playshelf.functions.vector_kernels import (
    find_component_roots,
    find_spanning_edges,
    split_tile,
)
from playshelf.operators.relational import lookup_join
from playshelf.operators.tiles import for_each_tile, term_tiles
from playshelf.settings import TASK_EDGES
from playshelf.sources.scratch import materialize

# Minimum cosine similarity for an edge between two games.
FAMILY_THRESHOLD = 0.9


def assign_families(vectors: DataFrame, threshold: float) -> DataFrame:
    """Assign each vector a `family_id` (the smallest id in its family) and a `family_size`.

    Identical vectors are deduplicated before the search and represented by their smallest id.
    """
    id_if_empty = when(size("terms") == 0, col("id"))
    hashed_vectors = materialize(
        vectors.withColumn("vector", digest("terms", "weights", id_if_empty))
    )
    distinct_vectors = materialize(
        hashed_vectors.groupBy("vector").agg(
            F.min("id").alias("id"),
            first("terms").alias("terms"),
            first("weights").alias("weights"),
            count("*").alias("copies"),
        )
    )
    roots = find_connected_components(
        build_similarity_edges(
            distinct_vectors.select("id", "terms", "weights"), threshold
        )
    )
    assignments = materialize(
        distinct_vectors.join(roots, "id", "left").select(
            "vector", "id", "copies", coalesce("root", "id").alias("root")
        )
    )
    families = assignments.groupBy("root").agg(
        F.min("id").alias("family_id"), F.sum("copies").alias("family_size")
    )
    family_by_vector = lookup_join(
        assignments, families, ["root"], "inner", spread_by="id"
    ).drop("id")
    return lookup_join(
        hashed_vectors, family_by_vector, ["vector"], "inner", spread_by="id"
    ).select("id", "family_id", "family_size")


def build_similarity_edges(vectors: DataFrame, threshold: float) -> DataFrame:
    """Build edges (`a`, `b`) connecting all vectors with cosine similarity >= `threshold` > 0.

    Each tile emits a spanning forest instead of all pairs, so dense families produce few edges.
    """
    query_columns = {"key": col("id"), "floor": lit(threshold), "lot": xxhash64("id")}
    tiles = term_tiles(vectors.withColumns(query_columns))

    def build_tile_edges(tile: pa.Table) -> pa.Table:
        return find_spanning_edges(*split_tile(tile))

    return for_each_tile(tiles, build_tile_edges, "a bigint, b bigint")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `id` to its component's `root`. Ids absent from the result are their own root.

    Each pass contracts every node into its neighbor with the smallest hash. This shrinks the graph
    by a constant factor on average, even for long paths (Boegeholz, Brand and Todor, ICDE 2020).
    Once the graph is small enough, a single task computes the remaining components.
    """
    max_task_edges = TASK_EDGES.get(edges.sparkSession)
    edges = materialize(edges.distinct())
    contractions = []
    while edges.count() > max_task_edges:
        symmetric_edges = edges.union(edges.select("b", "a")).toDF("id", "neighbor")
        candidates = symmetric_edges.select(
            "id", explode(array("id", "neighbor")).alias("root")
        )
        sort_key = struct(xxhash64("root", lit(len(contractions))), "root")
        contraction = materialize(
            candidates.groupBy("id").agg(min_by("root", sort_key).alias("root"))
        )
        contractions.append(contraction)
        relabeled_edges = _map_to_roots(
            materialize(_map_to_roots(edges, "a", contraction, "b")),
            "b",
            contraction,
            "a",
        )
        canonical_edges = relabeled_edges.select(
            greatest("a", "b").alias("a"), least("a", "b").alias("b")
        )
        edges = materialize(canonical_edges.filter("a <> b").distinct())

    def find_local_components(graph: pa.Table) -> pa.Table:
        ids, roots = find_component_roots(
            np.asarray(graph["a"]), np.asarray(graph["b"])
        )
        return pa.table({"id": ids, "root": roots})

    roots = edges.groupBy().applyInArrow(
        find_local_components, "id bigint, root bigint"
    )
    for contraction in reversed(contractions):
        roots = materialize(_map_to_roots(contraction, "root", roots, "id"))
    return roots


def _map_to_roots(
    df: DataFrame, column: str, roots: DataFrame, spread_by: str
) -> DataFrame:
    """Replace the ids in `column` with their roots."""
    root_lookup = roots.select("id", "root").toDF(column, "next")
    joined = lookup_join(df, root_lookup, [column], "left", spread_by=spread_by)
    return joined.withColumn(column, coalesce("next", column)).select(df.columns)
