"""Maintain and analyze precomputed similar-game lists: rows of `key`, `rank`, `id`, `score`."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    lit,
    map_from_arrays,
    map_keys,
    rint,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from playshelf.concurrency import run_concurrently
from playshelf.functions.columns import constant_array, digest, total
from playshelf.functions.vector_kernels import SCORE_SCALE
from playshelf.operators.neighbors import (
    build_queries,
    find_nearest,
    rank_matches,
    quantize_score,
)
from playshelf.operators.relational import lookup_join, prefilter_by_keys, union_by_name
from playshelf.operators.tfidf import TfidfModel, restrict_to_vocabulary_size
from playshelf.sources.scratch import materialize


def find_changed_vector_ids(
    old_vectors: DataFrame, new_vectors: DataFrame
) -> DataFrame:
    """Return ids whose vector was added, removed or changed, ignoring attributes such as price."""
    vector_hash = digest("terms", "weights")
    old_hashes = old_vectors.select("id", vector_hash.alias("old"))
    new_hashes = new_vectors.select("id", vector_hash.alias("new"))
    return (
        old_hashes.join(new_hashes, "id", "full").filter("NOT old <=> new").select("id")
    )


def refresh_similar_lists(
    lists: DataFrame, vectors: DataFrame, changed_ids: DataFrame, top_k: int
) -> DataFrame:
    """Incrementally update `lists` to the exact nearest neighbors of the current `vectors`.

    Only games whose own vector or a listed neighbor's vector changed get a full search. Any other
    list can only gain changed games, and only those that reach its lowest score.
    """
    changed = materialize(
        prefilter_by_keys(vectors, changed_ids, "id").join(changed_ids, "id", "semi")
    )
    prefiltered = prefilter_by_keys(
        lists, changed_ids.select(col("id").cast("bigint")), "id"
    )
    stale_keys = lookup_join(
        prefiltered, changed_ids, ["id"], "semi", spread_by="key"
    ).select("key")
    retained_lists = materialize(
        lists.join(stale_keys.union(changed_ids), "key", "anti")
    )
    thresholds = retained_lists.groupBy(col("key").alias("id")).agg(
        when(count("*") == top_k, F.min("score")).otherwise(0.0).alias("floor")
    )
    to_recompute = prefilter_by_keys(
        vectors, vectors.select("id").join(thresholds, "id", "anti"), "id"
    )
    new_matches, recomputed = run_concurrently(
        lists.sparkSession,
        lambda: find_nearest(
            build_queries(vectors.join(thresholds, "id"), top_k), changed
        ),
        lambda: find_nearest(
            build_queries(to_recompute.join(thresholds, "id", "anti"), top_k), vectors
        ),
    )
    return rank_matches(
        retained_lists.unionByName(new_matches), lit(top_k)
    ).unionByName(recomputed)


def with_shared_terms(lists: DataFrame, model: TfidfModel) -> DataFrame:
    """Add each pair's `shared_terms`, sorted by descending contribution to its score."""
    weights = map_from_arrays("terms", "weights")
    queries = model.vectors.select(col("id").alias("key"), weights.alias("own"))
    neighbors = model.vectors.select("id", weights.alias("other"))
    pairs = lookup_join(lists, neighbors, ["id"], "inner", spread_by="key").join(
        queries, "key"
    )
    # The vocabulary has a fixed size, so its terms can be sent to every task as a constant.
    names = constant_array(
        model.vocabulary.toArrow().sort_by("rank")["term"].to_pylist(), "string"
    )

    def build_sort_key(term: Column) -> Column:
        contribution = rint(col("own")[term] * col("other")[term] * SCORE_SCALE)
        return struct((-contribution).alias("order"), names[term].alias("name"))

    shared = array_intersect(map_keys("own"), map_keys("other"))
    shared_terms = sort_array(transform(shared, build_sort_key))["name"].alias(
        "shared_terms"
    )
    return pairs.select(*lists.columns, shared_terms)


def compute_coverage(lists: DataFrame, ids: DataFrame) -> DataFrame:
    """Count each id's total, top-ranked and mutual recommendations with a positive score."""
    recommendations = lists.filter(quantize_score() > 0)
    mutual_matches = (
        recommendations.groupBy(sort_array(array("key", "id")).alias("pair"))
        .count()
        .filter("count = 2")
        .select(explode("pair").alias("id"), lit(True).alias("mutual"))
    )
    return (
        union_by_name(ids, recommendations.select("id", "rank"), mutual_matches)
        .groupBy("id")
        .agg(
            count("rank").alias("times_recommended"),
            count_if(col("rank") == 1).alias("times_first"),
            count("mutual").alias("n_mutual"),
        )
    )


def compare_vocabulary_sizes(
    model: TfidfModel,
    totals: DataFrame,
    query_ids: DataFrame,
    sizes: Sequence[int],
    top_k: int,
) -> DataFrame:
    """Compute each vocabulary size's token coverage and neighbor overlap with the largest size.

    `model` must be materialized and fitted with the largest size. `totals` holds the counts of all
    terms. Neighbors are computed for `query_ids`, which must be distinct.
    """
    spark = query_ids.sparkSession
    size_col = col("max_features")
    exploded_sizes = explode(lit(list(sizes))).alias("max_features")
    query_vectors = materialize(model.vectors.join(query_ids, "id", "semi"))

    def find_neighbors(size: int) -> DataFrame:
        queries = build_queries(restrict_to_vocabulary_size(query_vectors, size), top_k)
        neighbors = find_nearest(
            queries, restrict_to_vocabulary_size(model.vectors, size)
        )
        return neighbors.withColumn("max_features", lit(size))

    baseline_pairs = (
        union_by_name(
            *run_concurrently(spark, *[partial(find_neighbors, size) for size in sizes])
        )
        .groupBy("key", "id")
        .agg(collect_set(size_col).alias("found_under"))
        .filter(array_contains("found_under", max(sizes)))
    )
    min_term_index = coalesce(get("terms", 0), lit(max(sizes)))
    metric_inputs = union_by_name(
        spark.range(0, 1, numPartitions=1).select(exploded_sizes),
        model.vocabulary.select(exploded_sizes, "rank", "total_count").filter(
            col("rank") <= size_col
        ),
        model.vectors.select(exploded_sizes, min_term_index.alias("commonest_term")),
        baseline_pairs.select(exploded_sizes, "found_under"),
    )
    metrics = metric_inputs.groupBy(size_col).agg(
        count("rank").alias("n_terms"),
        total("total_count").alias("n_tokens"),
        count_if(col("commonest_term") >= size_col).alias("n_empty"),
        avg(array_contains("found_under", size_col).cast("int")).alias("overlap"),
    )
    token_share = try_divide("n_tokens", totals.select(F.sum("total_count")).scalar())
    return metrics.select(
        size_col, "n_terms", token_share.alias("token_share"), "n_empty", "overlap"
    )
