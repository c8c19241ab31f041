"""Dry run of the daily job: applies the same logic without landing, loading or merging data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from playshelf.operators.merge import classify_merge_effects
from playshelf.operators.relational import union_by_name
from playshelf.plans.daily.feeds import Feed
from playshelf.plans.daily.run import RunSpec, flatten_payloads, select_ids
from playshelf.schemas import RECORD_SCHEMA


def preview_outcomes(spec: RunSpec, feed: Feed, versions: DataFrame) -> DataFrame:
    """Return the selection `reason` and expected `outcome` for each listed id."""
    listed_ids, n_candidates, selected_ids = select_ids(spec, feed, versions)
    flattened = flatten_payloads(spec, feed, selected_ids)
    snapshots = (
        flattened.filter("is_clean")
        .select(RECORD_SCHEMA.names)
        .dropDuplicates(["appid"])
    )
    step_results = union_by_name(
        listed_ids.rows,
        selected_ids.select("appid", "reason"),
        flattened.select("appid", "verdict"),
        classify_merge_effects(snapshots, versions),
    )
    results_by_id = step_results.groupBy("appid").agg(
        *[
            F.min(column).alias(column)
            for column in ("pos", "reason", "verdict", "effect")
        ]
    )
    outcome = (
        when(col("pos") > n_candidates, "cut_off")
        .when(isnull("reason"), "not_selected")
        .when(isnull("verdict"), "no_response")
        .when(col("verdict") != "valid", col("verdict"))
        .otherwise(coalesce("effect", lit("malformed")))
    )
    return results_by_id.select("appid", "reason", outcome.alias("outcome"))
