"""The legacy merge, which closes changed versions without inserting their replacements.

It scans all of staging on every run and inserts only games that are not yet in the table. It is
kept to reproduce tables written this way and to diagnose their conflicts.

Redelivered duplicates of a staged row count once. Deduplication runs after the joins, when the
rows are narrow or few.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    lit,
    struct,
    when,
)

from playshelf.concurrency import run_concurrently
from playshelf.functions.changes import comparable_state, has_changed
from playshelf.functions.columns import digest, prevent_filter_pushdown
from playshelf.operators.merge import ChangeSet, to_active_versions, with_version_ids
from playshelf.operators.quality import deduplicate_staged_rows
from playshelf.operators.relational import KeySet, lookup_join
from playshelf.schemas import ATTRIBUTE_TYPES
from playshelf.settings import DIRECT_COMPARISONS
from playshelf.sources.scratch import materialize

# Game id, bitmask of a version's non-null attributes, and the subset also non-null in a staged row.
COMPARISON_KEYS = ("appid", "known", "shared")


def compute_close_only_changes(
    staged: DataFrame, versions: DataFrame, last_id: int | None = None
) -> ChangeSet:
    """Compute the change set for all `staged` rows, with merge conflicts as its report."""
    stored_ids = versions.select("appid").distinct()
    new_rows = deduplicate_staged_rows(
        lookup_join(staged, stored_ids, ["appid"], "anti", spread_by="row_id")
    )
    source_counts, (inserted, last_id) = run_concurrently(
        staged.sparkSession,
        lambda: materialize(count_closing_sources(staged, versions)),
        lambda: with_version_ids(new_rows, versions, last_id),
    )
    closed_versions = source_counts.select(
        "version_id", col("first_date").alias("closed_on")
    )
    new_versions = to_active_versions(inserted.rows)
    return ChangeSet(
        closed_versions,
        closed_versions.count(),
        new_versions,
        last_id,
        find_merge_conflicts(source_counts),
    )


def find_merge_conflicts(source_counts: DataFrame) -> DataFrame:
    """Return the versions that more than one staged row would close."""
    return source_counts.filter("n_sources > 1")


def count_closing_sources(staged: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the count and date range of the staged rows that differ from each active version.

    Most games have one active version, which is compared directly with their staged rows. For
    skewed games with many, pairwise comparison would be quadratic, so aggregate counts are used.
    """
    state = comparable_state(sort_tags=False)
    staged_rows = staged.select("row_id", "appid", "load_date", state.alias("staged"))
    active = versions.filter("is_active").select(
        "version_id", "appid", state.alias("stored")
    )
    skew_threshold = DIRECT_COMPARISONS.get(versions.sparkSession)
    skewed_keys = KeySet(
        active.groupBy("appid").count().filter(col("count") > skew_threshold), "appid"
    )
    if skewed_keys.size == 0:
        return _count_by_comparison(staged_rows, active)
    skewed_rows = materialize(
        deduplicate_staged_rows(skewed_keys.matching(staged_rows))
    )
    skewed_counts = _count_by_subtraction(
        skewed_rows, materialize(skewed_keys.matching(active))
    )
    return _count_by_comparison(
        skewed_keys.others(staged_rows), skewed_keys.others(active)
    ).unionByName(skewed_counts)


def _count_by_comparison(staged_rows: DataFrame, active: DataFrame) -> DataFrame:
    return (
        lookup_join(staged_rows, active, ["appid"], "inner", spread_by="row_id")
        .withColumn("closes", prevent_filter_pushdown(has_changed("stored", "staged")))
        .filter("closes")
        .groupBy("version_id", "appid")
        .agg(
            count_distinct("row_id").alias("n_sources"),
            F.min("load_date").alias("first_date"),
            F.max("load_date").alias("last_date"),
        )
    )


def _count_by_subtraction(staged_rows: DataFrame, active: DataFrame) -> DataFrame:
    """Count the rows that differ from each version as total rows minus matching rows.

    Two states match if they are equal on all attributes that are non-null in both. Within a
    `COMPARISON_KEYS` group, this reduces to an equi-join on the hash of those attributes.
    """
    active = active.withColumn("known", _known("stored"))
    non_null_masks = active.select("appid", "known").distinct()
    value_counts = materialize(
        _join_summary(staged_rows, non_null_masks, ["appid"], "row_id")
        .withColumn("shared", col("known").bitwiseAND(_known("staged")))
        .groupBy(
            *COMPARISON_KEYS,
            "load_date",
            _hash_shared_attributes("staged").alias("values"),
        )
        .count()
    )

    def get_change_date(bound: str) -> Column:
        matches_all = col(f"{bound}.unanimous") == col("values")
        return when(matches_all, col(f"{bound}_other")).otherwise(
            col(f"{bound}.load_date")
        )

    compared = materialize(
        _join_summary(
            active,
            _summarize_date_bounds(value_counts),
            ["appid", "known"],
            "version_id",
        )
        .withColumn("values", _hash_shared_attributes("stored"))
        .withColumns(
            {
                "first_date": get_change_date("first"),
                "last_date": get_change_date("last"),
            }
        )
        .select(
            "version_id",
            *COMPARISON_KEYS,
            "values",
            "n_rows",
            "first_date",
            "last_date",
        )
    )
    match_counts = value_counts.groupBy(*COMPARISON_KEYS, "values").agg(
        F.sum("count").alias("n_agreeing")
    )
    return (
        lookup_join(
            compared,
            match_counts,
            [*COMPARISON_KEYS, "values"],
            "left",
            spread_by="version_id",
        )
        .groupBy("version_id", "appid")
        .agg(
            F.sum(col("n_rows") - coalesce("n_agreeing", lit(0))).alias("n_sources"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .filter("n_sources > 0")
    )


def _join_summary(
    df: DataFrame, summary: DataFrame, join_keys: list[str], id_col: str
) -> DataFrame:
    """Join a summary of the skewed games, counting it to confirm that it is small, as is typical."""
    materialized = materialize(summary)
    return lookup_join(
        df,
        materialized,
        join_keys,
        "inner",
        spread_by=id_col,
        lookup_size=materialized.count(),
    )


def _summarize_date_bounds(value_counts: DataFrame) -> DataFrame:
    """Return `n_rows` and the `first` and `last` load dates for each `COMPARISON_KEYS` group.

    If all rows on a date share one hash, it is stored as `unanimous`. For a version with that
    hash, the first or last date with a differing row is `<bound>_other`.
    """
    daily_counts = value_counts.groupBy(*COMPARISON_KEYS, "load_date").agg(
        F.sum("count").alias("count"),
        when(count("*") == 1, F.max("values")).alias("unanimous"),
    )
    day = struct("load_date", "unanimous")
    summary = daily_counts.groupBy(*COMPARISON_KEYS).agg(
        F.sum("count").alias("n_rows"),
        F.min(day).alias("first"),
        F.max(day).alias("last"),
        collect_list(day).alias("days"),
    )

    def get_differing_dates(bound: str) -> Column:
        bound_hash = col(f"{bound}.unanimous")
        return F.filter(
            "days", lambda other: ~other["unanimous"].eqNullSafe(bound_hash)
        )["load_date"]

    return summary.select(
        *summary.drop("days").columns,
        array_min(get_differing_dates("first")).alias("first_other"),
        array_max(get_differing_dates("last")).alias("last_other"),
    )


def _known(state_col: str) -> Column:
    """Return a bitmask of the non-null attributes in `state_col`."""
    bits = (
        f"IF({state_col}.{name} IS NULL, 0, {2**bit})"
        for bit, name in enumerate(ATTRIBUTE_TYPES)
    )
    return expr(" + ".join(bits))


def _hash_shared_attributes(state_col: str) -> Column:
    """Hash the attributes of `state_col` whose bit is set in the `shared` column."""
    format_masked = "IF(getbit(shared, {}) = 1, {}.{}, NULL)".format
    return digest(
        *[
            expr(format_masked(bit, state_col, name))
            for bit, name in enumerate(ATTRIBUTE_TYPES)
        ]
    )
