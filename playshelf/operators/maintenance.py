"""Audit, repair and compact a versioned table corrupted by faulty merges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from playshelf.functions.changes import state_digest
from playshelf.functions.columns import all_of
from playshelf.operators.temporal import version_window, deduplicate_daily_versions
from playshelf.schemas import VERSION_WITH_ID_SCHEMA
from playshelf.settings import COMPACTION_SLICE

VIOLATION_COLUMNS = (
    "n_inverted",
    "n_flag_errors",
    "n_duplicates",
    "n_overlaps",
    "n_gaps",
)


def audit_versions(versions: DataFrame) -> DataFrame:
    """Return violation counts for games with any violation or without exactly one active row.

    Rows are first aggregated per start date. All but the latest row of a date are duplicates, so
    only that row has to be compared with the next start date.
    """
    valid_to = col("valid_to")
    next_start = col("next_start")
    daily_stats = versions.groupBy("appid", "valid_from").agg(
        count("*").alias("n_versions"),
        count_if("is_active").alias("n_active"),
        count_if(valid_to < col("valid_from")).alias("n_inverted"),
        count_if(col("is_active") == valid_to.isNotNull()).alias("n_flag_errors"),
        (count("*") - 1).alias("n_duplicates"),
        max_by("valid_to", "version_id").alias("valid_to"),
    )
    overlaps_next = next_start.isNotNull() & (
        valid_to.isNull() | (valid_to > next_start)
    )
    game_stats = (
        daily_stats.withColumn("next_start", lead("valid_from").over(version_window()))
        .groupBy("appid")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in daily_stats.columns
                if name.startswith("n_")
            ],
            count_if(overlaps_next).alias("n_overlaps"),
            count_if(valid_to < next_start).alias("n_gaps"),
        )
    )
    return game_stats.filter(
        (col("n_active") != 1) | (greatest(*VIOLATION_COLUMNS) > 0)
    )


def repair_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate by game and start date, make intervals contiguous, and leave the latest open."""
    valid_to = lead("valid_from").over(version_window())
    is_unchanged = col("valid_to").eqNullSafe(valid_to) & (
        col("is_active") == valid_to.isNull()
    )
    return (
        deduplicate_daily_versions(versions)
        .withColumns(
            {
                "valid_to": valid_to,
                "is_active": valid_to.isNull(),
                "repaired": ~is_unchanged,
            }
        )
        .select(*VERSION_WITH_ID_SCHEMA.names, "repaired")
    )


def compact_versions(versions: DataFrame) -> DataFrame:
    """Merge each chain of contiguous, identical versions (ignoring tag order) into its first.

    Chains are found on a narrow projection in two stages, so no task gets all rows of a skewed
    game: first within slices of bounded size, then across the partial chains at slice boundaries.
    """
    slice_size = COMPACTION_SLICE.get(versions.sparkSession)
    segments = versions.select(
        "appid",
        struct("valid_from", expr(f"version_id div {slice_size}")).alias("slice"),
        struct("valid_from", "version_id", state_digest().alias("values")).alias(
            "head"
        ),
        struct("valid_from", "version_id", "valid_to", "is_active").alias("tail"),
        lit(1).alias("n_folded"),
        lit(True).alias("may_continue"),
    )
    partial_chains = _compact_slices(segments)
    is_last = col("chain") == F.max("chain").over(Window.partitionBy("appid", "slice"))
    slice_if_interior = when(~(col("may_continue") | is_last), col("slice"))
    chains = _compact_slices(
        partial_chains.withColumn("slice", slice_if_interior)
    ).select("head.version_id", "tail.valid_to", "tail.is_active", "n_folded")
    compacted = versions.drop("valid_to", "is_active").join(chains, "version_id")
    return compacted.select(*VERSION_WITH_ID_SCHEMA.names, "n_folded")


def repair_and_compact(versions: DataFrame) -> DataFrame:
    """Repair, then compact versions. Repaired versions are contiguous, so one window suffices."""
    matches_previous = col("state").eqNullSafe(lag("state").over(version_window()))
    valid_to = lead("valid_from").over(version_window())
    return (
        deduplicate_daily_versions(versions)
        .withColumn("state", state_digest())
        .withColumn("repeats", matches_previous)
        .filter("NOT repeats")
        .withColumns({"valid_to": valid_to, "is_active": valid_to.isNull()})
        .select(VERSION_WITH_ID_SCHEMA.names)
    )


def _compact_slices(segments: DataFrame) -> DataFrame:
    """Merge each slice's segments into chains. Only its first chain may extend an earlier one."""
    slice_window = Window.partitionBy("appid", "slice").orderBy("head")
    extends_previous = all_of(
        [
            col("may_continue"),
            lag("tail.valid_to").over(slice_window) == col("head.valid_from"),
            lag("head.values").over(slice_window) == col("head.values"),
        ]
    )
    return (
        segments.withColumn("starts", ~extends_previous)
        .withColumn("chain", count_if("starts").over(slice_window))
        .groupBy("appid", "slice", "chain")
        .agg(
            F.min("head").alias("head"),
            F.max("tail").alias("tail"),
            F.sum("n_folded").alias("n_folded"),
        )
        .withColumn("may_continue", col("chain") == 1)
    )
