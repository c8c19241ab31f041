"""SCD Type 2 merge: determine which versions to close and open for a set of snapshots."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    expr,
    first,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from playshelf.concurrency import run_concurrently
from playshelf.functions.changes import (
    changed_columns,
    comparable_state,
    has_changed,
    has_changed_sql,
)
from playshelf.functions.columns import prevent_filter_pushdown
from playshelf.operators.relational import (
    NumberedRows,
    fits_broadcast,
    get_latest_per_key,
    lookup_join,
    prefilter_by_keys,
    number_rows,
)
from playshelf.schemas import (
    ATTRIBUTE_TYPES,
    VERSION_WITH_ID_SCHEMA,
    STRING_ARRAY,
    VERSION_SCHEMA,
)
from playshelf.sources.scratch import materialize

# Reduces a game's sorted `days` to those that change the active state, starting from `current`.
VERSION_START_DAYS_SQL = f"""
    aggregate(days, slice(days, 1, 0), (opened, day) -> IF(
        exists(
            array(coalesce(try_element_at(opened, -1).state, current)),
            state -> state IS NULL OR {has_changed_sql("state", "day.state")}
        ),
        array_append(opened, day),
        opened
    ))
"""


class ChangeSet(NamedTuple):
    """The changes a merge applies to the versioned table.

    `closings` identifies the active rows to close, by `appid` or `version_id`, with a `closed_on`
    date; it has at most `max_closings` rows. `openings` are the rows to insert, and `last_id` is
    the `version_id` high-water mark after the merge. `report` holds rows for manual review.
    """

    closings: DataFrame
    max_closings: int
    openings: DataFrame
    last_id: int
    report: DataFrame


def build_daily_snapshots(staged: DataFrame) -> DataFrame:
    """Return the last appended row per game and load date, with its tags sorted."""
    latest = get_latest_per_key(staged, ["appid", "load_date"], ["row_id"])
    return latest.withColumn("tags", sort_array("tags"))


def with_stored_state(snapshots: DataFrame, versions: DataFrame) -> DataFrame:
    """Join snapshots to their game's stored state, adding `is_stored`, `current` and `is_late`.

    `current` is the comparable state of the latest active version, if any, and `state` is that of
    the snapshot. A snapshot is late if the game's history already extends past its date.
    """
    state = comparable_state()
    candidate_versions = prefilter_by_keys(versions, snapshots, "appid")
    # Only the dates are read for closed rows.
    cutoff_dates = candidate_versions.groupBy("appid").agg(_first_mergeable_date())
    active = candidate_versions.filter("is_active").select(
        "appid", "version_id", state.alias("current")
    )
    stored_state = cutoff_dates.join(
        get_latest_per_key(active, ["appid"], ["version_id"]), "appid", "left"
    )
    return snapshots.join(stored_state, "appid", "left").select(
        *snapshots.columns,
        "current",
        state.alias("state"),
        isnotnull("first_free_day").alias("is_stored"),
        coalesce(col("load_date") < col("first_free_day"), lit(False)).alias("is_late"),
    )


def classify_snapshots(snapshots: DataFrame, versions: DataFrame) -> DataFrame:
    """Label each snapshot 'new', 'inactive', 'changed' or 'unchanged' and list changed columns."""
    status = (
        when(~col("is_stored"), "new")
        .when(isnull("current"), "inactive")
        .when(size("changed_columns") > 0, "changed")
        .otherwise("unchanged")
    )
    return (
        with_stored_state(snapshots, versions)
        .withColumn("changed_columns", changed_columns("current", "state"))
        .select("appid", "load_date", status.alias("status"), "changed_columns")
    )


def classify_merge_effects(snapshots: DataFrame, versions: DataFrame) -> DataFrame:
    """Label each snapshot's merge `effect`: late, inserted, reopened, changed or unchanged."""
    effect = (
        when(col("is_late"), "late")
        .when(~col("is_stored"), "inserted")
        .when(isnull("current"), "reopened")
        .when(has_changed("current", "state"), "changed")
        .otherwise("unchanged")
    )
    return with_stored_state(snapshots, versions).select(
        "appid", effect.alias("effect")
    )


def compute_daily_changes(
    snapshots: DataFrame, versions: DataFrame, last_id: int | None = None
) -> ChangeSet:
    """Compute the changes for one day's snapshots (one per game) and report late arrivals.

    New ids start after `last_id`. If it is omitted, `versions` is scanned for the maximum id.
    """
    opens_version = isnull("current") | has_changed("current", "state")
    enriched = with_stored_state(snapshots, versions).withColumn(
        "opens", prevent_filter_pushdown(opens_version)
    )
    late_or_changed = enriched.filter("is_late or opens").drop("current", "state")
    (numbered, n_rows), last_id = with_version_ids(late_or_changed, versions, last_id)
    openings = to_active_versions(numbered.filter(~col("is_late")))
    closings = openings.select("appid", col("valid_from").alias("closed_on"))
    late = numbered.filter("is_late").select("appid", "load_date")
    return ChangeSet(closings, n_rows, openings, last_id, late)


def compute_backlog_changes(
    snapshots: DataFrame, versions: DataFrame, last_id: int | None = None
) -> ChangeSet:
    """Compute, in a single pass, the changes from merging multiple days in date order.

    If `versions` is a subset of the table, `last_id` must be the table's version id high-water mark.
    """
    enriched = with_stored_state(snapshots, versions)
    on_time = enriched.filter(~col("is_late")).select(
        "appid", "load_date", *ATTRIBUTE_TYPES, "current"
    )
    (openings, n_openings), last_id = with_version_ids(
        build_history(on_time), versions, last_id
    )
    closings = openings.groupBy("appid").agg(F.min("valid_from").alias("closed_on"))
    cutoff_dates = versions.groupBy("appid").agg(_first_mergeable_date())
    late = snapshots.join(cutoff_dates, "appid").filter("load_date < first_free_day")
    return ChangeSet(
        closings, n_openings, openings, last_id, late.select("appid", "load_date")
    )


def build_history(observations: DataFrame) -> DataFrame:
    """Build a contiguous version history from at most one observation per game and `load_date`.

    An observation opens a version if it differs from the version active at that time, initially
    the `current` column, if present. Nulls never count as changes, so a window that compares
    adjacent observations is not enough. Instead, each game's days are collected and reduced in
    order. That array is bounded by the number of calendar days, even for hot keys.
    """
    array_columns = [
        name for name, data_type in ATTRIBUTE_TYPES.items() if data_type == STRING_ARRAY
    ]
    known_columns = ("appid", "load_date", "current", *ATTRIBUTE_TYPES)
    extra_columns = [name for name in observations.columns if name not in known_columns]
    observation = struct(
        "load_date", comparable_state().alias("state"), *array_columns, *extra_columns
    )
    current = first("current") if "current" in observations.columns else lit(None)
    games = observations.groupBy("appid").agg(
        sort_array(collect_list(observation)).alias("days"), current.alias("current")
    )
    version_starts = games.select("appid", inline(expr(VERSION_START_DAYS_SQL)))
    valid_to = lead("load_date").over(Window.partitionBy("appid").orderBy("load_date"))
    return version_starts.select(
        "appid",
        *[
            name if name in array_columns else f"state.{name}"
            for name in ATTRIBUTE_TYPES
        ],
        col("load_date").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_active"),
        *extra_columns,
    )


def rebuild_late_games(staged: DataFrame, versions: DataFrame) -> DataFrame:
    """Rebuild the history of each game that has a snapshot dated within its recorded history.

    Existing versions and snapshots are replayed together, with snapshots taking precedence on the
    same date. `origin` records which source opened each version. Affected games are identified
    from dates alone, which avoids shuffling the attributes of most other games.
    """
    first_snapshots = staged.groupBy("appid").agg(
        F.min("load_date").alias("first_snapshot")
    )
    last_versions = versions.groupBy("appid").agg(
        F.max("valid_from").alias("last_version")
    )
    overlaps = first_snapshots.join(last_versions, "appid").filter(
        "first_snapshot <= last_version"
    )
    late_games = materialize(overlaps.select("appid"))
    all_observations = staged.select(
        "appid",
        "load_date",
        *ATTRIBUTE_TYPES,
        lit("snapshot").alias("origin"),
        "row_id",
    ).union(
        versions.select(
            "appid", "valid_from", *ATTRIBUTE_TYPES, lit("version"), "version_id"
        )
    )
    is_snapshot = col("origin") == "snapshot"
    candidates = prefilter_by_keys(all_observations, late_games, "appid").withColumn(
        "wins", is_snapshot
    )
    deduplicated = get_latest_per_key(
        candidates, ["appid", "load_date"], ["wins", "row_id"]
    )
    observations = deduplicated.join(late_games, "appid", "semi").drop("wins", "row_id")
    return build_history(observations.withColumn("tags", sort_array("tags")))


def apply_changes(versions: DataFrame, changes: ChangeSet) -> DataFrame:
    """Return `versions` with the change set applied.

    A small set of closings is broadcast, so the table is scanned once. A large set requires a
    shuffle join, which already closed rows bypass.
    """
    is_active = col("is_active")
    should_join = is_active | lit(
        fits_broadcast(versions.sparkSession, changes.max_closings)
    )
    closed_on = when(is_active, col("closed_on"))
    updated = _with_closing_dates(
        versions.filter(should_join), changes, "left"
    ).withColumns(
        {
            "valid_to": coalesce(closed_on, "valid_to"),
            "is_active": is_active & closed_on.isNull(),
        }
    )
    existing_versions = versions.filter(~should_join).unionByName(
        updated.drop("closed_on")
    )
    return existing_versions.unionByName(changes.openings)


def find_rows_to_close(versions: DataFrame, changes: ChangeSet) -> DataFrame:
    """Return the rows of `versions` that the merge closes."""
    return _with_closing_dates(versions.filter("is_active"), changes, "inner")


def to_active_versions(records: DataFrame) -> DataFrame:
    """Convert records with a `version_id` to active versions starting on their load date."""
    validity_columns = {
        "valid_from": col("load_date"),
        "valid_to": lit(None).cast("date"),
        "is_active": lit(True),
    }
    return records.withColumns(validity_columns).select(VERSION_WITH_ID_SCHEMA.names)


def with_version_ids(
    df: DataFrame, versions: DataFrame, last_id: int | None = None
) -> tuple[NumberedRows, int]:
    """Materialize `df` with consecutive version ids and return it with the new last id.

    Ids start after `last_id`, which defaults to the maximum id in `versions`.
    """
    numbered, id_offset = run_concurrently(
        df.sparkSession,
        lambda: number_rows(df, "version_id"),
        lambda: get_max_version_id(versions) if last_id is None else last_id,
    )
    with_ids = numbered.rows.withColumn("version_id", col("version_id") + id_offset)
    return NumberedRows(with_ids, numbered.total), id_offset + numbered.total


def get_max_version_id(versions: DataFrame) -> int:
    return versions.agg(F.max("version_id")).first()[0] or 0


def drop_version_id(versions: DataFrame) -> DataFrame:
    return versions.select(VERSION_SCHEMA.names)


def _with_closing_dates(versions: DataFrame, changes: ChangeSet, how: str) -> DataFrame:
    return lookup_join(
        versions,
        changes.closings,
        changes.closings.drop("closed_on").columns,
        how,
        spread_by="version_id",
        lookup_size=changes.max_closings,
    )


def _first_mergeable_date() -> Column:
    """Aggregate a game's versions to the earliest date on which a snapshot is not late."""
    return greatest(date_add(F.max("valid_from"), 1), F.max("valid_to")).alias(
        "first_free_day"
    )
