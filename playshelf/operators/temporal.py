"""Point-in-time queries on the versioned table.

A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive). Overlaps left by faulty
merges are resolved by the latest `valid_from`, then the highest `version_id`.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    dense_rank,
    desc,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    last,
    lead,
    least,
    lit,
    max_by,
    sequence,
    size,
    struct,
    try_divide,
    when,
)

from playshelf.functions.changes import changed_columns, comparable_state
from playshelf.functions.columns import total
from playshelf.operators.relational import (
    get_latest_per_key,
    lookup_join,
    prefilter_by_keys,
    number_rows,
    union_by_name,
)

VERSION_ORDER = ("valid_from", "version_id")
PERIOD_COLUMNS = ("appid", "version_id", "valid_from", "valid_to")
LOOKUP_ATTRIBUTES = ("name", "price", "discount", "positive", "negative", "owners")


def version_window() -> WindowSpec:
    """Return a chronological window per game. Deduplicate by day first to bound partition size."""
    return Window.partitionBy("appid").orderBy("valid_from")


def deduplicate_daily_versions(versions: DataFrame) -> DataFrame:
    """Keep the last written version for each game and start date."""
    return get_latest_per_key(versions, ["appid", "valid_from"], ["version_id"])


def get_current_games(versions: DataFrame, *columns: str) -> DataFrame:
    """Return `appid` and `columns` from each game's latest active version.

    `columns` may include `n_active`, the game's number of active versions.
    """
    attributes = [name for name in columns if name not in ("version_id", "n_active")]
    active = versions.filter("is_active").select("appid", "version_id", *attributes)
    latest = get_latest_per_key(active, ["appid"], ["version_id"], n_active=count("*"))
    return latest.select("appid", *columns)


def is_valid_on(day: date) -> Column:
    return (col("valid_from") <= day) & (isnull("valid_to") | (col("valid_to") > day))


def get_versions_as_of(versions: DataFrame, day: date) -> DataFrame:
    """Return each game's version as of `day`."""
    return get_latest_per_key(
        versions.filter(is_valid_on(day)), ["appid"], VERSION_ORDER
    ).select(versions.columns)


def diff_snapshots(versions: DataFrame, old_day: date, new_day: date) -> DataFrame:
    """Find the games added, removed or changed between two days, using a single scan."""
    state = struct("version_id", comparable_state().alias("state"))

    def get_state_as_of(day: date) -> Column:
        return max_by(state, when(is_valid_on(day), struct(*VERSION_ORDER)))

    games = (
        versions.filter(is_valid_on(old_day) | is_valid_on(new_day))
        .groupBy("appid")
        .agg(
            get_state_as_of(old_day).alias("old"), get_state_as_of(new_day).alias("new")
        )
    )
    change = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    return games.select(
        "appid",
        change.alias("change"),
        changed_columns("old.state", "new.state").alias("changed_columns"),
        col("old.version_id").alias("old_version_id"),
        col("new.version_id").alias("new_version_id"),
    ).filter((col("change") != "changed") | (size("changed_columns") > 0))


def build_timeline(versions: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per game and period boundary `day`, with the `state` effective from that day.

    The state is null in a gap. A game's boundaries split its timeline into disjoint intervals
    (`slot`), and each period is exploded into the intervals it covers: one, unless it overlaps
    other periods. The cost therefore scales with the number of periods, not their duration.
    """
    start = col("valid_from")
    end = col("valid_to")
    clamped = versions.select(*PERIOD_COLUMNS, *attributes).withColumn(
        "valid_to", when(end < start, start).otherwise(end)
    )
    periods = get_latest_per_key(
        clamped, ["appid", "valid_from", "valid_to"], ["version_id"]
    )
    day_rank = dense_rank().over(
        Window.partitionBy("appid").orderBy(asc_nulls_last("day"))
    )
    slot_ranges = (
        periods.withColumn("day", explode(array(start, end)))
        .withColumn("slot", day_rank)
        .groupBy("appid", "version_id")
        .agg(
            first(struct(*VERSION_ORDER, "valid_to", *attributes)).alias("state"),
            F.min("slot").alias("opening"),
            F.max("slot").alias("closing"),
        )
    )
    slot = col("slot")
    start_slot = col("opening")
    end_slot = col("closing")
    day = when(slot == start_slot, col("state.valid_from")).when(
        slot == end_slot, col("state.valid_to")
    )
    return (
        slot_ranges.withColumn("slot", explode(sequence(start_slot, end_slot)))
        .groupBy("appid", "slot")
        .agg(
            F.max(day).alias("day"),
            F.max(when(slot < end_slot, col("state"))).alias("state"),
        )
        .filter(isnotnull("day"))
        .drop("slot")
    )


def join_state_as_of(
    lookup_keys: DataFrame, versions: DataFrame, *attributes: str
) -> DataFrame:
    """Add the `state` as of each (`appid`, `day`) and the game's timeline event count, `n_events`.

    `lookup_keys` must be distinct. They are unioned with the timeline and the state is
    forward-filled, which avoids joining each key to all versions of its game.
    """
    events = build_timeline(versions, *attributes).selectExpr(
        "appid", "day", "struct(state) AS event"
    )
    as_of_window = Window.partitionBy("appid").orderBy("day", isnull("event"))
    full_window = as_of_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state = last("event", ignorenulls=True).over(as_of_window)["state"]
    return (
        union_by_name(events, lookup_keys)
        .withColumns({"state": state, "n_events": count("event").over(full_window)})
        .filter(isnull("event"))
        .drop("event")
    )


def resolve_lookups(lookups: DataFrame, versions: DataFrame) -> DataFrame:
    """Resolve each (`appid`, `as_of`) lookup to the version that was valid on that day."""
    lookup_keys = lookups.select("appid", col("as_of").alias("day")).dropna().distinct()
    requested_versions = prefilter_by_keys(versions, lookups, "appid")
    states = join_state_as_of(lookup_keys, requested_versions, *LOOKUP_ATTRIBUTES)
    results = states.withColumnRenamed("day", "as_of")
    status = (
        when(isnull("n_events"), "invalid")
        .when(col("n_events") == 0, "unknown_game")
        .when(isnull("state"), "not_covered")
        .otherwise("found")
    )
    return lookup_join(
        lookups, results, ["appid", "as_of"], "left", spread_by="lookup_id"
    ).select(
        "lookup_id",
        "appid",
        "as_of",
        status.alias("status"),
        *[f"state.{name}" for name in ("version_id", *LOOKUP_ATTRIBUTES)],
    )


def compute_daily_totals(
    versions: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute daily game counts, mean price and concurrent players over an inclusive date range.

    States are pre-aggregated per (first, last) interval, and only those sums are exploded by day.
    """
    next_event_day = lead("day").over(Window.partitionBy("appid").orderBy("day"))
    intervals = build_timeline(versions, "price", "discount", "ccu").select(
        "state",
        greatest("day", lit(first_day)).alias("first"),
        least(date_sub(next_event_day, 1), lit(last_day)).alias("last"),
    )
    sums = (
        intervals.filter(isnotnull("state") & (col("first") <= col("last")))
        .groupBy("first", "last")
        .agg(
            count("*").alias("n_games"),
            count_if(col("state.discount") > 0).alias("n_on_sale"),
            count_if(col("state.price") == 0).alias("n_free"),
            count("state.price").alias("n_priced"),
            F.sum("state.price").alias("price"),
            F.sum("state.ccu").alias("ccu"),
        )
    )
    n_days = (last_day - first_day + timedelta(days=1)).days
    date_spine = versions.sparkSession.range(0, n_days, numPartitions=1).select(
        date_add(lit(first_day), col("id").cast("int")).alias("day")
    )
    return (
        union_by_name(
            sums.withColumn("day", explode(sequence("first", "last"))), date_spine
        )
        .groupBy("day")
        .agg(
            *[total(name).alias(name) for name in ("n_games", "n_on_sale", "n_free")],
            try_divide(F.sum("price"), F.sum("n_priced")).alias("avg_price"),
            total("ccu").alias("total_ccu"),
        )
    )


def get_most_requested_ids(lookups: DataFrame, top_k: int) -> list[int]:
    """Return the `top_k` appids with the most lookups."""
    counts = lookups.filter(isnotnull("appid")).groupBy("appid").count()
    return [
        row.appid
        for row in counts.orderBy(desc("count"), "appid").limit(top_k).collect()
    ]


def get_version_histories(versions: DataFrame, appids: list[int]) -> DataFrame:
    """Return all versions of a small set of games, with a 1-based `version_no` per game.

    The id filter is pushed down to the scan. A window would process each game in a single task, so
    rows are numbered globally and then adjusted by each game's offset.
    """
    requested_versions = versions.filter(col("appid").isin(appids))
    numbered = number_rows(
        requested_versions.orderBy("appid", *VERSION_ORDER), "pos"
    ).rows
    offsets = numbered.groupBy("appid").agg(F.min("pos").alias("first_pos"))
    return (
        numbered.join(broadcast(offsets), "appid")
        .withColumn("version_no", col("pos") - col("first_pos") + 1)
        .drop("pos", "first_pos")
    )
