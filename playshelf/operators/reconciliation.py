"""Reconcile the landed records, staging and the versioned table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, isnull, when

from playshelf.functions.changes import comparable_state, has_changed, state_digest
from playshelf.operators.relational import get_latest_per_key
from playshelf.operators.temporal import join_state_as_of

GAME_DAY_KEYS = ["appid", "load_date"]


def reconcile_stores(
    landed: DataFrame, staged: DataFrame, versions: DataFrame
) -> DataFrame:
    """Report the latest record's status for each game and load date in `landed` or `staged`.

    `load_status` is an exact comparison of the latest landed record with the staged snapshot.
    `merge_status` compares the snapshot with that day's version, using the merge's change
    detection. Both inputs are pre-aggregated to one row per game and day before the shuffle.
    """
    landed_digests = landed.select(
        *GAME_DAY_KEYS, "line_id", state_digest().alias("landed")
    )
    latest_landed = get_latest_per_key(
        landed_digests, GAME_DAY_KEYS, ["line_id"], n_landed=count("*")
    )
    state_cols = state_digest().alias("staged"), comparable_state().alias("snapshot")
    snapshots = get_latest_per_key(
        staged.select(*GAME_DAY_KEYS, "row_id", *state_cols), GAME_DAY_KEYS, ["row_id"]
    )
    counts = staged.groupBy(GAME_DAY_KEYS).agg(
        count_distinct("row_id").alias("n_staged")
    )
    game_days = snapshots.join(counts, GAME_DAY_KEYS).join(
        latest_landed, GAME_DAY_KEYS, "full"
    )

    version_states = versions.withColumn("attributes", comparable_state())
    joined = join_state_as_of(
        game_days.withColumn("day", col("load_date")), version_states, "attributes"
    )
    when_not_staged = when(isnull("row_id"), "not_staged")
    load_status = (
        when_not_staged.when(isnull("landed"), "not_landed")
        .when(col("landed") == col("staged"), "equal")
        .otherwise("differs")
    )
    merge_status = (
        when_not_staged.when(isnull("state"), "not_covered")
        .when(has_changed("state.attributes", "snapshot"), "differs")
        .otherwise("equal")
    )
    return joined.select(
        *GAME_DAY_KEYS,
        "n_landed",
        "n_staged",
        load_status.alias("load_status"),
        "state.version_id",
        merge_status.alias("merge_status"),
    ).fillna(0, ["n_landed", "n_staged"])
