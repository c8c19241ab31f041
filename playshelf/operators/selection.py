"""Select the catalog ids for a run and assign their processing order and batches."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    expr,
    isnotnull,
    least,
    lit,
    md5,
    min_by,
    try_divide,
    when,
    xxhash64,
)

from playshelf.functions.columns import row_count
from playshelf.functions.json_values import (
    JsonField,
    parse_object,
    build_variant_schema,
    with_decoded_keys,
)
from playshelf.operators.relational import (
    NumberedRows,
    lookup_join,
    number_rows,
    union_by_name,
)
from playshelf.operators.responses import get_valid_ids
from playshelf.sources.scratch import materialize

# Selection policy: the number of ids sampled from the head of the list, the margin on their success
# rate, the share of stored games that an incremental run refreshes, and the number of ids per batch.
HEAD_SAMPLE_SIZE = 100
SUCCESS_MARGIN = Fraction(3, 2)
REFRESH_SHARE = Fraction(1, 100)
BATCH_SIZE = 200

INITIAL = "initial"
INCREMENTAL = "incremental"


def batch_number(position_col: str, size: int = BATCH_SIZE) -> Column:
    """Return the 1-based batch number for a 1-based position."""
    return expr(f"({position_col} + {size - 1}) div {size}")


def get_head_sample(app_list: NumberedRows) -> DataFrame:
    """Return the first entries of the app list, which a run probes before selecting ids."""
    return app_list.rows.filter(col("pos") <= HEAD_SAMPLE_SIZE)


def compute_head_success_rate(app_list: NumberedRows, responses: DataFrame) -> Fraction:
    """Return the share of valid ids in the head sample, or 0 for an empty list."""
    head_ids = [row.appid for row in get_head_sample(app_list).collect()]
    # The sample is small, so use an IN filter that is pushed down to the responses scan.
    valid_df = get_valid_ids(responses.filter(col("appid").isin(head_ids)))
    valid_ids = {row.appid for row in valid_df.collect()}
    return Fraction(sum(appid in valid_ids for appid in head_ids), len(head_ids) or 1)


def select_validated_prefix(
    app_list: NumberedRows, success_rate: Fraction
) -> NumberedRows:
    """Return the prefix of the app list to fetch, sized by `success_rate * SUCCESS_MARGIN`."""
    prefix_size = min(
        app_list.total, int(app_list.total * success_rate * SUCCESS_MARGIN)
    )
    return NumberedRows(app_list.rows.filter(col("pos") <= prefix_size), prefix_size)


def get_candidate_ids(app_list: NumberedRows, responses: DataFrame) -> NumberedRows:
    """Return the ids that are eligible for selection in a run."""
    return select_validated_prefix(
        app_list, compute_head_success_rate(app_list, responses)
    )


def select_initial_ids(candidates: NumberedRows) -> NumberedRows:
    """Select all candidates, including duplicates, numbered by `seq` in list order."""
    queue = candidates.rows.withColumnRenamed("pos", "seq")
    selection = queue.withColumns({"reason": lit("new"), "batch": batch_number("seq")})
    return NumberedRows(selection, candidates.total)


def select_incremental_ids(
    candidates: NumberedRows, versions: DataFrame, priorities: DataFrame | None = None
) -> NumberedRows:
    """Select new ids in list order, then a sample of stored ids to refresh, numbered by `seq`.

    The sample is ordered by `priority` if the output of `compute_refresh_priorities` is given.
    Otherwise it is ordered by the MD5 of the id, so that it does not depend on row order.
    """
    stored = (
        versions.select("appid", lit(0).alias("priority"))
        if priorities is None
        else priorities
    )
    ids = materialize(
        union_by_name(candidates.rows, stored.select("appid", "priority"))
        .groupBy("appid")
        .agg(F.min("pos").alias("pos"), F.max("priority").alias("priority"))
        .withColumn("stored", isnotnull("priority"))
    )
    n_stored, n_new = ids.agg(count_if("stored"), count_if(~col("stored"))).first()
    tiebreaker = (
        md5(col("appid").cast("string")) if priorities is None else col("appid")
    )
    sort_keys = desc_nulls_first("priority"), when(col("stored"), tiebreaker), "pos"
    queue = number_rows(ids.filter(isnotnull("pos")).orderBy(*sort_keys), "seq")
    n_selected = min(queue.total, n_new + int(n_stored * REFRESH_SHARE))
    selection = queue.rows.filter(col("seq") <= n_selected).select(
        "seq",
        "appid",
        when(col("stored"), "refresh").otherwise("new").alias("reason"),
        batch_number("seq").alias("batch"),
    )
    return NumberedRows(selection, n_selected)


def compute_refresh_priorities(
    ages: DataFrame, lookups: DataFrame, requests: DataFrame
) -> DataFrame:
    """Compute each stored game's `priority` as `age_days * (1 + n_lookups + n_requests)`."""
    events = union_by_name(
        ages.select("appid", "age_days"),
        lookups.select("appid", "lookup_id"),
        requests.select("appid", "request_id"),
    )
    games = events.groupBy("appid").agg(
        F.max("age_days").alias("age_days"),
        count("lookup_id").alias("n_lookups"),
        count("request_id").alias("n_requests"),
    )
    priority = col("age_days") * (1 + col("n_lookups") + col("n_requests"))
    return games.filter(isnotnull("age_days")).withColumn("priority", priority)


def build_refresh_queue(priorities: DataFrame) -> DataFrame:
    """Rank games by refresh priority. `run_no` is the run that would refresh each in this order."""
    queue = number_rows(priorities.orderBy(desc("priority"), "appid"), "rank")
    run_size = max(1, int(queue.total * REFRESH_SHARE))
    return queue.rows.select(
        "rank", *priorities.columns, batch_number("rank", run_size).alias("run_no")
    )


def summarize_batch_outcomes(selection: DataFrame, responses: DataFrame) -> DataFrame:
    """Count valid ids per batch and flag batches before the first one with none as `written`."""
    valid_ids = get_valid_ids(responses, selection).withColumn("is_valid", lit(True))
    batches = materialize(
        lookup_join(selection, valid_ids, ["appid"], "left", spread_by="seq")
        .groupBy("batch")
        .agg(
            min_by("appid", "seq").alias("first_appid"),
            count("*").alias("n_ids"),
            count("is_valid").alias("n_valid"),
        )
    )
    first_empty = batches.filter("n_valid = 0").select(F.min("batch")).scalar()
    return batches.withColumn(
        "written", coalesce(col("batch") < first_empty, lit(True))
    )


def truncate_at_empty_batch(selection: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the rows of `selection` before its first batch without a valid payload."""
    written_batches = summarize_batch_outcomes(selection, responses).filter("written")
    return selection.filter(
        col("batch") <= written_batches.select(F.max("batch")).scalar()
    )


def estimate_valid_share(
    app_list: DataFrame, responses: DataFrame, sample_size: int
) -> DataFrame:
    """Estimate the share of valid ids from a deterministic uniform sample of the distinct ids."""
    ids = app_list.select("appid").distinct()
    sample = broadcast(ids.orderBy(xxhash64("appid"), "appid").limit(sample_size))
    counts = ids.agg(count("*").alias("n_ids")).withColumn(
        "sample_size", least("n_ids", lit(sample_size))
    )
    success_rate = try_divide(
        row_count(get_valid_ids(responses, sample)), "sample_size"
    )
    return counts.withColumn("success_rate", coalesce(success_rate, lit(0.0)))


def parse_run_options(configs: DataFrame) -> DataFrame:
    """Parse each run's JSON `conf` into `mode` and `max_apps`; bad configs get mode 'invalid'."""
    keys = ("is_initial_load", "max_apps")
    initial_load, max_apps = map(JsonField.of, keys)
    options = parse_object(coalesce("conf", lit("{}")), build_variant_schema(keys))
    is_valid = isnotnull("options") & (max_apps.is_falsy | (max_apps.integer > 0))
    mode = when(initial_load.is_falsy, INCREMENTAL).otherwise(INITIAL)
    return with_decoded_keys(
        configs.withColumn("options", options), "options", keys
    ).select(
        "run_id",
        "run_date",
        when(is_valid, mode).otherwise("invalid").alias("mode"),
        when(max_apps.integer > 0, max_apps.integer).alias("max_apps"),
    )


def plan_runs(
    options: DataFrame, initial: NumberedRows, incremental: NumberedRows
) -> DataFrame:
    """Add each run's planned id count, batch count and last id."""
    queue_size = when(col("mode") == INITIAL, initial.total).when(
        col("mode") == INCREMENTAL, incremental.total
    )
    runs = options.withColumn("n_ids", least(queue_size, "max_apps"))
    queues = initial.rows.withColumn("mode", lit(INITIAL)).unionByName(
        incremental.rows.withColumn("mode", lit(INCREMENTAL))
    )
    last_ids = queues.select(
        "mode", col("seq").alias("n_ids"), col("appid").alias("last_appid")
    )
    # Semi join against the small runs table first to avoid shuffling the large queues.
    last_ids = last_ids.join(runs, ["mode", "n_ids"], "semi")
    return runs.join(last_ids, ["mode", "n_ids"], "left").select(
        *options.columns,
        "n_ids",
        batch_number("n_ids").alias("n_batches"),
        "last_appid",
    )
