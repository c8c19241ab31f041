"""Derive each id's fetch outcome from the landed responses, accounting for retries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    isnull,
    max_by,
    row_number,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from playshelf.operators.payloads import with_verdict
from playshelf.operators.relational import (
    get_latest_per_key,
    lookup_join,
    prefilter_by_keys,
)
from playshelf.sources.http import MAX_REQUEST_RETRIES, RETRYABLE_STATUSES
from playshelf.sources.scratch import materialize

ARRIVAL_ORDER = ("fetched_at", "response_id")


def is_retryable() -> Column:
    """Return whether a response is a timeout or a transient failure."""
    return isnull("http_status") | col("http_status").isin(*RETRYABLE_STATUSES)


def get_latest_responses(
    responses: DataFrame, ids: DataFrame | None = None
) -> DataFrame:
    """Return the latest response per appid, restricted to `ids` if given.

    The prefilter avoids shuffling the bodies of most other ids. Aggregating before the exact join
    prevents a frequently requested id from skewing it.
    """
    if ids is None:
        return get_latest_per_key(responses, ["appid"], ARRIVAL_ORDER)
    latest = get_latest_responses(prefilter_by_keys(responses, ids, "appid"))
    return latest.join(ids.select("appid").distinct(), "appid", "semi")


def get_valid_ids(responses: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Return the distinct appids, among `ids` if given, whose latest payload is valid."""
    classified = with_verdict(get_latest_responses(responses, ids))
    return classified.filter(col("verdict") == "valid").select("appid")


def summarize_fetch_outcomes(responses: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the latest response id, its verdict and the response count per appid in `ids`."""
    ids = materialize(ids.select("appid").distinct())
    prefiltered = prefilter_by_keys(responses, ids, "appid")
    latest = with_verdict(get_latest_responses(prefiltered).join(ids, "appid", "semi"))
    # This second scan reads only the two id columns.
    counts = prefiltered.groupBy("appid").agg(
        count_distinct("response_id").alias("n_responses")
    )
    return (
        ids.join(latest.select("appid", "response_id", "verdict"), "appid", "left")
        .join(counts, "appid", "left")
        .fillna({"verdict": "no_response", "n_responses": 0})
    )


def find_pending_retries(responses: DataFrame) -> DataFrame:
    """Find the ids whose response history ends in one or more consecutive retryable failures."""
    retryable = is_retryable()
    arrival = struct(*ARRIVAL_ORDER)
    attempts = responses.select("appid", "http_status", *ARRIVAL_ORDER)
    latest_terminal = (
        attempts.filter(~retryable)
        .groupBy("appid")
        .agg(F.max(arrival).alias("answered"))
    )
    failures = attempts.filter(retryable).distinct()
    return (
        lookup_join(
            failures, latest_terminal, ["appid"], "left", spread_by="response_id"
        )
        .filter(isnull("answered") | (arrival > col("answered")))
        .groupBy("appid")
        .agg(
            count("*").alias("failures"),
            F.min("fetched_at").alias("failing_since"),
            max_by("http_status", arrival).alias("last_status"),
        )
        .withColumn("exhausted", col("failures") > MAX_REQUEST_RETRIES)
    )


def detect_outages(
    responses: DataFrame, slot_seconds: int, min_failure_rate: float
) -> DataFrame:
    """Find runs of consecutive time slots with a failure rate of at least `min_failure_rate`.

    `n_apps` counts the ids with a retryable failure during the outage, and `n_apps_pending` those
    among them whose latest response is still a retryable failure.
    """
    slot = floor(unix_seconds("fetched_at") / slot_seconds).alias("slot")
    attempts = responses.select(
        "response_id", "appid", slot, is_retryable().alias("failed")
    )
    # Gaps and islands: slot minus row number is constant across consecutive slots.
    # An unpartitioned window is safe here: there is only one row per outage slot.
    outage_id = col("slot") - row_number().over(Window.orderBy("slot"))
    outage_slots = materialize(
        attempts.distinct()
        .groupBy("slot")
        .agg(count("*").alias("n_responses"), count_if("failed").alias("n_failures"))
        .filter(col("n_failures") >= min_failure_rate * col("n_responses"))
        .withColumn("outage", outage_id)
    )
    failures = attempts.filter("failed")
    n_slots = outage_slots.count()
    affected_app_counts = (
        lookup_join(
            failures,
            outage_slots,
            ["slot"],
            "inner",
            spread_by="appid",
            lookup_size=n_slots,
        )
        .select("outage", "appid")
        .distinct()
        .join(find_pending_retries(responses), "appid", "left")
        .groupBy("outage")
        .agg(count("*").alias("n_apps"), count("failures").alias("n_apps_pending"))
    )
    periods = outage_slots.groupBy("outage").agg(
        timestamp_seconds(F.min("slot") * slot_seconds).alias("started_at"),
        timestamp_seconds((F.max("slot") + 1) * slot_seconds).alias("ended_at"),
        F.sum("n_responses").alias("n_responses"),
        F.sum("n_failures").alias("n_failures"),
    )
    return periods.join(affected_app_counts, "outage").drop("outage")
