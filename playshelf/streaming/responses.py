"""Streaming jobs over details API responses: latest valid records and API health metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    pmod,
    timestamp_seconds,
    unix_seconds,
)

from playshelf.operators import payloads
from playshelf.operators.relational import get_latest_per_key, ensure_parallelism
from playshelf.operators.responses import ARRIVAL_ORDER
from playshelf.schemas import (
    ATTRIBUTE_TYPES,
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    TIMESTAMP,
    build_schema,
)
from playshelf.sources.inputs import stream_input
from playshelf.sources.scratch import materialize
from playshelf.sources.table import Table, partition_values
from playshelf.sources.warehouse import Warehouse
from playshelf.streaming.batches import process_available_batches

CLEAN_RESPONSES_STREAM = "clean_responses"
API_HEALTH_NAME = "api_health"

# Batches append their latest records, and are compacted to one row per game after this many.
BATCHES_PER_COMPACTION = 64
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

LATEST_RECORD_SCHEMA = build_schema(
    response_id=BIGINT,
    appid=BIGINT,
    **ATTRIBUTE_TYPES,
    load_date=DATE,
    fetched_at=TIMESTAMP,
)
OUTCOME_SCHEMA = build_schema(
    response_id=BIGINT,
    hour_start=TIMESTAMP,
    http_status=INT,
    is_valid=BOOLEAN,
    day=DATE,
)
HOURLY_HEALTH_SCHEMA = build_schema(
    hour_start=TIMESTAMP,
    n_responses=BIGINT,
    n_rate_limited=BIGINT,
    n_server_errors=BIGINT,
    n_timeouts=BIGINT,
    n_valid=BIGINT,
    success_rate=DOUBLE,
    day=DATE,
)


def stream_clean_responses(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Flatten incoming responses and keep the latest valid record for each game."""
    warehouse = Warehouse(spark, store)
    process_available_batches(
        warehouse,
        CLEAN_RESPONSES_STREAM,
        stream_input(spark, data_dir, "detail_responses"),
        upsert_records,
    )
    return read_latest_records(warehouse)


def read_latest_records(warehouse: Warehouse) -> DataFrame:
    """Read the deduplicated output of `stream_clean_responses`, including uncompacted batches."""
    return _deduplicate_records(_latest_records_table(warehouse).read())


def upsert_records(warehouse: Warehouse, batch: DataFrame, number: int) -> None:
    """Append the batch's latest valid record per game, and compact the table periodically.

    Between compactions, the write cost is independent of the table's size.
    """
    validated_df = materialize(
        payloads.keep_rejected_bodies_only(payloads.flatten(ensure_parallelism(batch)))
    )
    rejected_df = payloads.deduplicate_responses(
        payloads.get_rejected_payloads(validated_df)
    )
    warehouse.table(
        f"rejected/{CLEAN_RESPONSES_STREAM}", rejected_df.schema
    ).append_once(rejected_df, CLEAN_RESPONSES_STREAM, number)

    table = _latest_records_table(warehouse)
    table.append_once(
        _deduplicate_records(
            validated_df.filter("is_clean").select(LATEST_RECORD_SCHEMA.names)
        ),
        CLEAN_RESPONSES_STREAM,
        number,
    )
    if len(table.revision.folders) > BATCHES_PER_COMPACTION:
        table.overwrite(materialize(_deduplicate_records(table.read())))


def stream_api_health(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count details API requests, failures and valid payloads per UTC hour."""
    warehouse = Warehouse(spark, store)
    process_available_batches(
        warehouse,
        API_HEALTH_NAME,
        stream_input(spark, data_dir, "detail_responses"),
        update_health,
    )
    return _hourly_health_table(warehouse).read().drop("day")


def update_health(warehouse: Warehouse, batch: DataFrame, number: int) -> None:
    """Append the batch's outcomes and recompute hourly metrics for the affected days.

    Duplicates of a response fall in the same day partition, so they can be deduplicated without
    tracking every id in an unbounded state store.
    """
    epoch_seconds = unix_seconds("fetched_at")
    outcomes_df = materialize(
        payloads.with_verdict(ensure_parallelism(batch)).select(
            "response_id",
            timestamp_seconds(
                epoch_seconds - pmod(epoch_seconds, SECONDS_PER_HOUR)
            ).alias("hour_start"),
            "http_status",
            (col("verdict") == "valid").alias("is_valid"),
            date_from_unix_date(
                floor(epoch_seconds / SECONDS_PER_DAY).cast("int")
            ).alias("day"),
        )
    )
    state_table = warehouse.table(
        f"state/{API_HEALTH_NAME}", OUTCOME_SCHEMA, partition_by="day"
    )
    state_table.append_once(
        outcomes_df.hint("rebalance", "day"), API_HEALTH_NAME, number
    )
    affected_df = state_table.read().filter(
        col("day").isin(partition_values(outcomes_df, "day"))
    )
    status = col("http_status")
    hourly_metrics_df = (
        affected_df.distinct()
        .groupBy("day", "hour_start")
        .agg(
            count("*").alias("n_responses"),
            count_if(status == 429).alias("n_rate_limited"),
            count_if(status.between(500, 599)).alias("n_server_errors"),
            count_if(status.isNull()).alias("n_timeouts"),
            count_if("is_valid").alias("n_valid"),
        )
        .withColumn("success_rate", col("n_valid") / col("n_responses"))
    )
    _hourly_health_table(warehouse).replace_partitions(hourly_metrics_df)


def _deduplicate_records(df: DataFrame) -> DataFrame:
    return get_latest_per_key(df, ["appid"], ARRIVAL_ORDER).select(
        LATEST_RECORD_SCHEMA.names
    )


def _latest_records_table(warehouse: Warehouse) -> Table:
    return warehouse.table("newest_records", LATEST_RECORD_SCHEMA, cluster_by="appid")


def _hourly_health_table(warehouse: Warehouse) -> Table:
    return warehouse.table(API_HEALTH_NAME, HOURLY_HEALTH_SCHEMA, partition_by="day")
