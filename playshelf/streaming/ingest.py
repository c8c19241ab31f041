"""Streaming jobs that load lines into staging and merge staged rows into the versions table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from playshelf.operators import lines, merge
from playshelf.operators.relational import KeySet, ensure_parallelism
from playshelf.operators.selection import INITIAL
from playshelf.plans.daily.feeds import LandedFeed
from playshelf.plans.daily.run import DailyRun, RunSpec, with_staged_counts
from playshelf.plans.dates import RUN_DATE
from playshelf.plans.staging.loading import to_staging_rows, import_staged, settle
from playshelf.plans.versions import publishing
from playshelf.schemas import BIGINT, RECORD_WITH_ID_SCHEMA, RECORD_SCHEMA
from playshelf.sources.inputs import stream_input
from playshelf.sources.scratch import materialize
from playshelf.sources.table import Table
from playshelf.sources.warehouse import Warehouse
from playshelf.streaming.batches import process_available_batches

INGEST_STREAM = "staging_ingest"
MERGE_STREAM = "scd_merge"
DAILY_RUN_STREAM = "daily_run"


def stream_staging_ingest(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Append new cleaned lines to staging exactly once, and return the staged rows."""
    warehouse = Warehouse(spark, store)
    process_available_batches(
        warehouse,
        INGEST_STREAM,
        stream_input(spark, data_dir, "landed_lines"),
        ingest_batch,
    )
    return (
        _staging_with_line_id(warehouse).read().select("line_id", *RECORD_SCHEMA.names)
    )


def ingest_batch(warehouse: Warehouse, batch: DataFrame, number: int) -> None:
    _append_to_staging(warehouse, batch, INGEST_STREAM, number)


def stream_daily_run(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Extract a run to the landing folder, then stream it into the staging and versions tables.

    Extraction runs only once, so a restart processes only newly landed data.
    """
    warehouse = Warehouse(spark, store)
    publishing.get_or_create_versions_table(warehouse, data_dir)
    import_staged(warehouse.staging(), data_dir)
    spec = RunSpec(run_date, INITIAL, label="streamed")
    DailyRun(warehouse, spec, LandedFeed(spark, data_dir)).run(last_task="extract")
    process_available_batches(
        warehouse,
        DAILY_RUN_STREAM,
        stream_input(spark, warehouse.root, "landed_lines"),
        stage_and_merge,
    )
    return with_staged_counts(warehouse)


def stage_and_merge(warehouse: Warehouse, batch: DataFrame, number: int) -> None:
    """Append a batch to staging and merge it into the versions table.

    Each table commits the batch id with its data, so a retry skips completed writes.
    """
    records_df = _append_to_staging(warehouse, batch, DAILY_RUN_STREAM, number)
    table = warehouse.versions()
    if table.revision.holds(DAILY_RUN_STREAM, number):
        return
    snapshots_df = merge.build_daily_snapshots(
        records_df.selectExpr("line_id AS row_id", *RECORD_SCHEMA.names)
    )
    changes = merge.compute_backlog_changes(
        snapshots_df, table.read(), publishing.get_last_version_id(table)
    )
    draft = publishing.prepare_merge_revision(
        warehouse, table, changes, f"late_snapshots/{DAILY_RUN_STREAM}_{number}"
    )
    table.publish(draft.holding(DAILY_RUN_STREAM, number))


def stream_scd_merge(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Incrementally merge staged rows into the versions table, handling out-of-order data."""
    warehouse = Warehouse(spark, store)
    publishing.get_or_create_versions_table(warehouse, data_dir)
    process_available_batches(
        warehouse,
        MERGE_STREAM,
        stream_input(spark, data_dir, "staged_games"),
        merge_batch,
    )
    return merge.drop_version_id(warehouse.versions().read())


def merge_batch(warehouse: Warehouse, batch: DataFrame, number: int) -> None:
    """Replay all known snapshots of the batch's games onto the table as of the stream's start.

    A new row may predate or replace rows that are already merged. Replaying makes the merge
    idempotent and independent of arrival order. From its first batch on, the stream must be the
    table's only writer. Both the snapshots and the table are clustered by game, and the batch's
    games are read from each once.
    """
    state_table = warehouse.table(
        f"state/{MERGE_STREAM}", RECORD_WITH_ID_SCHEMA, cluster_by="appid"
    )
    incoming_df = materialize(merge.build_daily_snapshots(batch))
    state_table.append_once(incoming_df, MERGE_STREAM, number)
    table = warehouse.versions()
    game_keys = KeySet(incoming_df, "appid")
    snapshots_df = materialize(
        merge.build_daily_snapshots(game_keys.matching(state_table.read()))
    )
    baseline_df = materialize(game_keys.matching(table.bookmarked(MERGE_STREAM).read()))
    last_id = publishing.get_last_version_id(table) or merge.get_max_version_id(
        table.read()
    )
    changes = merge.compute_backlog_changes(snapshots_df, baseline_df, last_id)
    # Versions closed before the stream started cannot change, so their files are not rewritten.
    replayed_df = merge.apply_changes(baseline_df.filter("is_active"), changes)
    outdated_df = game_keys.matching(table.read()).join(
        baseline_df.filter("not is_active"), "version_id", "anti"
    )
    publishing.replace_rows(
        table, KeySet(outdated_df, "version_id"), replayed_df, changes.last_id
    )


def _append_to_staging(
    warehouse: Warehouse, batch: DataFrame, writer_id: str, number: int
) -> DataFrame:
    """Append a batch's cleaned lines to staging with new row ids, and return the valid records."""
    parsed_df = settle(
        lines.parse_records(ensure_parallelism(lines.filter_cleaned_files(batch)))
    )
    rejected_df = lines.filter_rejected(parsed_df)
    records_df = lines.filter_accepted(parsed_df)
    warehouse.table(f"rejected/lines/{writer_id}", rejected_df.schema).append_once(
        rejected_df, writer_id, number
    )
    staging = _staging_with_line_id(warehouse)
    staging.append_once(to_staging_rows(records_df, staging), writer_id, number)
    return records_df


def _staging_with_line_id(warehouse: Warehouse) -> Table:
    """Return staging with `line_id` after `row_id`. It is null in rows that predate the column."""
    staging = warehouse.staging()
    if "line_id" in staging.schema.names:
        return staging
    row_id_field, *other_fields = staging.schema
    return staging.with_schema(
        StructType([row_id_field, StructField("line_id", BIGINT), *other_fields])
    )
