"""Jobs for each daily run mode, plus standalone fetch and extract jobs."""

import re
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline
from pyspark.sql.types import StructField, StructType

from playshelf.operators.catalog import compute_record_ages, extract_valid_ids
from playshelf.operators.merge import drop_version_id
from playshelf.operators.relational import lookup_join
from playshelf.operators.responses import summarize_fetch_outcomes
from playshelf.operators.selection import INCREMENTAL, INITIAL, parse_run_options
from playshelf.plans.catalog.demand import compute_demand_priorities
from playshelf.plans.daily import preview
from playshelf.plans.daily.feeds import Feed, LandedFeed, LiveFeed
from playshelf.plans.daily.run import (
    DailyRun,
    RunSpec,
    land_payloads,
    select_ids,
    with_staged_counts,
)
from playshelf.plans.dates import RUN_DATE
from playshelf.plans.staging.loading import import_staged
from playshelf.plans.versions.publishing import get_or_create_versions_table
from playshelf.schemas import BIGINT, RECORD_SCHEMA, VERSION_SCHEMA
from playshelf.sources.inputs import read_input
from playshelf.sources.warehouse import Warehouse
from playshelf.sources.web import WebService

BATCHED_RECORD_SCHEMA = StructType([StructField("batch", BIGINT), *RECORD_SCHEMA])


class SimulatedFailure(Exception):
    """Raised deliberately to interrupt a run when testing failure recovery."""


def daily_run_live(
    spark: SparkSession,
    service: WebService,
    store: str,
    run_date: date,
    mode: str = INCREMENTAL,
    max_apps: int | None = None,
    strict: bool = False,
    label: str = RunSpec.label,
) -> DataFrame:
    """Run the daily job against the web services, fetching only the selected ids."""
    warehouse = Warehouse(spark, store)
    spec = RunSpec(run_date, mode, max_apps, strict=strict, label=label)
    return _execute_run(warehouse, spec, LiveFeed(warehouse, run_date, service))


def fetch_catalog_details(
    spark: SparkSession,
    service: WebService,
    run_date: date = RUN_DATE,
    store: str | None = None,
) -> DataFrame:
    """Fetch and land the catalog and every listed id's details; return each id's fetch outcome."""
    feed = LiveFeed(Warehouse(spark, store), run_date, service)
    ids = extract_valid_ids(feed.pages())
    return summarize_fetch_outcomes(feed.responses(ids), ids)


def extract_and_land(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    mode: str = INITIAL,
    max_apps: int | None = None,
    store: str | None = None,
) -> DataFrame:
    """Land a run's raw and cleaned JSON lines, then read back and return the cleaned records."""
    warehouse = Warehouse(spark, store)
    spec = RunSpec(run_date, mode, max_apps)
    feed = LandedFeed(spark, data_dir)
    versions = (
        get_or_create_versions_table(warehouse, data_dir)
        if mode == INCREMENTAL
        else warehouse.versions()
    )
    land_payloads(warehouse, spec, feed, select_ids(spec, feed, versions.read()).chosen)
    landed_lines = warehouse.processed().read().filter(col("load_date") == run_date)
    return landed_lines.select(inline(array(from_json("line", BATCHED_RECORD_SCHEMA))))


def daily_run_initial(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    mode: str = INITIAL,
    max_apps: int | None = None,
    strict: bool = False,
    label: str = RunSpec.label,
    store: str | None = None,
) -> DataFrame:
    """Run the daily job over the full validated catalog, and return the new versioned table."""
    spec = RunSpec(run_date, mode, max_apps, strict=strict, label=label)
    return _execute_run(Warehouse(spark, store), spec, LandedFeed(spark, data_dir))


def daily_run_incremental(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    mode: str = INCREMENTAL,
    max_apps: int | None = None,
    strict: bool = False,
    label: str = RunSpec.label,
    store: str | None = None,
) -> DataFrame:
    """Run the daily job on new ids and a refresh sample, and return the merged versioned table."""
    spec = RunSpec(run_date, mode, max_apps, strict=strict, label=label)
    return _execute_run(
        _init_warehouse_with_history(spark, data_dir, store),
        spec,
        LandedFeed(spark, data_dir),
    )


def daily_run_prioritized(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    max_apps: int | None = None,
    store: str | None = None,
) -> DataFrame:
    """Run the daily job on new ids and on stored games prioritized by staleness and demand.

    Returns the merged table with each game's `last_seen` date, whether or not the game changed.
    """
    warehouse = _init_warehouse_with_history(spark, data_dir, store)
    import_staged(warehouse.staging(), data_dir)
    existing_versions = warehouse.versions().read()
    priorities = compute_demand_priorities(
        existing_versions, warehouse.staged_rows(), data_dir, run_date
    )
    spec = RunSpec(run_date, INCREMENTAL, max_apps, label="prioritized")
    DailyRun(
        warehouse, spec, LandedFeed(spark, data_dir), refresh_needs=priorities
    ).run()
    versions = warehouse.versions().read()
    record_ages = compute_record_ages(versions, warehouse.staged_rows(), run_date)
    versions_with_ages = lookup_join(
        versions, record_ages, ["appid"], "inner", spread_by="version_id"
    )
    return versions_with_ages.select(*VERSION_SCHEMA.names, "last_seen")


def daily_run_legacy(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    mode: str = INCREMENTAL,
    max_apps: int | None = None,
    strict: bool = False,
    label: str = RunSpec.label,
    store: str | None = None,
) -> DataFrame:
    """Run the daily job in legacy mode: early stop, unbounded staging and a close-only merge."""
    warehouse = _init_warehouse_with_history(spark, data_dir, store)
    import_staged(warehouse.staging(), data_dir)
    spec = RunSpec(run_date, mode, max_apps, legacy=True, strict=strict, label=label)
    return _execute_run(warehouse, spec, LandedFeed(spark, data_dir))


def daily_run_requested(
    spark: SparkSession, data_dir: str, run_id: str, store: str | None = None
) -> DataFrame:
    """Execute a requested run using the date, mode and app limit from its configuration."""
    configs = read_input(spark, data_dir, "run_configs")
    options = parse_run_options(configs.filter(col("run_id") == run_id)).first()
    if options is None:
        raise LookupError(f"no run {run_id!r} has been requested")
    # Sanitize the label because it is used in directory names.
    spec = RunSpec(
        options.run_date,
        options.mode,
        options.max_apps,
        label=re.sub(r"\W", "-", run_id),
    )
    return _execute_run(
        _init_warehouse_with_history(spark, data_dir, store),
        spec,
        LandedFeed(spark, data_dir),
    )


def daily_run_preview(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    mode: str = INCREMENTAL,
    max_apps: int | None = None,
) -> DataFrame:
    """Preview a run's outcome for every listed id, without modifying any table.

    Useful for diagnosing why a game is missing or stale. The outcome is 'cut_off' (excluded by the
    validation sample), 'not_selected', 'no_response', the verdict of an invalid payload,
    'malformed', or a merge effect: 'late', 'inserted', 'reopened', 'changed' or 'unchanged'.
    """
    spec = RunSpec(run_date, mode, max_apps)
    feed = LandedFeed(spark, data_dir)
    return preview.preview_outcomes(
        spec, feed, read_input(spark, data_dir, "game_versions")
    )


def daily_run_restart(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    store: str | None = None,
) -> DataFrame:
    """Test recovery by failing and restarting an incremental run in extract, load and merge.

    The completed run is then started again to check idempotency. `staged_rows` counts each game's
    rows in staging, which shows that no record was lost or duplicated.
    """
    warehouse = _init_warehouse_with_history(spark, data_dir, store)
    tasks_to_fail = {"extract", "load", "merge"}

    def fail_once(task: str) -> None:
        if task in tasks_to_fail:
            tasks_to_fail.remove(task)
            raise SimulatedFailure(task)

    def start_run() -> None:
        DailyRun(
            warehouse, RunSpec(run_date), LandedFeed(spark, data_dir), fail_once
        ).run()

    for _ in range(len(tasks_to_fail)):
        with suppress(SimulatedFailure):
            start_run()
    start_run()
    start_run()
    return with_staged_counts(warehouse)


def _init_warehouse_with_history(
    spark: SparkSession, data_dir: str, store: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, store)
    get_or_create_versions_table(warehouse, data_dir)
    return warehouse


def _execute_run(warehouse: Warehouse, spec: RunSpec, feed: Feed) -> DataFrame:
    DailyRun(warehouse, spec, feed).run()
    return drop_version_id(warehouse.versions().read())
