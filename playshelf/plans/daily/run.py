"""Orchestration of a daily run: create tables, select ids, extract, load, merge.

Every task is idempotent and its completion is recorded in the store, so a run interrupted at
any point can be resumed by starting it again.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from playshelf.concurrency import run_concurrently
from playshelf.operators import catalog, lines, merge, payloads, selection
from playshelf.operators.close_only_merge import compute_close_only_changes
from playshelf.operators.relational import NumberedRows, lookup_join, prefilter_by_keys
from playshelf.operators.responses import get_latest_responses
from playshelf.operators.selection import INCREMENTAL, INITIAL
from playshelf.plans.daily.feeds import Feed
from playshelf.plans.staging.loading import to_staging_rows, load_records, next_row_id
from playshelf.plans.versions.publishing import (
    prepare_merge_revision,
    get_last_version_id,
)
from playshelf.schemas import VERSION_SCHEMA
from playshelf.sources.folder import Folder
from playshelf.sources.scratch import materialize
from playshelf.sources.warehouse import Warehouse, add_line_ids

MAX_TASK_RETRIES = 3

log = logging.getLogger(__name__)


class RetriesExhausted(RuntimeError):
    """Raised when a task exceeds its retry limit. Investigate, then rerun under a new label."""


class DataQualityError(ValueError):
    """Raised when a strict run finds data that a non-strict run would quarantine or report."""


@dataclass(frozen=True)
class RunSpec:
    """Run configuration. A run is identified by its `run_id`; use a new `label` to force a rerun.

    A `legacy` run stops extracting at the first batch without a valid payload, and merges all
    of staging with the close-only merge. A `strict` run fails on a malformed payload, a late
    snapshot or a merge conflict, leaving the versioned table unchanged.
    """

    run_date: date
    mode: str = INCREMENTAL
    max_apps: int | None = None
    legacy: bool = False
    strict: bool = False
    label: str = "scheduled"

    def __post_init__(self):
        if self.mode not in (INITIAL, INCREMENTAL):
            raise ValueError(
                f"mode must be {INITIAL!r} or {INCREMENTAL!r}, not {self.mode!r}"
            )
        if self.max_apps is not None and self.max_apps < 0:
            raise ValueError("max_apps must not be negative")

    @property
    def run_id(self) -> str:
        parts = (
            self.run_date,
            self.label,
            self.mode,
            self.max_apps,
            self.legacy and "legacy",
        )
        return "_".join(str(part) for part in parts if part)


class IdSelection(NamedTuple):
    """The catalog ids (`listed`), how many passed validation, and the selected ids (`chosen`)."""

    listed: NumberedRows
    n_candidates: int
    chosen: DataFrame


def select_ids(
    spec: RunSpec, feed: Feed, versions: DataFrame, priorities: DataFrame | None = None
) -> IdSelection:
    """Select the ids for the run to process, and assign each a `seq` and `batch`."""
    listed_ids = catalog.extract_listed_ids(feed.pages())
    candidates = selection.get_candidate_ids(
        listed_ids, feed.responses(selection.get_head_sample(listed_ids))
    )
    log.info(
        "run %s: %d ids listed, %d kept",
        spec.run_id,
        listed_ids.total,
        candidates.total,
    )
    if spec.mode == INITIAL:
        selected_ids = selection.select_initial_ids(candidates).rows
    else:
        selected_ids = selection.select_incremental_ids(
            candidates, versions, priorities
        ).rows
    if spec.max_apps:
        selected_ids = selected_ids.filter(col("seq") <= spec.max_apps)
    if spec.legacy:
        selected_ids = selection.truncate_at_empty_batch(
            selected_ids, feed.responses(selected_ids)
        )
    return IdSelection(listed_ids, candidates.total, selected_ids)


def flatten_payloads(spec: RunSpec, feed: Feed, selected_ids: DataFrame) -> DataFrame:
    """Join each selected id to its latest response and flatten it, with the run date as load date.

    Ids without a response are dropped. The join reuses the shuffle that finds the latest
    responses, unless a heavily duplicated id skews the join key.
    """
    latest_responses = get_latest_responses(
        prefilter_by_keys(feed.responses(selected_ids), selected_ids, "appid")
    )
    joined = lookup_join(
        selected_ids, latest_responses, ["appid"], "inner", spread_by="seq"
    )
    return materialize(
        payloads.flatten(joined.withColumn("load_date", lit(spec.run_date)))
    )


def land_payloads(
    warehouse: Warehouse, spec: RunSpec, feed: Feed, selected_ids: DataFrame
) -> None:
    """Overwrite the run date's raw and cleaned files with the selected ids' latest responses."""
    run_date = spec.run_date
    flattened = flatten_payloads(spec, feed, selected_ids)
    rejects = payloads.deduplicate_responses(payloads.get_rejected_payloads(flattened))
    if spec.strict:
        _raise_on_bad_data(
            rejects.filter(col("verdict") == "valid").drop("body"), "malformed payloads"
        )
    clean_payloads = flattened.filter("is_clean")
    envelopes = clean_payloads.withColumn("line", lines.serialize_envelope())
    records = clean_payloads.withColumn("line", lines.serialize_record("batch"))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.save(f"rejected/run_payloads/{run_date}", rejects),
        lambda: warehouse.raw().replace_partitions(envelopes, [run_date]),
        lambda: warehouse.processed().replace_partitions(records, [run_date]),
    )


class DailyRun:
    """Executes or resumes the run defined by `spec` against a warehouse.

    `on_written` is called with a task's name after its output is written but before the task is
    marked complete. For the merge, that is before the new revision is published. If
    `refresh_needs` is given, an incremental run refreshes the highest-priority games.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        spec: RunSpec,
        feed: Feed,
        on_written: Callable[[str], None] = lambda task: None,
        refresh_needs: DataFrame | None = None,
    ):
        self._warehouse = warehouse
        self._spec = spec
        self._feed = feed
        self._on_written = on_written
        self._refresh_needs = refresh_needs
        self._selection_table = f"runs/{spec.run_id}/selection"
        self._journal = Folder(
            warehouse.spark, f"{warehouse.root}/runs/{spec.run_id}/journal"
        )

    def run(self, last_task: str = "merge") -> None:
        """Run the tasks in order through `last_task`, skipping those already completed."""
        tasks = {
            "create": self._create,
            "select": self._select,
            "extract": self._extract,
            "load": self._load,
            "merge": self._merge,
        }
        journal_entries = self._journal.names()
        for name, task in list(tasks.items())[: list(tasks).index(last_task) + 1]:
            if f"{name}.done" in journal_entries:
                continue
            failures = sum(
                entry.startswith(f"{name}.attempt") for entry in journal_entries
            )
            if failures > MAX_TASK_RETRIES:
                raise RetriesExhausted(
                    f"{self._spec.run_id}: {name} has failed {failures} times"
                )
            log.info(
                "run %s: task %s, attempt %d", self._spec.run_id, name, failures + 1
            )
            self._journal.create(f"{name}.attempt-{failures + 1}")
            task()
            self._journal.create(f"{name}.done")

    def _create(self) -> None:
        self._warehouse.staging().create()
        self._warehouse.versions().create()

    def _select(self) -> None:
        """Persist the id selection, because it depends on a table that the run later modifies."""
        versions = self._warehouse.versions().read()
        id_selection = select_ids(self._spec, self._feed, versions, self._refresh_needs)
        self._warehouse.save(self._selection_table, id_selection.chosen)

    def _extract(self) -> None:
        selected_ids = self._warehouse.find(self._selection_table).read()
        land_payloads(self._warehouse, self._spec, self._feed, selected_ids)
        self._on_written("extract")

    def _load(self) -> None:
        """Append to staging, recording the first row id so the merge can find this run's rows."""
        staging = self._warehouse.staging()
        run_id = self._spec.run_id
        if not staging.revision.holds(run_id):
            landed_lines = add_line_ids(
                self._of_run_date(self._warehouse.processed().read())
            )
            records = load_records(self._warehouse, landed_lines, run_id)
            first_row_id = next_row_id(staging)
            staging.append_once(
                to_staging_rows(records, staging, first_row_id), run_id, first_row_id
            )
        self._on_written("load")

    def _merge(self) -> None:
        table = self._warehouse.versions()
        run_id = self._spec.run_id
        if table.revision.holds(run_id):
            return
        staged = self._warehouse.staged_rows()
        last_version_id = get_last_version_id(table)
        if self._spec.legacy:
            changes = compute_close_only_changes(staged, table.read(), last_version_id)
            report_name = "merge_conflicts"
        else:
            first_row_id = self._warehouse.staging().revision.last_batches[run_id]
            run_rows = self._of_run_date(staged).filter(col("row_id") >= first_row_id)
            changes = merge.compute_daily_changes(
                merge.build_daily_snapshots(run_rows), table.read(), last_version_id
            )
            report_name = "late_snapshots"
        if self._spec.strict:
            _raise_on_bad_data(changes.report, report_name.replace("_", " "))
        draft_revision = prepare_merge_revision(
            self._warehouse, table, changes, f"{report_name}/{run_id}"
        )
        self._on_written("merge")
        table.publish(draft_revision.holding(run_id))

    def _of_run_date(self, df: DataFrame) -> DataFrame:
        return df.filter(col("load_date") == self._spec.run_date)


def with_staged_counts(warehouse: Warehouse) -> DataFrame:
    """Return the versions with each game's `staged_rows`, to detect lost or duplicate records."""
    staged_counts = (
        warehouse.staged_rows().groupBy("appid").agg(count("*").alias("staged_rows"))
    )
    versions = warehouse.versions().read()
    versions_with_counts = lookup_join(
        versions, staged_counts, ["appid"], "left", spread_by="version_id"
    )
    return versions_with_counts.select(*VERSION_SCHEMA.names, "staged_rows").fillna(
        0, "staged_rows"
    )


def _raise_on_bad_data(bad_records: DataFrame, description: str) -> None:
    if example := bad_records.first():
        raise DataQualityError(f"the run met {description}, such as {example.asDict()}")
