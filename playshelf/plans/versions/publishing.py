"""Update the stored versioned table, rewriting only the affected folders.

A rewrite stores closed and active rows separately. Merges never modify a closed row, so later
merges rewrite at most the current catalog, regardless of the size of its history.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playshelf.concurrency import run_concurrently
from playshelf.operators.merge import (
    ChangeSet,
    apply_changes,
    compute_daily_changes,
    build_daily_snapshots,
    find_rows_to_close,
)
from playshelf.operators.relational import KeySet
from playshelf.sources.inputs import input_path, read_input, read_stored_input
from playshelf.sources.table import Revision, Table, Transform
from playshelf.sources.warehouse import Warehouse


def get_or_create_versions_table(warehouse: Warehouse, data_dir: str) -> Table:
    """Return the versioned table, initializing it from the input's versions if it does not exist."""
    table = warehouse.versions()
    if table.exists:
        return table
    external_versions = read_stored_input(warehouse.spark, data_dir, "game_versions")
    if external_versions is not None:
        return table.create(external_versions)
    return table.adopt(input_path(data_dir, "game_versions"))


def read_live_versions(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Read the warehouse's versioned table, falling back to the input if it does not exist."""
    table = warehouse.versions()
    return (
        table.read()
        if table.exists
        else read_input(warehouse.spark, data_dir, "game_versions")
    )


def get_last_version_id(table: Table) -> int | None:
    """Return the last assigned `version_id`, or None if the table's last write was not a merge."""
    return table.revision.facts.get("last_id")


def merge_daily_snapshots(
    warehouse: Warehouse, table: Table, staged: DataFrame, load_date: date
) -> None:
    """Idempotently merge the staged snapshots for one load date."""
    snapshots = build_daily_snapshots(staged.filter(col("load_date") == load_date))
    changes = compute_daily_changes(snapshots, table.read(), get_last_version_id(table))
    draft = prepare_merge_revision(
        warehouse, table, changes, f"late_snapshots/{load_date}"
    )
    table.publish(draft.holding(f"merge_{load_date}"))


def is_day_merged(warehouse: Warehouse, load_date: date) -> bool:
    return warehouse.versions().revision.holds(f"merge_{load_date}")


def prepare_merge_revision(
    warehouse: Warehouse, table: Table, changes: ChangeSet, report_name: str
) -> Revision:
    """Save the merge report and write the closed and inserted rows as one unpublished revision."""

    def write_versions() -> Revision:
        return _prepare_rewrite(
            table,
            touched=lambda df: find_rows_to_close(df, changes),
            change=lambda df: apply_changes(df, changes),
        )

    def write_report() -> None:
        warehouse.save(f"reports/{report_name}", changes.report)

    draft, _ = run_concurrently(warehouse.spark, write_versions, write_report)
    return draft.noting(last_id=changes.last_id)


def replace_rows(
    table: Table, keys: KeySet, replacements: DataFrame, last_id: int
) -> None:
    """Replace all stored rows whose key is in `keys` with `replacements`."""
    draft = _prepare_rewrite(
        table,
        touched=keys.matching,
        change=lambda df: keys.others(df).unionByName(replacements),
    )
    table.publish(draft.noting(last_id=last_id))


def _prepare_rewrite(table: Table, touched: Transform, change: Transform) -> Revision:
    return table.draft_rewrite(touched, change, is_final=~col("is_active"))
