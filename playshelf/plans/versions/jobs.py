"""Jobs that create, merge into and maintain the versioned (SCD Type 2) table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    size,
    struct,
)

from playshelf.concurrency import run_concurrently
from playshelf.operators import close_only_merge, maintenance, merge
from playshelf.operators.lines import (
    filter_accepted,
    filter_cleaned_files,
    parse_records,
)
from playshelf.operators.reconciliation import reconcile_stores
from playshelf.operators.relational import KeySet, ensure_parallelism
from playshelf.plans.dates import LOAD_DATE, MERGE_DATE
from playshelf.plans.staging.loading import to_staging_rows, import_staged, load_records
from playshelf.plans.versions.publishing import (
    prepare_merge_revision,
    get_last_version_id,
    read_live_versions,
    merge_daily_snapshots,
    replace_rows,
    get_or_create_versions_table,
)
from playshelf.schemas import ATTRIBUTE_TYPES
from playshelf.sources.inputs import read_input
from playshelf.sources.scratch import materialize
from playshelf.sources.table import Table, Transform
from playshelf.sources.warehouse import Warehouse


def create_tables(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Create and populate the staging and versioned tables if missing, and describe their columns."""
    warehouse = Warehouse(spark, store)

    def create_missing_tables() -> list[Table]:
        versions = read_input(spark, data_dir, "game_versions")
        return run_concurrently(
            spark,
            lambda: import_staged(warehouse.staging(numbered=False), data_dir),
            lambda: warehouse.versions(numbered=False).create(versions),
        )

    create_missing_tables()
    staging, versions = create_missing_tables()
    layout_roles = {
        versions.revision.partition_by: "partition",
        versions.revision.cluster_by: "cluster",
    }
    return _describe_table("staging", staging, {}).union(
        _describe_table("versions", versions, layout_roles)
    )


def versions_partitioned_write(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write versions partitioned by `valid_from` and clustered by `appid`; summarize each partition."""
    table = Warehouse(spark, store).versions()
    table.overwrite(
        table.read() if table.exists else read_input(spark, data_dir, "game_versions")
    )
    return (
        table.read()
        .groupBy("valid_from")
        .agg(
            count("*").alias("n_rows"),
            count_if("is_active").alias("n_active"),
            count_distinct("appid").alias("n_apps"),
            F.min("appid").alias("min_appid"),
            F.max("appid").alias("max_appid"),
            F.sum(size("tags")).alias("n_tags"),
        )
    )


def scd_merge_day(
    spark: SparkSession,
    data_dir: str,
    run_date: date = MERGE_DATE,
    store: str | None = None,
) -> DataFrame:
    """Merge one staged day: close superseded versions and insert versions for changed and new games."""
    staged = read_input(spark, data_dir, "staged_games")
    return _merge_day(Warehouse(spark, store), data_dir, staged, run_date)


def load_and_merge(
    spark: SparkSession,
    data_dir: str,
    run_date: date = LOAD_DATE,
    store: str | None = None,
) -> DataFrame:
    """Append one run date's cleaned files to staging, then merge that day."""
    warehouse = Warehouse(spark, store)
    staging = warehouse.staging()
    landed = filter_cleaned_files(read_input(spark, data_dir, "landed_lines"), run_date)
    staging.append(
        to_staging_rows(load_records(warehouse, landed, str(run_date)), staging)
    )
    return _merge_day(warehouse, data_dir, warehouse.staged_rows(), run_date)


def scd_merge_backlog(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Backfill missed runs, with the same result as merging every staged day in date order."""
    warehouse = Warehouse(spark, store)
    table = get_or_create_versions_table(warehouse, data_dir)
    snapshots = merge.build_daily_snapshots(read_input(spark, data_dir, "staged_games"))
    changes = merge.compute_backlog_changes(
        snapshots, table.read(), get_last_version_id(table)
    )
    return _publish(warehouse, table, changes, "late_snapshots/backlog")


def scd_merge_close_only(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Run the legacy merge on all of staging: close changed rows and insert only new games."""
    warehouse = Warehouse(spark, store)
    table = get_or_create_versions_table(warehouse, data_dir)
    staged = read_input(spark, data_dir, "staged_games")
    changes = close_only_merge.compute_close_only_changes(
        staged, table.read(), get_last_version_id(table)
    )
    return _publish(warehouse, table, changes, "merge_conflicts/all")


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active versions that multiple staged rows would close, which SQL MERGE rejects."""
    staged = read_input(spark, data_dir, "staged_games")
    versions = read_input(spark, data_dir, "game_versions")
    return close_only_merge.find_merge_conflicts(
        close_only_merge.count_closing_sources(staged, versions)
    )


def change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify snapshots as new, changed or unchanged, and list the changed attributes."""
    snapshots = merge.build_daily_snapshots(read_input(spark, data_dir, "staged_games"))
    return merge.classify_snapshots(
        snapshots, read_input(spark, data_dir, "game_versions")
    )


def scd_history_build(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Rebuild the full versioned table from all staged snapshots."""
    snapshots = merge.build_daily_snapshots(read_input(spark, data_dir, "staged_games"))
    history = merge.build_history(
        snapshots.select("appid", "load_date", "row_id", *ATTRIBUTE_TYPES)
    )
    table = Warehouse(spark, store).versions()
    table.overwrite(history.withColumnRenamed("row_id", "version_id"))
    return merge.drop_version_id(table.read())


def scd_late_arrivals(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Rewrite and return the stored histories of games with late-arriving snapshots."""
    table = get_or_create_versions_table(Warehouse(spark, store), data_dir)
    versions = table.read()
    rebuilt = merge.rebuild_late_games(
        read_input(spark, data_dir, "staged_games"), versions
    )
    (histories, _), last_id = merge.with_version_ids(
        rebuilt, versions, get_last_version_id(table)
    )
    replace_rows(table, KeySet(histories, "appid"), histories.drop("origin"), last_id)
    return histories.drop("version_id")


def scd_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the games whose histories have gaps, overlaps, duplicates or wrong active flags."""
    return maintenance.audit_versions(read_input(spark, data_dir, "game_versions"))


def scd_repair(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Repair the live table so that every game has a contiguous history and one active row."""
    return _replace_versions(
        Warehouse(spark, store), data_dir, maintenance.repair_versions
    )


def scd_compact(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compact the live table by collapsing redundant versions caused by tag order differences."""
    return _replace_versions(
        Warehouse(spark, store), data_dir, maintenance.compact_versions
    )


def versions_maintenance(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Audit, repair and compact the live table, publishing only if no integrity violations remain."""
    warehouse = Warehouse(spark, store)
    table = get_or_create_versions_table(warehouse, data_dir)
    warehouse.save("reports/version_faults", maintenance.audit_versions(table.read()))
    draft = table.draft(materialize(maintenance.repair_and_compact(table.read())))
    if violation := maintenance.audit_versions(
        Table(spark, table.path, draft).read()
    ).first():
        raise RuntimeError(
            f"the new table was not published, as it has faults: {violation.asDict()}"
        )
    table.publish(draft)
    return warehouse.versions().read()


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed, staged and merged records per game and day."""
    landed = ensure_parallelism(
        filter_cleaned_files(read_input(spark, data_dir, "landed_lines"))
    )
    staged = read_input(spark, data_dir, "staged_games")
    versions = read_input(spark, data_dir, "game_versions")
    return reconcile_stores(filter_accepted(parse_records(landed)), staged, versions)


def expired_folders(
    spark: SparkSession, store: str, table: str = "versions", keep: int = 7
) -> DataFrame:
    """List the folders not referenced by a table's last `keep` revisions, without deleting them."""
    stored_table = Warehouse(spark, store).find(table)
    if stored_table is None:
        raise LookupError(f"{store} holds no table {table!r}")
    return stored_table.expired_folders(keep)


def _merge_day(
    warehouse: Warehouse, data_dir: str, staged: DataFrame, load_date: date
) -> DataFrame:
    table = get_or_create_versions_table(warehouse, data_dir)
    merge_daily_snapshots(warehouse, table, staged, load_date)
    return merge.drop_version_id(table.read())


def _replace_versions(
    warehouse: Warehouse, data_dir: str, transform: Transform
) -> DataFrame:
    """Overwrite all versions with the result of `transform`, and return it with its diagnostic columns."""
    transformed = materialize(transform(read_live_versions(warehouse, data_dir)))
    warehouse.versions().overwrite(transformed)
    return transformed


def _publish(
    warehouse: Warehouse, table: Table, changes: merge.ChangeSet, report_name: str
) -> DataFrame:
    table.publish(prepare_merge_revision(warehouse, table, changes, report_name))
    return merge.drop_version_id(table.read())


def _describe_table(name: str, table: Table, layout_roles: dict[str, str]) -> DataFrame:
    """Return one row per column with its data type, layout role and the table's row count."""
    columns = [
        struct(
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
            lit(layout_roles.get(field.name)).cast("string").alias("layout"),
        )
        for field in table.schema
    ]
    row_count = table.read().agg(count("*").alias("n_rows"))
    return row_count.select(
        lit(name).alias("table_name"), inline(array(columns)), "n_rows"
    )
