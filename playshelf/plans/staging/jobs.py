"""Jobs that load and profile the staging table."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    monotonically_increasing_id,
    substring_index,
    url_decode,
    when,
)

from playshelf.concurrency import run_concurrently
from playshelf.functions.columns import total
from playshelf.operators import evolution, lines, merge, quality
from playshelf.operators.relational import number_rows, ensure_parallelism
from playshelf.plans.dates import LOAD_DATE, RELOAD_DATE
from playshelf.plans.staging.loading import (
    to_staging_rows,
    import_staged,
    quarantine_rejects,
)
from playshelf.schemas import RECORD_SCHEMA
from playshelf.sources.inputs import read_input
from playshelf.sources.scratch import materialize
from playshelf.sources.table import Table
from playshelf.sources.warehouse import Warehouse


def read_landing_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the JSON Lines files under raw/ and processed/ as the `landed_lines` input table."""
    file_lines = spark.read.text(f"{landing_dir}/{{raw,processed}}/*.json").select(
        url_decode(substring_index("_metadata.file_path", "/", -2)).alias("file_name"),
        col("value").alias("line"),
        "_metadata.file_modification_time",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place"),
    )
    in_write_order = file_lines.orderBy(
        "file_modification_time", "file_name", "file_block_start", "place"
    )
    numbered = number_rows(in_write_order.select("file_name", "line"), "line_id")
    return numbered.rows.select("line_id", "file_name", "line")


def staging_load(
    spark: SparkSession,
    data_dir: str,
    run_date: date = LOAD_DATE,
    store: str | None = None,
) -> DataFrame:
    """Append one run date's cleaned files to staging and return the full staging table."""
    staging, records = _prepare_staging_load(
        Warehouse(spark, store), data_dir, run_date
    )
    staging.append(to_staging_rows(records, staging))
    return staging.read().select(RECORD_SCHEMA.names)


def staging_reload_date(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RELOAD_DATE,
    store: str | None = None,
) -> DataFrame:
    """Idempotently overwrite one staging partition from its files and return totals per load date."""

    def reject_other_dates(parsed: DataFrame) -> DataFrame:
        reject_reason = when(col("load_date") != run_date, "other_date")
        return parsed.withColumn("problem", coalesce("problem", reject_reason))

    warehouse = Warehouse(spark, store)
    staging, records = _prepare_staging_load(
        warehouse, data_dir, run_date, reject_other_dates
    )
    staging.replace_partitions(to_staging_rows(records, staging), [run_date])
    return (
        staging.read()
        .groupBy("load_date")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("appid").alias("n_apps"),
            total("ccu").alias("total_ccu"),
        )
    )


def staging_schema_evolution(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load all cleaned files, add staging columns for unknown fields, and describe the added columns."""
    warehouse = Warehouse(spark, store)
    staging, records = _prepare_staging_load(
        warehouse, data_dir, None, evolution.with_unknown_fields
    )
    evolved = staging.with_schema(evolution.evolve_schema(staging.schema, records))
    evolved.append(
        to_staging_rows(records, evolved, added_value=evolution.extract_added_value)
    )
    return evolution.describe_added_columns(evolved.read())


def load_quality_gate(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Stage the cleaned lines that pass every check, and quarantine the rest with failure reasons."""
    warehouse = Warehouse(spark, store)
    staging = warehouse.staging(numbered=False)
    flagged = quality.with_failed_checks(_read_parsed_lines(spark, data_dir, None))
    checked = materialize(flagged.withColumn("line", when(~col("loaded"), col("line"))))
    rejected = checked.filter(~col("loaded")).drop("loaded", *RECORD_SCHEMA.names)
    run_concurrently(
        spark,
        lambda: warehouse.save("rejected/quarantine", rejected),
        lambda: staging.append(to_staging_rows(checked.filter("loaded"), staging)),
    )
    return checked.select("line_id", "file_name", "failed_checks", "loaded")


def daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staging to one snapshot per game and day, so it is safe to use as a merge source."""
    staged = read_input(spark, data_dir, "staged_games")
    keys = ["appid", "load_date"]
    counts = staged.groupBy(keys).agg(count_distinct("row_id").alias("n_rows"))
    return (
        merge.build_daily_snapshots(staged)
        .join(counts, keys)
        .select(*RECORD_SCHEMA.names, "row_id", "n_rows")
    )


def staging_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, empty and default values per attribute and load date."""
    return quality.profile_attributes(read_input(spark, data_dir, "staged_games"))


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct counts of staged games."""
    return quality.estimate_daily_reach(read_input(spark, data_dir, "staged_games"))


def _read_parsed_lines(
    spark: SparkSession, data_dir: str, run_date: date | None
) -> DataFrame:
    landed = lines.filter_cleaned_files(
        read_input(spark, data_dir, "landed_lines"), run_date
    )
    return lines.parse_records(ensure_parallelism(landed))


def _prepare_staging_load(
    warehouse: Warehouse,
    data_dir: str,
    run_date: date | None,
    transform: Callable[[DataFrame], DataFrame] = lambda parsed: parsed,
) -> tuple[Table, DataFrame]:
    """Return the staging table and the accepted records for `run_date` (all dates if None).

    A missing staging table is created from the input. `transform` is applied to the parsed lines
    before rejected ones are quarantined.
    """
    parsed = transform(_read_parsed_lines(warehouse.spark, data_dir, run_date))
    staging, records = run_concurrently(
        warehouse.spark,
        lambda: import_staged(warehouse.staging(numbered=False), data_dir),
        lambda: quarantine_rejects(warehouse, parsed, str(run_date or "all")),
    )
    return staging, records
