"""Helpers for loading landed lines into the staging table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when
from pyspark.sql.types import StructField

from playshelf.operators import lines
from playshelf.operators.evolution import get_added_columns
from playshelf.operators.quality import deduplicate_staged_rows
from playshelf.operators.relational import ensure_parallelism
from playshelf.schemas import RECORD_SCHEMA
from playshelf.sources.inputs import read_input
from playshelf.sources.scratch import materialize
from playshelf.sources.table import Table
from playshelf.sources.warehouse import Warehouse


def import_staged(staging: Table, data_dir: str) -> Table:
    """Create `staging` from the input's staged rows if it does not exist.

    Rebalancing writes a small date partition as one file and splits a large one across tasks.
    """
    if staging.exists:
        return staging
    staged = read_input(staging.spark, data_dir, "staged_games")
    return staging.create(
        deduplicate_staged_rows(staged).hint("rebalance", "load_date")
    )


def settle(parsed: DataFrame) -> DataFrame:
    """Materialize parsed lines to avoid reparsing per output. Only rejected lines keep their raw text."""
    return materialize(
        parsed.withColumn("line", when(isnotnull("problem"), col("line")))
    )


def quarantine_rejects(
    warehouse: Warehouse, parsed: DataFrame, load_name: str
) -> DataFrame:
    """Save the rejected lines under `load_name` and return the accepted ones."""
    materialized = settle(parsed)
    warehouse.save(f"rejected/lines/{load_name}", lines.filter_rejected(materialized))
    return lines.filter_accepted(materialized)


def load_records(warehouse: Warehouse, landed: DataFrame, load_name: str) -> DataFrame:
    """Parse `landed` lines, quarantine rejects, and return the accepted records with their `line_id`."""
    return quarantine_rejects(
        warehouse, lines.parse_records(ensure_parallelism(landed)), load_name
    )


def next_row_id(staging: Table) -> int:
    return max(staging.last_id("row_id"), 0) + 1


def to_staging_rows(
    records: DataFrame,
    staging: Table,
    first_id: int | None = None,
    added_value: Callable[[StructField], Column] = lambda field: lit(None),
) -> DataFrame:
    """Align `records` with the current schema of `staging`.

    If the table has a `row_id` column, IDs are assigned in `line_id` order starting at `first_id`,
    which defaults to the next available ID.
    """
    columns = ["line_id", *RECORD_SCHEMA.names]
    if staging.schema.names[0] == "row_id":
        first_id = next_row_id(staging) if first_id is None else first_id
        offset = col("line_id") - records.select(F.min("line_id")).scalar()
        columns.append((first_id + offset).alias("row_id"))
    for field in get_added_columns(staging.schema):
        columns.append(added_value(field).cast(field.dataType).alias(field.name))
    return records.select(columns)
