"""The layout of a store directory: its tables and their partitioning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, monotonically_increasing_id
from pyspark.sql.types import StructField, StructType

from playshelf.functions.columns import row_hash
from playshelf.schemas import (
    BIGINT,
    DATE,
    RECORD_WITH_ID_SCHEMA,
    RECORD_SCHEMA,
    STRING,
    VERSION_SCHEMA,
    build_schema,
)
from playshelf.sources.scratch import materialize, resolve_store_dir
from playshelf.sources.table import Table

LANDED_LINE_SCHEMA = build_schema(line=STRING, load_date=DATE)
VERSIONS_LAYOUT = {"partition_by": "valid_from", "cluster_by": "appid"}


class Warehouse:
    """The tables under `store`, which defaults to a new folder in the checkpoint directory."""

    def __init__(self, spark: SparkSession, store: str | None = None):
        self.spark = spark
        self.root = resolve_store_dir(spark, store)

    def table(self, name: str, schema: StructType, **layout: str) -> Table:
        return Table.open(self.spark, f"{self.root}/{name}", schema, **layout)

    def find(self, name: str) -> Table | None:
        return Table.find(self.spark, f"{self.root}/{name}")

    def save(
        self, name: str, df: DataFrame, fingerprint: int | None = None, **layout: str
    ) -> DataFrame:
        """Overwrite a table with `df` and return a DataFrame that reads from it.

        `fingerprint` identifies the source data and is checked by `is_made_from`.
        """
        table = self.table(name, df.schema, **layout).with_schema(df.schema)
        draft = table.draft(df)
        table.publish(
            draft if fingerprint is None else draft.noting(source=fingerprint)
        )
        return table.read()

    def is_made_from(self, name: str, fingerprint: int) -> bool:
        table = self.find(name)
        return table is not None and table.revision.facts.get("source") == fingerprint

    def staging(self, numbered: bool = True) -> Table:
        """Return the staging table. `numbered` ensures a `row_id`, needed by merges but not loads."""
        table = self.table("staging", RECORD_SCHEMA, partition_by="load_date")
        return _ensure_id_column(table, "row_id") if numbered else table

    def staged_rows(self) -> DataFrame:
        """Read staging for a merge, with `row_id` and without any extra columns added by loads."""
        return self.staging().read().select(RECORD_WITH_ID_SCHEMA.names)

    def versions(self, numbered: bool = True) -> Table:
        """Return the versions table. `numbered` ensures a `version_id`, needed by merges."""
        table = self.table("versions", VERSION_SCHEMA, **VERSIONS_LAYOUT)
        return _ensure_id_column(table, "version_id") if numbered else table

    def raw(self) -> Table:
        """Return the JSON Lines table of raw envelopes, partitioned by load date."""
        return self.table(
            "raw", LANDED_LINE_SCHEMA, partition_by="load_date", file_format="text"
        )

    def processed(self) -> Table:
        """Return the JSON Lines table of cleaned records, partitioned by run date."""
        return self.table(
            "processed",
            LANDED_LINE_SCHEMA,
            partition_by="load_date",
            file_format="text",
        )


def add_line_ids(lines_df: DataFrame) -> DataFrame:
    """Return landing table lines with their `file_name` and an increasing `line_id`."""
    line_id = monotonically_increasing_id()
    return lines_df.select(
        line_id.alias("line_id"), input_file_name().alias("file_name"), "line"
    )


def _ensure_id_column(table: Table, id_column: str) -> Table:
    """Return `table` with `id_column` first, backfilling ids in date order if it is missing."""
    if table.schema.names[0] == id_column:
        return table
    table_with_id = table.with_schema(
        StructType([StructField(id_column, BIGINT), *table.schema])
    )
    if table.exists:
        existing_df = table.read()
        sorted_df = existing_df.orderBy(
            table.revision.partition_by, row_hash(existing_df)
        )
        backfilled_df = sorted_df.withColumn(id_column, monotonically_increasing_id())
        table_with_id.overwrite(materialize(backfilled_df))
    return table_with_id
