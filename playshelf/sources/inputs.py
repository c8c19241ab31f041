"""Readers for the input tables: one Parquet file or folder each, with an explicit schema.

A store can also be used as the data directory. Tables written by daily runs then take precedence.
"""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    format_string,
    monotonically_increasing_id,
    xxhash64,
)

from playshelf.schemas import FILE_PREFIXES, INPUT_SCHEMAS
from playshelf.settings import FILES_PER_BATCH
from playshelf.sources.folder import Folder
from playshelf.sources.table import Table

# Maps each input name to its table path within a store.
STORED_INPUT_PATHS = {
    "catalog_pages": "fetched/catalog_pages",
    "detail_responses": "fetched/detail_responses",
    "staged_games": "staging",
    "game_versions": "versions",
}


class InputStream(NamedTuple):
    """A streaming DataFrame and a function that resolves each micro-batch to its input rows."""

    events: DataFrame
    rows_of: Callable[[DataFrame], DataFrame]


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Folder(spark, input_path(data_dir, name)).exists()


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    stored_df = read_stored_input(spark, data_dir, name)
    if stored_df is not None:
        return stored_df
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_stored_input(spark: SparkSession, store: str, name: str) -> DataFrame | None:
    """Read the input `name` from the store, or return None if it is not there."""
    if name == "landed_lines":
        return _read_stored_lines(spark, store)
    table = (
        Table.find(spark, f"{store}/{STORED_INPUT_PATHS[name]}")
        if name in STORED_INPUT_PATHS
        else None
    )
    return table.read().select(INPUT_SCHEMAS[name].names) if table else None


def fingerprint_input_files(df: DataFrame) -> int:
    """Hash the metadata of the input files of `df` to detect changes without opening them."""
    if not (paths := df.inputFiles()):
        return 0
    files_df = df.sparkSession.read.load(
        [unquote(path) for path in paths], "binaryFile"
    )
    return files_df.select(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def stream_input(spark: SparkSession, data_dir: str, name: str) -> InputStream:
    """Stream an input from new files, or from new revisions of a stored table.

    Stored tables are tracked through their pointer files, so uncommitted writes are never read.
    For stored lines, only cleaned ones are streamed, and `line_id` is unique only within a batch.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", FILES_PER_BATCH.get(spark))
    table_name = "processed" if name == "landed_lines" else STORED_INPUT_PATHS.get(name)
    table = table_name and Table.find(spark, f"{data_dir}/{table_name}")
    if not table:
        if not has_input(spark, data_dir, name):
            raise LookupError(f"{data_dir} holds no {name} to follow")
        # A file stream accepts a single file only through a glob, which also matches a folder.
        stream_df = reader.schema(INPUT_SCHEMAS[name]).parquet(
            input_path(data_dir, f"{{{name}}}")
        )
        return InputStream(stream_df, lambda batch_df: batch_df)

    def read_added_rows(pointers_df: DataFrame) -> DataFrame:
        min_revision, max_revision = pointers_df.select(
            F.min("number"), F.max("number")
        ).first()
        df = (
            Table.find(pointers_df.sparkSession, table.path)
            .at(max_revision)
            .added_since(min_revision - 1)
        )
        df = _as_landed_lines({table_name: df}) if name == "landed_lines" else df
        return df.select(INPUT_SCHEMAS[name].names)

    return InputStream(
        reader.schema("number bigint").json(table.pointer_folder), read_added_rows
    )


def _read_stored_lines(spark: SparkSession, store: str) -> DataFrame | None:
    tables = {kind: Table.find(spark, f"{store}/{kind}") for kind in FILE_PREFIXES}
    dfs_by_kind = {kind: table.read() for kind, table in tables.items() if table}
    return _as_landed_lines(dfs_by_kind) if dfs_by_kind else None


def _as_landed_lines(dfs_by_kind: dict[str, DataFrame]) -> DataFrame:
    """Union raw and cleaned lines, adding line ids and a synthetic file name per kind and date."""
    load_date = col("load_date").cast("string")
    dfs = [
        df.withColumn(
            "file_name",
            format_string(f"{kind}/{FILE_PREFIXES[kind]}%s.json", load_date),
        )
        for kind, df in dfs_by_kind.items()
    ]
    line_id = monotonically_increasing_id().alias("line_id")
    return reduce(DataFrame.union, dfs).select(line_id, "file_name", "line")
