"""Test helpers for running SQL, comparing results, inspecting plans and overriding settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from math import isclose
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from playshelf import settings
from playshelf.schemas import INPUT_SCHEMAS
from playshelf.sources.inputs import input_path
from playshelf.sources.scratch import estimate_input_bytes
from playshelf.sql_files import load_sql

# Thresholds low enough that a few hundred rows trigger the plans meant for large, skewed data.
LARGE_SCALE_SETTINGS = {
    settings.SMALL_INPUT_BYTES: 0,
    settings.HOT_KEY_ROWS: 5,
    settings.BROADCAST_ROWS: 0,
    settings.KEY_FILTER_BITS: 200,
    settings.BROADCAST_ENTRIES: 0,
    settings.TILE_ROWS: 8,
    settings.RUN_ROWS: 16,
    settings.TASK_EDGES: 3,
    settings.DIRECT_COMPARISONS: 1,
    settings.COMPACTION_SLICE: 7,
}


@contextmanager
def override_settings(
    spark: SparkSession, values: Mapping[settings.Setting, int]
) -> Iterator[None]:
    for setting, value in values.items():
        spark.conf.set(setting.key, value)
    try:
        yield
    finally:
        for setting in values:
            spark.conf.unset(setting.key)


@contextmanager
def track_checkpoint_sizes(spark: SparkSession) -> Iterator[list[int]]:
    """Record the estimated size in bytes of each checkpoint created within the context."""
    df_class, sizes = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def checkpoint_and_record_size(df: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(df)
        sizes.append(estimate_input_bytes(checkpointed_df))
        return checkpointed_df

    with patch.object(df_class, "checkpoint", checkpoint_and_record_size):
        yield sizes


def run_duckdb_query(query_name: str, data_dir: str) -> pa.Table:
    """Run the named SQL query in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(input_path(data_dir, table))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return connection.sql(load_sql(query_name)).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, including duplicates, ignoring column and row order."""
    columns = sorted(expected.column_names)
    assert sorted(actual.column_names) == columns
    float_columns = [
        name for name in columns if pa.types.is_floating(expected[name].type)
    ]
    exact_columns = [name for name in columns if name not in float_columns]
    actual_rows, expected_rows = (
        _sorted_rows(table, exact_columns, float_columns)
        for table in (actual, expected)
    )
    for (key, floats), (expected_key, expected_floats) in zip(
        actual_rows, expected_rows
    ):
        assert key == expected_key
        assert all(map(_is_close, floats, expected_floats)), (
            key,
            floats,
            expected_floats,
        )
    assert actual.num_rows == expected.num_rows


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _is_close(a: float | None, b: float | None) -> bool:
    return a == b if None in (a, b) else isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def _sorted_rows(
    table: pa.Table, exact_columns: list[str], float_columns: list[str]
) -> list[tuple[str, list]]:
    def normalize_value(value):
        return value.timestamp() if isinstance(value, datetime) else value

    rows = [
        (
            repr({name: normalize_value(row[name]) for name in exact_columns}),
            [row[name] for name in float_columns],
        )
        for row in table.to_pylist()
    ]
    return sorted(
        rows, key=lambda row: (row[0], [(x is None, round(x or 0, 6)) for x in row[1]])
    )
