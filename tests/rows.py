"""Builders for small input tables. All games and responses are synthetic test data."""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from playshelf.plans.dates import RUN_DATE
from playshelf.schemas import (
    ATTRIBUTE_TYPES,
    BIGINT,
    DOUBLE,
    INPUT_SCHEMAS,
    STRING,
    STRING_ARRAY,
)

NOON = datetime(2025, 10, 24, 12, tzinfo=UTC)
DEFAULT_VALUES_BY_TYPE = {STRING: "x", STRING_ARRAY: ["x"], BIGINT: 1, DOUBLE: 1.0}


def october(day: int) -> date:
    return date(2025, 10, day)


def make_game(appid: int, **overrides) -> dict:
    defaults = {
        name: DEFAULT_VALUES_BY_TYPE[data_type]
        for name, data_type in ATTRIBUTE_TYPES.items()
    }
    return {"appid": appid} | defaults | overrides


def make_staged_row(row_id: int, appid: int, load_date: date, **overrides) -> dict:
    return make_game(appid, row_id=row_id, load_date=load_date, **overrides)


def make_version(
    version_id: int, appid: int, start: date, end: date | None = None, **overrides
) -> dict:
    validity = {"valid_from": start, "valid_to": end, "is_active": end is None}
    return make_game(appid, version_id=version_id, **validity | overrides)


def make_games(*tag_lists: list[str]) -> list[dict]:
    """Build one game version per tag list, with sequential IDs from 1 and ID-based names."""
    return [
        make_version(
            appid, appid, october(1), name=f"Game {appid}", genre=[], tags=tags
        )
        for appid, tags in enumerate(tag_lists, 1)
    ]


def make_requests(*appids: int) -> list[dict]:
    return [
        {"request_id": appid, "requested_at": NOON, "game_name": f"game {appid}"}
        for appid in appids
    ]


def make_response(
    response_id: int, appid: int, body: str | None, status: int | None = 200
) -> dict:
    return {
        "response_id": response_id,
        "appid": appid,
        "load_date": RUN_DATE,
        "fetched_at": NOON + timedelta(seconds=response_id),
        "http_status": status,
        "body": body,
    }


def make_catalog_page(page_id: int, appids) -> dict:
    apps = [{"appid": appid} for appid in appids]
    return {"page_id": page_id, "body": json.dumps({"applist": {"apps": apps}})}


def make_landed_line(
    line_id: int, line: str, file_name: str = "processed/a.json"
) -> dict:
    return {"line_id": line_id, "file_name": file_name, "line": line}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name]))


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from `rows` with the schema of the input table `table_name`."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def write_file(
    data_dir: Path, table_name: str, rows: list[dict], part: int = 0
) -> None:
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows), table_dir / f"part-{part}.parquet"
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table under `data_dir`. Omitted tables are written empty."""
    for table_name in INPUT_SCHEMAS:
        write_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)
