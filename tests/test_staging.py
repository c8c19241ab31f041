"""Tests for loading JSON lines from the landing zone into staging. The corrupted lines are synthetic."""

import json
import os

import pytest

from playshelf.operators import lines
from playshelf.plans.staging import jobs
from playshelf.plans.versions.jobs import load_and_merge
from playshelf.schemas import RECORD_SCHEMA
from playshelf.sources.inputs import read_input
from playshelf.sources.warehouse import Warehouse
from tests.rows import (
    make_input_df,
    make_game,
    make_landed_line,
    october,
    make_staged_row,
    write_tables,
)
from tests.support import assert_same_rows, collect_sorted_tuples


def make_record_line(**overrides) -> str:
    return json.dumps({"appid": 1, "load_date": "2025-10-15"} | overrides)


def make_cleaned_lines(day: int, *json_lines: str) -> list[dict]:
    file_name = f"processed/games_cleaned_{october(day)}_1.json"
    return [
        make_landed_line(line_id, line, file_name)
        for line_id, line in enumerate(json_lines)
    ]


VALIDATION_CASES = {
    make_record_line(): None,
    make_record_line(name=None, tags=None, ccu=None, surprise=[1]): None,
    make_record_line(score_rank=97, price=3): None,
    make_record_line() + ",": "not_object",
    "[1]": "not_object",
    make_record_line(appid=None): "bad_appid",
    make_record_line(appid="1"): "bad_appid",
    make_record_line(ccu=1.0): "bad_ccu",
    make_record_line(ccu=2**63): "bad_ccu",
    make_record_line(price="3"): "bad_price",
    make_record_line(name=True): "bad_name",
    make_record_line(tags="a"): "bad_tags",
    make_record_line(tags=["a", 1]): "bad_tags",
    make_record_line(tags=["a", None]): "bad_tags",
    make_record_line(load_date="2025-02-30"): "bad_load_date",
    make_record_line(load_date="2025-10-15T00:00"): "bad_load_date",
}


def test_lines_are_validated_against_schema(spark):
    json_lines = [*VALIDATION_CASES, "", " \t "]
    parsed = lines.parse_records(
        make_input_df(spark, "landed_lines", make_cleaned_lines(15, *json_lines))
    )
    assert dict(parsed.select("line", "problem").collect()) == VALIDATION_CASES


def test_records_round_trip_through_json_lines(spark, awkward_dir):
    records = read_input(spark, awkward_dir, "staged_games").select(RECORD_SCHEMA.names)
    parsed = lines.parse_records(records.select(lines.serialize_record().alias("line")))
    assert_same_rows(
        lines.filter_accepted(parsed).select(RECORD_SCHEMA.names).toArrow(),
        records.toArrow(),
    )


def test_landing_files_are_read_in_modification_time_order(spark, tmp_path):
    names = [
        "processed/b 9.json",
        "raw/a.json",
        "processed/b 10.json",
        "processed/c.json.tmp",
    ]
    for mtime, name in enumerate(names, 1):
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_text("z\na")
        os.utime(path, (mtime, mtime))
    rows = collect_sorted_tuples(
        jobs.read_landing_folder(spark, str(tmp_path)), "line_id", "file_name", "line"
    )
    assert [row[1:] for row in rows] == [
        (name, line) for name in names[:3] for line in "za"
    ]


def test_reload_overwrites_only_target_date_and_is_idempotent(spark, tmp_path, store):
    json_lines = [
        make_record_line(appid=3, load_date="2025-10-14"),
        make_record_line(),
        "{",
    ]
    existing_rows = [
        make_staged_row(1, 1, october(13)),
        make_staged_row(2, 1, october(14)),
        make_staged_row(3, 2, october(14)),
    ]
    data_dir = write_tables(
        tmp_path,
        staged_games=existing_rows,
        landed_lines=make_cleaned_lines(14, *json_lines),
    )
    warehouse = Warehouse(spark, store)
    for _ in range(2):
        summary = jobs.staging_reload_date(spark, data_dir, store=store)
        assert collect_sorted_tuples(summary, "load_date", "n_rows") == [
            (october(13), 1),
            (october(14), 1),
        ]
    staging = warehouse.find("staging")
    assert staging.revision.folders[0] == staging.at(1).revision.folders[0]
    rejects = warehouse.find("rejected/lines/2025-10-14").read()
    assert collect_sorted_tuples(rejects, "problem", "line") == [
        ("not_object", "{"),
        ("other_date", json_lines[1]),
    ]

    empty_reload_summary = jobs.staging_reload_date(spark, data_dir, october(13), store)
    assert collect_sorted_tuples(empty_reload_summary, "load_date") == [(october(14),)]


def test_schema_evolution_adds_columns_with_nulls_for_existing_rows(
    spark, tmp_path, store
):
    json_lines = [
        make_record_line(appid=2, Score=1, row_id="r", NAME="x"),
        make_record_line(appid=3, score=2.5),
    ]
    tables = {
        "staged_games": [make_staged_row(1, 1, october(1))],
        "landed_lines": make_cleaned_lines(15, *json_lines),
    }
    jobs.staging_schema_evolution(spark, write_tables(tmp_path, **tables), store)
    stored = Warehouse(spark, store).find("staging").read()
    assert stored.columns == [*RECORD_SCHEMA.names, "row_id_", "score"]
    expected = [(1, None, None), (2, "r", 1.0), (3, None, 2.5)]
    assert collect_sorted_tuples(stored, "appid", "row_id_", "score") == expected

    incompatible_dir = write_tables(
        tmp_path / "later",
        landed_lines=make_cleaned_lines(16, make_record_line(score="A")),
    )
    with pytest.raises(ValueError, match="'score' no longer fit double"):
        jobs.staging_schema_evolution(spark, incompatible_dir, store)


def test_regular_loads_succeed_after_schema_evolution(spark, tmp_path, store):
    data_dir = write_tables(
        tmp_path, landed_lines=make_cleaned_lines(15, make_record_line(score=1))
    )
    jobs.staging_schema_evolution(spark, data_dir, store)
    assert jobs.staging_load(spark, data_dir, store=store).count() == 2
    assert collect_sorted_tuples(
        load_and_merge(spark, data_dir, store=store), "appid"
    ) == [(1,)]
    staging = Warehouse(spark, store).staging().read()
    assert staging.select("row_id").distinct().count() == 3


def test_quality_gate_stages_valid_and_quarantines_invalid_records(
    spark, tmp_path, store
):
    json_lines = [
        make_record_line(**make_game(1)),
        make_record_line(**make_game(2, discount=101, ccu=-1)),
        "{",
    ]
    data_dir = write_tables(tmp_path, landed_lines=make_cleaned_lines(15, *json_lines))
    jobs.load_quality_gate(spark, data_dir, store)
    warehouse = Warehouse(spark, store)
    assert collect_sorted_tuples(warehouse.find("staging").read(), "appid") == [(1,)]
    assert collect_sorted_tuples(
        warehouse.find("rejected/quarantine").read(), "failed_checks", "line"
    ) == [
        (["bad_discount", "negative_value"], json_lines[1]),
        (["unreadable"], "{"),
    ]


def test_numbers_in_string_columns_keep_original_formatting(spark):
    numbers = [
        "1.50",
        "1e2",
        "12345678.5",
        "-0",
        "0",
        "7",
        "1E+2",
        "-0.0",
        "123456789012345678901",
    ]
    base_line = make_record_line(developer='a \\" 1, "name": 2', other={"name": 3.0})
    json_lines = [f'{base_line[:-1]}, "name": {number}}}' for number in numbers]
    parsed = lines.parse_records(
        make_input_df(spark, "landed_lines", make_cleaned_lines(15, *json_lines))
    )
    assert collect_sorted_tuples(parsed, "line_id", "name") == list(enumerate(numbers))


def test_schema_evolution_renames_fields_that_collide_with_reserved_columns(
    spark, tmp_path, store
):
    fields = {"line_id": True, "playshelf_write": "w", "row_id": "r", "row_id_": 5}
    data_dir = write_tables(
        tmp_path, landed_lines=make_cleaned_lines(15, make_record_line(**fields))
    )
    column_summary = jobs.staging_schema_evolution(spark, data_dir, store)
    assert collect_sorted_tuples(column_summary, "column_name", "n_values") == [
        (key, 1) for key in fields
    ]
    assert collect_sorted_tuples(
        load_and_merge(spark, data_dir, store=store), "appid"
    ) == [(1,)]
    stored = collect_sorted_tuples(
        Warehouse(spark, store).staging().read(), "row_id", *(f"{k}_" for k in fields)
    )
    assert [row[1:] for row in stored] == [
        tuple(fields.values()),
        (None,) * len(fields),
    ]
