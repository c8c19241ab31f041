"""Tests for warehouse tables: file layout, atomic commits and exactly-once appends."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, input_file_name, raise_error

from playshelf.plans.history.jobs import load_cached_versions
from playshelf.plans.versions.jobs import expired_folders, scd_merge_day
from playshelf.sources.inputs import input_path, read_input
from playshelf.sources.warehouse import Warehouse
from tests.rows import (
    make_input_df,
    october,
    make_staged_row,
    make_version,
    write_tables,
)
from tests.support import track_checkpoint_sizes, physical_plan, collect_sorted_tuples

ROWS = [
    make_version(1, 30, october(1)),
    make_version(2, 10, october(1)),
    make_version(3, 20, october(2)),
]


@pytest.fixture
def table(spark, store):
    return (
        Warehouse(spark, store)
        .versions()
        .create(make_input_df(spark, "game_versions", ROWS))
    )


def read_version_ids(spark, store) -> list[int]:
    return [
        row[0]
        for row in collect_sorted_tuples(
            Warehouse(spark, store).versions().read(), "version_id"
        )
    ]


def test_files_are_partitioned_by_day_and_sorted_by_appid(spark, sample_dir, store):
    versions_df = read_input(spark, sample_dir, "game_versions")
    stored_df = Warehouse(spark, store).versions().create(versions_df).read()
    for file in stored_df.inputFiles():
        appids = (
            pq.ParquetFile(file.removeprefix("file://")).read()["appid"].to_pylist()
        )
        assert "/valid_from=" in file and appids == sorted(appids)
    plan = physical_plan(stored_df.filter("valid_from = '2025-08-01' and appid = 4710"))
    assert (
        "PartitionFilters: [isnotnull(valid_from" in plan
        and "EqualTo(appid,4710)" in plan
    )


def test_create_preserves_rows_of_existing_table(spark, store, table):
    Warehouse(spark, store).versions().create(table.read().limit(1))
    assert read_version_ids(spark, store) == [1, 2, 3]


def test_failed_write_leaves_table_unchanged(spark, store, table):
    failing_df = table.read().withColumn(
        "name", raise_error("made to fail").cast("string")
    )
    with pytest.raises(SparkRuntimeException, match="made to fail"):
        table.overwrite(failing_df)
    assert read_version_ids(spark, store) == [1, 2, 3]


def test_rewrite_is_invisible_until_published_and_preserves_other_partitions(
    spark, store, table
):
    second_day_folder = table.revision.folders[1]
    draft = table.draft_rewrite(
        touched=lambda df: df.filter("appid = 30"),
        change=lambda df: df.filter("appid <> 30"),
    )
    assert read_version_ids(spark, store) == [1, 2, 3]
    table.publish(draft)
    assert read_version_ids(spark, store) == [2, 3]
    assert second_day_folder in table.revision.folders
    assert table.at(1).read().count() == 3


def test_first_rewrite_of_adopted_table_does_not_checkpoint(spark, tmp_path, store):
    data_dir = write_tables(tmp_path, game_versions=ROWS)
    table = (
        Warehouse(spark, store).versions().adopt(input_path(data_dir, "game_versions"))
    )

    def offset_version_ids(df):
        return df.withColumn("version_id", col("version_id") + 10)

    with track_checkpoint_sizes(spark) as checkpoint_sizes:
        table.publish(
            table.draft_rewrite(touched=lambda df: df, change=offset_version_ids)
        )
    assert read_version_ids(spark, store) == [11, 12, 13]
    assert checkpoint_sizes == []


def test_scd_merge_does_not_rewrite_files_of_inactive_rows(
    spark, tmp_path, store, table
):
    days = (3, 4, 5)
    changes = [
        make_staged_row(day, appid, october(day), ccu=day)
        for day, appid in zip(days, (30, 10, 30))
    ]
    data_dir = write_tables(tmp_path, staged_games=changes)
    inactive_files = set()
    for day in days:
        merged_df = scd_merge_day(spark, data_dir, october(day), store)
        files = collect_sorted_tuples(
            merged_df.withColumn("file", input_file_name()), "file", "is_active"
        )
        assert inactive_files <= set(files) and len(dict(files)) == len(set(files))
        inactive_files = {
            (file, is_active) for file, is_active in files if not is_active
        }
    assert len(inactive_files) == 3
    assert collect_sorted_tuples(merged_df.filter("is_active"), "appid", "ccu") == [
        (10, 4),
        (20, 1),
        (30, 5),
    ]


def test_rewrite_compacts_fragmented_partition(spark, store, table, monkeypatch):
    monkeypatch.setattr("playshelf.sources.table.MAX_PARTITION_FOLDERS", 2)
    for version_id in (4, 5):
        table.append(
            make_input_df(
                spark, "game_versions", [make_version(version_id, 1, october(1))]
            )
        )
    table.publish(
        table.draft_rewrite(touched=lambda df: df.limit(0), change=lambda df: df)
    )
    assert len(table.revision.folders) == 2
    assert read_version_ids(spark, store) == [1, 2, 3, 4, 5]


def test_expired_folders_excludes_recent_bookmarked_and_draft_revisions(
    spark, store, table
):
    table.bookmarked("reader")
    for _ in range(3):
        table.overwrite(table.read())
    table.draft(table.read())
    second_revision_folders = [
        (f"{table.path}/{folder}",) for folder in table.at(2).revision.folders
    ]
    assert (
        collect_sorted_tuples(expired_folders(spark, store, keep=2), "folder")
        == second_revision_folders
    )
    assert table.bookmarked("reader").revision.number == 1


def test_second_concurrent_writer_fails(spark, store, table):
    concurrent_writer = Warehouse(spark, store).versions()
    table.overwrite(table.read().filter("version_id = 1"))
    with pytest.raises(FileExistsError):
        concurrent_writer.overwrite(concurrent_writer.read().filter("version_id = 2"))
    assert read_version_ids(spark, store) == [1]


def test_replayed_batch_is_appended_once(spark, store, table):
    for batch_id in (0, 0, 1, 0):
        batch_df = make_input_df(
            spark, "game_versions", [make_version(4 + batch_id, 1, october(1))]
        )
        Warehouse(spark, store).versions().append_once(batch_df, "loader", batch_id)
    assert read_version_ids(spark, store) == [1, 2, 3, 4, 5]


def test_adopted_files_are_read_in_place_and_never_changed(spark, tmp_path, store):
    data_dir = write_tables(tmp_path, game_versions=ROWS)
    table = (
        Warehouse(spark, store).versions().adopt(input_path(data_dir, "game_versions"))
    )
    assert read_version_ids(spark, store) == [1, 2, 3]
    table.replace_partitions(
        make_input_df(spark, "game_versions", [make_version(9, 1, october(2))])
    )
    assert read_version_ids(spark, store) == [1, 2, 9]
    assert read_input(spark, data_dir, "game_versions").count() == 3


def test_cached_versions_are_served_when_source_is_missing(spark, tmp_path, store):
    data_dir = write_tables(tmp_path, game_versions=ROWS)
    uncommitted_df = make_input_df(spark, "game_versions", ROWS[:1])
    uncommitted_df.write.parquet(
        f"{store}/versions_cache/playshelf_write=r1-unfinished"
    )
    first_df = load_cached_versions(spark, data_dir, store)
    second_df = load_cached_versions(spark, str(tmp_path / "no such folder"), store)
    assert collect_sorted_tuples(first_df, "served_from") == [("source",)] * 3
    assert collect_sorted_tuples(second_df, "served_from") == [("cache",)] * 3
