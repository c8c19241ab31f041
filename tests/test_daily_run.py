"""Tests for daily runs against one warehouse: consecutive days, limits, failures and restarts."""

import json
from pathlib import Path

import pytest

from playshelf.plans.cleaning.jobs import raw_archive_replay
from playshelf.plans.daily import jobs
from playshelf.plans.daily.feeds import LandedFeed
from playshelf.plans.daily.run import (
    MAX_TASK_RETRIES,
    DataQualityError,
    DailyRun,
    RetriesExhausted,
    RunSpec,
)
from playshelf.plans.dates import RUN_DATE
from playshelf.plans.history.jobs import price_changes
from playshelf.plans.versions.jobs import create_tables
from playshelf.sources.folder import Folder
from playshelf.sources.warehouse import Warehouse
from tests.rows import (
    october,
    make_catalog_page,
    make_response,
    make_staged_row,
    make_version,
    write_tables,
)
from tests.support import assert_same_rows, collect_sorted_tuples


def write_fetched_inputs(
    data_dir: Path, prices: dict[int, object], **other_tables
) -> str:
    """Write input tables with a catalog entry and a price response for each app ID in `prices`."""
    bodies = {appid: json.dumps({"price": price}) for appid, price in prices.items()}
    responses = [make_response(appid, appid, body) for appid, body in bodies.items()]
    pages = [make_catalog_page(1, prices)]
    return write_tables(
        data_dir, catalog_pages=pages, detail_responses=responses, **other_tables
    )


def test_consecutive_runs_build_version_history_in_created_tables(
    spark, tmp_path, store
):
    existing_versions = [make_version(1, 1, october(1))]
    first_day_dir = write_fetched_inputs(
        tmp_path / "first", {1: 100, 2: 200}, game_versions=existing_versions
    )
    create_tables(spark, first_day_dir, store)
    jobs.daily_run_initial(spark, first_day_dir, october(23), store=store)
    second_day_dir = write_fetched_inputs(
        tmp_path / "second", {1: 100, 2: 50, 3: 300, 4: 400}
    )
    history_df = jobs.daily_run_initial(
        spark, second_day_dir, october(24), max_apps=3, store=store
    )
    assert collect_sorted_tuples(
        history_df, "appid", "valid_from", "valid_to", "price"
    ) == [
        (1, october(1), october(23), 1.0),
        (1, october(23), None, 1.0),
        (2, october(23), october(24), 2.0),
        (2, october(24), None, 0.5),
        (3, october(24), None, 3.0),
    ]
    assert (
        Warehouse(spark, store).staging().read().select("row_id").distinct().count()
        == 5
    )
    assert collect_sorted_tuples(price_changes(spark, store), "appid", "new_price") == [
        (2, 0.5)
    ]


def test_requested_run_uses_its_config(spark, tmp_path):
    confs = {
        "by hand 09:30": '{"is_initial_load": true, "max_apps": 2}',
        "cut off": '{"max_',
    }
    run_configs = [
        {"run_id": run_id, "run_date": october(20), "conf": conf}
        for run_id, conf in confs.items()
    ]
    data_dir = write_fetched_inputs(
        tmp_path, {1: 100, 2: 200, 3: 300}, run_configs=run_configs
    )
    versions_df = jobs.daily_run_requested(spark, data_dir, "by hand 09:30")
    assert collect_sorted_tuples(versions_df, "appid", "valid_from") == [
        (1, october(20)),
        (2, october(20)),
    ]
    with pytest.raises(ValueError, match="invalid"):
        jobs.daily_run_requested(spark, data_dir, "cut off")
    with pytest.raises(LookupError):
        jobs.daily_run_requested(spark, data_dir, "never asked for")


def test_preview_reports_merge_outcome_per_game(spark, tmp_path):
    prices = {1: 100, 2: 100, 3: 100, 4: 100, 5: 100, 6: "soon", 7: 100}
    initial_version = jobs.daily_run_initial(
        spark, write_fetched_inputs(tmp_path / "a", {1: 100}), october(1)
    ).first()
    existing_versions = [
        initial_version.asDict() | {"version_id": 1},
        make_version(2, 2, october(1)),
        make_version(3, 3, october(1), october(2)),
        make_version(4, 4, october(30)),
    ]
    data_dir = write_fetched_inputs(
        tmp_path / "b", prices, game_versions=existing_versions
    )
    preview_df = jobs.daily_run_preview(spark, data_dir, mode="initial", max_apps=6)
    expected = [
        "unchanged",
        "changed",
        "reopened",
        "late",
        "inserted",
        "malformed",
        "not_selected",
    ]
    assert collect_sorted_tuples(preview_df, "appid", "outcome") == list(
        zip(prices, expected)
    )


def test_rerunning_extract_overwrites_only_that_load_date(spark, tmp_path, store):
    data_dir = write_fetched_inputs(tmp_path, {1: 100, 2: "soon", 3: 300})
    for day, max_apps in ((23, None), (24, None), (24, 2)):
        jobs.extract_and_land(
            spark, data_dir, october(day), max_apps=max_apps, store=store
        )
    warehouse = Warehouse(spark, store)
    for table in (warehouse.raw(), warehouse.processed()):
        records = [
            json.loads(line)
            for _, line in collect_sorted_tuples(table.read(), "load_date", "line")
        ]
        landed_keys = [(record["load_date"], record["appid"]) for record in records]
        assert landed_keys == [("2025-10-23", 1), ("2025-10-23", 3), ("2025-10-24", 1)]
    rejected_df = warehouse.find(f"rejected/run_payloads/{october(24)}").read()
    assert collect_sorted_tuples(rejected_df, "appid", "malformed") == [(2, ["price"])]


def test_raw_archive_replay_reproduces_cleaned_records(spark, awkward_dir, store):
    landed_df = jobs.extract_and_land(spark, awkward_dir, store=store).drop("batch")
    replayed_df = raw_archive_replay(spark, store, store).drop("line_id")
    assert not landed_df.isEmpty()
    assert_same_rows(replayed_df.toArrow(), landed_df.toArrow())


def test_merge_is_published_exactly_once_across_restarts(
    spark, tmp_path, store, monkeypatch
):
    warehouse = Warehouse(spark, store)
    feed = LandedFeed(spark, write_fetched_inputs(tmp_path, {1: 100}))

    def fail_before_publish(task: str) -> None:
        if task == "merge":
            raise jobs.SimulatedFailure

    with pytest.raises(jobs.SimulatedFailure):
        DailyRun(warehouse, RunSpec(RUN_DATE), feed, fail_before_publish).run()
    assert warehouse.versions().read().isEmpty()

    def fail_before_done_marker(
        folder: Folder, name: str, text: str = "", original_create=Folder.create
    ):
        if name == "merge.done":
            raise jobs.SimulatedFailure
        original_create(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(jobs.SimulatedFailure):
        patch.setattr(Folder, "create", fail_before_done_marker)
        DailyRun(warehouse, RunSpec(RUN_DATE), feed).run()
    published_table = warehouse.versions()
    DailyRun(warehouse, RunSpec(RUN_DATE), feed).run()
    assert warehouse.versions().revision == published_table.revision
    assert collect_sorted_tuples(published_table.read(), "appid") == [(1,)]


def test_task_fails_permanently_after_max_retries(spark, tmp_path, store):
    class BrokenFeed:
        def pages(self):
            raise ConnectionError

    run = DailyRun(Warehouse(spark, store), RunSpec(RUN_DATE), BrokenFeed())
    for _ in range(1 + MAX_TASK_RETRIES):
        with pytest.raises(ConnectionError):
            run.run()
    with pytest.raises(RetriesExhausted, match="select has failed 4 times"):
        run.run()


def test_strict_run_fails_on_malformed_payload(spark, tmp_path):
    with pytest.raises(DataQualityError, match="malformed payloads.*price"):
        jobs.daily_run_initial(
            spark, write_fetched_inputs(tmp_path, {1: "soon"}), strict=True
        )


def test_strict_legacy_run_fails_on_merge_conflict(spark, tmp_path, store):
    conflicting_rows = [
        make_staged_row(row_id, 9, october(2), ccu=row_id) for row_id in (5, 6)
    ]
    existing_versions = [make_version(1, 9, october(1))]
    data_dir = write_fetched_inputs(
        tmp_path,
        {1: 100},
        staged_games=conflicting_rows,
        game_versions=existing_versions,
    )
    with pytest.raises(DataQualityError, match="merge conflicts"):
        jobs.daily_run_legacy(spark, data_dir, strict=True, store=store)
    assert collect_sorted_tuples(
        Warehouse(spark, store).versions().read(), "appid", "is_active"
    ) == [(9, True)]


def test_legacy_run_stops_at_first_batch_without_valid_payload(spark, tmp_path):
    fetched_appids = [*range(1, 101), 401]
    responses = [
        make_response(appid, appid, '{"name": "x"}') for appid in fetched_appids
    ]
    pages = [make_catalog_page(1, range(1, 402))]
    data_dir = write_tables(tmp_path, catalog_pages=pages, detail_responses=responses)
    versions_df = jobs.daily_run_legacy(spark, data_dir)
    assert [
        appid for (appid,) in collect_sorted_tuples(versions_df, "appid")
    ] == fetched_appids[:-1]


@pytest.mark.parametrize("options", [{"mode": "false"}, {"max_apps": -1}])
def test_run_spec_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        RunSpec(RUN_DATE, **options)
