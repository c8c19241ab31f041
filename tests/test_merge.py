"""Tests for SCD Type 2 merges, audits and repairs of the version history."""

import pytest
from pyspark.sql.functions import col

from playshelf.operators import maintenance, merge
from playshelf.operators.close_only_merge import compute_close_only_changes
from playshelf.plans.versions import jobs
from playshelf.schemas import VERSION_SCHEMA
from playshelf.sources.inputs import read_input
from playshelf.sources.scratch import materialize
from playshelf.sources.warehouse import Warehouse
from tests.awkward_tables import LOAD_DATES
from tests.rows import make_input_df, october, make_staged_row, make_version
from tests.support import assert_same_rows, collect_sorted_tuples

OLD = october(1)
NEW = october(14)
LATER = october(20)
OPEN_SINCE_OLD = (OLD, None, True)
OPEN_SINCE_NEW = (NEW, None, True)
CLOSED = (OLD, NEW, False)

# Each case holds the stored version, the staged snapshot, and the expected validity periods
# after the daily merge and after the close-only merge.
CASES = {
    "unchanged": ({}, {}, [OPEN_SINCE_OLD], [OPEN_SINCE_OLD]),
    "changed": ({}, {"price": 2.0}, [CLOSED, OPEN_SINCE_NEW], [CLOSED]),
    "new game": (None, {}, [OPEN_SINCE_NEW], [OPEN_SINCE_NEW]),
    "null is no change": (
        {"ccu": None},
        {"name": None},
        [OPEN_SINCE_OLD],
        [OPEN_SINCE_OLD],
    ),
    "tag order": (
        {"tags": ["b", "a"]},
        {"tags": ["a", "b"]},
        [OPEN_SINCE_OLD],
        [CLOSED],
    ),
    "joined lists": (
        {"genre": ["a,b"]},
        {"genre": ["a", "b"]},
        [OPEN_SINCE_OLD],
        [OPEN_SINCE_OLD],
    ),
    "closed game": (
        {"valid_to": NEW, "is_active": False},
        {},
        [CLOSED, OPEN_SINCE_NEW],
        [CLOSED],
    ),
    "late": (
        {"valid_from": LATER},
        {"ccu": 2},
        [(LATER, None, True)],
        [(LATER, NEW, False)],
    ),
}


@pytest.fixture(scope="module")
def periods(spark):
    """Map each case to its validity periods after the daily merge and after the close-only merge."""
    cases = list(enumerate(CASES.values()))
    version_rows = [
        make_version(n, n, OLD, **case[0]) for n, case in cases if case[0] is not None
    ]
    versions = make_input_df(spark, "game_versions", version_rows)
    staged = make_input_df(
        spark,
        "staged_games",
        [make_staged_row(n, n, NEW, **case[1]) for n, case in cases],
    )
    daily_changes = merge.compute_daily_changes(
        merge.build_daily_snapshots(staged), versions
    )
    period_columns = ("appid", "valid_from", "valid_to", "is_active")
    merged_tables = [
        collect_sorted_tuples(merge.apply_changes(versions, changes), *period_columns)
        for changes in (daily_changes, compute_close_only_changes(staged, versions))
    ]
    return {
        name: tuple(
            [row[1:] for row in table if row[0] == appid] for table in merged_tables
        )
        for appid, name in enumerate(CASES)
    }


@pytest.mark.parametrize("case", CASES)
def test_merge_produces_expected_validity_periods(periods, case):
    assert periods[case] == CASES[case][2:]


def test_merge_into_empty_table_keeps_plan_constraints_bounded(
    spark, awkward_dir, store
):
    snapshots = merge.build_daily_snapshots(
        read_input(spark, awkward_dir, "staged_games")
    )
    changes = merge.compute_daily_changes(
        snapshots, Warehouse(spark, store).versions().read()
    )
    checkpoint = (
        changes.openings._jdf.queryExecution().analyzed().collectLeaves().head()
    )
    assert checkpoint.constraints().size() < 100


def test_backlog_merge_matches_sequential_daily_merges(spark, awkward_dir):
    versions = read_input(spark, awkward_dir, "game_versions")
    snapshots = merge.build_daily_snapshots(
        read_input(spark, awkward_dir, "staged_games")
    )
    for load_date in LOAD_DATES:
        changes = merge.compute_daily_changes(
            snapshots.filter(col("load_date") == load_date), versions
        )
        versions = materialize(merge.apply_changes(versions, changes))
    assert versions.select("version_id").distinct().count() == versions.count()
    backlog_result = jobs.scd_merge_backlog(spark, awkward_dir)
    assert_same_rows(
        backlog_result.toArrow(), merge.drop_version_id(versions).toArrow()
    )


def test_daily_merge_rerun_is_idempotent_and_reports_late_snapshots(
    spark, awkward_dir, store
):
    first_result = jobs.scd_merge_day(spark, awkward_dir, store=store)
    assert_same_rows(
        jobs.scd_merge_day(spark, awkward_dir, store=store).toArrow(),
        first_result.toArrow(),
    )
    late_snapshots = (
        Warehouse(spark, store).find(f"reports/late_snapshots/{NEW}").read()
    )
    initial_versions = read_input(spark, awkward_dir, "game_versions")
    new_games = set(
        collect_sorted_tuples(
            first_result.join(initial_versions, "appid", "anti"), "appid"
        )
    )
    assert new_games and new_games <= set(
        collect_sorted_tuples(late_snapshots, "appid")
    )


def test_late_arrivals_replace_only_affected_games(spark, awkward_dir, store):
    jobs.versions_partitioned_write(spark, awkward_dir, store)
    rebuilt = jobs.scd_late_arrivals(spark, awkward_dir, store)
    unaffected = read_input(spark, awkward_dir, "game_versions").join(
        rebuilt, "appid", "anti"
    )
    expected = unaffected.select(VERSION_SCHEMA.names).unionByName(
        rebuilt.drop("origin")
    )
    stored = Warehouse(spark, store).versions().read()
    assert_same_rows(merge.drop_version_id(stored).toArrow(), expected.toArrow())


def test_history_build_passes_audit(spark, awkward_dir, store):
    jobs.scd_history_build(spark, awkward_dir, store)
    assert maintenance.audit_versions(
        Warehouse(spark, store).versions().read()
    ).isEmpty()


def test_repair_fixes_audit_violations_and_is_idempotent(spark, awkward_dir):
    corrupted = read_input(spark, awkward_dir, "game_versions")
    repaired = maintenance.repair_versions(corrupted).drop("repaired")
    assert not maintenance.audit_versions(corrupted).isEmpty()
    assert maintenance.audit_versions(repaired).isEmpty()
    assert maintenance.repair_versions(repaired).filter("repaired").isEmpty()
