"""Tests that compare sketch-based and sample-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from random import Random

import pytest

from playshelf.plans.catalog.jobs import validity_estimate
from playshelf.plans.dashboard.jobs import approx_genre_quantiles
from playshelf.plans.staging.jobs import approx_daily_reach
from tests.rows import (
    october,
    make_catalog_page,
    make_response,
    make_staged_row,
    make_version,
    write_tables,
)
from tests.support import run_duckdb_query


def test_daily_reach_is_within_five_percent(spark, tmp_path):
    rng = Random(0)
    load_dates = [october(day) for day in (1, 2, 7, 8, 20)]
    rows = [
        make_staged_row(n, rng.randrange(20_000) << 33, rng.choice(load_dates))
        for n in range(30_000)
    ]
    rows += [make_staged_row(-1, 5, october(31))] * 3
    daily_reach = approx_daily_reach(
        spark, write_tables(tmp_path, staged_games=rows)
    ).collect()
    assert sorted(day.load_date for day in daily_reach) == [*load_dates, october(31)]
    for day in daily_reach:
        assert day.n_rows == sum(row["load_date"] == day.load_date for row in rows)
        for estimate, lookback_days in (
            (day.apps_day, 0),
            (day.apps_week, 6),
            (day.apps_total, 99),
        ):
            window_start = day.load_date - timedelta(lookback_days)
            appids = {
                row["appid"]
                for row in rows
                if window_start <= row["load_date"] <= day.load_date
            }
            assert estimate == pytest.approx(len(appids), rel=0.05)


def test_genre_quantile_rank_error_is_within_one_percent(spark, tmp_path):
    rng = Random(0)
    values_by_group = defaultdict(list)
    genres = [["a"], ["a", "a", "b"], [""], []]
    games = [
        make_version(
            n, n, october(1), genre=genres[n % 4], price=rng.random(), ccu=n % 7 or None
        )
        for n in range(20_000)
    ]
    games.append(make_version(-1, -1, october(1), genre=["lone"], price=None))
    for game in games:
        for genre in set(game["genre"]) - {""}:
            for metric in ("price", "average_forever", "ccu"):
                if game[metric] is not None:
                    values_by_group[genre, metric].append(game[metric])
    quantile_rows = approx_genre_quantiles(
        spark, write_tables(tmp_path, game_versions=games)
    ).collect()
    assert sorted((row.genre, row.metric) for row in quantile_rows) == sorted(
        values_by_group
    )
    for row in quantile_rows:
        values = sorted(values_by_group[row.genre, row.metric])
        tolerance = 0.01 * len(values) + 1
        assert row.n_values == len(values)
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_validity_sample_ignores_catalog_order_and_duplicates(spark, tmp_path):
    pages = [make_catalog_page(1, [1] * 5000), make_catalog_page(2, range(1, 10_001))]
    responses = [make_response(appid, appid, '{"a": 1}') for appid in range(1, 3001)]
    data_dir = write_tables(tmp_path, catalog_pages=pages, detail_responses=responses)
    (estimate,) = validity_estimate(spark, data_dir).collect()
    assert estimate == (10_000, 2500, pytest.approx(0.3, abs=0.04))


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_validity_estimate_is_exact_when_all_ids_are_sampled(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    verdicts = run_duckdb_query("last_responses", data_dir)["verdict"].to_pylist()
    expected = (
        len(verdicts),
        len(verdicts),
        verdicts.count("valid") / max(len(verdicts), 1),
    )
    assert validity_estimate(spark, data_dir).collect() == [expected]
