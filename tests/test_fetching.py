"""Tests for API fetching, using local files and stubbed responses in place of the web services."""

import io
import time
from pathlib import Path
from urllib.error import HTTPError

import pytest

from playshelf.plans.daily import jobs
from playshelf.plans.daily.feeds import CatalogUnavailable, LiveFeed
from playshelf.plans.dates import RUN_DATE
from playshelf.sources import http
from playshelf.sources.http import RateLimitedClient
from playshelf.sources.warehouse import Warehouse
from playshelf.sources.web import WebService
from tests.rows import make_catalog_page
from tests.support import collect_sorted_tuples


def make_file_service(
    directory: Path, catalog_appids, bodies: dict[int, str], **options
) -> WebService:
    """Build a service backed by file URLs. Requesting an id without a file simulates a timeout."""
    (directory / "list.json").write_text(make_catalog_page(0, catalog_appids)["body"])
    for appid, body in bodies.items():
        (directory / f"{appid}.json").write_text(body, encoding="utf-8")
    base_url = directory.as_uri()
    client = RateLimitedClient(pause_seconds=0, backoff_seconds=0)
    return WebService(
        f"{base_url}/list.json", base_url + "/{appid}.json", client=client, **options
    )


@pytest.mark.parametrize(
    "statuses, waits",
    [
        ([200], [3]),
        ([404], [3]),
        ([429, None, 503, 200], [3, 3, 4, 8]),
        ([500] * 6, [3, 3, 4, 8, 16, 32]),
    ],
)
def test_client_rate_limits_and_retries_with_backoff(monkeypatch, statuses, waits):
    sleep_calls = []
    status_iter = iter([*statuses, 200])
    monkeypatch.setattr(time, "sleep", sleep_calls.append)
    client = RateLimitedClient(
        pause_seconds=3, get=lambda url, timeout: (next(status_iter), None)
    )
    assert [attempt["http_status"] for attempt in client.attempts("url")] == statuses
    assert sleep_calls == waits


def test_http_get_returns_error_status_without_raising(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 429, "slow down", {}, io.BytesIO())

    monkeypatch.setattr(http, "urlopen", raise_http_error)
    assert http.http_get("url", 1) == (429, None)


def test_batched_fetch_stores_each_attempt_once(spark, tmp_path, store):
    bodies = {1: '{"name": "探索"}', 2: '{"appid": 999999}', 4: "<html>"}
    service = make_file_service(
        tmp_path, [1, 2, 3, 1, 4, 0], bodies, lanes=3, ids_per_lane=1
    )
    outcomes = jobs.fetch_catalog_details(spark, service, store=store)
    assert collect_sorted_tuples(outcomes, "appid", "verdict", "n_responses") == [
        (1, "valid", 1),
        (2, "placeholder", 1),
        (3, "http_error", 6),
        (4, "unparseable", 1),
    ]
    response_table = Warehouse(spark, store).find("fetched/detail_responses")
    assert response_table.revision.number == 2
    assert (
        response_table.read().select("response_id").distinct().count()
        == response_table.read().count()
        == 9
    )


def test_fetch_task_count_is_capped_at_configured_concurrency(spark, tmp_path):
    service = make_file_service(tmp_path, [], {}, lanes=2)
    requests = service.detail_requests(spark.range(40, numPartitions=8).toDF("appid"))
    assert service.fetch(requests).rdd.getNumPartitions() == 2


def test_restart_fetches_only_missing_responses(spark, tmp_path, store):
    warehouse = Warehouse(spark, store)
    initial_feed = LiveFeed(
        warehouse, RUN_DATE, make_file_service(tmp_path, [], {0: "before", 1: "before"})
    )
    initial_feed.responses(spark.range(1).toDF("appid"))
    restarted_feed = LiveFeed(
        warehouse, RUN_DATE, make_file_service(tmp_path, [], {0: "after", 1: "after"})
    )
    responses = restarted_feed.responses(spark.range(2).toDF("appid"))
    ordered_responses = [
        row[1:]
        for row in collect_sorted_tuples(responses, "response_id", "appid", "body")
    ]
    assert ordered_responses == [(0, "before"), (1, "after")]


def test_live_run_fails_when_catalog_is_unavailable(spark, tmp_path, store):
    client = RateLimitedClient(pause_seconds=0, backoff_seconds=0)
    service = WebService((tmp_path / "absent").as_uri(), "unused", client=client)
    with pytest.raises(CatalogUnavailable):
        jobs.daily_run_live(spark, service, store, RUN_DATE)


def test_live_run_fetches_only_catalog_head_and_selected_apps(spark, tmp_path, store):
    catalog_appids = range(1, 151)
    service = make_file_service(
        tmp_path, catalog_appids, dict.fromkeys(catalog_appids, '{"price": "999"}')
    )
    stored = jobs.daily_run_live(spark, service, store, RUN_DATE, max_apps=120)
    assert collect_sorted_tuples(stored, "appid", "price") == [
        (appid, 9.99) for appid in catalog_appids[:120]
    ]
    assert (
        Warehouse(spark, store).find("fetched/detail_responses").read().count() == 120
    )
