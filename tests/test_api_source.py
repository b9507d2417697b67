"""Tests for reading search results from the paginated API."""

import io
import json
import urllib.error
import urllib.request
from datetime import timedelta

from jobmart.jobs.collect import fetch_pages, retry_failed_pages
from jobmart.operators.pages import plan_remaining_pages, get_page_verdicts
from jobmart.sources.api import (
    HttpSender,
    LiveTransport,
    RecordedTransport,
    read_searches,
)
from tests.support import make_api_page, rows, table, march_utc


def test_total_determines_page_count(spark):
    totals = {1: 0, 2: 1, 3: "110", 4: 111, 5: 221, 6: -5, 7: "many"}
    pages_df = table(
        spark,
        "api_pages",
        [make_api_page(run_id, 0, total=total) for run_id, total in totals.items()],
    )
    request_counts_df = (
        read_searches(pages_df.select("run_id"), RecordedTransport(pages_df))
        .groupBy("run_id")
        .count()
    )
    assert rows(request_counts_df) == [
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 3),
        (5, 4),
        (6, 1),
        (7, 1),
    ]


def test_large_total_plans_each_page_once(spark):
    pages_df = plan_remaining_pages(spark.sql("SELECT 110L * 25000 + 1 AS total"))
    assert rows(
        pages_df.selectExpr(
            "min(page)", "max(page)", "count(DISTINCT page)", "count(*)"
        )
    ) == [(1, 25_001, 25_001, 25_001)]


def test_live_transport_sends_parameters_and_continues_after_page_failure(
    spark, tmp_path
):
    request_log = tmp_path / "requests.jsonl"

    def fake_send(parameters):
        with request_log.open("a") as file:
            print(json.dumps(parameters), file=file)
        if parameters.get("start") == "1":
            raise TimeoutError
        return 200, json.dumps({"jobs": {"total": "221", "job": []}})

    searches_df = spark.sql(
        "SELECT 1L AS run_id, map('keywords', 'spark', 'ind_cd', '301') AS filters"
    )
    responses_df = read_searches(
        searches_df, LiveTransport(fake_send, delay_seconds=0.2)
    )

    assert rows(responses_df, "page", "status") == [
        (0, 200),
        (1, None),
        (2, 200),
        (3, 200),
    ]
    fetch_times = sorted(
        row.fetched_at for row in responses_df.where("page > 0").collect()
    )
    assert fetch_times[-1] - fetch_times[0] >= timedelta(seconds=0.4)
    common_parameters = {
        "count": "110",
        "fields": "posting-date,expiration-date,keyword-code,count",
        "job_mid_cd": "2",
        "ind_cd": "301",
        "keywords": "spark",
    }
    requests = sorted(
        map(json.loads, request_log.read_text().splitlines()),
        key=lambda r: r.get("start", ""),
    )
    assert requests == [
        common_parameters,
        *({**common_parameters, "start": page} for page in "123"),
    ]


def test_http_sender_adds_access_key_and_returns_http_error_as_response(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 429, "Too Many Requests", {}, io.BytesIO(url.encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    # Dummy access key for testing.
    sender = HttpSender("https://api.example.com/search", "not-a-real-key")
    assert sender({"count": "110"}) == (
        429,
        "https://api.example.com/search?access-key=not-a-real-key&count=110",
    )
    assert "not-a-real-key" not in repr(sender)


def test_retry_fetches_only_failed_or_missing_pages_until_run_is_complete(
    spark, tmp_path
):
    request_log = tmp_path / "pages.txt"
    request_log.touch()

    def fake_send(parameters):
        page = parameters.get("start", "0")
        is_retry = page in request_log.read_text().split()
        with request_log.open("a") as file:
            print(page, file=file)
        if page in "02" and not is_retry:
            # Simulate a truncated response body.
            return 200, '{"jobs": {"tot'
        return 200, json.dumps(
            {"jobs": {"total": 221, "job": [{"id": parameters["keywords"]}]}}
        )

    transport = LiveTransport(fake_send, delay_seconds=0)
    searches_df = spark.sql("SELECT 1L AS run_id, map('keywords', 'spark') AS filters")

    pages_df = retry_failed_pages(
        fetch_pages(searches_df, transport, march_utc(19, 1)), transport, attempts=9
    )

    assert rows(get_page_verdicts(pages_df), "page", "verdict") == [
        (page, "ok") for page in range(4)
    ]
    assert sorted(request_log.read_text().split()) == ["0", "0", "1", "2", "2", "3"]
