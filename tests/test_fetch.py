"""Tests for request planning and fetching. The service, API key and responses are fake."""

import gzip
import http.client
import io
import json
import logging
import sys
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from daybook.plans.catch_up import backfill
from daybook.plans.extract import extract, service_source
from daybook.plans.requests import plan_days, plan_history, plan_requests
from daybook.sources import http_client
from daybook.sources.http_client import PageResponse, HttpClient, PageRequest
from daybook.sources.rest import REPEATED_PAGE_MESSAGE, fetch_pages
from tests.builders import DAY_1, DAY_2, make_df, scope, values

cloudpickle.register_pickle_by_value(sys.modules[__name__])

URL = "https://service.invalid/{workspace_id}/{user_id}"
REQUEST = PageRequest(
    "https://service.invalid/w 1/u", "2025-04-21T00:00:00Z", None, 2, 50
)


@dataclass
class CountingService:
    """Fake service that returns ``n`` entries per day for user ``n`` and logs requests to a file."""

    log: Path
    ignores_page: bool = False
    cut_off_answers: int = 0

    def get(self, request: PageRequest) -> PageResponse:
        with self.log.open("a") as log:
            log.write(f"{request}\n")
        user = request.url.rpartition("/")[2]
        if user == "refused":
            return PageResponse(403, "No access")
        if request.page == 2 and self.cut_off_answers:
            self.cut_off_answers -= 1
            return PageResponse(200, '[{"n":')
        size = request.page_size or 3
        offset = 0 if self.ignores_page else (request.page - 1) * size
        return PageResponse(
            200,
            json.dumps([{"n": n} for n in range(int(user))][offset : offset + size]),
        )

    def close(self) -> None:
        pass


class FakeSocket:
    """Replaces the socket of a real HTTP connection so that no port is opened."""

    def __init__(self, *replies: bytes | Exception) -> None:
        self.replies = list(replies)
        self.sent: list[str] = []

    def connect(
        self, scheme: str, host: str, timeout: float
    ) -> http.client.HTTPConnection:
        connection = http.client.HTTPConnection(host, timeout=timeout)
        connection.sock = self
        return connection

    def sendall(self, data: bytes) -> None:
        self.sent.append(data.decode())
        if isinstance(self.replies[0], Exception):
            raise self.replies.pop(0)

    def makefile(self, mode: str) -> io.BytesIO:
        return io.BytesIO(self.replies.pop(0))

    def close(self) -> None:
        pass


def make_http_response(
    status: int, content: bytes = b"", header: str = "Server: none"
) -> bytes:
    head = f"HTTP/1.1 {status} -\r\n{header}\r\nContent-Length: {len(content)}\r\n\r\n"
    return head.encode() + content


@pytest.fixture
def pauses(monkeypatch):
    sleep_durations = []
    monkeypatch.setattr(http_client.time, "sleep", sleep_durations.append)
    return sleep_durations


@pytest.fixture
def service(tmp_path):
    return CountingService(tmp_path / "requests.log")


def fetch_page_lengths(responses):
    pages_by_user = {}
    for user, _, status, text in values(responses, "user_id", "page", "status", "body"):
        pages_by_user.setdefault(user, []).append(
            len(json.loads(text)) if status == 200 else text
        )
    return pages_by_user


def test_request_windows_run_from_midnight_to_midnight(spark):
    plan = plan_requests(make_df(spark, "source_scopes", [scope()]), URL, DAY_1, DAY_2)
    assert values(plan, "window_start", "window_end", "url") == [
        ("2025-04-21T00:00:00Z", "2025-04-22T00:00:00Z", "https://service.invalid/w/u"),
        ("2025-04-22T00:00:00Z", "2025-04-23T00:00:00Z", "https://service.invalid/w/u"),
    ]


@pytest.mark.parametrize(
    ("day", "bound"), [(None, None), ("2020-01-01", "2020-01-01T00:00:00Z")]
)
def test_history_plan_is_single_request_with_optional_bounds(spark, day, bound):
    scopes = make_df(spark, "source_scopes", [scope()])
    columns = ["window_start", "window_end"]
    assert values(plan_history(scopes, URL, since=day), *columns) == [(bound, None)]
    plan = plan_history(scopes, URL, before=day, page_size=7)
    assert values(plan, *columns, "page_size") == [(None, bound, 7)]


def test_reversed_date_ranges_raise_or_log_warning(spark, caplog):
    scopes = make_df(spark, "source_scopes", [scope(first=DAY_2, last=DAY_1)])
    with pytest.raises(ValueError):
        plan_requests(scopes, URL, DAY_2, DAY_1)
    with caplog.at_level(logging.WARNING):
        assert plan_requests(scopes, URL, DAY_1, DAY_2).isEmpty()
    assert "1 scope rows end before they start" in caplog.text


def test_pagination_stops_at_short_or_failed_page(spark, service):
    scopes = [scope(user, page_size=2) for user in ("0", "4", "5", "refused")] + [
        scope("7")
    ]
    plan = plan_requests(make_df(spark, "source_scopes", scopes), URL, DAY_1, DAY_1)
    assert fetch_page_lengths(fetch_pages(plan, service)) == {
        "0": [0],
        "4": [2, 2, 0],
        "5": [2, 2, 1],
        "7": [3, 3, 1, 0],
        "refused": ["No access"],
    }


def test_small_plan_uses_all_connections(spark, service):
    connections = int(spark.conf.get("spark.sql.shuffle.partitions"))
    scopes = make_df(
        spark, "source_scopes", [scope("0", workspace_id=f"w{n}") for n in range(100)]
    )
    plan = plan_requests(scopes, URL, DAY_1, DAY_2)
    responses_df = fetch_pages(plan, service, connections=connections)
    assert (
        len(set(responses_df.select(F.spark_partition_id()).collect())) == connections
    )


def test_max_pages_limits_pagination(spark, service):
    plan = plan_days(
        make_df(spark, "source_scopes", [scope("5", page_size=2)]), URL, [DAY_1]
    )
    assert fetch_page_lengths(fetch_pages(plan, service, max_pages=1)) == {"5": [2]}


def test_fetch_fails_when_service_ignores_page_number(spark, service):
    service.ignores_page = True
    plan = plan_days(
        make_df(spark, "source_scopes", [scope("5", page_size=2)]), URL, [DAY_1]
    )
    assert fetch_page_lengths(fetch_pages(plan, service)) == {
        "5": [2, REPEATED_PAGE_MESSAGE]
    }


def test_truncated_page_is_retried_or_leaves_day_pending(spark, lake, service):
    def run_backfill(n_truncated):
        service.cut_off_answers = n_truncated
        scopes = make_df(spark, "source_scopes", [scope("5", page_size=2)])
        with service_source(scopes, URL, service) as fetch:
            return backfill(lake, fetch, DAY_1, DAY_1).actions[DAY_1]

    assert run_backfill(n_truncated=99) == "failed" and lake.raw.days() == []
    assert run_backfill(n_truncated=2) == "loaded"
    assert values(lake.bronze.read(), "n") == [0, 1, 2, 3, 4]


def test_extract_sends_no_duplicate_requests(spark, lake, service):
    scopes = make_df(spark, "source_scopes", [scope("5", page_size=2)] * 2)
    with service_source(scopes, URL, service) as fetch:
        extract(fetch([DAY_1, DAY_2]), lake.raw)
    requests = service.log.read_text().splitlines()
    assert len(requests) == len(set(requests)) == lake.raw.read().count() == 6


def test_sends_api_key_in_header_and_omits_unset_params():
    socket = FakeSocket(make_http_response(200, "[]é".encode()))
    client = HttpClient("made-up-key", connect=socket.connect)
    assert client.get(REQUEST) == PageResponse(200, "[]é")
    request_line, *headers = socket.sent[0].splitlines()
    target = "/w%201/u?start=2025-04-21T00%3A00%3A00Z&page-size=50&page=2"
    assert request_line == f"GET {target} HTTP/1.1"
    assert "x-api-key: made-up-key" in headers
    assert "made-up-key" not in repr(client)


def test_retries_transient_errors_with_exponential_backoff(pauses):
    socket = FakeSocket(
        TimeoutError(),
        make_http_response(503),
        make_http_response(429, header="Retry-After: 30"),
        make_http_response(200, gzip.compress(b"[]"), "Content-Encoding: gzip"),
    )
    assert HttpClient(connect=socket.connect).get(REQUEST) == PageResponse(200, "[]")
    assert 0.5 <= pauses[0] <= 1 <= pauses[1] <= 2 and pauses[2] == 30


def test_retries_are_bounded(pauses):
    socket = FakeSocket(*[TimeoutError("too slow")] * 9)
    response = HttpClient(max_attempts=3, connect=socket.connect).get(REQUEST)
    assert (response, len(socket.sent)) == (
        PageResponse(None, "TimeoutError: too slow"),
        3,
    )


def test_keeps_sending_requests_during_outage_and_resumes_retries_after_recovery(
    pauses,
):
    socket = FakeSocket(
        *[make_http_response(503)] * (20 * 2 + 5),
        make_http_response(200),
        make_http_response(503),
        make_http_response(200),
    )
    client = HttpClient(max_attempts=2, connect=socket.connect)
    assert [client.get(REQUEST).status for _ in range(27)] == [503] * 25 + [200] * 2
    assert socket.replies == []


@pytest.mark.parametrize("status", [204, 302, 401])
def test_non_retryable_status_is_returned_without_retry_or_redirect(status):
    socket = FakeSocket(
        make_http_response(status, header="Location: https://elsewhere.invalid/")
    )
    assert HttpClient(connect=socket.connect).get(REQUEST) == PageResponse(status, "")


def test_requests_respect_rate_limit(pauses):
    client = HttpClient(
        requests_per_second=0.1,
        connect=FakeSocket(*[make_http_response(200)] * 2).connect,
    )
    client.get(REQUEST)
    client.get(REQUEST)
    assert pauses == [0, pytest.approx(10, abs=1)]
