"""HTTP client for fetches, using a keep-alive connection with a timeout and bounded retries."""

import gzip
import http.client
import random
import time
import zlib
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol
from urllib.parse import quote, urlencode, urlsplit

# Names of the service's API key header and query parameters.
KEY_HEADER = "x-api-key"
START_PARAMETER = "start"
END_PARAMETER = "end"
PAGE_SIZE_PARAMETER = "page-size"

RETRIED_STATUSES = frozenset({None, 408, 429, 500, 502, 503, 504})
_CONNECTION_ERRORS = (OSError, EOFError, http.client.HTTPException, zlib.error)


class PageRequest(NamedTuple):
    """A request for one page of a scope's entries. A None bound or size uses the API default."""

    url: str
    window_start: str | None
    window_end: str | None
    page: int
    page_size: int | None


class PageResponse(NamedTuple):
    """A page response. On a connection error, the status is None and the body holds the error."""

    status: int | None
    body: str | None


class Client(Protocol):
    """The client interface that a fetch requires. Each task gets its own pickled copy."""

    def get(self, request: PageRequest) -> PageResponse: ...

    def close(self) -> None: ...


def open_connection(
    scheme: str, host: str, timeout: float
) -> http.client.HTTPConnection:
    """Create a connection to ``host``, with certificate verification for HTTPS."""
    connection_cls = (
        http.client.HTTPSConnection if scheme == "https" else http.client.HTTPConnection
    )
    return connection_cls(host, timeout=timeout)


@dataclass
class HttpClient:
    """Sends requests with the API key in a header, keeping it out of URLs, rows and query plans.

    Requests that time out, are throttled or hit a server error get up to ``max_attempts`` attempts,
    with exponential backoff that honors ``Retry-After``. Once ``outage_after`` consecutive requests
    have exhausted their attempts, the service is considered down: requests are still sent, but
    without retries, until one gets through.
    Redirects are not followed, as they could leak the key. ``requests_per_second`` is a rate limit
    per connection.
    """

    api_key: str = field(default="", repr=False)
    timeout_seconds: float = 30.0
    max_attempts: int = 4
    outage_after: int = 20
    first_pause_seconds: float = 1.0
    longest_pause_seconds: float = 60.0
    requests_per_second: float | None = None
    page_parameter: str = "page"
    connect: Callable[[str, str, float], http.client.HTTPConnection] = open_connection

    def __post_init__(self) -> None:
        if self.max_attempts < 1:
            raise ValueError("max_attempts must be at least 1")
        self._connections: dict[tuple[str, str], http.client.HTTPConnection] = {}
        self._next_request_at = 0.0
        self._failures_in_a_row = 0

    def get(self, request: PageRequest) -> PageResponse:
        is_down = self._failures_in_a_row >= self.outage_after
        response, retry_after = self._send(request)
        for retry in range(0 if is_down else self.max_attempts - 1):
            if response.status not in RETRIED_STATUSES:
                break
            backoff = self.first_pause_seconds * 2**retry * random.uniform(0.5, 1.0)
            time.sleep(min(max(backoff, retry_after), self.longest_pause_seconds))
            response, retry_after = self._send(request)
        has_failed = response.status in RETRIED_STATUSES
        if is_down and has_failed:
            time.sleep(
                min(
                    max(self.first_pause_seconds, retry_after),
                    self.longest_pause_seconds,
                )
            )
        self._failures_in_a_row = self._failures_in_a_row + 1 if has_failed else 0
        return response

    def close(self) -> None:
        while self._connections:
            self._connections.popitem()[1].close()

    def _send(self, request: PageRequest) -> tuple[PageResponse, int]:
        """Send the request once and return the response and its ``Retry-After`` in seconds."""
        self._keep_pace()
        url = urlsplit(request.url)
        origin = (url.scheme, url.netloc)
        query = "&".join(filter(None, [url.query, self._parameters(request)]))
        headers = {KEY_HEADER: self.api_key, "Accept-Encoding": "gzip"}
        try:
            if origin not in self._connections:
                self._connections[origin] = self.connect(*origin, self.timeout_seconds)
            connection = self._connections[origin]
            connection.request(
                "GET", f"{quote(url.path, safe='/%')}?{query}", headers=headers
            )
            response = connection.getresponse()
            content = response.read()
            if response.getheader("Content-Encoding") == "gzip":
                content = gzip.decompress(content)
        except _CONNECTION_ERRORS as error:
            self.close()
            return PageResponse(None, f"{type(error).__name__}: {error}"), 0
        retry_after = response.getheader("Retry-After") or ""
        page_response = PageResponse(
            response.status, content.decode("utf-8", errors="replace")
        )
        return page_response, int(retry_after) if retry_after.isdecimal() else 0

    def _parameters(self, request: PageRequest) -> str:
        parameters = {
            START_PARAMETER: request.window_start,
            END_PARAMETER: request.window_end,
            PAGE_SIZE_PARAMETER: request.page_size,
            self.page_parameter: request.page,
        }
        return urlencode({name: value for name, value in parameters.items() if value})

    def _keep_pace(self) -> None:
        if self.requests_per_second:
            time.sleep(max(0.0, self._next_request_at - time.monotonic()))
            self._next_request_at = time.monotonic() + 1 / self.requests_per_second
