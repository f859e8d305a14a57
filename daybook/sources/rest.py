"""Run the paginated REST requests of a request plan on the executors."""

import itertools
import json
import sys
import time
from collections.abc import Iterator
from contextlib import closing, suppress
from datetime import UTC, datetime
from http import HTTPStatus

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from daybook.schemas import RESPONSES_SCHEMA, SCOPE_DAY_KEY
from daybook.sources import http_client
from daybook.sources.http_client import PageResponse, Client, PageRequest

# A fetch runs only these two modules in Python workers. Pickling them by value ships them with
# the task, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(http_client)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPEATED_PAGE_MESSAGE = (
    "The service sent the previous page again; check the page parameter"
)
UNREADABLE_PAGE_MESSAGE = (
    "The page is no JSON array, so it is unknown whether more follow: "
)

_MAX_READ_ATTEMPTS = 3
_MAX_BATCH_ROWS = 10_000
_MAX_BATCH_CHARS = 8_000_000


def fetch_pages(
    plan_df: DataFrame,
    client: Client,
    run_no: int = 1,
    max_pages: int | None = None,
    connections: int | None = None,
) -> DataFrame:
    """Fetch every request in ``plan_df`` and return one response row per page.

    Pagination stops at a partial or failed page, or at ``max_pages``. With the service's default
    page size, only an empty page counts as partial. An unparseable page is retried and then recorded
    as a failure with a null status; it is never mistaken for the last page.

    Requests are partitioned by scope and day across ``connections`` tasks, which limits the load on
    the service. Each task yields pages in batches, so a long result is never held in memory.

    Every action on the result repeats the requests, so write it once and read it back.
    """
    arrow_schema = to_arrow_schema(DataType.fromDDL(RESPONSES_SCHEMA))

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(client):
            requests = (request for batch in batches for request in batch.to_pylist())
            page_iterators = (
                _paginate(request, client, run_no, max_pages) for request in requests
            )
            for responses in _batch_responses(
                itertools.chain.from_iterable(page_iterators)
            ):
                yield pa.RecordBatch.from_pylist(responses, arrow_schema)

    connections = connections or plan_df.sparkSession.sparkContext.defaultParallelism
    requests_df = plan_df.select(
        *SCOPE_DAY_KEY, "url", "window_start", "window_end", "page_size"
    )
    # Repartition on a hash: with the plain columns Spark could reuse the plan's shuffle and coalesce
    # its small partitions, even though the cost is in the HTTP requests rather than the data size.
    repartitioned_df = requests_df.repartition(connections, F.xxhash64(*SCOPE_DAY_KEY))
    return repartitioned_df.mapInArrow(fetch_partition, RESPONSES_SCHEMA)


def _paginate(
    request: dict, client: Client, run_no: int, max_pages: int | None
) -> Iterator[dict]:
    page_size = request["page_size"] or None
    window = request["window_start"], request["window_end"]
    previous_body = None
    for page in itertools.islice(itertools.count(1), max_pages):
        start_time = time.monotonic()
        response, record_count = _read_page(
            client, PageRequest(request["url"], *window, page, page_size)
        )
        if page > 1 and response.body == previous_body:
            response = PageResponse(None, REPEATED_PAGE_MESSAGE)
            record_count = 0
        yield {
            **request,
            **response._asdict(),
            "run_no": run_no,
            "page": page,
            "received_at": datetime.now(UTC),
            "elapsed_ms": int((time.monotonic() - start_time) * 1000),
        }
        if record_count < (page_size or 1):
            return
        previous_body = response.body


def _read_page(client: Client, request: PageRequest) -> tuple[PageResponse, int]:
    """Return the response and its record count, which is 0 if the load will reject the response."""
    for _ in range(_MAX_READ_ATTEMPTS):
        response = client.get(request)
        if response.status != HTTPStatus.OK or not response.body:
            return response, 0
        with suppress(ValueError):
            if isinstance(records := json.loads(response.body), list):
                return response, len(records)
    return PageResponse(None, UNREADABLE_PAGE_MESSAGE + response.body), 0


def _batch_responses(responses: Iterator[dict]) -> Iterator[list[dict]]:
    batch, char_count = [], 0
    for response in responses:
        batch.append(response)
        char_count += len(response["body"] or "")
        if len(batch) >= _MAX_BATCH_ROWS or char_count >= _MAX_BATCH_CHARS:
            yield batch
            batch, char_count = [], 0
    if batch:
        yield batch
