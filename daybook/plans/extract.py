"""Validate responses and land their bodies in the raw zone.

A run fetches one day for all scopes. Landing a run is all-or-nothing, so the raw zone never
contains a day with missing scopes.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.days import Day
from daybook.functions.json_lines import gives_rows
from daybook.functions.responses import (
    body_bytes,
    failure_message,
    is_accepted,
    verdict,
)
from daybook.operators.filters import filter_by_days
from daybook.plans.requests import plan_requests
from daybook.schemas import RESPONSE_KEY
from daybook.sources import raw_objects
from daybook.sources.http_client import Client
from daybook.sources.rest import fetch_pages
from daybook.sources.scratch import ScratchTable
from daybook.sources.zones import RawZone

logger = logging.getLogger(__name__)

PART_BYTES = 64 << 20

_MAX_MESSAGE_CHARS = 2_000
# Approximate size of a raw zone line, excluding its body.
_LINE_OVERHEAD_BYTES = 160

# Returns the responses for the given days, from the API or from a table of recorded responses.
ResponseSource = Callable[[list[date]], DataFrame]


class ResponseError(RuntimeError):
    """Raised when a response fails validation in strict mode."""


class Run(NamedTuple):
    """The validation result for one run, and its estimated size in the raw zone.

    A failed run carries the status and message of one of its failed responses.
    """

    load_day: date
    run_no: int
    passed: bool
    has_rows: bool
    status: int | None
    message: str | None
    n_bytes: int


def validate_responses(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Return each distinct response with its ``verdict``, ``message`` and ``n_bytes``.

    With ``strict``, any rejected response raises ``ResponseError`` with its message.
    """
    validated_df = responses.select(
        *RESPONSE_KEY,
        verdict().alias("verdict"),
        failure_message().alias("message"),
        body_bytes().alias("n_bytes"),
    )
    if strict and (
        rejected_row := validated_df.filter(F.col("verdict") != "ok").first()
    ):
        raise ResponseError(rejected_row.message or rejected_row.verdict)
    return validated_df.distinct()


def validate_runs(responses: DataFrame, strict: bool = False) -> list[Run]:
    """Validate the runs in ``responses`` and return them sorted by day and run number.

    Failed runs are logged, or raise ``ResponseError`` with ``strict``.
    """
    message = F.substring(failure_message(), 1, _MAX_MESSAGE_CHARS).alias("message")
    failure = F.when(~is_accepted(), F.struct("status", message))
    has_rows = is_accepted() & gives_rows(F.col("body"))
    n_bytes = body_bytes() + _LINE_OVERHEAD_BYTES
    agg_exprs = F.bool_or("has_rows").alias("has_rows"), F.sum("n_bytes").alias(
        "n_bytes"
    )
    # A max over strings needs a sort. Grouping by failure first keeps the bodies out of that sort.
    runs_df = (
        responses.withColumns(
            {"failure": failure, "has_rows": has_rows, "n_bytes": n_bytes}
        )
        .groupBy("load_day", "run_no", "failure")
        .agg(*agg_exprs)
        .groupBy("load_day", "run_no")
        .agg(F.max("failure").alias("failure"), *agg_exprs)
        .select(
            "load_day",
            "run_no",
            F.isnull("failure"),
            "has_rows",
            "failure.*",
            "n_bytes",
        )
    )
    runs = sorted(Run(*row) for row in runs_df.collect())
    for run in runs:
        if not run.passed:
            cause = f"status {run.status or 'unknown'}: {run.message or 'no answer'}"
            error_message = f"Run {run.run_no} of {run.load_day} failed with {cause}"
            if strict:
                raise ResponseError(error_message)
            logger.warning(error_message)
    return runs


def latest_run_per_day(runs: Iterable[Run]) -> list[Run]:
    """Return the run with the highest run number for each day."""
    return list({run.load_day: run for run in sorted(runs)}.values())


def filter_responses_by_runs(responses: DataFrame, runs: Iterable[Run]) -> DataFrame:
    """Filter ``responses`` to ``runs``, using a predicate that is pushed down to the scan."""
    days_by_run_no = defaultdict(list)
    for run in runs:
        days_by_run_no[run.run_no].append(run.load_day)
    predicates = [
        (F.col("run_no") == run_no) & F.col("load_day").isin(days)
        for run_no, days in days_by_run_no.items()
    ]
    return responses.filter(reduce(or_, predicates, F.lit(False)))


def land_runs(
    responses: DataFrame,
    raw: RawZone,
    runs: Sequence[Run],
    part_bytes: int = PART_BYTES,
) -> None:
    """Overwrite each run's day partition with its response bodies, in one shuffle and one write.

    A large day is split into parts of about ``part_bytes``, written by separate tasks.
    """
    if runs:
        n_parts_by_day = F.map_from_arrays(
            F.lit([run.load_day for run in runs]),
            F.lit([run.n_bytes // part_bytes + 1 for run in runs]),
        )
        selected_df = filter_responses_by_runs(responses, runs)
        raw.write_days(
            raw_objects.from_responses(selected_df, n_parts_by_day[F.col("load_day")])
        )


def extract(
    responses: DataFrame,
    raw: RawZone,
    days: Iterable[Day] | None = None,
    strict: bool = False,
) -> list[Run]:
    """Land the latest passing run for each of ``days``, and return all runs' validation results."""
    responses = filter_by_days(responses, days)
    runs = validate_runs(responses, strict)
    land_runs(responses, raw, latest_run_per_day(run for run in runs if run.passed))
    return runs


@contextmanager
def service_source(
    scopes: DataFrame,
    url_template: str,
    client: Client,
    run_no: int = 1,
    max_pages: int | None = None,
    connections: int | None = None,
) -> Iterator[ResponseSource]:
    """Yield a ``ResponseSource`` that fetches from the API; see ``fetch_pages`` for the options.

    Responses are materialized to shared storage first, so validating and landing them does not
    repeat any request. They remain readable until the next call or until the context exits.
    """
    with ScratchTable() as scratch:

        def fetch(days: list[date]) -> DataFrame:
            requests_df = filter_by_days(
                plan_requests(scopes, url_template, min(days), max(days)), days
            )
            return scratch.save(
                fetch_pages(requests_df, client, run_no, max_pages, connections)
            )

        yield fetch
