"""The initial load: fetch each scope's full history in one time window and partition it by day."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.instants import parse_instant, utc_day
from daybook.functions.responses import body_bytes
from daybook.operators.drift import union_with_schema_drift
from daybook.operators.fields import get_text
from daybook.operators.filters import days_of, filter_by_days
from daybook.operators.skew import enable_skew_join
from daybook.plans.convert import to_columnar_rows
from daybook.plans.extract import ResponseError, validate_responses
from daybook.plans.merge import outside_scopes
from daybook.plans.publish import publish_all_days
from daybook.schemas import SCOPE_KEY
from daybook.sources import raw_objects
from daybook.sources.http_client import Client
from daybook.sources.lake import Lake
from daybook.sources.rest import fetch_pages
from daybook.sources.scratch import ScratchTable
from daybook.sources.zones import ColumnarZone, rebalance_by_day

_REPORTED_FAILURES = 20
# A compressed file is parsed by a single task, so write small parts to spread the work evenly.
_PART_BYTES = 1 << 20


def load_history(
    lake: Lake, requests_df: DataFrame, client: Client, connections: int | None = None
) -> list[date]:
    """Fetch the requests from ``plan_history``, partition entries by UTC start day, and publish.

    Returns the days written. In those partitions, rows of the fetched scopes are replaced and rows
    of other scopes are kept. An entry without a parsable start time falls back to the request's
    ``load_day``. Pages land in ``lake.history`` so that the daily conversion does not treat them as
    a single day's data. If any page ultimately fails or is unreadable, ``ResponseError`` is raised
    and nothing is written.
    """
    with ScratchTable() as scratch:
        responses = scratch.save(
            fetch_pages(requests_df, client, connections=connections)
        )
        _require_all_pages(responses)
        scopes = enable_skew_join(requests_df.select(*SCOPE_KEY))
        load_days = days_of(responses)
        is_first_load = set(load_days).isdisjoint(lake.history.days())
        other_scopes_df = lake.history.read(load_days).join(
            scopes, SCOPE_KEY, "left_anti"
        )
        (n_bytes,) = responses.agg(F.zeroifnull(F.sum(body_bytes()))).first()
        pages_df = raw_objects.from_responses(
            responses, F.lit(n_bytes // _PART_BYTES + 1)
        )
        lake.history.write_days(
            other_scopes_df.unionByName(pages_df, allowMissingColumns=True)
        )

    landed_df = lake.history.read(load_days)
    # New partitions contain only these pages, so skip the join but drop null keys as it would.
    fetched_df = (
        landed_df.dropna(subset=SCOPE_KEY)
        if is_first_load
        else landed_df.join(scopes, SCOPE_KEY, "left_semi")
    )
    written_days = _write_by_start_day(
        to_columnar_rows(fetched_df, lake.columnar), scopes, lake.columnar
    )
    if lake.columnar.days():
        publish_all_days(lake.columnar, lake.bronze)
    return written_days


def _write_by_start_day(
    rows: DataFrame, scopes: DataFrame, columnar: ColumnarZone
) -> list[date]:
    """Write ``rows`` by start day, replacing those days' rows for ``scopes``; return the days."""
    start_day = utc_day(parse_instant(get_text(rows, "span.start_at")))
    rows = rows.withColumn("load_day", F.coalesce(start_day, "load_day"))
    existing_days = columnar.days()
    with ScratchTable() as scratch:
        if existing_days:
            # Finding the overlapping days takes an extra pass, so materialize to avoid reparsing.
            rows = scratch.save(rows)
        overlapping_days = days_of(filter_by_days(rows, existing_days))
        other_scopes_df = outside_scopes(scopes, columnar.read(overlapping_days))
        columnar.write_days(
            rebalance_by_day(
                union_with_schema_drift([rows, other_scopes_df], columnar.keep_variants)
            )
        )
    new_days = set(columnar.days()).difference(existing_days)
    return sorted([*overlapping_days, *new_days])


def _require_all_pages(responses: DataFrame) -> None:
    rejected_df = validate_responses(responses).filter(F.col("verdict") != "ok")
    if n_rejected := rejected_df.count():
        error_line = F.concat_ws(
            " ", *SCOPE_KEY, F.lit("page"), "page", F.substring("message", 1, 200)
        )
        examples = (
            rejected_df.orderBy(*SCOPE_KEY).select(error_line).take(_REPORTED_FAILURES)
        )
        error_details = "\n".join(example for (example,) in examples)
        raise ResponseError(
            f"The history of {n_rejected} scopes is incomplete:\n{error_details}"
        )
