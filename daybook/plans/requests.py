"""Plan the API requests for a fetch: one per scope and day."""

import logging
from collections.abc import Iterable
from datetime import date
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.days import Day, as_day, normalize_days
from daybook.functions.instants import date_sequence, format_utc_midnight
from daybook.schemas import SCOPE_KEY, SCOPE_DAY_KEY

logger = logging.getLogger(__name__)

DEFAULT_PAGE_SIZE = 1_000
OPEN_START = date(1970, 1, 1)
EXAMPLE_URL_TEMPLATE = "https://service.invalid/api/v1/workspaces/{workspace_id}/user/{user_id}/time-entries"


def plan_requests(
    scopes: DataFrame, url_template: str, first_day: Day | None, last_day: Day
) -> DataFrame:
    """Plan one request per scope and day within the scope's date ranges, up to ``last_day``.

    If ``first_day`` is None, each scope starts on its own ``first_load_day``. Reversed ranges are
    logged and produce no requests. The API key is held by the client and is not part of the plan.
    """
    start = None if first_day is None else as_day(first_day)
    end = as_day(last_day)
    if start is not None and start > end:
        raise ValueError(f"The first day, {start}, is after the last day, {end}")
    if n_reversed := find_reversed_ranges(scopes).count():
        logger.warning(
            "%d scope rows end before they start; see reversed_ranges()", n_reversed
        )
    return _build_requests(
        expand_scope_days(scopes, F.lit(start), F.lit(end)), url_template
    )


def plan_days(scopes: DataFrame, url_template: str, days: Iterable[Day]) -> DataFrame:
    """Plan one request per scope for each of ``days``, ignoring the scopes' date ranges.

    Scopes without a page size use ``DEFAULT_PAGE_SIZE``.
    """
    page_size = F.coalesce(_max_page_size(), F.lit(DEFAULT_PAGE_SIZE))
    distinct_scopes = scopes.groupBy(*SCOPE_KEY).agg(page_size.alias("page_size"))
    load_days = F.lit(normalize_days(days)).cast("array<date>")
    return _build_requests(
        distinct_scopes.withColumn("load_day", F.explode(load_days)), url_template
    )


def plan_history(
    scopes: DataFrame,
    url_template: str,
    since: Day | None = None,
    before: Day | None = None,
    page_size: int | None = None,
) -> DataFrame:
    """Plan one request per scope for all entries that start in ``[since, before)``.

    A bound of None is omitted from the request. ``page_size`` overrides the per-scope value. This
    bootstraps a lake with years of entries using one call per page rather than per day. The
    requests' ``load_day`` is ``since``, or ``OPEN_START`` if ``since`` is None.
    """
    start, end = [None if day is None else as_day(day) for day in (since, before)]
    if start and end and start >= end:
        raise ValueError(f"The window from {start} to {end} is empty")
    if page_size is not None:
        scopes = scopes.withColumn("page_size", F.lit(page_size))
    window = {
        "window_start": format_utc_midnight(F.lit(start)),
        "window_end": format_utc_midnight(F.lit(end)),
    }
    return plan_days(scopes, url_template, [start or OPEN_START]).withColumns(window)


def expand_scope_days(
    scopes: DataFrame, first_day: Column, last_day: Column
) -> DataFrame:
    """Explode date ranges into one row per scope and ``load_day`` within the given bounds.

    A null bound or range end is unbounded. Where ranges overlap, the largest page size is used.
    """
    load_days = date_sequence(
        F.greatest("first_load_day", first_day), F.least("last_load_day", last_day)
    )
    return (
        scopes.withColumn("load_day", F.explode(load_days))
        .groupBy(*SCOPE_DAY_KEY)
        .agg(_max_page_size().alias("page_size"))
    )


def find_reversed_ranges(scopes: DataFrame) -> DataFrame:
    """Return the rows of ``scopes`` whose date range ends before it starts."""
    return scopes.filter(F.col("last_load_day") < F.col("first_load_day"))


def _max_page_size() -> Column:
    return F.max(F.when(F.col("page_size") > 0, F.col("page_size")))


def _build_requests(scope_days: DataFrame, url_template: str) -> DataFrame:
    url_parts = []
    for text, placeholder, _, _ in Formatter().parse(url_template):
        url_parts += [F.lit(text), F.col(placeholder)] if placeholder else [F.lit(text)]
    day = F.col("load_day")
    return scope_days.select(
        *SCOPE_DAY_KEY,
        F.concat(*url_parts).alias("url"),
        format_utc_midnight(day).alias("window_start"),
        format_utc_midnight(F.date_add(day, 1)).alias("window_end"),
        "page_size",
    )
