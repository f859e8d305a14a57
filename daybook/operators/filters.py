"""Filter rows by time window, day or scope, and preview DataFrames."""

from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.days import Day, as_day, normalize_days
from daybook.functions.instants import utc_midnight
from daybook.schemas import SCOPE_KEY

Bound = datetime | Day | None


def is_in_window(timestamp: Column, start: Bound = None, end: Bound = None) -> Column:
    """Check ``start <= timestamp < end``. Windows are half-open, so adjacent ones never overlap.

    A bound of None is unbounded. Dates are treated as UTC midnight, and naive datetimes as UTC.
    A null timestamp never matches.
    """
    condition = timestamp.isNotNull()
    if start is not None:
        condition &= timestamp >= _bound_to_timestamp(start)
    if end is not None:
        condition &= timestamp < _bound_to_timestamp(end)
    return condition


def filter_by_window(
    df: DataFrame, timestamp: Column, start: Bound = None, end: Bound = None
) -> DataFrame:
    """Return the rows whose ``timestamp`` is in the window, as defined by ``is_in_window``."""
    return df.filter(is_in_window(timestamp, start, end))


def filter_by_days(df: DataFrame, days: Iterable[Day] | None) -> DataFrame:
    """Return the rows whose ``load_day`` is in ``days``, or all rows if ``days`` is None."""
    return (
        df if days is None else df.filter(F.col("load_day").isin(normalize_days(days)))
    )


def days_of(df: DataFrame, day_column: str = "load_day") -> list[date]:
    """Return the distinct days in ``df`` in ascending order."""
    return sorted(day for (day,) in df.select(day_column).distinct().collect())


def filter_by_scopes(df: DataFrame, scopes: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``scopes`` on workspace and user, so that no row is duplicated."""
    return df.join(scopes.select(*SCOPE_KEY), SCOPE_KEY, "left_semi")


def preview(df: DataFrame, n: int = 5, order_by: Sequence[Column] = ()) -> DataFrame:
    """Return ``n`` arbitrary rows or, given ``order_by``, the top ``n`` with a 1-based ``row_no``."""
    if not order_by:
        return df.limit(n)
    top_n = df.orderBy(*order_by).limit(n)
    return top_n.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*"
    )


def _bound_to_timestamp(bound: datetime | Day) -> Column:
    if isinstance(bound, datetime):
        return F.lit(bound if bound.tzinfo else bound.replace(tzinfo=UTC))
    return utc_midnight(F.lit(as_day(bound)))
