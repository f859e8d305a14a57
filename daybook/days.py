"""Date helpers. Data is fetched, stored and reloaded by calendar day."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

Day = date | str


def as_day(day: Day) -> date:
    """Convert ``day`` to a date, raising ``ValueError`` for an invalid date string."""
    if isinstance(day, datetime):
        return (day.astimezone(UTC) if day.tzinfo else day).date()
    if isinstance(day, date):
        return day
    return datetime.strptime(day, "%Y-%m-%d").date()


def normalize_days(days: Iterable[Day]) -> list[date]:
    """Return the distinct dates in ``days``, sorted in ascending order."""
    return sorted({as_day(day) for day in days})


def day_range(first_day: Day, last_day: Day) -> list[date]:
    """Return all dates in the inclusive range, raising ``ValueError`` if it is reversed."""
    first, last = as_day(first_day), as_day(last_day)
    if first > last:
        raise ValueError(f"The first day, {first}, is after the last day, {last}")
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]
