"""Parsers for the service's timestamp and duration formats, and UTC date arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
DAYS_PER_WEEK = 7

_SATURDAY = 5
_INSTANT_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_DURATION_PATTERN = r"\AP(?!\z)(?:(\d{1,9})D)?(?:T(?!\z)(?:(\d{1,9})H)?(?:(\d{1,9})M)?(?:(\d{1,9})S)?)?\z"
_DURATION_UNITS = [SECONDS_PER_DAY, SECONDS_PER_HOUR, SECONDS_PER_MINUTE, 1]


def parse_instant(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-ddTHH:mm:ssZ`` timestamp, returning null if invalid."""
    return F.when(text.rlike(_INSTANT_PATTERN), text.try_cast("timestamp"))


def parse_duration(text: Column) -> Column:
    """Parse an ISO 8601 ``PnDTnHnMnS`` duration into seconds, returning null if invalid."""
    # Prefix a zero so that missing components still cast to numbers; failed casts are very slow.
    components = F.split(
        F.regexp_replace(text, _DURATION_PATTERN, "0$1,0$2,0$3,0$4"), ","
    )
    seconds = F.zip_with(
        components.cast("array<bigint>"),
        F.lit(_DURATION_UNITS),
        lambda n, unit: n * unit,
    )
    total = F.aggregate(seconds, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    return F.when(text.rlike(_DURATION_PATTERN), total)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column) -> Column:
    """Return the timestamp of the start of ``day`` in UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def format_utc_midnight(day: Column) -> Column:
    """Format the start of ``day`` as ``yyyy-MM-ddT00:00:00Z``, as the service expects."""
    return F.concat(day.cast("string"), F.lit("T00:00:00Z"))


def local_day(timestamp: Column, time_zone: Column) -> Column:
    """Return the date of ``timestamp`` in ``time_zone``."""
    return utc_day(F.from_utc_timestamp(timestamp, time_zone))


def local_midnight(day: Column, time_zone: Column) -> Column:
    """Return the timestamp of the start of ``day`` in ``time_zone``."""
    return F.to_utc_timestamp(utc_midnight(day), time_zone)


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing ``day``."""
    return F.date_sub(day, F.weekday(day))


def is_weekend(day: Column) -> Column:
    """Return whether ``day`` is a Saturday or a Sunday."""
    return F.weekday(day) >= _SATURDAY


def date_sequence(first: Column, last: Column) -> Column:
    """Return an array of dates from ``first`` to ``last`` inclusive, or null if reversed."""
    return F.when(first <= last, F.sequence(first, last))
