"""HTTP response validation: the load accepts only status 200 with a non-empty body.

These expressions read the ``status`` and ``body`` columns of a responses DataFrame.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429
EMPTY_BODY_MESSAGE = "No data found"


def body_bytes() -> Column:
    """Return the body size in UTF-8 bytes, or 0 if the body is null."""
    return F.coalesce(F.octet_length("body"), F.lit(0)).cast("bigint")


def has_ok_status() -> Column:
    """Return whether the status is 200. A null status (timeout) gives false rather than null."""
    return F.col("status").eqNullSafe(HTTP_OK)


def is_accepted() -> Column:
    """Return whether the response is valid for ingestion, without parsing the body."""
    return has_ok_status() & (body_bytes() > 0)


def verdict() -> Column:
    """Classify the response as ``http_error``, ``empty_body`` or ``ok``, checking status first."""
    return (
        F.when(~has_ok_status(), "http_error")
        .when(body_bytes() == 0, "empty_body")
        .otherwise("ok")
    )


def failure_message() -> Column:
    """Return the error message for a rejected response, or null for an accepted one."""
    return F.when(~has_ok_status(), F.col("body")).when(
        body_bytes() == 0, EMPTY_BODY_MESSAGE
    )
