"""Parsers for raw object keys of the form ``<workspace>/<user>/<collection>/<day>.json``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_FILE_PATTERN = r"/((?!0000)\d{4}-\d\d-\d\d)\.json\z"


def parse_key_day(key: Column) -> Column:
    """Return the date in the key's ``/yyyy-MM-dd.json`` suffix, or null if missing or invalid."""
    return F.regexp_extract(key, _DAY_FILE_PATTERN, 1).try_cast("date")


def parse_key_workspace(key: Column) -> Column:
    """Return the workspace, the first segment of the key."""
    return F.substring_index(key, "/", 1)


def parse_key_user(key: Column) -> Column:
    """Return the user, the second segment of the key, or null if it is missing."""
    return F.get(F.split(key, "/", 3), 1)
