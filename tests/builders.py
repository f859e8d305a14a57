"""Builders for synthetic test rows. Fields have defaults, so tests set only the relevant ones."""

import json
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from daybook.sources.folders import Folder

DAY_1 = date(2025, 4, 21)
DAY_2 = date(2025, 4, 22)
DAY_3 = date(2025, 4, 23)

_TIMESTAMP = pa.timestamp("us", "UTC")
_STRING = pa.string()
_SPAN = pa.struct({"start_at": _STRING, "end_at": _STRING, "duration": _STRING})
_SCOPE_FIELDS = {"workspace_id": _STRING, "user_id": _STRING}

SCHEMAS = {
    "time_entries": {
        "entry_id": _STRING,
        **_SCOPE_FIELDS,
        "project_id": _STRING,
        "description": _STRING,
        "billable": pa.bool_(),
        "tags": pa.list_(_STRING),
        "span": _SPAN,
        "load_day": pa.date32(),
        "fetched_at": _TIMESTAMP,
    },
    "api_responses": {
        **_SCOPE_FIELDS,
        "load_day": pa.date32(),
        **dict.fromkeys(["run_no", "page", "page_size", "status"], pa.int32()),
        "body": _STRING,
        "received_at": _TIMESTAMP,
        "elapsed_ms": pa.int32(),
    },
    "raw_objects": {
        "put_id": pa.int64(),
        "object_key": _STRING,
        "written_at": _TIMESTAMP,
        "body": _STRING,
    },
    "source_scopes": {
        **_SCOPE_FIELDS,
        "first_load_day": pa.date32(),
        "last_load_day": pa.date32(),
        "page_size": pa.int32(),
    },
    "task_runs": {
        "attempt_id": pa.int64(),
        "load_day": pa.date32(),
        "task": _STRING,
        "outcome": _STRING,
        "started_at": _TIMESTAMP,
        "ended_at": _TIMESTAMP,
    },
    "people": {
        **dict.fromkeys(
            ["user_id", "full_name", "workspace_id", "manager_id", "time_zone"], _STRING
        ),
        "weekly_hours": pa.int32(),
        "erase_requested": pa.bool_(),
    },
    "projects": {
        **dict.fromkeys(["project_id", "workspace_id", "title"], _STRING),
        "budget_hours": pa.int32(),
    },
    "hourly_rates": {
        "rate_id": pa.int64(),
        "user_id": _STRING,
        "valid_from": _TIMESTAMP,
        "cents_per_hour": pa.int32(),
        "currency": _STRING,
    },
}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` in sorted order, as tuples or, for a single column, as scalars."""
    rows = [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def at(day: date, **offset: float) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=UTC) + timedelta(**offset)


def span(start: datetime, seconds: int | None = 3600) -> dict:
    """Build an entry's ``span`` struct; ``seconds=None`` represents a running timer."""
    end = None if seconds is None else start + timedelta(seconds=seconds)
    return {
        "start_at": f"{start:%Y-%m-%dT%H:%M:%SZ}",
        "end_at": end and f"{end:%Y-%m-%dT%H:%M:%SZ}",
        "duration": end and f"PT{seconds}S",
    }


def make_entry(entry_id: str, day: date = DAY_1, **fields: object) -> dict:
    return {
        "entry_id": entry_id,
        "workspace_id": "w",
        "user_id": "u",
        "span": span(at(day, hours=9)),
        "load_day": day,
        "fetched_at": at(day, days=1),
        **fields,
    }


def body(*entry_ids: str, **fields: object) -> str:
    return json.dumps([{"entry_id": entry_id, **fields} for entry_id in entry_ids])


def make_response(day: date, text: str | None, **fields: object) -> dict:
    return {
        "workspace_id": "w",
        "user_id": "u",
        "load_day": day,
        "run_no": 1,
        "page": 1,
        "status": 200,
        "body": text,
        "received_at": at(day, days=1),
        **fields,
    }


def write(put_id: int, day: date | str, text: str, user_id: str = "u") -> dict:
    return {
        "put_id": put_id,
        "object_key": f"w/{user_id}/time-entries/{day}.json",
        "written_at": at(DAY_3, seconds=put_id),
        "body": text,
    }


def scope(
    user_id: str = "u", first: date = DAY_1, last: date | None = None, **fields: object
) -> dict:
    return {
        "workspace_id": "w",
        "user_id": user_id,
        "first_load_day": first,
        "last_load_day": last,
        **fields,
    }


def files_by_day(folder: Folder) -> dict[str, set[str]]:
    """Return the file names in each day partition. Names are unique, so rewrites are detectable."""
    partitions = [name for name in folder.names() if "=" in name]
    return {name.partition("=")[2]: set((folder / name).names()) for name in partitions}
