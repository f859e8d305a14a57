"""Publish the columnar zone to the bronze table as a full or incremental refresh."""

from collections.abc import Iterable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.days import Day, normalize_days
from daybook.operators.filters import filter_by_days
from daybook.operators.names import column_named
from daybook.sources.tables import Table
from daybook.sources.zones import MICROSECOND_TIMESTAMP_OPTIONS, ColumnarZone
from daybook.threads import run_concurrently


class EmptyZoneError(RuntimeError):
    """Raised when the zone has no partitions to publish. The table is left unchanged."""


class DayChange(NamedTuple):
    """A day partition's refresh result: ``added``, ``replaced``, ``removed`` or ``untouched``."""

    load_day: date
    action: str
    n_rows_before: int


class _Fingerprint(NamedTuple):
    n_rows: int
    checksum: int


def publish_all_days(columnar: ColumnarZone, table: Table) -> None:
    """Overwrite the table's data and schema with all of the zone's partitions, untransformed."""
    table.replace(_read_days(columnar), by_day=True)


def publish_changes(
    columnar: ColumnarZone, table: Table, days: Iterable[Day] | None = None
) -> list[DayChange]:
    """Produce the same rows as ``publish_all_days``, writing only the changed day partitions.

    Partitions are compared by row count and a sum of row hashes, which avoids shuffling rows.
    ``days`` limits the comparison to those that may have changed. Falls back to a full refresh
    if the table is missing or its schema differs from the zone's.
    """
    source_df = _read_days(columnar)
    target_df = table.read() if table.exists() else source_df.limit(0)
    is_compatible = table.exists() and dict(target_df.dtypes) == dict(source_df.dtypes)
    days_to_compare = (
        normalize_days(days) if is_compatible and days is not None else None
    )
    old, new = run_concurrently(
        table.spark,
        [
            partial(_fingerprint_days, filter_by_days(df, days_to_compare))
            for df in (target_df, source_df)
        ],
    )

    changes = []
    for day in sorted(old.keys() | new.keys()):
        if day not in old:
            changes.append(DayChange(day, "added", 0))
        elif day not in new:
            changes.append(DayChange(day, "removed", old[day].n_rows))
        else:
            is_unchanged = is_compatible and old[day] == new[day]
            changes.append(
                DayChange(
                    day, "untouched" if is_unchanged else "replaced", old[day].n_rows
                )
            )

    changed_days = [
        change.load_day for change in changes if change.action != "untouched"
    ]
    if not is_compatible:
        table.replace(source_df, by_day=True)
    elif changed_days:
        aligned_df = source_df.select(*map(column_named, target_df.columns))
        table.replace_days(filter_by_days(aligned_df, changed_days), changed_days)
    return changes


def publish_parquet(path: str, table: Table) -> None:
    """Create or replace ``table`` from a Parquet file, folder or glob, using the source schema."""
    table.replace(table.spark.read.parquet(path))


def _read_days(columnar: ColumnarZone) -> DataFrame:
    if not columnar.days():
        raise EmptyZoneError(f"No day has been converted in {columnar.folder.uri}")
    return columnar.read()


def _fingerprint_days(rows: DataFrame) -> dict[date, _Fingerprint]:
    # Hashing the columns directly would skip nulls and miss a value that moved between columns.
    row_json = F.to_json(
        F.struct(*map(column_named, sorted(rows.columns))),
        MICROSECOND_TIMESTAMP_OPTIONS,
    )
    checksum = F.sum(F.xxhash64(row_json).cast("decimal(28, 0)"))
    day_stats = rows.groupBy("load_day").agg(F.count("*"), checksum).collect()
    return {
        day: _Fingerprint(n_rows, int(hash_sum)) for day, n_rows, hash_sum in day_stats
    }
