"""Incremental loads that convert only new or changed data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.fields import get_text
from daybook.operators.filters import days_of
from daybook.plans.convert import SOURCE_COLUMN, convert, convert_and_merge_days
from daybook.sources import raw_objects
from daybook.sources.scratch import ScratchTable
from daybook.sources.zones import ColumnarZone, RawZone, rebalance_by_day
from daybook.streaming.arrivals import process_available
from daybook.threads import run_concurrently

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def load_new_writes(
    writes: DataFrame, raw: RawZone, columnar: ColumnarZone, checkpoint: str
) -> None:
    """Apply a stream of object writes to the raw zone, and convert the objects that changed.

    Overwriting an object replaces its earlier rows, even if that leaves its partition empty. An
    out-of-order write that has already been superseded is ignored.
    """

    def apply_batch(batch: DataFrame) -> None:
        with ScratchTable() as incoming_table, ScratchTable() as superseded_table:
            objects = incoming_table.save(
                rebalance_by_day(raw_objects.from_writes(batch))
            )
            days = days_of(objects)
            if not set(days).isdisjoint(raw.days()):
                superseded = superseded_table.save(
                    _find_superseded_keys(objects, raw.read(days))
                )
                objects = objects.join(superseded, "object_key", "left_anti")
                days = days_of(objects)
            if days:
                _replace_objects(objects, days, raw, columnar)

    process_available(writes, checkpoint, apply_batch)


def convert_new_days(raw: RawZone, columnar: ColumnarZone, checkpoint: str) -> None:
    """Convert the raw partitions that were added or overwritten since the last call.

    The stream only tracks file paths. An overwritten partition gets new files, which an
    append-only stream would add to the old rows, so the whole partition is reconverted instead.
    Do not run this while a raw partition is being written.
    """
    if not raw.days():
        return
    files = raw.spark.readStream.load(
        raw.folder.uri, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    day = F.regexp_extract("path", r".*/load_day=([^/]*)/", 1).try_cast("date")
    new_days = files.select(day.alias("load_day")).dropna()
    process_available(
        new_days, checkpoint, lambda batch: convert(raw, columnar, days_of(batch))
    )


def _find_superseded_keys(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return keys with a newer stored write. A retried batch has none, so it can complete."""
    stored = stored.select("object_key", F.col("put_id").alias("stored_id"))
    return (
        incoming.join(stored, "object_key")
        .filter("stored_id > put_id")
        .select("object_key")
    )


def _replace_objects(
    objects: DataFrame, days: list[date], raw: RawZone, columnar: ColumnarZone
) -> None:
    keys = objects.select(F.col("object_key").alias("_written"))

    def drop_replaced(
        df: DataFrame, key_path: str = f"{SOURCE_COLUMN}.object_key"
    ) -> DataFrame:
        return df.join(keys, get_text(df, key_path) == F.col("_written"), "left_anti")

    unchanged = rebalance_by_day(drop_replaced(raw.read(days), "object_key"))
    run_concurrently(
        raw.spark,
        [
            lambda: raw.write_days(
                unchanged.unionByName(objects, allowMissingColumns=True)
            ),
            lambda: convert_and_merge_days(objects, columnar, days, drop_replaced),
        ],
    )
