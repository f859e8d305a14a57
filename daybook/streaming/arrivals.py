"""File stream sources, and helpers for running a stream over all available data."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.filters import days_of
from daybook.sources.folders import Folder
from daybook.sources.scratch import ScratchTable

# By default a file stream skips a file that is moved in a week after it was written.
_MAX_FILE_AGE = "36500d"


class Inbox:
    """A landing directory for Parquet files with a declared ``schema``."""

    def __init__(self, spark: SparkSession, location: str, schema: str) -> None:
        self.spark = spark
        self.folder = Folder.at(spark, location)
        self.schema = schema

    def deliver(self, rows: DataFrame) -> None:
        rows.write.parquet(self.folder.uri, mode="append")

    def stream(self, max_batch_bytes: int | None = None) -> DataFrame:
        """Read the directory as a stream; ``max_batch_bytes`` splits a backlog into batches."""
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if max_batch_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        return reader.parquet(self.folder.uri)


def process_available(
    stream: DataFrame,
    checkpoint: str,
    apply_batch: Callable[[DataFrame], object],
    output_mode: str = "append",
) -> None:
    """Run ``apply_batch`` on all data that is new since ``checkpoint``, then stop the query."""
    query = (
        stream.writeStream.foreachBatch(lambda batch, _: apply_batch(batch))
        .outputMode(output_mode)
        .trigger(availableNow=True)
        .start(checkpointLocation=checkpoint)
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def process_with_known_days(
    rows: DataFrame,
    key: str,
    checkpoint: str,
    apply_batch: Callable[[DataFrame, list[date]], object],
) -> None:
    """Like ``process_available``, but also pass every ``load_day`` seen for the batch's keys.

    Spark's state store tracks those days per key, so a job need not scan all partitions for
    earlier versions. Late data must never be dropped, so the state has no watermark.
    """
    days_by_key = rows.groupBy(key).agg(F.collect_set("load_day").alias("_days"))
    # Parquet can push down filters on dates but not arrays, so data and state rows are each read
    # without scanning the other's files.
    state_rows = days_by_key.select(F.explode("_days").alias("_known_day"))

    def apply_combined_batch(batch: DataFrame) -> None:
        with ScratchTable() as table:
            saved = table.save(batch)
            if days := days_of(saved.filter(F.isnotnull("_known_day")), "_known_day"):
                apply_batch(
                    saved.filter(F.isnull("_known_day")).drop("_known_day"), days
                )

    combined = rows.unionByName(state_rows, allowMissingColumns=True)
    process_available(combined, checkpoint, apply_combined_batch, "update")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context. Lost partitions are recomputed from the source."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def split_by_time(
    rows: DataFrame, timestamp_column: str, n_parts: int
) -> list[DataFrame]:
    """Split ``rows`` into ``n_parts`` equal time intervals, to replay a table as a stream."""
    micros = F.unix_micros(timestamp_column)
    first, last = rows.agg(
        F.zeroifnull(F.min(micros)), F.zeroifnull(F.max(micros))
    ).first()
    interval = (last - first) // n_parts + 1
    bounds = [
        F.timestamp_micros(F.lit(first + i * interval)) for i in range(n_parts + 1)
    ]
    return [
        rows.filter(
            (F.col(timestamp_column) >= bounds[i])
            & (F.col(timestamp_column) < bounds[i + 1])
        )
        for i in range(n_parts)
    ]
