"""Streaming jobs, as functions of ``(spark, data_dir)``.

Each replays a dataset in several batches. The job runs and stops after each batch, so every
run after the first resumes from a checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.responses import body_bytes
from daybook.operators.fields import get_text, get_text_columns
from daybook.operators.inference import CORRUPT_RECORD
from daybook.plans.convert import SOURCE_COLUMN
from daybook.plans.extract import extract
from daybook.schemas import (
    LOADED_ENTRIES_SCHEMA,
    OBJECT_WRITES_SCHEMA,
    RESPONSES_SCHEMA,
)
from daybook.sources.datasets import read_dataset
from daybook.sources.lake import Lake
from daybook.sources.scratch import new_work_folder
from daybook.streaming.arrivals import Inbox, split_by_time
from daybook.streaming.entries import CurrentEntries, DailyTotals, TimerStops
from daybook.streaming.loads import convert_new_days, load_new_writes
from daybook.streaming.responses import FetchMonitor, ResponseRouter

N_ARRIVALS = 3

# The schema and arrival timestamp column of each replayable dataset.
_REPLAYS = {
    "api_responses": (RESPONSES_SCHEMA, "received_at"),
    "raw_objects": (OBJECT_WRITES_SCHEMA, "written_at"),
    "time_entries": (LOADED_ENTRIES_SCHEMA, "fetched_at"),
}


def incremental_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw objects as they are written, and return the rows of the columnar zone."""
    lake = Lake.scratch(spark)
    checkpoint = new_work_folder(spark).uri

    def consume(writes: DataFrame) -> None:
        load_new_writes(writes, lake.raw, lake.columnar, checkpoint)

    _replay_dataset(spark, data_dir, "raw_objects", consume)
    df = lake.columnar.read()
    return df.select(
        "load_day",
        *get_text_columns(df, f"{SOURCE_COLUMN}.object_key"),
        get_text(df, CORRUPT_RECORD).isNotNull().alias("is_corrupt"),
        *get_text_columns(df, "entry_id", "description"),
    )


def convert_landed_days_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and incrementally convert each run in order, and return row counts per day."""
    lake = Lake.scratch(spark)
    checkpoint = new_work_folder(spark).uri
    responses = read_dataset(spark, data_dir, "api_responses")
    for (run_no,) in responses.select("run_no").distinct().orderBy("run_no").collect():
        extract(responses.filter(F.col("run_no") == run_no), lake.raw)
        convert_new_days(lake.raw, lake.columnar, checkpoint)
    df = lake.columnar.read()
    run_no = get_text(df, f"{SOURCE_COLUMN}.run_no").cast("int").alias("run_no")
    return df.groupBy("load_day", run_no).agg(
        F.count("*").alias("n_rows"),
        F.count(get_text(df, CORRUPT_RECORD)).alias("n_corrupt"),
    )


def stream_route_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route responses as they arrive, and return response and byte counts per run and verdict."""
    router = ResponseRouter(spark, new_work_folder(spark).uri)
    _replay_dataset(spark, data_dir, "api_responses", router.consume)
    grouped = router.read().groupBy("load_day", "run_no", "verdict")
    return grouped.agg(
        F.count("*").alias("n_responses"), F.sum(body_bytes()).alias("n_bytes")
    )


def stream_fetch_error_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return API failure, throttling and latency metrics per workspace in ten-minute windows."""
    monitor = FetchMonitor(spark, new_work_folder(spark).uri)
    _replay_dataset(spark, data_dir, "api_responses", monitor.consume)
    return monitor.read()


def stream_current_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each entry, maintained by streaming upserts."""
    entries = CurrentEntries(spark, new_work_folder(spark).uri)
    _replay_dataset(spark, data_dir, "time_entries", entries.consume)
    columns = [
        "user_id",
        "project_id",
        "description",
        "billable",
        "span.start_at",
        "span.end_at",
    ]
    return entries.read().select("entry_id", *columns, "load_day", "fetched_at")


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per workspace and day, from a stream that can update and move entries."""
    totals = DailyTotals(spark, new_work_folder(spark).uri)
    _replay_dataset(spark, data_dir, "time_entries", totals.consume)
    return totals.read()


def stream_timer_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries that were loaded while running, and when they were first seen stopped."""
    timers = TimerStops(spark, new_work_folder(spark).uri)
    _replay_dataset(spark, data_dir, "time_entries", timers.consume)
    return timers.read()


def _replay_dataset(
    spark: SparkSession, data_dir: str, name: str, consume: Callable[[DataFrame], None]
) -> None:
    schema, timestamp_column = _REPLAYS[name]
    inbox = Inbox(spark, new_work_folder(spark).uri, schema)
    for batch in split_by_time(
        read_dataset(spark, data_dir, name), timestamp_column, N_ARRIVALS
    ):
        inbox.deliver(batch)
        consume(inbox.stream())
