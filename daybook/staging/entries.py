"""Transform loaded bronze rows into deduplicated, typed time entries.

Bronze has one row per fetch of an entry. The latest row is the entry's current state.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.instants import (
    parse_duration,
    parse_instant,
    seconds_between,
    utc_day,
)
from daybook.operators.fields import get_text, get_text_array, get_text_columns
from daybook.operators.versions import latest_per_key


def from_bronze(bronze_df: DataFrame) -> DataFrame:
    """Conform inferred bronze rows to ``LOADED_ENTRIES_SCHEMA``, dropping those with no entry ID.

    All downstream transformations expect their loaded entries in this schema.
    """
    id_columns = get_text_columns(
        bronze_df, "entry_id", "workspace_id", "user_id", "project_id"
    )
    span_columns = get_text_columns(
        bronze_df, "span.start_at", "span.end_at", "span.duration"
    )
    billable = get_text(bronze_df, "billable")
    return bronze_df.select(
        *id_columns,
        get_text(bronze_df, "description").alias("description"),
        F.when(billable.isin("true", "false"), billable == "true").alias("billable"),
        get_text_array(bronze_df, "tags").alias("tags"),
        F.struct(*span_columns).alias("span"),
        "load_day",
        "fetched_at",
    ).dropna(subset="entry_id")


def current_entries(loaded_df: DataFrame) -> DataFrame:
    """Deduplicate entries, keeping the most recently fetched row for each."""
    return latest_per_key(loaded_df, ["entry_id"], "fetched_at")


def with_timestamps(loaded_df: DataFrame) -> DataFrame:
    """Add ``started_at`` and ``ended_at``, parsed from the span; unparseable values become null."""
    return loaded_df.withColumns(
        {
            "started_at": parse_instant(F.col("span.start_at")),
            "ended_at": parse_instant(F.col("span.end_at")),
        }
    )


def filter_timed_entries(entries_df: DataFrame) -> DataFrame:
    """Keep rows with ``ended_at`` after ``started_at``, and add ``seconds`` and ``work_day``."""
    started_at = F.col("started_at")
    ended_at = F.col("ended_at")
    return entries_df.filter(ended_at > started_at).withColumns(
        {
            "seconds": seconds_between(started_at, ended_at),
            "work_day": utc_day(started_at),
        }
    )


def timed_entries(loaded_df: DataFrame) -> DataFrame:
    """Return current entries with a positive duration; ``work_day`` is the UTC start date."""
    # Parse before deduplicating to shuffle two timestamps instead of two strings.
    return filter_timed_entries(current_entries(with_timestamps(loaded_df)))


def typed_entries(loaded_df: DataFrame) -> DataFrame:
    """Return all current entries with parsed timestamps and duration; invalid values become null."""
    started_at = F.col("started_at")
    ended_at = F.col("ended_at")
    return with_timestamps(current_entries(loaded_df)).select(
        "entry_id",
        "workspace_id",
        "user_id",
        "project_id",
        "billable",
        started_at,
        ended_at,
        seconds_between(started_at, ended_at).alias("seconds"),
        parse_duration(F.col("span.duration")).alias("stated_seconds"),
        (started_at.isNotNull() & F.col("span.end_at").isNull()).alias("is_running"),
    )


def time_totals() -> list[Column]:
    """Return ``n_entries``, ``total_seconds`` and ``billable_seconds`` aggregates for timed entries."""
    billable_seconds = F.when(F.col("billable"), F.col("seconds")).otherwise(0)
    return [
        F.count("*").alias("n_entries"),
        F.sum("seconds").alias("total_seconds"),
        F.sum(billable_seconds).alias("billable_seconds"),
    ]
