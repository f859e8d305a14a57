"""Overlap detection and sessionization of each user's time entries.

To handle skew, a hot user's entries are pre-aggregated to at most one row per second and
partitioned by day, so no window partition exceeds 86,400 rows however many entries the user has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.instants import seconds_between, utc_day
from daybook.operators.running import find_hot_keys, add_running_aggregates
from daybook.sources.scratch import materialize

SESSION_GAP_SECONDS = 900


def count_overlaps(timed_entries: DataFrame) -> DataFrame:
    """Return the entries that overlap other entries of the same user, with their overlap counts.

    Avoids a self-join. An entry overlaps every entry that starts before it ends, except itself and
    those that have ended by the time it starts. Both counts are computed as running sums.
    """
    entries = materialize(
        timed_entries.select("entry_id", "user_id", "started_at", "ended_at")
    )
    is_hot = find_hot_keys(entries, "user_id")
    if is_hot is None:
        counts = _count_overlaps_by_sweep(entries)
    else:
        regular = entries.filter(~is_hot)
        hot = entries.filter(is_hot)
        counts = _count_overlaps_by_sweep(regular).unionByName(
            _count_overlaps_by_lookup(hot)
        )
    return counts.filter(F.col("n_overlaps") > 0)


def merge_into_sessions(
    timed_entries: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge each user's entries into sessions, splitting on gaps longer than ``gap_seconds``.

    ``logged_seconds`` sums the entry durations; ``covered_seconds`` counts overlapping time once.
    """
    starts = timed_entries.groupBy("user_id", "started_at").agg(
        F.max("ended_at").alias("ended_at"),
        F.count("*").alias("n_entries"),
        F.sum("seconds").alias("logged_seconds"),
    )
    start = F.col("started_at")
    end = F.col("ended_at")
    busy_until = F.col("busy_until")
    starts = starts.withColumn("day", utc_day(start))
    starts = add_running_aggregates(
        starts, ["user_id"], [start], "day", {"busy_until": (F.max, end)}
    )

    # A segment holds a session's entries that start on the same day. Its session_start is null if
    # the session began on an earlier day.
    is_new_session = busy_until.isNull() | (
        seconds_between(busy_until, start) > gap_seconds
    )
    day_window = Window.partitionBy("user_id", "day").orderBy(start)
    newly_covered = F.greatest(
        seconds_between(F.greatest(start, busy_until), end), F.lit(0)
    )
    aggregates = [
        F.max("session_end").alias("session_end"),
        *[
            F.sum(name).alias(name)
            for name in ("n_entries", "logged_seconds", "covered_seconds")
        ],
    ]
    segments = (
        starts.withColumn("covered_seconds", newly_covered)
        .withColumn(
            "session_start", F.max(F.when(is_new_session, start)).over(day_window)
        )
        .withColumnRenamed("ended_at", "session_end")
        .groupBy("user_id", "day", "session_start")
        .agg(*aggregates)
    )
    user_window = Window.partitionBy("user_id").orderBy(
        "day", F.asc_nulls_first("session_start")
    )
    return (
        segments.withColumn("session_start", F.max("session_start").over(user_window))
        .groupBy("user_id", "session_start")
        .agg(*aggregates)
    )


def _count_overlaps_by_sweep(entries: DataFrame) -> DataFrame:
    """Count overlaps with a sweep line. Ends sort first in ties so adjacent entries don't count."""
    is_end = F.col("is_end")
    sums = {"n_begun": (F.sum, 1 - is_end), "n_over": (F.sum, is_end)}
    endpoints = add_running_aggregates(
        _edges(entries), ["user_id"], [F.col("at"), is_end.desc()], None, sums
    )
    contribution = F.when(is_end == 1, F.col("n_begun") - 1).otherwise(-F.col("n_over"))
    return endpoints.groupBy("entry_id", "user_id").agg(
        F.sum(contribution).alias("n_overlaps")
    )


def _count_overlaps_by_lookup(entries: DataFrame) -> DataFrame:
    """Count overlaps by joining entries to running sums computed per start or end timestamp."""
    timestamp = F.col("at")
    timeline = (
        _edges(entries)
        .groupBy("user_id", timestamp, utc_day(timestamp).alias("day"))
        .agg(
            F.count_if(F.col("is_end") == 0).alias("n_starts"),
            F.sum("is_end").alias("n_ends"),
        )
    )
    sums = {
        "n_begun": (F.sum, F.col("n_starts")),
        "ends_before": (F.sum, F.col("n_ends")),
    }
    timeline = materialize(
        add_running_aggregates(timeline, ["user_id"], [timestamp], "day", sums)
    )

    n_ended = F.zeroifnull("ends_before") + F.col("n_ends")
    end_counts = timeline.select(
        "user_id", timestamp.alias("started_at"), n_ended.alias("n_over")
    )
    start_counts = timeline.select("user_id", timestamp.alias("ended_at"), "n_begun")
    return (
        entries.join(end_counts, ["user_id", "started_at"])
        .join(start_counts, ["user_id", "ended_at"])
        .select(
            "entry_id",
            "user_id",
            (F.col("n_begun") - F.col("n_over") - 1).alias("n_overlaps"),
        )
    )


def _edges(entries: DataFrame) -> DataFrame:
    endpoint = F.posexplode(F.array("started_at", "ended_at")).alias("is_end", "at")
    return entries.select("entry_id", "user_id", endpoint)
