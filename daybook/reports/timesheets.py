"""Timesheet reports: time per person by week, local day and team, and days with no entries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.instants import (
    DAYS_PER_WEEK,
    SECONDS_PER_HOUR,
    is_weekend,
    local_day,
    local_midnight,
    seconds_between,
    utc_day,
    week_start,
)
from daybook.operators.hierarchy import roll_up
from daybook.staging.entries import current_entries, time_totals, with_timestamps


def weekly_hours(timed_entries: DataFrame, people: DataFrame) -> DataFrame:
    """Return Monday-to-Sunday seconds and utilization of contracted hours per user and week."""
    weekday = F.weekday("work_day")
    weekday_sums = [
        F.sum(F.when(weekday == day_index, F.col("seconds")).otherwise(0))
        for day_index in range(DAYS_PER_WEEK)
    ]
    weekly = timed_entries.groupBy(
        "user_id", week_start(F.col("work_day")).alias("week_start")
    ).agg(F.array(*weekday_sums).alias("weekday_seconds"), *time_totals())
    contracted_hours = people.filter(F.col("weekly_hours") > 0).select(
        "user_id", "weekly_hours"
    )
    utilization = F.col("total_seconds") / (
        F.col("weekly_hours").cast("bigint") * SECONDS_PER_HOUR
    )
    return (
        weekly.join(contracted_hours, "user_id", "left")
        .withColumn("utilization", utilization)
        .drop("n_entries", "weekly_hours")
    )


def hours_by_local_day(timed_entries: DataFrame, people: DataFrame) -> DataFrame:
    """Aggregate time per user and local date, splitting entries at local midnight.

    Users without a valid region-based time zone, such as ``Europe/Lisbon``, default to UTC.
    """
    valid_zones = _region_time_zones(timed_entries.sparkSession)
    user_zones = people.join(valid_zones, "time_zone", "left_semi").select(
        "user_id", "time_zone"
    )
    zone = F.coalesce("time_zone", F.lit("UTC"))
    start = F.col("started_at")
    end = F.col("ended_at")
    day = F.col("local_day")

    entries = timed_entries.join(user_zones, "user_id", "left").withColumn(
        "first_day", local_day(start, zone)
    )
    entries = entries.withColumn(
        "last_day", F.greatest("first_day", local_day(end, zone))
    )
    segments = entries.withColumn(
        "local_day", F.explode(F.sequence("first_day", "last_day"))
    )
    seconds = seconds_between(
        F.when(day == F.col("first_day"), start).otherwise(local_midnight(day, zone)),
        F.when(day == F.col("last_day"), end).otherwise(
            local_midnight(F.date_add(day, 1), zone)
        ),
    )
    return (
        segments.withColumn("seconds", seconds)
        .filter(F.col("seconds") > 0)
        .groupBy("user_id", "local_day")
        .agg(F.sum("seconds").alias("total_seconds"), F.count("*").alias("n_entries"))
    )


def hours_by_team(timed_entries: DataFrame, people: DataFrame) -> DataFrame:
    """Return each person's own time and their team's total over direct and indirect reports."""
    user_totals = timed_entries.groupBy("user_id").agg(
        F.sum("seconds").alias("seconds")
    )
    nodes = people.join(user_totals, "user_id", "left").select(
        F.col("user_id").alias("node"),
        F.col("manager_id").alias("parent"),
        F.zeroifnull("seconds").alias("value"),
    )
    return roll_up(nodes).select(
        F.col("node").alias("user_id"),
        "n_members",
        "depth",
        F.col("value").alias("own_seconds"),
        F.col("total").alias("team_seconds"),
    )


def days_without_entries(loaded_entries: DataFrame, people: DataFrame) -> DataFrame:
    """Return the loaded weekdays on which people with contracted hours have no entries.

    Only days after a person's first entry count. Days that were never loaded are not reported.
    """
    weekdays = loaded_entries.select("load_day").filter(~is_weekend(F.col("load_day")))
    working_days = weekdays.agg(F.collect_set("load_day")).scalar()

    dated_entries = with_timestamps(loaded_entries).withColumn(
        "last_logged_day", utc_day(F.col("started_at"))
    )
    logged_days = (
        current_entries(dated_entries)
        .select("user_id", "last_logged_day")
        .dropna()
        .distinct()
        .join(people.filter(F.col("weekly_hours") > 0), "user_id", "left_semi")
    )
    day = F.col("last_logged_day")
    next_day = F.col("next_logged_day")
    gaps = logged_days.withColumn(
        "next_logged_day", F.lead(day).over(Window.partitionBy("user_id").orderBy(day))
    ).filter(next_day.isNull() | (F.datediff(next_day, day) > 1))
    missing = F.filter(
        "working_days", lambda d: (d > day) & (next_day.isNull() | (d < next_day))
    )
    return gaps.withColumn("working_days", working_days).select(
        "user_id", F.explode(missing).alias("missing_day"), day
    )


def _region_time_zones(spark: SparkSession) -> DataFrame:
    """Return the IANA zone IDs containing a slash, from the JVM that performs the conversions."""
    zone_ids = F.reflect(F.lit("java.time.ZoneId"), F.lit("getAvailableZoneIds"))
    names = F.explode(F.split(F.btrim(zone_ids, F.lit("[]")), ", ")).alias("time_zone")
    name = F.col("time_zone")
    return (
        spark.range(1)
        .select(names)
        .filter(name.contains("/") & ~name.startswith("SystemV/"))
    )
