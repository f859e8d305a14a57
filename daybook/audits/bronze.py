"""Bronze table audits: data quality metrics, arrival lag and volume anomalies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.instants import utc_day
from daybook.schemas import SNAPSHOT_KEY
from daybook.staging.entries import with_timestamps

_BASELINE_WEEK_OFFSETS = (1, 2, 3)
_MIN_BASELINE_ENTRIES = 10
_ANOMALY_FACTOR = 2


def compute_daily_quality_metrics(
    bronze_df: DataFrame, people_df: DataFrame, projects_df: DataFrame
) -> DataFrame:
    """Count duplicate rows, and distinct rows with each data quality issue, per ``load_day``."""
    start = F.col("started_at")
    end = F.col("ended_at")
    raw_end = F.col("span.end_at")
    span_checks = {
        "n_bad_start": start.isNull(),
        "n_running": start.isNotNull() & raw_end.isNull(),
        "n_bad_end": raw_end.isNotNull() & (end.isNull() | (end < start)),
    }
    snapshots_df = (
        with_timestamps(bronze_df)
        .withColumns(span_checks)
        .groupBy(*SNAPSHOT_KEY, "load_day", "user_id", "project_id", *span_checks)
        .agg(F.count("*").alias("n_rows"))
    )
    # Pre-aggregate so the lookups run once per day, user and project instead of once per row.
    user_project_counts_df = snapshots_df.groupBy(
        "load_day", "user_id", "project_id"
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_distinct"),
        *[F.count_if(name).alias(name) for name in span_checks],
    )
    known_users_df = people_df.select("user_id", F.lit(True).alias("is_user"))
    known_projects_df = projects_df.select(
        "project_id", F.lit(True).alias("is_project")
    )
    orphan_checks = {
        "n_unknown_user": F.col("is_user").isNull(),
        "n_unknown_project": F.col("project_id").isNotNull()
        & F.col("is_project").isNull(),
    }
    n_distinct = F.col("n_distinct")
    daily_metrics_df = (
        user_project_counts_df.join(known_users_df, "user_id", "left")
        .join(known_projects_df, "project_id", "left")
        .withColumns(
            {
                name: n_distinct * check.cast("int")
                for name, check in orphan_checks.items()
            }
        )
        .groupBy("load_day")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("n_rows", "n_distinct", *span_checks, *orphan_checks)
            ]
        )
    )
    # Every distinct row is superseded except the latest version of each entry.
    latest_df = bronze_df.groupBy("entry_id").agg(
        F.max_by("load_day", "fetched_at").alias("load_day")
    )
    current_counts_df = latest_df.groupBy("load_day").agg(
        F.count("*").alias("n_current")
    )
    return daily_metrics_df.join(current_counts_df, "load_day", "left").select(
        "load_day",
        "n_rows",
        (F.col("n_rows") - n_distinct).alias("n_repeats"),
        (n_distinct - F.zeroifnull("n_current")).alias("n_superseded"),
        *span_checks,
        *orphan_checks,
    )


def compute_arrival_lag_distribution(bronze_df: DataFrame) -> DataFrame:
    """Return the cumulative distribution of days between an entry's start and its first load."""
    lag = F.datediff("load_day", utc_day(F.col("started_at")))
    first_lag = F.min_by(lag, "fetched_at").alias("lag_days")
    entry_lags_df = (
        with_timestamps(bronze_df).groupBy("entry_id").agg(first_lag).dropna()
    )
    lag_counts_df = entry_lags_df.groupBy("lag_days").agg(
        F.count("*").alias("n_entries")
    )
    # Unpartitioned windows are safe here: there is only one row per lag value.
    running_total = F.sum("n_entries").over(Window.orderBy("lag_days"))
    total = F.sum("n_entries").over(Window.partitionBy())
    return lag_counts_df.withColumn("cumulative_share", running_total / total)


def detect_volume_anomalies(bronze_df: DataFrame) -> DataFrame:
    """Return the days on which a workspace's entry count is under half or over twice its baseline.

    The baseline is the median for the same weekday over the previous three weeks, with missing
    days counted as 0. Each count is exploded onto the later days whose baseline it contributes
    to, so no calendar table is needed.
    """
    counts_df = bronze_df.groupBy("workspace_id", "load_day").agg(
        F.count_distinct("entry_id").alias("n")
    )
    week_offsets = (0, *_BASELINE_WEEK_OFFSETS)
    current_count, *prior_counts = [
        F.sum(F.when(F.col("weeks") == w, F.col("n")).otherwise(0))
        for w in week_offsets
    ]
    daily_volume_df = (
        counts_df.withColumn("weeks", F.explode(F.lit(list(week_offsets))))
        .groupBy(
            "workspace_id", F.date_add("load_day", 7 * F.col("weeks")).alias("load_day")
        )
        .agg(
            current_count.alias("n_entries"),
            F.sort_array(F.array(*prior_counts))[len(prior_counts) // 2].alias("usual"),
        )
    )
    first_checked_day = F.date_add(
        bronze_df.agg(F.min("load_day")).scalar(), 7 * max(week_offsets)
    )
    last_checked_day = bronze_df.agg(F.max("load_day")).scalar()
    n_entries = F.col("n_entries")
    baseline = F.col("usual")
    anomaly = F.when(n_entries * _ANOMALY_FACTOR < baseline, "drop").when(
        n_entries > baseline * _ANOMALY_FACTOR, "spike"
    )
    return (
        daily_volume_df.filter(
            F.col("load_day").between(first_checked_day, last_checked_day)
        )
        .filter(baseline >= _MIN_BASELINE_ENTRIES)
        .withColumn("anomaly", anomaly)
        .dropna(subset="anomaly")
    )
