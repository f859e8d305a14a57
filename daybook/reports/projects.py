"""Project reports: logged time, billable amounts and budget burn."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.instants import SECONDS_PER_HOUR
from daybook.operators.as_of import join_as_of
from daybook.operators.versions import latest_per_key
from daybook.staging.entries import time_totals

_PROJECT_MONTH_KEY = ["workspace_id", "project_id", "month_start"]


def hours_by_project(timed_entries: DataFrame) -> DataFrame:
    """Roll up time and users by ``level``: ``month``, ``project``, ``workspace`` and ``total``."""
    # Pre-aggregate per user, because the rollup expands each input row into four.
    per_user = (
        _with_month(timed_entries)
        .groupBy(*_PROJECT_MONTH_KEY, "user_id")
        .agg(*time_totals())
    )
    level = (
        F.when(F.grouping("workspace_id") == 1, "total")
        .when(F.grouping("project_id") == 1, "workspace")
        .when(F.grouping("month_start") == 1, "project")
        .otherwise("month")
    )
    totals = per_user.rollup(*_PROJECT_MONTH_KEY).agg(
        F.sum("n_entries").alias("n_entries"),
        F.count_distinct("user_id").alias("n_users"),
        F.sum("total_seconds").alias("total_seconds"),
        F.sum("billable_seconds").alias("billable_seconds"),
        level.alias("level"),
    )
    return totals.select("level", *totals.columns[:-1])


def amounts_by_project(timed_entries: DataFrame, rates: DataFrame) -> DataFrame:
    """Price billable time per project, month and currency, at the rate as of each entry's start.

    Among a user's rates with the same ``valid_from``, the highest ``rate_id`` wins. Time without a
    complete rate has a null currency and amount. Amounts are exact and rounded once, to cents.
    """
    is_complete = F.col("cents_per_hour").isNotNull() & F.col("currency").isNotNull()
    latest_rates = latest_per_key(
        rates, ["user_id", "valid_from"], "rate_id"
    ).withColumn("rate", F.when(is_complete, F.struct("cents_per_hour", "currency")))
    billable = _with_month(timed_entries.filter("billable")).select(
        *_PROJECT_MONTH_KEY, "user_id", "started_at", "seconds"
    )
    priced = join_as_of(
        billable, latest_rates, "user_id", "started_at", "valid_from", "rate"
    )
    cent_seconds = F.col("seconds").cast("decimal(15, 0)") * F.col(
        "rate.cents_per_hour"
    )
    return priced.groupBy(
        *_PROJECT_MONTH_KEY, F.col("rate.currency").alias("currency")
    ).agg(
        F.count("*").alias("n_entries"),
        F.sum("seconds").alias("total_seconds"),
        F.round(F.sum(cent_seconds) / SECONDS_PER_HOUR)
        .cast("bigint")
        .alias("amount_cents"),
    )


def budget_burn(timed_entries: DataFrame, projects: DataFrame) -> DataFrame:
    """Return cumulative time and remaining budget per known project and day with entries."""
    daily = timed_entries.groupBy("project_id", "work_day").agg(
        F.sum("seconds").alias("day_seconds")
    )
    running_total = F.sum("day_seconds").over(
        Window.partitionBy("project_id").orderBy("work_day")
    )
    budget_hours = F.when(
        F.col("budget_hours") > 0, F.col("budget_hours").cast("bigint")
    )
    return (
        daily.join(projects, "project_id")
        .withColumn("cumulative_seconds", running_total)
        .select(
            *daily.columns,
            "cumulative_seconds",
            (budget_hours * SECONDS_PER_HOUR - F.col("cumulative_seconds")).alias(
                "remaining_seconds"
            ),
        )
    )


def _with_month(timed_entries: DataFrame) -> DataFrame:
    return timed_entries.withColumn("month_start", F.trunc("work_day", "month"))
