"""Report entry points, each a function of ``(spark, data_dir)``."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from daybook.operators.filters import filter_by_window
from daybook.reports import (
    activities,
    collaboration,
    estimates,
    intervals,
    projects,
    timesheets,
)
from daybook.reports.closing import PeriodClose
from daybook.reports.mart import ReportingMart
from daybook.sources.datasets import read_dataset
from daybook.sources.lake import Lake
from daybook.staging.entries import current_entries, timed_entries

MARCH_CLOSE = PeriodClose(
    period_end=date(2025, 4, 1), closed_at=datetime(2025, 4, 2, tzinfo=UTC)
)
MART_BUILT_ON = date(2025, 4, 1)


def weekly_timesheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's time per week and weekday, with billable time and utilization."""
    return timesheets.weekly_hours(
        _read_timed_entries(spark, data_dir), read_dataset(spark, data_dir, "people")
    )


def local_day_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's time per calendar day in their own time zone."""
    people = read_dataset(spark, data_dir, "people")
    return timesheets.hours_by_local_day(_read_timed_entries(spark, data_dir), people)


def team_hours_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's own time and their team's total, including indirect reports."""
    people = read_dataset(spark, data_dir, "people")
    return timesheets.hours_by_team(_read_timed_entries(spark, data_dir), people)


def missing_timesheet_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded weekdays on which people with contracted hours logged no time."""
    people = read_dataset(spark, data_dir, "people")
    return timesheets.days_without_entries(
        _read_loaded_entries(spark, data_dir), people
    )


def project_hours_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time and user counts by workspace, project and month, with subtotals."""
    return projects.hours_by_project(_read_timed_entries(spark, data_dir))


def billable_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billable time and amounts per project, month and currency."""
    rates = read_dataset(spark, data_dir, "hourly_rates")
    return projects.amounts_by_project(_read_timed_entries(spark, data_dir), rates)


def project_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's cumulative time and remaining budget by day."""
    return projects.budget_burn(
        _read_timed_entries(spark, data_dir), read_dataset(spark, data_dir, "projects")
    )


def tag_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time per tag in each workspace."""
    return activities.hours_by_tag(_read_timed_entries(spark, data_dir))


def top_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five descriptions by total time in each workspace."""
    return activities.top_activities_by_time(_read_timed_entries(spark, data_dir))


def overlapping_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries that overlap other entries of the same user."""
    return intervals.count_overlaps(_read_timed_entries(spark, data_dir))


def work_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's work sessions, with overlapping time counted once."""
    return intervals.merge_into_sessions(_read_timed_entries(spark, data_dir))


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of users connected by shared projects."""
    return collaboration.group_users_by_shared_projects(
        current_entries(_read_loaded_entries(spark, data_dir))
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily sketches and estimate trailing seven-day activity from them alone."""
    summaries = Lake.scratch(spark).warehouse.table("summaries.daily_activity")
    summaries.replace(estimates.summarize_days(_read_loaded_entries(spark, data_dir)))
    return estimates.trailing_activity(summaries.read())


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate entry duration percentiles, per workspace and overall."""
    return estimates.duration_quantiles(_read_timed_entries(spark, data_dir))


def approx_frequent_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent descriptions, with approximate counts."""
    return estimates.frequent_descriptions(
        current_entries(_read_loaded_entries(spark, data_dir))
    )


def closed_period_adjustments(
    spark: SparkSession, data_dir: str, close: PeriodClose = MARCH_CLOSE
) -> DataFrame:
    """Store monthly totals at period close and return adjustments from late entries and edits."""
    warehouse = Lake.scratch(spark).warehouse
    loaded_entries = _read_loaded_entries(spark, data_dir)
    totals = warehouse.table("books.closed")
    adjustments = warehouse.table("books.adjustments")
    totals.replace(close.totals(loaded_entries))
    adjustments.replace(close.adjustments(loaded_entries, totals.read()))
    return adjustments.read()


def build_reporting_mart(
    spark: SparkSession, data_dir: str, built_on: date = MART_BUILT_ON
) -> DataFrame:
    """Build the mart as of ``built_on``, refresh it and return the facts joined to dimensions."""
    mart = ReportingMart(Lake.scratch(spark).warehouse)
    loaded_entries = _read_loaded_entries(spark, data_dir)
    dimension_sources = [
        read_dataset(spark, data_dir, name) for name in ("people", "projects")
    ]
    mart.refresh(
        filter_by_window(loaded_entries, loaded_entries["fetched_at"], end=built_on),
        *dimension_sources,
    )
    mart.refresh(loaded_entries, *dimension_sources)
    return mart.read().select(
        "entry_id",
        *["user_key", "user_id", "full_name", "user_state"],
        *["project_key", "project_id", "title", "project_state"],
        *["work_day", "week_start", "seconds"],
    )


def _read_loaded_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "time_entries")


def _read_timed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return timed_entries(_read_loaded_entries(spark, data_dir))
