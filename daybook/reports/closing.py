"""Compute period-close totals and post-close adjustments to the closed months."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.filters import is_in_window
from daybook.staging.entries import filter_timed_entries, timed_entries, with_timestamps

GROUP_KEY = ["workspace_id", "project_id", "month_start"]


@dataclass(frozen=True)
class PeriodClose:
    """An accounting close covering all work before ``period_end``, as of ``closed_at``."""

    period_end: date
    closed_at: datetime

    def totals(self, loaded_df: DataFrame) -> DataFrame:
        """Return ``closed_seconds`` per workspace, project and month, as of ``closed_at``."""
        closed_df = self._in_period(timed_entries(loaded_df.filter(self._was_known())))
        return closed_df.groupBy(*GROUP_KEY).agg(
            F.sum("seconds").alias("closed_seconds")
        )

    def adjustments(self, loaded_df: DataFrame, closed_totals: DataFrame) -> DataFrame:
        """Return the groups with changes since ``closed_totals``, broken down by cause.

        ``late_seconds`` come from entries first fetched after the close. ``corrected_seconds``,
        which may be negative, come from edits, including those that move an entry to another group.
        """
        version = F.struct(
            "fetched_at", "workspace_id", "project_id", "started_at", "ended_at"
        )
        latest_entries = (
            with_timestamps(loaded_df)
            .groupBy("entry_id")
            .agg(
                F.max(version).alias("newest"),
                F.bool_or(self._was_known()).alias("was_known"),
            )
        )
        current_df = self._in_period(
            filter_timed_entries(latest_entries.select("newest.*", "was_known"))
        )
        closed_seconds = F.zeroifnull(F.sum("closed_seconds"))
        current_seconds = F.zeroifnull(F.sum("seconds"))
        late_seconds = F.zeroifnull(
            F.sum(F.when(~F.col("was_known"), F.col("seconds")))
        )
        return (
            current_df.unionByName(closed_totals, allowMissingColumns=True)
            .groupBy(*GROUP_KEY)
            .agg(
                closed_seconds.alias("closed_seconds"),
                late_seconds.alias("late_seconds"),
                (current_seconds - closed_seconds - late_seconds).alias(
                    "corrected_seconds"
                ),
                current_seconds.alias("current_seconds"),
            )
            .filter("late_seconds != 0 OR corrected_seconds != 0")
        )

    def _was_known(self) -> Column:
        return is_in_window(F.col("fetched_at"), end=self.closed_at)

    def _in_period(self, timed_df: DataFrame) -> DataFrame:
        period_df = timed_df.filter(F.col("work_day") < self.period_end)
        return period_df.withColumn("month_start", F.trunc("work_day", "month"))
