"""Forecast each workspace's logged time for a week from the preceding weeks.

A day's forecast is the mean of two medians: one over the same weekday, and one over the same day
type (workday or weekend). The first captures weekly seasonality and the second reduces variance.
Medians are also robust to days that were never loaded and to timers left running for days.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.days import Day, as_day
from daybook.functions.instants import DAYS_PER_WEEK, is_weekend


def forecast_week(entries: DataFrame, first_day: Day, n_weeks: int = 5) -> DataFrame:
    """Return ``forecast_seconds`` and ``actual_seconds`` for the seven days from ``first_day``.

    Uses the preceding ``n_weeks`` as history, and covers every workspace with any earlier entry.
    """
    start = F.lit(as_day(first_day))
    offset = F.col("offset")
    # Clamp days before the lookback window to one offset, which only signals that history exists.
    min_offset = -DAYS_PER_WEEK * n_weeks
    daily_totals = (
        entries.withColumn(
            "offset", F.greatest(F.datediff("work_day", start), F.lit(min_offset - 1))
        )
        .filter(offset < DAYS_PER_WEEK)
        .groupBy("workspace_id", offset)
        .agg(F.sum("seconds").alias("seconds"))
    )
    series = daily_totals.groupBy("workspace_id").agg(
        F.map_from_entries(F.collect_list(F.struct(offset, "seconds"))).alias(
            "seconds"
        ),
        F.greatest(F.min(offset), F.lit(min_offset)).alias("first_offset"),
    )

    def seconds_at(day_offset: Column) -> Column:
        return F.zeroifnull(F.col("seconds")[day_offset])

    def is_weekend_at(day_offset: Column) -> Column:
        return is_weekend(F.date_add(start, day_offset))

    past_offsets = F.sequence("first_offset", F.lit(-1))
    same_weekday = F.filter(past_offsets, lambda x: (offset - x) % DAYS_PER_WEEK == 0)
    same_day_type = F.filter(
        past_offsets, lambda x: is_weekend_at(x) == is_weekend_at(offset)
    )
    weekday_p50, day_type_p50 = [
        _median(F.transform(d, seconds_at)) for d in (same_weekday, same_day_type)
    ]
    return (
        series.filter(F.col("first_offset") < 0)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_WEEK - 1))))
        .select(
            "workspace_id",
            F.date_add(start, offset).alias("work_day"),
            seconds_at(offset).alias("actual_seconds"),
            F.coalesce(
                (weekday_p50 + day_type_p50) / 2, day_type_p50, F.lit(0.0)
            ).alias("forecast_seconds"),
        )
    )


def _median(values: Column) -> Column:
    """Return the median of an array, or null if it is empty."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    lower, upper = [
        F.get(sorted_values, F.floor(index / 2).cast("int"))
        for index in (size - 1, size)
    ]
    return (lower + upper) / 2
