"""As-of join: look up the value in effect at each event's timestamp."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.instants import utc_day
from daybook.operators.running import find_hot_keys, add_running_aggregates
from daybook.operators.skew import enable_skew_join
from daybook.sources.scratch import materialize

SHORT_HISTORY_MAX_ROWS = 100


def join_as_of(
    events: DataFrame,
    changes: DataFrame,
    key: str,
    time_col: str,
    valid_from_col: str,
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` from the key's latest change with ``valid_from_col <= time_col``.

    ``changes`` must be unique on ``key`` and ``valid_from_col``. Events before the first change
    get null.

    Events are range-joined to their key's validity intervals, and Spark handles keys with many
    events by splitting skewed partitions or broadcasting. For hot keys with a long change history
    that join would be quadratic, so their distinct event times are instead unioned with the changes
    and forward-filled in daily buckets.
    """
    changes = changes.select(key, F.col(valid_from_col).alias("_since"), value_col)
    is_hot = find_hot_keys(changes, key, SHORT_HISTORY_MAX_ROWS)
    if is_hot is None:
        return _join_ranges(events, changes, key, time_col)

    events = materialize(events)
    hot_values = _forward_fill_values(
        events.filter(is_hot), changes.filter(is_hot), key, time_col, value_col
    )
    return _join_ranges(
        events.filter(~is_hot), changes.filter(~is_hot), key, time_col
    ).unionByName(
        events.filter(is_hot).join(
            enable_skew_join(hot_values), [key, time_col], "left"
        )
    )


def _join_ranges(
    events: DataFrame, changes: DataFrame, key: str, time_col: str
) -> DataFrame:
    valid_to = F.lead("_since").over(Window.partitionBy(key).orderBy("_since"))
    ranges = changes.withColumn("_until", valid_to).withColumnRenamed(key, "_key")
    join_condition = (
        (F.col(key) == F.col("_key"))
        & (F.col(time_col) >= F.col("_since"))
        & (F.col("_until").isNull() | (F.col(time_col) < F.col("_until")))
    )
    return events.join(enable_skew_join(ranges), join_condition, "left").drop(
        "_key", "_since", "_until"
    )


def _forward_fill_values(
    events: DataFrame, changes: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    timeline = (
        changes.withColumn(time_col, F.col("_since"))
        .unionByName(events.select(key, time_col).distinct(), allowMissingColumns=True)
        .withColumn("_day", utc_day(F.col(time_col)))
    )
    is_change = F.col("_since").isNotNull()
    last_change = {"_last": (F.max, F.when(is_change, F.struct("_since", value_col)))}
    filled = add_running_aggregates(
        timeline, [key], [F.col(time_col), is_change.desc()], "_day", last_change
    )
    return filled.filter(~is_change).select(
        key, time_col, F.col("_last")[value_col].alias(value_col)
    )
