"""Helpers for joins on skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enable_skew_join(lookup_df: DataFrame) -> DataFrame:
    """Return the same rows with a plan that lets AQE split hot keys on the other side of a join.

    Spark splits a skewed join only if both sides come directly from a shuffle. An aggregate or
    window on the join key is already partitioned by that key, so no shuffle would be added. Passing
    the rows through a generator hides the partitioning, at the cost of reshuffling this small side.
    """
    return lookup_df.select(F.inline(F.array(F.struct("*"))))
