"""Aggregate logged time by tag and by description."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.text import normalize_activity_name, normalize_tags
from daybook.operators.versions import first_n_per_key


def hours_by_tag(timed_df: DataFrame) -> DataFrame:
    """Aggregate logged time per workspace and tag.

    An entry counts in full toward each of its tags. Untagged entries are grouped under null.
    """
    tagged_df = timed_df.withColumn(
        "tag", F.explode_outer(normalize_tags(F.col("tags")))
    )
    return tagged_df.groupBy("workspace_id", "tag").agg(
        F.count("*").alias("n_entries"),
        F.count_distinct("user_id").alias("n_users"),
        F.sum("seconds").alias("total_seconds"),
    )


def top_activities_by_time(timed_df: DataFrame, n: int = 5) -> DataFrame:
    """Return each workspace's top ``n`` descriptions by total time, ignoring case and spacing."""
    totals = (
        timed_df.filter(F.col("description").rlike(r"[^ \t\r\n]"))
        .groupBy(
            "workspace_id",
            normalize_activity_name(F.col("description")).alias("activity"),
        )
        .agg(F.count("*").alias("n_entries"), F.sum("seconds").alias("total_seconds"))
    )
    order_by = [F.desc("total_seconds"), F.asc("activity")]
    top_activities = first_n_per_key(totals, ["workspace_id"], order_by, n, "place")
    return top_activities.select(
        "workspace_id", "place", "activity", "n_entries", "total_seconds"
    )
