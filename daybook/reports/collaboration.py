"""Groups of users who are linked by shared projects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.components import connected_components
from daybook.operators.skew import enable_skew_join
from daybook.sources.scratch import materialize


def group_users_by_shared_projects(entries: DataFrame) -> DataFrame:
    """Return each user's group, identified by its minimum user ID, with user and project counts.

    A project's totals are complete only if its whole group is loaded. Edges connect each member to
    the project's minimum user ID rather than to every other member, so large projects stay cheap.
    """
    members = materialize(entries.select("user_id", "project_id").distinct())
    projects = (
        members.dropna().groupBy("project_id").agg(F.min("user_id").alias("first_user"))
    )
    edges = members.join(enable_skew_join(projects), "project_id").select(
        "user_id", "first_user"
    )
    components = connected_components(edges).withColumnRenamed("node", "user_id")

    # Attribute each project to its first_user so that it is counted exactly once.
    users = (
        members.select("user_id", F.lit(0).alias("n_projects"))
        .union(projects.select("first_user", F.lit(1)))
        .groupBy("user_id")
        .agg(F.sum("n_projects").alias("n_projects"))
        .join(components, "user_id", "left")
        .withColumn("group_id", F.coalesce("component", "user_id"))
    )
    groups = users.groupBy("group_id").agg(
        F.count("*").alias("n_users"), F.sum("n_projects").alias("n_projects")
    )
    user_groups = users.select("user_id", "group_id").join(
        enable_skew_join(groups), "group_id"
    )
    return user_groups.select("user_id", *groups.columns)
