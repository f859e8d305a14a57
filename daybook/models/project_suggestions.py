"""Suggest a project for each entry using a decision list (Yarowsky, ACL 1994).

An entry's features (the ``cue`` column) are its words, its user and a workspace-wide default. Each
feature predicts the project it co-occurs with most often in that workspace, and the most reliable
rule is applied. A feature joins to at most one rule, so there is no fan-out to candidate projects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.text import extract_distinct_words
from daybook.operators.skew import enable_skew_join

# Pseudo-count of misses added to every feature, so that rare features are not overconfident.
_PRIOR_MISSES = 2


def suggest_projects(train_df: DataFrame, entries: DataFrame) -> DataFrame:
    """Return ``entry_id``, ``project_id`` and ``suggested_project_id``, fitted on ``train_df`` only.

    The suggestion comes from the entry's own workspace, and is null only if that workspace has no
    training data.
    """
    cooccurrences = (
        _explode_features(train_df).groupBy("workspace_id", "cue", "project_id").count()
    )
    rules = cooccurrences.groupBy("workspace_id", "cue").agg(
        F.min_by("project_id", F.struct(-F.col("count"), "project_id")).alias(
            "suggestion"
        ),
        (F.max("count") / (F.sum("count") + _PRIOR_MISSES)).alias("reliability"),
    )
    has_rule = F.col("suggestion").isNotNull()
    sort_key = F.when(has_rule, F.struct(-F.col("reliability"), "suggestion"))
    return (
        _explode_features(entries)
        .join(enable_skew_join(rules), ["workspace_id", "cue"], "left")
        .groupBy("entry_id", "project_id")
        .agg(F.min(sort_key)["suggestion"].alias("suggested_project_id"))
    )


def _explode_features(entries: DataFrame) -> DataFrame:
    """Return one row per entry and feature.

    Words are never empty and contain no spaces, so the three feature types cannot collide.
    """
    user_feature = F.concat(F.lit("user "), "user_id")
    default_feature = F.lit("")
    features = F.concat(
        extract_distinct_words(F.col("description")),
        F.array(user_feature, default_feature),
    )
    return entries.select(
        "entry_id", "workspace_id", "project_id", F.explode(features).alias("cue")
    )
