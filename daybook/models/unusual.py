"""Detect anomalous entries by how far they deviate from their user's baseline.

Duration, hour of day and project each contribute a surprisal in nats: the negative log-likelihood
of the value relative to the user's typical values. Baselines are leave-one-out, so that an extreme
outlier cannot mask itself.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.instants import SECONDS_PER_DAY, SECONDS_PER_HOUR
from daybook.sources.scratch import materialize

# An entry's size is the cube root of its duration in hours, which is roughly normally distributed.
# The prior is centered on one hour and dominates until the user has enough entries.
_PRIOR_SIZE = 1.0
_PRIOR_VARIANCE = 0.2
_PRIOR_ENTRIES = 5
_HOURS_PER_DAY = 24
# A long entry distorts timesheets and invoices far more than a short one.
_SHORT_ENTRY_WEIGHT = 0.25


def rank_unusual_entries(timed_df: DataFrame, min_score: float = 6.0) -> DataFrame:
    """Rank the entries whose total surprisal is at least ``min_score``, highest score first.

    ``place`` is the 1-based rank, shared by ties. ``reason`` names the largest surprisal:
    ``too_long``, ``too_short``, ``odd_hour`` or ``rare_project``.
    """
    second_of_day = F.pmod(F.unix_seconds("started_at"), F.lit(SECONDS_PER_DAY))
    entries = materialize(
        timed_df.select(
            "entry_id",
            "user_id",
            "started_at",
            "seconds",
            F.coalesce("project_id", F.lit("")).alias("project"),
            F.floor(second_of_day / SECONDS_PER_HOUR).cast("int").alias("hour"),
            F.cbrt(F.col("seconds") / SECONDS_PER_HOUR).alias("size"),
        )
    )
    max_surprisal = F.array_max(F.array(*_surprisal_scores()))
    score = F.round(sum(surprisal["nats"] for surprisal in _surprisal_scores()), 2)
    usual_seconds = F.round(F.col("usual_size") ** 3 * SECONDS_PER_HOUR).cast("bigint")
    flagged = materialize(
        _with_user_project_stats(entries)
        .select(
            "entry_id",
            "user_id",
            "started_at",
            "seconds",
            usual_seconds.alias("usual_seconds"),
            max_surprisal["reason"].alias("reason"),
            score.alias("score"),
        )
        .filter(F.col("score") >= min_score)
    )
    # Rounded scores have low cardinality, so run this unpartitioned window over their histogram.
    higher_scores = Window.orderBy(F.desc("score")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = (F.zeroifnull(F.sum("count").over(higher_scores)) + 1).alias("place")
    score_ranks = flagged.groupBy("score").count().select("score", rank)
    return flagged.join(score_ranks, "score").select("place", *flagged.columns)


def _with_user_project_stats(entries: DataFrame) -> DataFrame:
    size = F.col("size")
    hourly_counts = [
        F.count_if(F.col("hour") == hour) for hour in range(_HOURS_PER_DAY)
    ]
    user_stats = entries.groupBy("user_id").agg(
        (F.count("*") - 1).alias("n_others"),
        F.sum(size).alias("sum_sizes"),
        F.sum(size**2).alias("sum_squares"),
        F.array(*hourly_counts).alias("by_hour"),
    )
    project_stats = entries.groupBy("user_id", "project").agg(
        F.count("*").alias("n_on_project")
    )
    projects_per_user = project_stats.groupBy("user_id").agg(
        F.count("*").alias("n_projects")
    )
    baselines = project_stats.join(
        user_stats.join(projects_per_user, "user_id"), "user_id"
    )

    total_weight = F.col("n_others") + _PRIOR_ENTRIES
    prior_squares = _PRIOR_ENTRIES * (_PRIOR_SIZE**2 + _PRIOR_VARIANCE)
    mean = (F.col("sum_sizes") - size + _PRIOR_ENTRIES * _PRIOR_SIZE) / total_weight
    mean_square = (F.col("sum_squares") - size**2 + prior_squares) / total_weight
    return entries.join(baselines, ["user_id", "project"]).withColumns(
        {"usual_size": mean, "variance": mean_square - mean**2}
    )


def _surprisal_scores() -> list[Column]:
    deviation = F.col("size") - F.col("usual_size")
    duration_surprisal = deviation**2 / (2 * F.col("variance"))
    # The hour and project counts include the entry itself, which acts as add-one smoothing.
    nearby_hours = [
        F.pmod(F.col("hour") + step, F.lit(_HOURS_PER_DAY)) for step in (-1, 0, 1)
    ]
    n_nearby = sum(F.col("by_hour")[hour] for hour in nearby_hours)
    n_entries = F.col("n_others") + 1
    surprisal_by_reason = {
        "too_long": F.when(deviation > 0, duration_surprisal),
        "too_short": F.when(deviation < 0, duration_surprisal * _SHORT_ENTRY_WEIGHT),
        "odd_hour": F.log(n_entries / n_nearby),
        "rare_project": F.log(n_entries / F.col("n_projects") / F.col("n_on_project")),
    }
    return [
        F.struct(
            F.greatest(value, F.lit(0.0)).alias("nats"), F.lit(reason).alias("reason")
        )
        for reason, value in surprisal_by_reason.items()
    ]
