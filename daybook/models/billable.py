"""Predict the probability that an entry is billable from its project and description.

The base rate is the project's billable rate, smoothed towards that of its workspace. It is then
adjusted by the word with the strongest effect, such as "lunch" on any project. Word effects are
estimated per base-rate bucket, because a word cannot shift high and low rates by the same amount.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.text import extract_distinct_words
from daybook.operators.skew import enable_skew_join

# Smoothing strength: the weight of the prior, as a pseudo-count of entries.
_PRIOR_ENTRIES = 4
_WORD_PRIOR_ENTRIES = 30
_N_BASE_RATE_BUCKETS = 4
_MIN_PROBABILITY = 0.01


def predict_billable_probability(train_df: DataFrame, entries: DataFrame) -> DataFrame:
    """Return ``entry_id``, ``billable`` and a ``probability`` fitted on ``train_df`` only."""
    base_rates = _BaseRates(train_df)
    # Sum as decimals so that the probabilities do not depend on row order.
    residual = (F.col("billable").cast("int") - F.col("base_rate")).cast(
        "decimal(10, 8)"
    )
    effect = F.sum(residual).cast("double") / (F.count("*") + _WORD_PRIOR_ENTRIES)
    train_words = _explode_words(base_rates.attach(train_df))
    word_effects = train_words.groupBy("word", "leaning").agg(effect.alias("effect"))
    strongest_effect = F.max(F.struct(F.abs("effect"), "effect"))["effect"]
    probability = F.col("base_rate") + F.zeroifnull(strongest_effect)
    clipped = F.least(
        F.greatest(probability, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    return (
        _explode_words(base_rates.attach(entries))
        .join(enable_skew_join(word_effects), ["word", "leaning"], "left")
        .groupBy("entry_id", "billable", "base_rate")
        .agg(clipped.alias("probability"))
        .drop("base_rate")
    )


class _BaseRates:
    """Billable counts overall, per workspace and per project. A null project is its own group."""

    def __init__(self, train_df: DataFrame) -> None:
        self._projects = (
            _with_project_key(train_df)
            .groupBy("workspace_id", "project_key")
            .agg(
                F.count_if("billable").alias("project_billable"),
                F.count("*").alias("project_entries"),
            )
        )
        n_billable = F.sum("project_billable")
        n_entries = F.sum("project_entries")
        self._workspaces = self._projects.groupBy("workspace_id").agg(
            n_billable.alias("workspace_billable"), n_entries.alias("workspace_entries")
        )
        self._overall = self._projects.agg(
            _smoothed_rate(n_billable, n_entries, F.lit(0.5))
        ).scalar()

    def attach(self, entries: DataFrame) -> DataFrame:
        workspace_rate = _smoothed_rate(
            F.col("workspace_billable"), F.col("workspace_entries"), self._overall
        )
        project_rate = _smoothed_rate(
            F.col("project_billable"), F.col("project_entries"), workspace_rate
        )
        return (
            _with_project_key(entries)
            .join(enable_skew_join(self._workspaces), "workspace_id", "left")
            .join(
                enable_skew_join(self._projects),
                ["workspace_id", "project_key"],
                "left",
            )
            .withColumn("base_rate", project_rate)
        )


def _with_project_key(entries: DataFrame) -> DataFrame:
    return entries.withColumn("project_key", F.coalesce("project_id", F.lit("")))


def _smoothed_rate(n_billable: Column, n_entries: Column, prior: Column) -> Column:
    smoothed_count = F.zeroifnull(n_billable) + prior * _PRIOR_ENTRIES
    return smoothed_count / (F.zeroifnull(n_entries) + _PRIOR_ENTRIES)


def _explode_words(entries: DataFrame) -> DataFrame:
    return entries.select(
        "entry_id",
        "billable",
        "base_rate",
        F.floor(F.col("base_rate") * _N_BASE_RATE_BUCKETS).alias("leaning"),
        F.explode_outer(extract_distinct_words(F.col("description"))).alias("word"),
    )
