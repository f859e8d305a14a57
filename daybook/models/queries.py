"""Model jobs, as functions of ``(spark, data_dir)``. Predictors train on data before a cutoff."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.models.billable import predict_billable_probability
from daybook.models.forecast import forecast_week
from daybook.models.project_suggestions import suggest_projects
from daybook.models.unusual import rank_unusual_entries
from daybook.sources.datasets import read_dataset
from daybook.sources.scratch import materialize
from daybook.staging.entries import current_entries, timed_entries

CUTOFF = date(2025, 4, 1)


def predict_billable(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the billable probability of entries that are unlabeled or loaded since the cutoff."""
    return predict_billable_probability(
        *_train_test_split(spark, data_dir, "billable", cutoff)
    )


def suggest_project(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Suggest a project for each entry that has none or was loaded on or after the cutoff."""
    return suggest_projects(*_train_test_split(spark, data_dir, "project_id", cutoff))


def forecast_workspace_hours(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each workspace's forecast and actual time for the week starting at the cutoff."""
    return forecast_week(
        timed_entries(read_dataset(spark, data_dir, "time_entries")), cutoff
    )


def flag_unusual_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomalous entries, such as timers left running, ranked for review."""
    return rank_unusual_entries(
        timed_entries(read_dataset(spark, data_dir, "time_entries"))
    )


def _train_test_split(
    spark: SparkSession, data_dir: str, label: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split current entries into training (labeled and loaded before the cutoff) and the rest."""
    current_df = current_entries(read_dataset(spark, data_dir, "time_entries"))
    is_training = (F.col("load_day") < cutoff) & F.col(label).isNotNull()
    features = [
        "entry_id",
        "workspace_id",
        "user_id",
        "project_id",
        "description",
        "billable",
    ]
    entries = materialize(
        current_df.select(*features, is_training.alias("is_training"))
    )
    return entries.filter("is_training"), entries.filter("NOT is_training")
