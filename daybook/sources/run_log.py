"""The log of task attempts, used by backfills and restarts to find pending work.

This cannot be inferred from the zones, because a loaded day with no entries produces no Parquet.
"""

from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.schemas import TASK_ATTEMPTS_SCHEMA
from daybook.sources.datasets import create_small_df
from daybook.sources.folders import Folder

EXTRACT, CONVERT, PUBLISH = TASKS = ("extract", "convert", "publish")
SUCCESS = "success"
FAILED = "failed"
RUNNING = "running"


class Attempt(NamedTuple):
    load_day: date
    task: str
    outcome: str


def build_attempts(days: Iterable[date], **outcomes: str) -> list[Attempt]:
    """Build one attempt per day and task, with tasks passed as ``task=outcome``."""
    return [
        Attempt(day, task, outcome)
        for day in days
        for task, outcome in outcomes.items()
    ]


class RunLog:
    """An append-only Parquet log of attempts; the latest attempt per day and task sets its status."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.folder = Folder.at(spark, location)

    def read(self) -> DataFrame:
        if not self.folder.exists():
            return create_small_df(self.spark, [], TASK_ATTEMPTS_SCHEMA)
        return self.spark.read.schema(TASK_ATTEMPTS_SCHEMA).parquet(self.folder.uri)

    def append(self, attempts_df: DataFrame) -> None:
        """Append attempts that already have IDs, such as those from a scheduler's log."""
        attempts_df.write.parquet(self.folder.uri, mode="append")

    def record(self, attempts: Sequence[Attempt], started_at: datetime) -> None:
        """Assign the next IDs to ``attempts`` and append them atomically as a single file."""
        if not attempts:
            return
        last_id = self.read().agg(F.max("attempt_id")).first()[0] or 0
        now = datetime.now(UTC)
        rows = [
            (
                attempt_id,
                *attempt,
                started_at,
                None if attempt.outcome == RUNNING else now,
            )
            for attempt_id, attempt in enumerate(attempts, start=last_id + 1)
        ]
        self.append(create_small_df(self.spark, rows, TASK_ATTEMPTS_SCHEMA).coalesce(1))

    def finished_tasks(self) -> dict[date, set[str]]:
        """Return the tasks whose latest attempt succeeded, for each day in the log."""
        latest_outcomes = [
            F.max_by(
                "outcome", F.when(F.col("task") == task, F.col("attempt_id"))
            ).alias(task)
            for task in TASKS
        ]
        rows = self.read().groupBy("load_day").agg(*latest_outcomes).collect()
        return {
            row.load_day: {task for task in TASKS if row[task] == SUCCESS}
            for row in rows
        }
