"""The reporting layer above bronze: a fact table of entries with three dimensions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.instants import date_sequence, is_weekend, week_start
from daybook.sources.scratch import ScratchTable
from daybook.sources.tables import Table
from daybook.sources.warehouse import Warehouse
from daybook.staging.entries import timed_entries
from daybook.threads import run_concurrently


class MartError(RuntimeError):
    """A fact does not match exactly one row of a dimension. The fact table is left unchanged."""


class ReportingMart:
    """A star schema in one namespace.

    Dimension rows are never deleted and their keys are stable. Dimensions are published before the
    facts, so referential integrity holds throughout a refresh and after a failed one.
    """

    def __init__(self, warehouse: Warehouse, namespace: str = "mart") -> None:
        self.spark = warehouse.spark
        self.facts = warehouse.table(f"{namespace}.fact_entries")
        self.users = warehouse.table(f"{namespace}.dim_users")
        self.projects = warehouse.table(f"{namespace}.dim_projects")
        self.calendar = warehouse.table(f"{namespace}.dim_calendar")
        self._dimensions = {
            "user_key": self.users,
            "project_key": self.projects,
            "day_key": self.calendar,
        }

    def refresh(
        self, loaded_entries: DataFrame, people: DataFrame, projects: DataFrame
    ) -> None:
        """Build or refresh the mart, with one fact per current entry that has a valid span."""
        with ScratchTable() as entries_scratch, ScratchTable() as facts_scratch:
            columns = ["entry_id", "user_id", "project_id", "work_day", "seconds"]
            entries = entries_scratch.save(
                timed_entries(loaded_entries).select(columns)
            )
            people, projects = (
                people["user_id", "full_name"],
                projects["project_id", "title"],
            )
            run_concurrently(
                self.spark,
                [
                    partial(_refresh_dimension, self.users, "user", people, entries),
                    partial(
                        _refresh_dimension, self.projects, "project", projects, entries
                    ),
                    partial(self._refresh_calendar, entries),
                ],
            )
            facts = _with_dimension_key(
                _with_dimension_key(entries, self.users, "user"),
                self.projects,
                "project",
            )
            day_key = F.unix_date("work_day").alias("day_key")
            facts = facts_scratch.save(
                facts["entry_id", "user_key", "project_key", day_key, "seconds"]
            )
            self.validate(facts)
            self.facts.replace(facts)

    def validate(self, facts: DataFrame) -> None:
        """Raise ``MartError`` unless every fact matches exactly one row of each dimension."""

        def check_foreign_key(key: str, dimension: Table) -> None:
            unique_keys = (
                dimension.read().groupBy(key).count().filter(F.col("count") == 1)
            )
            if (
                unmatched := facts.select(key)
                .distinct()
                .join(unique_keys, key, "left_anti")
                .first()
            ):
                raise MartError(
                    f"{dimension.name} has not exactly one {key} {unmatched[key]}"
                )

        run_concurrently(
            self.spark,
            [partial(check_foreign_key, *item) for item in self._dimensions.items()],
        )

    def read(self) -> DataFrame:
        """Return the fact table joined to all of its dimensions."""
        df = self.facts.read()
        for key, dimension in self._dimensions.items():
            df = df.join(dimension.read(), key)
        return df

    def _refresh_calendar(self, entries: DataFrame) -> None:
        day = F.col("work_day")
        days = entries.select("work_day")
        if self.calendar.exists():
            days = days.union(self.calendar.read().select("work_day"))
        date_range = days.agg(date_sequence(F.min(day), F.max(day)).alias("days"))
        self.calendar.replace(
            date_range.select(F.explode("days").alias("work_day")).select(
                F.unix_date(day).alias("day_key"),
                day,
                week_start(day).alias("week_start"),
                F.trunc(day, "month").alias("month_start"),
                is_weekend(day).alias("is_weekend"),
            )
        )


def _refresh_dimension(
    table: Table, noun: str, described: DataFrame, entries: DataFrame
) -> None:
    """Rewrite the dimension with one row per ID in ``described``, ``entries`` or ``table``.

    The state is ``known`` for an ID in ``described``, ``none`` for null, and otherwise ``unknown``.
    """
    id_col, key_col = f"{noun}_id", f"{noun}_key"
    ids = described.select(id_col).union(entries.select(id_col))
    keys = ids.limit(0).withColumn(key_col, F.lit(0).cast("bigint"))
    if table.exists():
        keys = table.read().select(id_col, key_col)
    # New surrogate keys are not consecutive, which avoids sorting all IDs in a single task.
    next_key = F.zeroifnull(keys.agg(F.max(key_col)).scalar()) + 1
    new_ids = ids.subtract(keys.select(id_col)).sortWithinPartitions(id_col)
    keys = keys.union(
        new_ids.withColumn(key_col, next_key + F.monotonically_increasing_id())
    )
    state = F.when(F.isnull(id_col), "none").otherwise(
        F.coalesce("_state", F.lit("unknown"))
    )
    dimension = keys.join(
        described.withColumn("_state", F.lit("known")), id_col, "left"
    )
    table.replace(dimension.withColumn(f"{noun}_state", state).drop("_state"))


def _with_dimension_key(entries: DataFrame, table: Table, noun: str) -> DataFrame:
    keys = table.read().select(F.col(f"{noun}_id").alias("_id"), f"{noun}_key")
    return entries.join(
        keys, F.col(f"{noun}_id").eqNullSafe(F.col("_id")), "left"
    ).drop("_id")
