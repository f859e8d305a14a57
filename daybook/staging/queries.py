"""Bronze-layer queries and staging jobs, as functions of ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.filters import filter_by_scopes, is_in_window, preview
from daybook.sources.datasets import read_dataset
from daybook.sources.keyed_table import KeyedTable
from daybook.sources.lake import Lake
from daybook.staging.entries import current_entries, typed_entries, with_timestamps
from daybook.staging.history import entry_versions
from daybook.staging.upsert import select_stored_content, upsert_responses

WINDOWS = {
    "since_2020": ("2020-01-01", None),
    "march": ("2025-03-01", "2025-04-01"),
    "before_march": (None, "2025-03-01"),
}


def entries_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded entries that start in each of ``WINDOWS``, using a single scan."""
    entries = with_timestamps(read_dataset(spark, data_dir, "time_entries"))
    started_at = F.col("started_at")
    labels = [
        F.when(is_in_window(started_at, *bounds), name)
        for name, bounds in WINDOWS.items()
    ]
    window_name = F.explode(F.array(*labels)).alias("window_name")
    return entries.select(window_name, "entry_id", "load_day", started_at).dropna(
        subset="window_name"
    )


def entries_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded entries that match a configured (workspace, user) scope."""
    entries = read_dataset(spark, data_dir, "time_entries")
    in_scope = filter_by_scopes(entries, read_dataset(spark, data_dir, "source_scopes"))
    return in_scope.select(
        "entry_id", "workspace_id", "user_id", "load_day", "fetched_at"
    )


def preview_entries(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the ``n`` most recently fetched rows, as a deterministic spot check of a load."""
    entries = read_dataset(spark, data_dir, "time_entries")
    selected = entries.select(
        "entry_id", "user_id", "description", "span.start_at", "fetched_at"
    )
    # The latest n fetch times cover at least n rows, so only those rows need deduplicating.
    last_times = (
        entries.select("fetched_at").distinct().orderBy(F.desc("fetched_at")).limit(n)
    )
    recent = selected.filter(
        F.col("fetched_at") >= last_times.agg(F.min("fetched_at")).scalar()
    )
    return preview(recent.distinct(), n, [F.desc("fetched_at"), F.asc("entry_id")])


def typed_current_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging table of current, typed entries, and return its rows."""
    table = Lake.scratch(spark).warehouse.table("staging.time_entries")
    table.replace(typed_entries(read_dataset(spark, data_dir, "time_entries")))
    return table.read()


def entry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the version history of all entries, and return it without description and tags."""
    table = Lake.scratch(spark).warehouse.table("staging.entry_history")
    table.replace(entry_versions(read_dataset(spark, data_dir, "time_entries")))
    return table.read().drop("description", "tags")


def upsert_fetched_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fetched records into the current entries; return each row with its merge action."""
    table = KeyedTable(
        Lake.scratch(spark).warehouse, "staging.current_entries", "entry_id"
    )
    entries = select_stored_content(
        read_dataset(spark, data_dir, "time_entries"), "fetched_at"
    )
    table.create(current_entries(entries).withColumnRenamed("fetched_at", "seen_at"))
    actions = upsert_responses(table, read_dataset(spark, data_dir, "api_responses"))
    return table.read().join(actions, "entry_id", "left").fillna({"action": "kept"})
