"""Tables maintained from a stream of loaded entries: current entries, daily totals, open timers.

All are partitioned by ``load_day``. A batch reads only the ``known_days`` partitions in which its
entries have appeared, as tracked in the stream's state; if that is None, it scans all partitions.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.skew import enable_skew_join
from daybook.operators.versions import first_per_key
from daybook.schemas import LOADED_ENTRIES_SCHEMA
from daybook.sources.keyed_writes import upsert
from daybook.sources.scratch import ScratchTable
from daybook.sources.zones import Zone, rebalance_by_day
from daybook.staging.entries import filter_timed_entries, time_totals, with_timestamps
from daybook.streaming.arrivals import process_with_known_days

_ENTRY_KEY = ["entry_id"]
# Spark does not prune columns from inside foreachBatch, so each job projects the stream itself.
_SNAPSHOT_COLUMNS = ["entry_id", "fetched_at", "load_day", "span"]

_CONTRIBUTIONS_SCHEMA = """
    entry_id string, fetched_at timestamp, workspace_id string, billable boolean,
    started_at timestamp, ended_at timestamp, load_day date
"""
_TOTALS_SCHEMA = """
    workspace_id string, work_day date, n_entries bigint, total_seconds bigint,
    billable_seconds bigint, load_day date
"""
_TIMERS_SCHEMA = """
    entry_id string, user_id string, running_seen_at timestamp, stopped_seen_at timestamp,
    end_at string, revision int, load_day date
"""
_STOPS_SCHEMA = (
    "entry_id string, stopped_seen_at timestamp, end_at string, load_day date"
)


class CurrentEntries:
    """A table of each entry's most recently fetched row, partitioned by that row's ``load_day``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.table = Zone(spark, f"{location}/entries", LOADED_ENTRIES_SCHEMA)
        self._checkpoint = f"{location}/checkpoint"

    def consume(self, entries: DataFrame) -> None:
        process_with_known_days(entries, "entry_id", self._checkpoint, self.apply_batch)

    def apply_batch(
        self, batch: DataFrame, known_days: list[date] | None = None
    ) -> None:
        upsert(self.table, batch, _ENTRY_KEY, "fetched_at", known_days)

    def read(self) -> DataFrame:
        return self.table.read()


class DailyTotals:
    """Time totals per workspace and work day, counting only the latest version of each entry.

    Per-entry contributions and totals are both partitioned by ``load_day``. A batch recomputes
    the totals of its known days instead of incrementing them, so a retry never double-counts.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.contributions = Zone(
            spark, f"{location}/contributions", _CONTRIBUTIONS_SCHEMA
        )
        self.totals = Zone(spark, f"{location}/totals", _TOTALS_SCHEMA)
        self._checkpoint = f"{location}/checkpoint"

    def consume(self, entries: DataFrame) -> None:
        projected = entries.select(*_SNAPSHOT_COLUMNS, "workspace_id", "billable")
        process_with_known_days(
            projected, "entry_id", self._checkpoint, self.apply_batch
        )

    def apply_batch(
        self, batch: DataFrame, known_days: list[date] | None = None
    ) -> None:
        changes = with_timestamps(batch).select(self.contributions.columns)
        if upsert(self.contributions, changes, _ENTRY_KEY, "fetched_at", known_days):
            # Recomputing only the rewritten partitions is not enough: a retried batch would miss
            # the partition that an entry moved out of.
            days = self.contributions.days() if known_days is None else known_days
            timed_entries = filter_timed_entries(self.contributions.read(days))
            grouped = timed_entries.groupBy("load_day", "workspace_id", "work_day")
            self.totals.replace_days(
                rebalance_by_day(grouped.agg(*time_totals())), days
            )

    def read(self) -> DataFrame:
        sums = [
            F.sum(c).alias(c)
            for c in ("n_entries", "total_seconds", "billable_seconds")
        ]
        return self.totals.read().groupBy("workspace_id", "work_day").agg(*sums)


class TimerStops:
    """Tracks entries that were loaded while running, and when a later load showed them stopped.

    A stop event may arrive before its running row, so all stops are logged, in three narrow
    columns. A timer without a stop event is still open, and its day needs a rerun.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.timers = Zone(spark, f"{location}/timers", _TIMERS_SCHEMA)
        self.stops = Zone(spark, f"{location}/stops", _STOPS_SCHEMA)
        self._checkpoint = f"{location}/checkpoint"

    def consume(self, entries: DataFrame) -> None:
        projected = entries.select(*_SNAPSHOT_COLUMNS, "user_id")
        process_with_known_days(
            projected, "entry_id", self._checkpoint, self.apply_batch
        )

    def apply_batch(
        self, batch: DataFrame, known_days: list[date] | None = None
    ) -> None:
        seen_at = F.col("fetched_at")
        has_end = F.col("span.end_at").isNotNull()
        stops = batch.filter(has_end).select(
            "entry_id", seen_at.alias("stopped_seen_at"), "span.end_at", "load_day"
        )
        # A retried batch appends duplicate stops, which cannot change the earliest one.
        self.stops.append(rebalance_by_day(stops))

        running = batch.filter(F.col("span.start_at").isNotNull() & ~has_end).select(
            "entry_id", "user_id", "load_day", seen_at.alias("running_seen_at")
        )
        batch_keys = batch.select("entry_id").distinct()
        existing = self.timers.read(known_days).join(
            batch_keys, "entry_id", "left_semi"
        )
        candidates = existing.unionByName(running, allowMissingColumns=True)
        affected = candidates.groupBy("entry_id").agg(
            F.min(F.struct("running_seen_at", "user_id", "load_day")).alias("first"),
            (F.zeroifnull(F.max("revision")) + 1).alias("revision"),
        )
        timers = affected.select("entry_id", "first.*", "revision")
        with ScratchTable() as table:
            changes = table.save(_with_first_stop(timers, self.stops.read(known_days)))
            upsert(self.timers, changes, _ENTRY_KEY, "revision", known_days)

    def read(self) -> DataFrame:
        return self.timers.read().select(
            "entry_id",
            "user_id",
            "load_day",
            "running_seen_at",
            "stopped_seen_at",
            "end_at",
        )


def _with_first_stop(timers: DataFrame, stops: DataFrame) -> DataFrame:
    later_stops = stops.join(enable_skew_join(timers), _ENTRY_KEY).filter(
        "stopped_seen_at > running_seen_at"
    )
    later_stops = later_stops.select("entry_id", "stopped_seen_at", "end_at")
    return timers.join(
        first_per_key(later_stops, _ENTRY_KEY, F.col("stopped_seen_at")),
        _ENTRY_KEY,
        "left",
    )
