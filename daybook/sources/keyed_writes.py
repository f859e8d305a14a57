"""Idempotent keyed writes to a zone that touch only the affected day partitions.

In a streaming job the stored rows act as the state, so no watermark is needed to expire old keys.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.filters import days_of
from daybook.operators.versions import first_per_key, latest_per_key
from daybook.sources.scratch import ScratchTable, materialize
from daybook.sources.zones import Zone, rebalance_by_day

_PART_ROWS = 250_000


class UpsertPlan(NamedTuple):
    """The day partitions that an upsert rewrites, and their full contents after the upsert."""

    days: list[date]
    rows: DataFrame


def append_new(zone: Zone, rows: DataFrame, keys: Sequence[str]) -> None:
    """Deduplicate ``rows`` by ``keys`` and append those not yet in their day partition."""
    if days := days_of(rows, zone.day_column):
        deduplicated_df = rows.dropDuplicates(list(keys))
        new_df = deduplicated_df.join(zone.read(days), list(keys), "left_anti")
        zone.append(rebalance_by_day(new_df, zone.day_column))


def upsert(
    zone: Zone,
    changes_df: DataFrame,
    keys: Sequence[str],
    version_column: str,
    known_days: Iterable[date] | None = None,
) -> list[date]:
    """Upsert the changes, keeping the highest version per key, and return the rewritten days."""
    with ScratchTable() as scratch_table:
        days, rows = plan_upsert(
            zone, changes_df, keys, version_column, known_days, scratch_table.save
        )
        if days:
            zone.replace_days(rows, days)
    return days


def plan_upsert(
    zone: Zone,
    changes_df: DataFrame,
    keys: Sequence[str],
    version_column: str,
    known_days: Iterable[date] | None = None,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> UpsertPlan:
    """Return the days and rows that ``upsert`` would write.

    Only ``known_days`` are read, so they must cover every current and previous partition of the
    changed keys. They default to the days in ``changes_df`` if the day column is one of the
    ``keys``, and to all days otherwise. A change wins a version tie with the stored row, so a
    retried batch reports the same days and can run to completion.

    Only keys, versions and days are shuffled by key, and only once: ``materialize_fn`` persists the
    result, which the returned rows read. Full rows are shuffled once, into buckets within each day,
    where outdated versions are dropped.
    """
    day_column, keys = zone.day_column, list(keys)
    if known_days is None:
        known_days = days_of(changes_df, day_column) + (
            [] if day_column in keys else zone.days()
        )
    known_days = set(known_days)
    if known_days.isdisjoint(zone.days()):
        return UpsertPlan(
            sorted(known_days),
            rebalance_by_day(
                latest_per_key(changes_df, keys, version_column), day_column
            ),
        )

    summary_df = materialize_fn(
        _summarize_outcomes(
            _compare_versions(
                zone.read(known_days), changes_df, keys, version_column, day_column
            )
        )
    )
    changed_day_stats = sorted(
        summary_df.filter("is_day_total AND is_changed").collect()
    )
    days = [stats.day for stats in changed_day_stats]
    if not days:
        return UpsertPlan(days, zone.read(days))
    if any(stats.most_changes > _PART_ROWS for stats in changed_day_stats):
        # A hot key's changes would exceed the bucket size, so deduplicate them map-side first.
        changes_df = first_per_key(
            changes_df, [*keys, day_column], F.desc(version_column)
        )

    moved_keys_df = summary_df.filter(F.isnotnull("leaving"))
    tombstones_df = moved_keys_df.select(
        *(F.col("leaving")[k].alias(k) for k in keys if k != day_column), "day"
    )
    bucket_counts = [stats.n_keys // _PART_ROWS + 1 for stats in changed_day_stats]
    bucket = F.pmod(
        F.xxhash64(*keys),
        F.map_from_arrays(F.lit(days), F.lit(bucket_counts))[F.col(day_column)],
    )
    # As in a join, a stored row with a null in its key never matches another row.
    null_key_id = F.when(~_has_non_null_key(keys), F.monotonically_increasing_id())
    combined_df = (
        zone.read(days)
        .withColumn("_unmatched", null_key_id)
        .unionByName(changes_df, allowMissingColumns=True)
        .unionByName(
            tombstones_df.withColumnRenamed("day", day_column).withColumn(
                "_has_left", F.lit(True)
            ),
            allowMissingColumns=True,
        )
    )
    bucketed_df = (
        combined_df.filter(F.col(day_column).isin(days))
        .withColumn("_part", bucket)
        .repartition(day_column, "_part")
    )
    # Put the day first so that the deduplication sort also satisfies the writer's required ordering.
    dedup_keys = [
        day_column,
        "_part",
        *(name for name in keys if name != day_column),
        "_unmatched",
    ]
    deduplicated_df = first_per_key(
        bucketed_df, dedup_keys, F.desc("_has_left"), F.desc(version_column)
    )
    rows = deduplicated_df.filter(F.isnull("_has_left")).drop(
        "_part", "_unmatched", "_has_left"
    )
    return UpsertPlan(days, rows)


def _compare_versions(
    stored_df: DataFrame,
    changes_df: DataFrame,
    keys: list[str],
    version_column: str,
    day_column: str,
) -> DataFrame:
    """Return one row per ``key`` and ``day`` found in the stored rows or the changes.

    Each row has the key's change count (``n_changes``), the day of its latest version
    (``newest_day``), and whether that version is an incoming change (``change_wins``).
    """

    def select_versions(rows: DataFrame, is_change: bool) -> DataFrame:
        columns = F.struct(*keys), version_column, F.lit(is_change), day_column
        return rows.select(*columns).toDF("key", "version", "is_change", "day")

    versions_df = select_versions(
        stored_df.filter(_has_non_null_key(keys)), False
    ).union(select_versions(changes_df, True))
    latest_version = F.max(F.struct("version", "is_change", "day"))
    outcomes_df = versions_df.groupBy("key").agg(
        F.count_if("is_change").alias("n_changes"),
        latest_version["day"].alias("newest_day"),
        latest_version["is_change"].alias("change_wins"),
        F.collect_set("day").alias("days"),
    )
    return outcomes_df.withColumn("day", F.explode("days")).drop("days")


def _summarize_outcomes(outcomes_df: DataFrame) -> DataFrame:
    """Return totals per ``day``, plus one row per key that moves out of that day (``leaving``).

    Only changed keys can move, so the result scales with the changes rather than the stored rows.
    """
    is_moved = F.expr("n_changes > 0 AND NOT day <=> newest_day")
    flagged_df = outcomes_df.withColumn("leaving", F.when(is_moved, F.col("key")))
    return flagged_df.groupingSets([["day"], ["day", "leaving"]], "day", "leaving").agg(
        (F.grouping("leaving") == 1).alias("is_day_total"),
        F.bool_or("change_wins").alias("is_changed"),
        F.count("*").alias("n_keys"),
        F.max("n_changes").alias("most_changes"),
    )


def _has_non_null_key(keys: list[str]) -> Column:
    return reduce(and_, map(F.isnotnull, keys))
