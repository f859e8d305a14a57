"""Migrate a legacy lake of flat daily files: ``<day>.json`` and ``parquet/<day>.parquet``."""

import logging
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import functions as F

from daybook.plans.convert import convert
from daybook.plans.publish import publish_all_days
from daybook.schemas import SCOPE_KEY
from daybook.sources.flat_files import (
    read_day_parquet_by_schema,
    list_days,
    read_day_files,
)
from daybook.sources.lake import Lake
from daybook.threads import run_concurrently

logger = logging.getLogger(__name__)

PARQUET_FOLDER = "parquet"


class MigrationReport(NamedTuple):
    """The days copied from Parquet, the days converted from JSON, and the skipped file names."""

    carried_days: list[date]
    converted_days: list[date]
    skipped_names: list[str]


def migrate_legacy_lake(
    lake: Lake, location: str, scope: tuple[str, str] | None = None
) -> MigrationReport:
    """Copy the legacy lake at ``location`` into the zones, convert JSON-only days, and publish.

    A day with Parquet keeps exactly those rows, regardless of its JSON. The legacy files are never
    modified, and the migration is idempotent. ``scope`` is the workspace and user that the JSON
    was fetched for; merges and erasures use it to look up raw bodies.
    """
    spark = lake.spark
    parquet_location = f"{location}/{PARQUET_FOLDER}"
    json_days, other_names = list_days(spark, location, ".json")
    parquet_days, other_parquet_names = list_days(spark, parquet_location, ".parquet")
    skipped_names = [name for name in other_names if name != PARQUET_FOLDER]
    skipped_names += [f"{PARQUET_FOLDER}/{name}" for name in other_parquet_names]
    for name in skipped_names:
        logger.warning("Skipping %s, which is not named after a day", name)
    json_only_days = sorted(json_days.keys() - parquet_days.keys())

    def migrate_json() -> None:
        scope_columns = dict(zip(SCOPE_KEY, map(F.lit, scope or ()), strict=False))
        lake.raw.write_days(read_day_files(spark, location).withColumns(scope_columns))
        convert(lake.raw, lake.columnar, json_only_days)

    jobs = [migrate_json] if json_days else []
    for days, df in read_day_parquet_by_schema(spark, parquet_days):
        jobs.append(partial(lake.columnar.replace_days, df, days))
    run_concurrently(spark, jobs)
    if lake.columnar.days():
        publish_all_days(lake.columnar, lake.bronze)
    return MigrationReport(sorted(parquet_days), json_only_days, skipped_names)
