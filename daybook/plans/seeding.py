"""Seed a new lake's zones and run log from a folder of Parquet datasets."""

from daybook.sources import raw_objects
from daybook.sources.datasets import read_dataset
from daybook.sources.lake import Lake
from daybook.sources.zones import rebalance_by_day


def seed_raw_zone(lake: Lake, data_dir: str, keep_strays: bool = False) -> None:
    """Write the current objects in the ``raw_objects`` dataset, partitioned by day."""
    objects = raw_objects.read_current_objects(lake.spark, data_dir, keep_strays)
    lake.raw.write_days(rebalance_by_day(objects))


def seed_columnar_zone(lake: Lake, data_dir: str) -> None:
    """Write the ``time_entries`` dataset, partitioned by day."""
    entries = read_dataset(lake.spark, data_dir, "time_entries")
    lake.columnar.write_days(rebalance_by_day(entries))


def seed_run_log(lake: Lake, data_dir: str) -> None:
    """Append the ``task_runs`` dataset to the run log."""
    lake.log.append(read_dataset(lake.spark, data_dir, "task_runs"))
