"""Erase user data from every store in a lake."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.fields import get_text
from daybook.plans.convert import SOURCE_COLUMN
from daybook.sources.folders import Folder
from daybook.sources.lake import Lake
from daybook.sources.scratch import ScratchTable
from daybook.sources.tables import ParquetTable, Table
from daybook.sources.zones import ColumnarZone, Zone, rebalance_by_day
from daybook.threads import run_concurrently

Store = Zone | Table


def get_users_to_erase(people_df: DataFrame) -> DataFrame:
    """Return the ``user_id`` of every user who requested data erasure."""
    return people_df.filter("erase_requested").select("user_id")


def erase_users(lake: Lake, users_df: DataFrame) -> None:
    """Delete the given users' rows by rewriting the affected zone and bronze table partitions.

    This covers the quarantine and history zones, raw objects outside any day partition, and every
    published version of a Parquet table; unpartitioned versions are rewritten in full. Old
    snapshots of a table format must be expired separately, and tables derived from bronze must be
    rebuilt. Intermediate copies are deleted when the application that created them exits.
    """
    bronze = lake.bronze
    stores: list[Store] = [lake.raw, lake.history, lake.columnar, lake.quarantine]
    if isinstance(bronze, ParquetTable):
        stores += [
            ColumnarZone(lake.spark, folder.uri) for folder in bronze.publishes()
        ]
    elif bronze.exists():
        stores.append(bronze)
    # Materialize the user IDs so that Spark knows their size and can broadcast them if small.
    with ScratchTable() as scratch:
        erased = scratch.save(users_df.select(F.col("user_id").alias("_erased")))
        run_concurrently(
            lake.spark, [partial(_erase_from_store, store, erased) for store in stores]
        )
        if isinstance(bronze, ParquetTable):
            for folder in reversed(bronze.unpartitioned_publishes()):
                _erase_from_table_version(bronze, folder, erased)


def _erase_from_store(store: Store, erased: DataFrame) -> None:
    df = store.read() if isinstance(store, Table) else store.read([*store.days(), None])
    if "load_day" not in df.columns:
        store.replace(_exclude_user_rows(df, erased))
        return
    affected_days = [
        day for (day,) in _find_user_rows(df, erased, "load_day").distinct().collect()
    ]
    if affected_days:
        day = F.col("load_day")
        affected_df = df.filter(
            day.isin(affected_days) | (day.isNull() & F.lit(None in affected_days))
        )
        store.replace_days(
            rebalance_by_day(_exclude_user_rows(affected_df, erased)), affected_days
        )


def _erase_from_table_version(
    table: ParquetTable, folder: Folder, erased: DataFrame
) -> None:
    df = table.spark.read.parquet(folder.uri)
    if not _find_user_rows(df, erased).isEmpty():
        with ScratchTable() as scratch:
            table.rewrite_publish(folder, scratch.save(_exclude_user_rows(df, erased)))


def _find_user_rows(df: DataFrame, erased: DataFrame, *output_cols: str) -> DataFrame:
    user_ids_df = df.select(
        *output_cols, F.explode(F.array(*_owners(df))).alias("_erased")
    )
    return user_ids_df.join(erased, "_erased", "left_semi").select(*output_cols)


def _exclude_user_rows(df: DataFrame, erased: DataFrame) -> DataFrame:
    for user_id in _owners(df):
        df = df.join(erased, user_id == F.col("_erased"), "left_anti")
    return df


def _owners(df: DataFrame) -> list[Column]:
    # A corrupt row has no user_id of its own, so also check its source metadata.
    paths = (
        ["user_id", f"{SOURCE_COLUMN}.user_id"]
        if SOURCE_COLUMN in df.columns
        else ["user_id"]
    )
    return [get_text(df, path) for path in paths]
