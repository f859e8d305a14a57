"""Build raw zone objects from API responses or from files written to an object store."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.object_keys import (
    parse_key_day,
    parse_key_user,
    parse_key_workspace,
)
from daybook.operators.versions import latest_per_key
from daybook.schemas import RESPONSE_KEY
from daybook.sources.datasets import read_dataset


def from_responses(
    responses_df: DataFrame, buckets_per_day: Column | None = None
) -> DataFrame:
    """Return one raw object per response, deduplicating redelivered responses.

    If ``buckets_per_day`` (an expression over ``load_day``) is given, the deduplication shuffle also
    splits each day into that many buckets, so the objects can be written without a second shuffle.
    """
    objects_df = responses_df.select(
        *RESPONSE_KEY, F.col("received_at").alias("fetched_at"), "body"
    )
    if buckets_per_day is None:
        return latest_per_key(objects_df, RESPONSE_KEY, "fetched_at")
    bucketed_df = objects_df.withColumn(
        "part", F.pmod(F.xxhash64(*RESPONSE_KEY), buckets_per_day)
    )
    # Put the day first so that the deduplication sort also satisfies the writer's required ordering.
    dedup_keys = [
        "load_day",
        "part",
        *(name for name in RESPONSE_KEY if name != "load_day"),
    ]
    return latest_per_key(
        bucketed_df.repartition("load_day", "part"), dedup_keys, "fetched_at"
    ).drop("part")


def from_writes(writes_df: DataFrame, keep_undated: bool = False) -> DataFrame:
    """Return one raw object per object key in a write log, keeping the latest write.

    Objects whose key contains no date are dropped, or kept with a null day if ``keep_undated`` is set.
    """
    object_key = F.col("object_key")
    dated_df = writes_df.withColumn("load_day", parse_key_day(object_key))
    if not keep_undated:
        dated_df = dated_df.filter(F.col("load_day").isNotNull())
    # The key determines the day, but using both lets Spark push day filters below the shuffle.
    return latest_per_key(dated_df, ["load_day", "object_key"], "put_id").select(
        parse_key_workspace(object_key).alias("workspace_id"),
        parse_key_user(object_key).alias("user_id"),
        "object_key",
        "put_id",
        F.col("written_at").alias("fetched_at"),
        "body",
        "load_day",
    )


def read_current_objects(
    spark: SparkSession, data_dir: str, keep_undated: bool = False
) -> DataFrame:
    """Read the ``raw_objects`` dataset in ``data_dir`` and apply ``from_writes``."""
    return from_writes(read_dataset(spark, data_dir, "raw_objects"), keep_undated)
