"""Raw zone audits based on its write log. Bodies are reduced to metrics before any shuffle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.json_lines import (
    EMPTY_SCHEMA,
    flatten_records,
    count_corrupt,
    parse_lines,
)
from daybook.functions.object_keys import parse_key_day
from daybook.operators.running import find_hot_keys, add_running_aggregates
from daybook.operators.versions import latest_per_key

_WRITES_PER_BLOCK = 16_384


def build_manifest(writes_df: DataFrame) -> DataFrame:
    """Return one row per object with its load day, size, checksum and number of content changes.

    ``load_day`` is null for object keys that do not match the expected format.
    """
    put_id = F.col("put_id")
    checksums_df = writes_df.select(
        "object_key",
        put_id,
        "written_at",
        F.octet_length("body").cast("bigint").alias("n_bytes"),
        F.sha2("body", 256).alias("body_sha256"),
        F.floor(put_id / _WRITES_PER_BLOCK).alias("block"),
    )
    block_col = None if find_hot_keys(writes_df, "object_key") is None else "block"
    previous_write_agg = {"previous": (F.max, F.struct(put_id, "body_sha256"))}
    objects_df = (
        add_running_aggregates(
            checksums_df, ["object_key"], [put_id], block_col, previous_write_agg
        )
        .groupBy("object_key")
        .agg(
            F.count("*").alias("n_puts"),
            F.count_if(F.col("body_sha256") != F.col("previous.body_sha256")).alias(
                "n_changes"
            ),
            F.max_by(F.struct("written_at", "n_bytes", "body_sha256"), put_id).alias(
                "current"
            ),
        )
    )
    load_day = parse_key_day(F.col("object_key")).alias("load_day")
    return objects_df.select("object_key", load_day, "n_puts", "n_changes", "current.*")


def count_rows_by_day(writes_df: DataFrame) -> DataFrame:
    """Count objects and rows for every day in the stored date range, including missing days.

    ``would_write`` indicates whether a conversion would write the day.
    """
    lines = F.col("lines")
    write_counts_df = (
        writes_df.withColumn("load_day", parse_key_day(F.col("object_key")))
        .dropna(subset="load_day")
        .withColumn("lines", parse_lines(F.col("body"), EMPTY_SCHEMA))
        .withColumns(
            {
                "n_records": F.size(flatten_records(lines)),
                "n_corrupt": count_corrupt(lines),
            }
        )
    )
    aggregations = {
        "n_objects": F.count("*"),
        "n_rows": F.sum(F.col("n_records") + F.col("n_corrupt")),
        "n_corrupt": F.sum("n_corrupt"),
    }
    daily_counts_df = (
        latest_per_key(write_counts_df, ["object_key"], "put_id")
        .groupBy(F.col("load_day").alias("stored_day"))
        .agg(*[agg.alias(name) for name, agg in aggregations.items()])
    )
    # Fill date gaps by exploding each stored day over the missing days that follow it.
    # An unpartitioned window is safe here: there is only one row per day.
    stored_day = F.col("stored_day")
    gap_end = F.date_sub(F.lead(stored_day).over(Window.orderBy(stored_day)), 1)
    calendar_df = daily_counts_df.withColumn(
        "gap_end", F.coalesce(gap_end, stored_day)
    ).withColumn("load_day", F.explode(F.sequence(stored_day, "gap_end")))
    is_stored = F.col("load_day") == stored_day
    return calendar_df.select(
        "load_day",
        *[
            F.when(is_stored, F.col(name)).otherwise(0).alias(name)
            for name in aggregations
        ],
    ).withColumn("would_write", F.col("n_rows") > 0)
