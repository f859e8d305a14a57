"""Split raw bodies into records and corrupt lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from daybook.functions.json_lines import (
    UNLIMITED_STRING_OPTIONS,
    split_body_lines,
    parse_records,
)


def split_records(raw_df: DataFrame, record_type: DataType) -> DataFrame:
    """Explode ``body`` into one row per record or corrupt line, keeping the other columns.

    Each row has either a ``record`` of type ``record_type`` or a ``corrupt_line``. See
    ``parse_records`` for the supported types.
    """
    allow_duplicate_json_keys(raw_df.sparkSession)
    lines_df = raw_df.withColumn(
        "_line", F.explode(split_body_lines(F.col("body")))
    ).drop("body")
    parsed_df = lines_df.withColumn(
        "_records", parse_records(F.col("_line"), record_type)
    )
    # Drop the line before the explode to avoid copying it once per record.
    corrupt_line = F.when(F.col("_records").isNull(), F.col("_line"))
    parsed_df = parsed_df.withColumn("corrupt_line", corrupt_line).drop("_line")
    record = F.explode(F.coalesce("_records", F.array(F.lit(None))))
    return parsed_df.withColumn("record", record).drop("_records")


def split_valid_records(raw_df: DataFrame, record_type: DataType) -> DataFrame:
    """Like ``split_records``, but drop the corrupt lines."""
    records_df = split_records(raw_df, record_type)
    return records_df.filter(F.col("record").isNotNull()).drop("corrupt_line")


def split_declared_records(raw_df: DataFrame, schema: DataType | str) -> DataFrame:
    """Like ``split_records``, but for a declared schema that some records may not match.

    Each record is parsed separately, so a value of the wrong type becomes null without affecting
    other records in the array. The record's JSON is kept in ``record_text``.
    """
    records_df = split_records(raw_df, StringType()).withColumnRenamed(
        "record", "record_text"
    )
    return records_df.withColumn(
        "record", F.from_json("record_text", schema, UNLIMITED_STRING_OPTIONS)
    )


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Make variant parsing keep the last value of a duplicate key, as struct parsing does.

    Duplicate keys are valid JSON. Spark exposes this option only as a session config.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
