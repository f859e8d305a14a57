"""Load raw records with an explicit schema and quarantine those that fail validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from daybook.functions.instants import parse_instant
from daybook.functions.variants import get_json_type, string_value
from daybook.operators.filters import days_of
from daybook.operators.records import split_declared_records
from daybook.schemas import ENTRY_FIELDS
from daybook.sources.scratch import ScratchTable
from daybook.sources.zones import ColumnarZone, rebalance_by_day
from daybook.threads import run_concurrently

ACCEPTED = "accepted"

# The entry schema, using variants for fields whose JSON type is validated.
_UNVALIDATED_FIELDS = """
    entry_id variant, workspace_id string, user_id string, project_id string, description string,
    billable variant, tags variant, span struct<start_at: string, end_at: string, duration: string>
"""


def validate_records(objects: DataFrame) -> DataFrame:
    """Return one row per record or corrupt line, with its validation result in ``verdict``.

    The result is the first match of ``malformed``, ``no_id``, ``wrong_type``, ``bad_start``,
    ``bad_end`` and ``accepted``. Accepted rows have a typed ``entry``; others have the raw ``text``.
    """
    df = split_declared_records(
        objects.select("load_day", "object_key", "body"), _UNVALIDATED_FIELDS
    )
    record = F.col("record")
    entry_id = string_value(record["entry_id"])
    started_at = parse_instant(record["span"]["start_at"])
    end_at = record["span"]["end_at"]
    has_valid_end = F.coalesce(parse_instant(end_at) >= started_at, F.lit(False))
    verdict = (
        F.when(F.col("corrupt_line").isNotNull(), "malformed")
        .when(F.coalesce(entry_id, F.lit("")) == "", "no_id")
        .when(get_json_type(record["billable"]) != "boolean", "wrong_type")
        .when(get_json_type(record["tags"]) != "array", "wrong_type")
        .when(started_at.isNull(), "bad_start")
        .when(end_at.isNotNull() & ~has_valid_end, "bad_end")
        .otherwise(ACCEPTED)
    )
    is_accepted = F.col("verdict") == ACCEPTED
    return df.withColumn("verdict", verdict).select(
        "load_day",
        "object_key",
        entry_id.alias("entry_id"),
        "verdict",
        F.when(is_accepted, record.cast(DataType.fromDDL(ENTRY_FIELDS))).alias("entry"),
        F.when(~is_accepted, F.coalesce("corrupt_line", "record_text")).alias("text"),
    )


def load_or_quarantine(
    objects: DataFrame, accepted_zone: ColumnarZone, quarantine_zone: ColumnarZone
) -> None:
    """Route each record to exactly one of two zones, overwriting its day partition in both."""
    with ScratchTable() as scratch:
        validated_df = scratch.save(rebalance_by_day(validate_records(objects)))
        days = days_of(validated_df)
        is_accepted = F.col("verdict") == ACCEPTED
        accepted_df = validated_df.filter(is_accepted).select(
            "entry.*", "object_key", "load_day"
        )
        rejected_df = validated_df.filter(~is_accepted).drop("entry")
        run_concurrently(
            accepted_zone.spark,
            [
                lambda: accepted_zone.replace_days(accepted_df, days),
                lambda: quarantine_zone.replace_days(rejected_df, days),
            ],
        )
