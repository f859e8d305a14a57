"""Parse raw objects as either multiline JSON documents or JSON Lines.

Line-by-line parsing marks every line of a pretty-printed body as corrupt, while multiline parsing
drops all but the first JSON Lines record. Each body is tried as one document, then line by line.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from daybook.functions.json_lines import (
    ENTRY_ID_SCHEMA,
    flatten_records,
    count_corrupt,
    parse_lines,
    parse_records,
    extract_string_entry_ids,
)
from daybook.sources.zones import Zone, rebalance_by_day


class JsonLinesZone(Zone):
    """A zone that stores one JSON record per line, for compatibility with any JSON reader."""

    file_format = "text"

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location, "value string, load_day date")


def describe_framing(objects: DataFrame) -> DataFrame:
    """Summarize each object's ``framing`` (``blank``, ``document`` or ``lines``) and records."""
    lines = F.col("parsed_lines")
    return _parse_any_framing(objects, ENTRY_ID_SCHEMA).select(
        "object_key",
        "load_day",
        F.when(F.size(lines) == 0, "blank")
        .otherwise(F.col("framing"))
        .alias("framing"),
        F.size(flatten_records(lines)).cast("bigint").alias("n_records"),
        count_corrupt(lines).alias("n_corrupt"),
        extract_string_entry_ids(flatten_records(lines)).alias("entry_ids"),
    )


def recover_records(objects: DataFrame, target: JsonLinesZone) -> None:
    """Write each recoverable record as one line of compact JSON, partitioned by day."""
    parsed_df = _parse_any_framing(objects, StringType())
    records = parsed_df.select(
        "load_day", F.explode(flatten_records(F.col("parsed_lines")))
    )
    target.write_days(rebalance_by_day(records))


def _parse_any_framing(objects: DataFrame, record_schema: DataType) -> DataFrame:
    """Add ``framing`` and ``parsed_lines``, treating a single-document body as one line."""
    body, document = F.col("body"), F.col("document")
    is_document = document.isNotNull()
    return objects.withColumn(
        "document", parse_records(body, record_schema)
    ).withColumns(
        {
            "framing": F.when(is_document, "document").otherwise("lines"),
            "parsed_lines": F.when(is_document, F.array(document)).otherwise(
                parse_lines(body, record_schema)
            ),
        }
    )
