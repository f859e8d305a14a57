"""Incremental upsert of fetched records into the current entries, without rereading history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.responses import has_ok_status
from daybook.functions.variants import string_value
from daybook.operators.records import split_declared_records
from daybook.operators.versions import first_per_key
from daybook.sources.keyed_table import KeyedTable
from daybook.sources.scratch import materialize

CONTENT_COLUMNS = ["project_id", "description", "start_at", "end_at"]

_RECORD_FIELDS = """
    entry_id variant, project_id string, description string,
    span struct<start_at: string, end_at: string>
"""


def select_stored_content(entries: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``entry_id``, ``CONTENT_COLUMNS`` and ``extra_columns`` from loaded entries."""
    return entries.select(
        "entry_id",
        "project_id",
        "description",
        "span.start_at",
        "span.end_at",
        *extra_columns,
    )


def parse_fetched_content(responses: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse response records that have a string id into the ``select_stored_content`` schema."""
    parsed = split_declared_records(
        responses.select(*extra_columns, "body"), _RECORD_FIELDS
    )
    # Exploding blocks predicate pushdown, which would otherwise evaluate the parse twice.
    records = parsed.select(*extra_columns, F.inline(F.array("record")))
    records = records.withColumn("entry_id", string_value(F.col("entry_id")))
    return select_stored_content(
        records.filter(F.col("entry_id").isNotNull()), *extra_columns
    )


def upsert_responses(table: KeyedTable, responses: DataFrame) -> DataFrame:
    """Atomically upsert the records of all HTTP 200 responses into ``table``.

    The table has one row per ``entry_id``, with its ``CONTENT_COLUMNS`` and a ``seen_at`` time.
    The latest record wins and ties keep the stored row, so repeating the upsert writes nothing.
    Returns the ``entry_id`` and ``action`` (``inserted`` or ``updated``) of each changed entry.
    """
    records = parse_fetched_content(responses.filter(has_ok_status()), "received_at")
    latest_first = [
        F.desc_nulls_last(name) for name in ["received_at", *CONTENT_COLUMNS]
    ]
    source = first_per_key(records, ["entry_id"], *latest_first)

    target = table.read()
    is_new = F.col("seen_at").isNull()
    changes = materialize(
        source.join(target.select("entry_id", "seen_at"), "entry_id", "left")
        .filter(is_new | (F.col("received_at") > F.col("seen_at")))
        .select(
            "entry_id",
            *CONTENT_COLUMNS,
            F.col("received_at").alias("seen_at"),
            F.when(is_new, "inserted").otherwise("updated").alias("action"),
        )
    )
    if not changes.isEmpty():
        table.put(changes.drop("action"))
    return changes.select("entry_id", "action")
