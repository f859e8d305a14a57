"""Convert raw JSON to Parquet partitioned by day, preserving the values.

In addition to the payload fields, each row has ``load_day``, ``fetched_at``, ``_source`` (metadata
of its raw object) and ``_corrupt_record`` (the text of an unparsable line). Each day's schema is
inferred from that day's data alone, regardless of the other days in the batch. All schemas are
inferred in one pass, days with the same schema are written together, and no data rows are shuffled.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.days import Day
from daybook.functions.json_lines import EMPTY_SCHEMA
from daybook.operators.drift import union_with_schema_drift
from daybook.operators.filters import filter_by_days
from daybook.operators.inference import (
    infer_schema,
    observe_schemas_by_day,
    read_declared,
    read_inferred,
)
from daybook.operators.records import split_records
from daybook.sources.zones import ColumnarZone, RawZone, rebalance_by_day
from daybook.threads import run_concurrently

SOURCE_COLUMN = "_source"


def convert(
    raw: RawZone,
    columnar: ColumnarZone,
    days: Iterable[Day] | None = None,
    schema: StructType | str | None = None,
    strict: bool = False,
) -> None:
    """Overwrite the Parquet partitions for ``days``, or for all days by default.

    A day with no rows keeps its existing partition. Passing ``schema`` skips the inference pass.
    With ``strict``, a corrupt line fails the job before any partition is modified.
    """
    raw_df = raw.read(days)
    if strict:
        _raise_on_corrupt_lines(raw_df)
    if schema is not None:
        columnar.write_days(read_declared(_with_source_metadata(raw_df), schema))
        return

    def write_partitions(inferred_schema: StructType, batch_days: list[date]) -> None:
        columnar.write_days(
            read_inferred(_with_source_metadata(raw.read(batch_days)), inferred_schema)
        )

    days_by_schema = defaultdict(list)
    for day, inferred_schema in _infer_schemas_by_day(raw_df, columnar).items():
        days_by_schema[inferred_schema].append(day)
    run_concurrently(
        raw.spark,
        [partial(write_partitions, *batch) for batch in days_by_schema.items()],
    )


def convert_and_merge_days(
    raw_df: DataFrame,
    columnar: ColumnarZone,
    days: list[date],
    filter_existing: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite ``days`` with the rows of ``raw_df`` plus existing rows kept by ``filter_existing``.

    Only ``raw_df`` is parsed, and it should already be partitioned by day. Each day's schema is
    widened only as needed for that day's new data.
    """
    new_schemas = _infer_schemas_by_day(raw_df, columnar)
    existing_schemas = columnar.schemas(days)
    days_by_schema_pair = defaultdict(list)
    for day in days:
        days_by_schema_pair[
            new_schemas.get(day, StructType()),
            existing_schemas.get(columnar.day_folder(day).uri),
        ].append(day)

    def rewrite_partitions(
        inferred_schema: StructType, existing_schema: str | None, batch_days: list[date]
    ) -> None:
        dfs = [
            read_inferred(
                _with_source_metadata(filter_by_days(raw_df, batch_days)),
                inferred_schema,
            )
        ]
        if existing_schema is not None:
            dfs.insert(0, rebalance_by_day(filter_existing(columnar.read(batch_days))))
        columnar.replace_days(
            union_with_schema_drift(dfs, columnar.keep_variants), batch_days
        )

    run_concurrently(
        columnar.spark,
        [
            partial(rewrite_partitions, *schemas, batch_days)
            for schemas, batch_days in days_by_schema_pair.items()
        ],
    )


def to_columnar_rows(raw_df: DataFrame, columnar: ColumnarZone) -> DataFrame:
    """Parse ``raw_df`` with its inferred schema into the row format that ``columnar`` stores."""
    return read_inferred(
        _with_source_metadata(raw_df), infer_schema(raw_df, columnar.keep_variants)
    )


def _infer_schemas_by_day(
    raw_df: DataFrame, columnar: ColumnarZone
) -> dict[date, StructType]:
    observed_by_day = observe_schemas_by_day(raw_df)
    return {
        day: observed.settle(columnar.keep_variants)
        for day, observed in observed_by_day.items()
    }


def _raise_on_corrupt_lines(raw_df: DataFrame) -> None:
    records_df = split_records(raw_df.select("body"), EMPTY_SCHEMA)
    if (
        corrupt_row := records_df.select(
            F.substring("corrupt_line", 1, 1_000).alias("line")
        )
        .dropna()
        .first()
    ):
        raise ValueError(f"Corrupt line: {corrupt_row.line}")


def _with_source_metadata(raw_df: DataFrame) -> DataFrame:
    """Nest the source metadata columns in the ``SOURCE_COLUMN`` struct."""
    top_level_cols = ["load_day", "fetched_at", "body"]
    source_metadata = F.struct(
        *[name for name in raw_df.columns if name not in top_level_cols]
    )
    return raw_df.select(*top_level_cols, source_metadata.alias(SOURCE_COLUMN))
