"""Schema inference for raw JSON bodies.

Inference is an aggregation over all records, so one pass yields a global schema or one per day.
Types match Spark's JSON reader: integers are ``bigint``, other numbers are ``double``, timestamps
stay strings, all-null and mixed-type fields are strings, and objects that are always empty are
dropped. Three additional rules preserve the original values:

- Fields in ``TEXT_PATHS`` are always strings; non-string values are stored as their JSON text.
  With ``keep_variants`` they become variants if they contain any non-string value.
- Parent objects and arrays of those fields become variants when they have mixed types, so that a
  string is never mistaken for an object or array.
- If any number exceeds double precision, decimals are used instead of doubles.
"""

import re
from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from daybook.functions.json_lines import has_long_number
from daybook.operators.names import disambiguate_field_names
from daybook.operators.records import split_declared_records, split_records
from daybook.schemas import TEXT_PATHS

CORRUPT_RECORD = "_corrupt_record"

_QUOTED_NAME_OR_OBJECT = re.compile(r"(`[^`]*`)|\bOBJECT<")


class ObservedSchema(NamedTuple):
    """Types observed in a set of records: ``void`` if always null, ``variant`` if mixed."""

    fields: StructType
    has_long_numbers: bool

    def settle(
        self, keep_variants: bool = False, text_paths: Collection[tuple] = TEXT_PATHS
    ) -> StructType:
        """Resolve the observed types to the schema used to read and store the records."""

        def resolve_type(observed_type: DataType, path: tuple) -> DataType:
            if isinstance(observed_type, (NullType, StringType)):
                return StringType()
            if path in text_paths:
                return VariantType() if keep_variants else StringType()
            if isinstance(observed_type, StructType):
                fields = [
                    StructField(f.name, resolve_type(f.dataType, (*path, f.name)))
                    for f in observed_type
                ]
                return StructType(
                    [field for field in fields if field.dataType != StructType()]
                )
            if isinstance(observed_type, ArrayType):
                element_type = resolve_type(observed_type.elementType, (*path, None))
                return ArrayType(
                    StringType() if element_type == StructType() else element_type
                )
            if isinstance(observed_type, DecimalType) and not self.has_long_numbers:
                return DoubleType()
            is_text_path_prefix = any(
                text_path[: len(path)] == path for text_path in text_paths
            )
            if isinstance(observed_type, VariantType) and not (
                keep_variants or is_text_path_prefix
            ):
                return StringType()
            return observed_type

        return resolve_type(self.fields, ())


def observe_schemas_by_day(
    raw_df: DataFrame, with_total: bool = False
) -> dict[date | None, ObservedSchema]:
    """Return the observed schema of each non-empty ``load_day``.

    With ``with_total``, the schema across all days is included under the key None.
    """
    records_df = _parse_variant_records(raw_df, "load_day")
    grouped = (
        records_df.rollup("load_day") if with_total else records_df.groupBy("load_day")
    )
    schema_rows = grouped.agg(*_schema_aggregates()).collect()
    types_by_ddl = {ddl: _parse_type(ddl) for ddl in {ddl for _, ddl, _ in schema_rows}}
    return {
        day: ObservedSchema(types_by_ddl[ddl], has_long_numbers)
        for day, ddl, has_long_numbers in schema_rows
    }


def infer_schema(
    raw_df: DataFrame,
    keep_variants: bool = False,
    text_paths: Collection[tuple] = TEXT_PATHS,
) -> StructType:
    """Infer a schema that fits every record in the ``body`` column.

    A mixed-type field becomes a string, with non-string values stored as JSON text. With
    ``keep_variants`` it becomes a variant instead, which preserves each value's type.
    """
    ddl, has_long_numbers = (
        _parse_variant_records(raw_df).agg(*_schema_aggregates()).first()
    )
    return ObservedSchema(_parse_type(ddl), has_long_numbers).settle(
        keep_variants, text_paths
    )


def read_inferred(raw_df: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Replace ``body`` with the payload's fields and ``_corrupt_record``, one row per record.

    Passing ``schema`` skips the inference pass; it must have been inferred from these bodies.
    """
    schema = infer_schema(raw_df) if schema is None else schema
    return _expand_record_fields(split_records(raw_df, schema))


def read_declared(raw_df: DataFrame, schema: StructType | str) -> DataFrame:
    """Like ``read_inferred``, but with a declared schema; mismatched values become null."""
    return _expand_record_fields(
        split_declared_records(raw_df, schema).drop("record_text")
    )


def _expand_record_fields(df: DataFrame) -> DataFrame:
    df = df.withColumnRenamed("corrupt_line", CORRUPT_RECORD)
    other_cols = [name for name in df.columns if name != "record"]
    storage_schema = disambiguate_field_names(
        df.schema["record"].dataType, reserved=other_cols
    )
    return df.withColumn("record", F.col("record").cast(storage_schema)).select(
        "record.*", *other_cols
    )


def _parse_variant_records(raw_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    long_number_flag = has_long_number(F.col("body")).alias("has_long_number")
    return split_records(
        raw_df.select(*passthrough_cols, "body", long_number_flag), VariantType()
    )


def _schema_aggregates() -> list[Column]:
    return [F.schema_of_variant_agg("record"), F.bool_or("has_long_number")]


def _parse_type(ddl: str) -> StructType:
    """Parse a variant schema string, which is DDL with ``OBJECT`` in place of ``STRUCT``."""
    if ddl == "VOID":
        return StructType()
    return DataType.fromDDL(
        _QUOTED_NAME_OR_OBJECT.sub(lambda match: match[1] or "STRUCT<", ddl)
    )
