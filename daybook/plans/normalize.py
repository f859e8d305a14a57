"""Normalize the nested payload into a flat records table and one child table per top-level list.

The schema is inferred. Only list names and their elements' field names are collected to the driver.
"""

import re
import zlib
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from daybook.functions.json_lines import (
    UNLIMITED_STRING_OPTIONS,
    flatten_records,
    parse_lines,
)
from daybook.functions.variants import is_object
from daybook.operators.inference import CORRUPT_RECORD, infer_schema, read_inferred
from daybook.operators.names import (
    column_named,
    disambiguate_names,
    disambiguate_field_names,
)
from daybook.operators.records import allow_duplicate_json_keys
from daybook.sources.datasets import create_small_df
from daybook.sources.scratch import ScratchTable
from daybook.sources.tables import Table
from daybook.sources.warehouse import Warehouse
from daybook.threads import run_concurrently

RECORD_KEY = ["object_key", "record_no"]
MAX_COLUMNS = 10_000

_ELEMENT_COLUMNS = [*RECORD_KEY, "element_no", "value"]
_CELLS_SCHEMA = """
    object_key string, record_no int, list_name string, element_no int, field_name string,
    value string
"""


class ListTable(NamedTuple):
    """A list's child table and the mapping from element field names to column names."""

    table: Table
    columns: dict[str, str]


class PayloadTables(NamedTuple):
    """The records table and its child tables, keyed by list name."""

    records: Table
    lists: dict[str, ListTable]

    def cells(self) -> DataFrame:
        """Unpivot the child tables to one row per non-null field of each element.

        An element with no such fields yields one row with a null ``field_name``.
        """
        empty_df = create_small_df(self.records.spark, [], _CELLS_SCHEMA)
        return reduce(
            DataFrame.union,
            [_unpivot_list_table(*item) for item in self.lists.items()],
            empty_df,
        )


def normalize(objects: DataFrame, warehouse: Warehouse, name: str) -> PayloadTables:
    """Publish the records of raw ``objects`` as ``name``, and each list as ``<name>_<list>``.

    Records are numbered per object and elements per list, both from 1. Nested objects are
    flattened into columns such as ``span_start_at``. Object elements get one string column per
    field; other elements are stored in ``value``. Lines without records are ignored.
    """
    allow_duplicate_json_keys(objects.sparkSession)
    record_texts = flatten_records(parse_lines(F.col("body"), StringType()))
    numbered_df = objects.select(
        "object_key", "load_day", F.posexplode(record_texts).alias("pos", "body")
    )
    numbered_df = numbered_df.withColumn("record_no", F.col("pos") + 1).drop("pos")
    with ScratchTable() as record_table, ScratchTable() as element_table:
        records = record_table.save(numbered_df)
        elements = element_table.save(_explode_list_elements(records))
        list_tables = {
            list_name: ListTable(warehouse.table(_table_name(name, list_name)), columns)
            for list_name, columns in _columns_by_list(elements).items()
        }
        parent_table = warehouse.table(name)
        jobs = [partial(_publish_list, elements, *item) for item in list_tables.items()]
        run_concurrently(
            warehouse.spark,
            [lambda: parent_table.replace(_flatten_records(records)), *jobs],
        )
    return PayloadTables(parent_table, list_tables)


def _flatten_records(records: DataFrame) -> DataFrame:
    schema = infer_schema(records, keep_variants=True, text_paths=())
    schema = StructType(
        [field for field in schema if field.dataType.typeName() != "array"]
    )
    df = read_inferred(records, schema).drop(CORRUPT_RECORD)
    leaves = [
        leaf
        for field in df.schema
        for leaf in _leaf_columns(column_named(field.name), field)
    ]
    columns, used_names = [], set()
    for path, value in sorted(leaves, key=lambda leaf: len(leaf[0])):
        name = "_".join(path)
        if name.lower() in used_names:
            name += f"_{zlib.crc32(repr(path).encode()):08x}"
        used_names.add(name.lower())
        columns.append(value.alias(name))
    return df.select(columns)


def _leaf_columns(
    value: Column, field: StructField
) -> Iterator[tuple[tuple[str, ...], Column]]:
    if not isinstance(field.dataType, StructType):
        yield (field.name,), value
        return
    for child in field.dataType:
        for path, leaf in _leaf_columns(value[child.name], child):
            yield (field.name, *path), leaf


def _explode_list_elements(records: DataFrame) -> DataFrame:
    """Explode all top-level lists. Each element is parsed as a string, to preserve its original
    text, and as a variant, to distinguish objects and lists from strings that look like them.
    """
    text_map = F.from_json("body", "map<string, string>", UNLIMITED_STRING_OPTIONS)
    parsed_df = records.select(
        *RECORD_KEY, F.parse_json("body").alias("typed"), text_map.alias("texts")
    )
    variant_map = F.col("typed").cast("map<string, variant>")

    def get_last_text(name: Column) -> Column:
        matches = F.filter(F.map_entries("texts"), lambda entry: entry["key"] == name)
        return F.element_at(matches, -1)["value"]

    def build_list_struct(name: Column, value: Column) -> Column:
        object_flags = F.transform(value.try_cast("array<variant>"), is_object)
        return F.struct(
            get_last_text(name).alias("text"), object_flags.alias("are_objects")
        )

    fields_df = parsed_df.select(
        *RECORD_KEY, F.explode(F.transform_values(variant_map, build_list_struct))
    )
    element_texts = F.from_json(
        "value.text", "array<string>", UNLIMITED_STRING_OPTIONS
    ).alias("text")
    zipped = F.arrays_zip(element_texts, F.col("value.are_objects").alias("is_object"))
    return (
        fields_df.filter(F.col("value.are_objects").isNotNull())
        .select(
            *RECORD_KEY, F.col("key").alias("list_name"), F.posexplode_outer(zipped)
        )
        .select(
            *RECORD_KEY, "list_name", (F.col("pos") + 1).alias("element_no"), "col.*"
        )
    )


def _columns_by_list(elements: DataFrame) -> dict[str, dict[str, str]]:
    field = F.explode_outer(F.when(F.col("is_object"), F.json_object_keys("text")))
    distinct_fields = (
        elements.select("list_name", field).distinct().take(MAX_COLUMNS + 1)
    )
    if len(distinct_fields) > MAX_COLUMNS:
        raise ValueError(f"The payload's lists have more than {MAX_COLUMNS} fields")
    fields: dict[str, list[str]] = {}
    for list_name, field_name in distinct_fields:
        fields.setdefault(list_name, []).extend(
            [] if field_name is None else [field_name]
        )
    return {
        name: disambiguate_names(fields[name], _ELEMENT_COLUMNS)
        for name in sorted(fields)
    }


def _table_name(parent_name: str, list_name: str) -> str:
    sanitized_name = re.sub("[^a-z0-9_]", "", list_name.lower())[:60]
    suffix = (
        "" if sanitized_name == list_name else f"_{zlib.crc32(list_name.encode()):08x}"
    )
    return f"{parent_name}_{sanitized_name}{suffix}"


def _publish_list(elements: DataFrame, list_name: str, target: ListTable) -> None:
    text = F.col("text")
    is_object_element = F.col("is_object")
    df = elements.filter(
        (F.col("list_name") == list_name) & F.col("element_no").isNotNull()
    )
    df = df.withColumn("value", F.when(~is_object_element, text))
    schema = StructType(
        [StructField(name, StringType()) for name in sorted(target.columns)]
    )
    fields = F.from_json(
        F.when(is_object_element, text), schema, UNLIMITED_STRING_OPTIONS
    )
    df = df.withColumn(
        "fields", fields.cast(disambiguate_field_names(schema, _ELEMENT_COLUMNS))
    )
    target.table.replace(df.select(*_ELEMENT_COLUMNS, "fields.*"))


def _unpivot_list_table(list_name: str, list_table: ListTable) -> DataFrame:
    def build_cell(name: str | None, column: str) -> Column:
        label = F.lit(name).cast("string")
        return F.struct(label.alias("name"), column_named(column).alias("text"))

    cells = F.array(
        build_cell(None, "value"),
        *[build_cell(*field) for field in list_table.columns.items()],
    )
    non_null_cells = F.filter(cells, lambda cell: cell["text"].isNotNull())
    df = list_table.table.read()
    return df.select(
        *RECORD_KEY, F.lit(list_name), "element_no", F.inline_outer(non_null_cells)
    )
