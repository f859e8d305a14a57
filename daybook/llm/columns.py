"""Helpers for reading and adding columns without colliding with the caller's column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.names import column_named


def text_or_empty(name: str) -> Column:
    """Cast the column ``name`` to string, replacing null with an empty string."""
    return F.coalesce(column_named(name).cast("string"), F.lit(""))


def utf8_or_empty(name: str) -> Column:
    """Encode the column ``name`` as UTF-8, replacing null with empty bytes."""
    return text_or_empty(name).cast("binary")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Append underscores to ``base_name`` until it matches no column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, overwriting any column of the same name."""
    temp_col = unique_column_name(df, "_fields")
    packed_df = df.withColumn(temp_col, struct)
    fields = packed_df.schema[temp_col].dataType.names
    return packed_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def pack_row(df: DataFrame) -> Column:
    """Pack all columns of ``df`` into a struct to avoid collisions with an operator's columns."""
    return F.struct(*[column_named(name) for name in df.columns])


def unpack_row(df: DataFrame, packed_col: str, *extra_cols: str) -> DataFrame:
    """Restore the columns that ``pack_row`` stored in ``packed_col``, and add ``extra_cols``."""
    temp_col = unique_column_name(df.select(f"{packed_col}.*"), "_added")
    unpacked_df = df.select(f"{packed_col}.*", F.struct(*extra_cols).alias(temp_col))
    return with_struct_fields(unpacked_df, F.col(temp_col)).drop(temp_col)
