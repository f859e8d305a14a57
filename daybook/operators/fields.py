"""Access payload fields regardless of their inferred schema.

A field may be missing from the schema, or be stored as JSON text or a variant because its type
varies. Queries refer to it by dotted path and get the same column type in every case. Strings are
never parsed for fields or elements, even if they look like JSON.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType, VariantType

from daybook.operators.names import column_named


def as_text(value: Column, data_type: DataType) -> Column:
    """Return strings unchanged and convert any other value to compact JSON text."""
    if isinstance(data_type, (StructType, ArrayType)):
        return F.to_json(value)
    return value.cast("string")


def as_variant(value: Column, data_type: DataType) -> Column:
    """Convert any value to a variant, preserving its JSON type."""
    if isinstance(data_type, (StructType, ArrayType)):
        return F.to_variant_object(value)
    return value.cast("variant")


def get_text(df: DataFrame, path: str) -> Column:
    """Return the field at ``path`` as a string, or null if it is missing."""
    return as_text(*_resolve_field(df, path))


def get_text_array(df: DataFrame, path: str) -> Column:
    """Return the field at ``path`` as a string array, or null if it is missing or not an array."""
    value, data_type = _resolve_field(df, path)
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: as_text(element, data_type.elementType)
        )
    if isinstance(data_type, VariantType):
        return value.try_cast("array<string>")
    return F.lit(None).cast("array<string>")


def get_variant(df: DataFrame, path: str) -> Column:
    """Return the field at ``path`` as a variant, or null if it is missing."""
    return as_variant(*_resolve_field(df, path))


def get_text_columns(df: DataFrame, *paths: str) -> list[Column]:
    """Apply ``get_text`` to each path, aliasing each column to the last segment of its path."""
    return [get_text(df, path).alias(path.rpartition(".")[2]) for path in paths]


def _resolve_field(df: DataFrame, path: str) -> tuple[Column, DataType]:
    null_field = F.lit(None).cast("string"), StringType()
    root, *segments = path.split(".")
    if root not in df.columns:
        return null_field
    value = column_named(root)
    data_type = df.schema[root].dataType
    for segment in segments:
        if isinstance(data_type, StructType) and segment in data_type.names:
            value = value[segment]
            data_type = data_type[segment].dataType
        elif isinstance(data_type, VariantType):
            value = F.try_variant_get(value, f"$['{segment}']", "variant")
        else:
            return null_field
    return value, data_type
