"""Map payload field names to unambiguous column names.

JSON names are case-sensitive and Spark's are not, and a payload field may also collide with one of
the pipeline's own columns. A colliding field is suffixed with a checksum of its name, so the suffix
is stable across days.
"""

import zlib
from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    """Return the top-level column ``name``, even if the name contains dots or backticks."""
    return F.col(quote_identifier(name))


def disambiguate_names(
    names: Iterable[str], reserved: Collection[str] = ()
) -> dict[str, str]:
    """Map sibling field names to names that are unique when compared case-insensitively.

    Among names that differ only in case, the lowercase one, which sorts last, is left unchanged.
    """
    used_names = {name.lower() for name in reserved} | {""}
    mapping = {}
    for name in sorted(set(names), reverse=True):
        is_available = name.lower() not in used_names
        mapping[name] = (
            name if is_available else f"{name}_{zlib.crc32(name.encode()):08x}"
        )
        used_names.add(name.lower())
    return mapping


def disambiguate_field_names(
    data_type: DataType, reserved: Collection[str] = ()
) -> DataType:
    """Recursively disambiguate field names; ``reserved`` applies only to the top level."""
    if isinstance(data_type, ArrayType):
        return ArrayType(disambiguate_field_names(data_type.elementType))
    if isinstance(data_type, StructType):
        name_mapping = disambiguate_names(data_type.names, reserved)
        return StructType(
            [
                StructField(name_mapping[f.name], disambiguate_field_names(f.dataType))
                for f in data_type
            ]
        )
    return data_type
