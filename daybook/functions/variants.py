"""JSON type checks on ``variant`` values, for rules that distinguish ``"1"`` from ``1``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_JSON_TYPES = ("integer", "fraction")

_VARIANT_TO_JSON_TYPE = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "BIGINT": "integer",
}
# Variants store integers that overflow 64 bits as decimals with scale 0.
_BIG_INTEGER_PATTERN = r"\ADECIMAL\((?:19|[23]\d),0\)"


def get_json_type(value: Column) -> Column:
    """Return ``object``, ``array``, ``string``, ``boolean``, ``integer`` or ``fraction``.

    The result is null for JSON null and for missing values.
    """
    sql_type = F.schema_of_variant(value)
    type_map = F.map_from_arrays(
        F.lit(list(_VARIANT_TO_JSON_TYPE)), F.lit(list(_VARIANT_TO_JSON_TYPE.values()))
    )
    numeric_type = F.when(sql_type.rlike(_BIG_INTEGER_PATTERN), "integer").when(
        sql_type != "VOID", "fraction"
    )
    return F.coalesce(type_map[F.substring_index(sql_type, "<", 1)], numeric_type)


def is_present(value: Column) -> Column:
    """Return whether the value is neither missing nor JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def is_object(value: Column) -> Column:
    """Return whether the value is a JSON object, without traversing its field values."""
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def string_value(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
