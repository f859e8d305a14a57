"""JSON Lines parsing for raw response bodies.

A line containing a JSON object, or an array of objects, yields one record per object. Any other
non-blank line is corrupt. Lines end with LF, CR or CRLF, and JSON parsing is strict (RFC 8259).

Spark's JSON parsers stop after the first value on a line and ignore the rest, so
``{"a": 1}{"a": 2}`` would silently lose a record. To detect this, each line is wrapped between two
sentinel keys. Both sentinels are parsed in place only if the line is exactly one value.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from daybook.functions.variants import is_object, string_value

# Minimal record schemas for jobs that need little of the payload; the parser skips other fields.
EMPTY_SCHEMA = StructType()
ENTRY_ID_SCHEMA = StructType().add("entry_id", VariantType())

# By default, Spark's JSON parser rejects strings longer than 20 million characters.
UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}

_STRICT_JSON_OPTIONS = {
    **UNLIMITED_STRING_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# Sentinel keys are generated randomly per application so they cannot collide with stored data.
_OPENING_SEAL = secrets.token_hex(8)
_CLOSING_SEAL = secrets.token_hex(8)
_WHITESPACE = " \t\r\n"
_EMPTY_ARRAY_PATTERN = r"\A[ \t]*+\[[ \t]*+\][ \t]*+\z"


def split_body_lines(body: Column) -> Column:
    """Split ``body`` into non-blank lines, untrimmed and without line terminators."""
    has_line_breaks = body.contains("\n") | body.contains("\r")
    lines = F.when(has_line_breaks, F.split(body, r"[\r\n]")).otherwise(F.array(body))
    return F.filter(lines, lambda line: _strip_leading_whitespace(line) != "")


def gives_rows(body: Column) -> Column:
    """Return whether ``body`` contains a record or a corrupt line, without parsing it."""
    return F.exists(
        split_body_lines(body), lambda line: ~line.rlike(_EMPTY_ARRAY_PATTERN)
    )


def has_long_number(body: Column) -> Column:
    """Return whether ``body`` may contain a number whose integer part exceeds double precision."""
    return body.rlike(r"[:,\[][ \t]*+-?[0-9]{16}")


def truncate_long_numbers(body: Column) -> Column:
    """Truncate very long digit sequences outside JSON strings, so that a number's inferred type
    depends on its notation rather than its magnitude."""
    string_or_digits = r'("(?:[^"\\\r\n]|\\.)*+")|([0-9]{2})[0-9]{14,}+'
    truncated = F.regexp_replace(body, string_or_digits, "$1$2")
    return F.when(has_long_number(body), truncated).otherwise(body)


def parse_records(text: Column, record_type: DataType) -> Column:
    """Parse a single JSON object or array of objects into records; return null for other input.

    ``record_type`` must be compatible with every record: a string (compact JSON text), a variant,
    a struct of strings and variants, or the schema inferred from this data.
    """
    records = _parse_with_sentinels(text, record_type)
    if isinstance(record_type, StringType):
        # As text, the string "{}" looks like the object {}; a typed parse distinguishes them.
        has_object_like_string = text.contains('"{') | text.contains('"\\u007')
        return F.when(
            ~has_object_like_string
            | _parse_with_sentinels(text, EMPTY_SCHEMA).isNotNull(),
            records,
        )
    return records


def parse_lines(body: Column, record_type: DataType) -> Column:
    """Parse each non-blank line of ``body`` into an array of records, or null if it is corrupt."""
    return F.transform(
        split_body_lines(body), lambda line: parse_records(line, record_type)
    )


def flatten_records(parsed_lines: Column) -> Column:
    """Flatten parsed lines into one array of records, in order, skipping corrupt lines."""
    return F.flatten(F.array_compact(parsed_lines))


def count_corrupt(parsed_lines: Column) -> Column:
    """Count the corrupt lines in ``parsed_lines``."""
    return F.size(F.filter(parsed_lines, F.isnull)).cast("bigint")


def extract_string_entry_ids(records: Column) -> Column:
    """Extract the ``entry_id`` values that are JSON strings from ``ENTRY_ID_SCHEMA`` records."""
    return F.array_compact(
        F.transform(records, lambda record: string_value(record["entry_id"]))
    )


def _parse_with_sentinels(text: Column, record_type: DataType) -> Column:
    """Parse ``{"envelope": {"<opening>": [records], "<closing>": []}}``, checking the sentinels."""
    is_array = _strip_leading_whitespace(text).startswith("[")
    prefix = f'{{"envelope":{{"{_OPENING_SEAL}":'
    suffix = f',"{_CLOSING_SEAL}":[]}}}}'
    document = F.when(is_array, F.concat(F.lit(prefix), text, F.lit(suffix))).otherwise(
        F.concat(F.lit(f"{prefix}["), text, F.lit(f"]{suffix}"))
    )
    envelope_type = MapType(StringType(), ArrayType(record_type))
    schema = StructType().add("envelope", envelope_type).add("error", StringType())

    def is_valid(parsed: Column) -> Column:
        records = parsed["envelope"][_OPENING_SEAL]
        return (
            parsed["error"].isNull()
            & (F.map_keys(parsed["envelope"]) == F.lit([_OPENING_SEAL, _CLOSING_SEAL]))
            & (is_array | (F.size(records) == 1))
            & F.forall(records, lambda record: _is_record(record, record_type))
        )

    # Filter a single-element array so from_json runs once, however often the predicate uses it.
    validated = F.filter(
        F.array(F.from_json(document, schema, _STRICT_JSON_OPTIONS)), is_valid
    )
    return F.get(validated, 0)["envelope"][_OPENING_SEAL]


def _is_record(element: Column, record_type: DataType) -> Column:
    if isinstance(record_type, StringType):
        return element.startswith("{")
    if isinstance(record_type, VariantType):
        return is_object(element)
    return element.isNotNull()


def _strip_leading_whitespace(text: Column) -> Column:
    """Strip leading whitespace. Trimming scans the whole string, so typical JSON lines skip it."""
    starts_with_bracket = text.startswith("[") | text.startswith("{")
    return F.when(starts_with_bracket, text).otherwise(
        F.btrim(text, F.lit(_WHITESPACE))
    )
