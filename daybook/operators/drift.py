"""Union DataFrames with schema drift without losing rows, columns or values.

Fields are matched by name at every nesting level. Numeric types are widened, other incompatible
scalars are cast to string, and structs or arrays that conflict with other types become variants.
All-null fields are ignored when merging types, because ``string`` is only the inference fallback.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from daybook.operators.fields import as_text, as_variant
from daybook.operators.names import column_named, disambiguate_names

# A tuple of nested field names, where None stands for the elements of an array.
Path = tuple[str | None, ...]
# The index of an input DataFrame and a field path within it.
FieldLocation = tuple[int, Path]
TypesByLocation = dict[FieldLocation, DataType]


def union_with_schema_drift(
    dfs: Sequence[DataFrame], keep_variants: bool = False
) -> DataFrame:
    """Union ``dfs`` under a merged schema that contains every field of every input.

    With ``keep_variants``, conflicting types become a variant, which keeps ``"1"`` and ``1`` distinct.
    """
    if len(dfs) == 1:
        return dfs[0]
    schemas = {(index, ()): df.schema for index, df in enumerate(dfs)}
    null_fields = _find_all_null_fields(dfs, list(_conflicting_string_fields(schemas)))
    schema = _common_type(
        schemas, null_fields, VariantType() if keep_variants else StringType()
    )
    return reduce(DataFrame.union, [conform_to_schema(df, schema) for df in dfs])


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Convert ``df`` to ``schema``, which must be at least as wide as its current schema."""
    source_columns = {name: column_named(name) for name in df.columns}
    return df.select(*_conform_fields(source_columns, df.schema, schema))


def _common_type(
    types: TypesByLocation, null_fields: set[FieldLocation], fallback: DataType
) -> DataType:
    types = {
        location: dtype
        for location, dtype in types.items()
        if location not in null_fields
    }
    if _all_instances_of(types, StructType):
        fields = _field_types(types).items()
        return StructType(
            [StructField(n, _common_type(t, null_fields, fallback)) for n, t in fields]
        )
    if _all_instances_of(types, ArrayType):
        return ArrayType(_common_type(_element_types(types), null_fields, fallback))
    distinct_types = set(types.values())
    if len(distinct_types) == 1:
        return distinct_types.pop()
    if _all_instances_of(types, IntegralType):
        return LongType()
    if _all_instances_of(types, NumericType) and not any(
        isinstance(t, DecimalType) for t in distinct_types
    ):
        return DoubleType()
    if any(
        isinstance(dtype, (StructType, ArrayType, VariantType))
        for dtype in distinct_types
    ):
        return VariantType()
    return fallback


def _conflicting_string_fields(types: TypesByLocation) -> Iterator[FieldLocation]:
    """Yield the locations of string fields that have a different type in another DataFrame."""
    non_string_types = {
        location: dtype for location, dtype in types.items() if dtype != StringType()
    }
    if not non_string_types:
        return
    yield from (location for location in types if location not in non_string_types)
    if _all_instances_of(non_string_types, StructType):
        for field_types in _field_types(non_string_types).values():
            yield from _conflicting_string_fields(field_types)
    elif _all_instances_of(non_string_types, ArrayType):
        yield from _conflicting_string_fields(_element_types(non_string_types))


def _find_all_null_fields(
    dfs: Sequence[DataFrame], locations: list[FieldLocation]
) -> set[FieldLocation]:
    """Return the ``locations`` that contain only nulls. Each task stops at its first non-null."""
    if not locations:
        return set()
    probes = [
        dfs[index]
        .filter(_has_value(column_named(root), subpath))
        .select(F.lit(probe_id))
        .limit(1)
        for probe_id, (index, (root, *subpath)) in enumerate(locations)
    ]
    non_null_ids = {
        probe_id for (probe_id,) in reduce(DataFrame.union, probes).collect()
    }
    return {
        location
        for probe_id, location in enumerate(locations)
        if probe_id not in non_null_ids
    }


def _has_value(value: Column, path: Sequence[str | None]) -> Column:
    if not path:
        return value.isNotNull()
    if path[0] is None:
        return F.exists(value, lambda element: _has_value(element, path[1:]))
    return _has_value(value[path[0]], path[1:])


def _conform_fields(
    source_columns: dict[str, Column], source: StructType, target: StructType
) -> list[Column]:
    name_mapping = disambiguate_names([*source.names, *target.names])
    source_fields = {name_mapping[field.name]: field for field in source}
    columns = []
    for target_field in target:
        field = source_fields.get(target_field.name)
        if field is None:
            column = F.lit(None).cast(target_field.dataType)
        else:
            column = _conform_value(
                source_columns[field.name], field.dataType, target_field.dataType
            )
        columns.append(column.alias(target_field.name))
    return columns


def _conform_value(value: Column, source: DataType, target: DataType) -> Column:
    if source == target:
        return value
    if isinstance(target, StringType):
        return as_text(value, source)
    if isinstance(target, VariantType):
        return as_variant(value, source)
    if isinstance(source, StringType):
        # A string field only gets any other target type if it was found to be all null.
        return F.lit(None).cast(target)
    if isinstance(source, StructType):
        source_columns = {name: value[name] for name in source.names}
        return F.when(
            value.isNotNull(),
            F.struct(*_conform_fields(source_columns, source, target)),
        )
    if isinstance(source, ArrayType):
        return F.transform(
            value,
            lambda element: _conform_value(
                element, source.elementType, target.elementType
            ),
        )
    return value.cast(target)


def _field_types(structs: TypesByLocation) -> dict[str, TypesByLocation]:
    name_mapping = disambiguate_names(
        name for struct in structs.values() for name in struct.names
    )
    fields = defaultdict(dict)
    for (index, path), struct in structs.items():
        for field in struct:
            fields[name_mapping[field.name]][
                index, (*path, field.name)
            ] = field.dataType
    return fields


def _element_types(arrays: TypesByLocation) -> TypesByLocation:
    return {
        (index, (*path, None)): array.elementType
        for (index, path), array in arrays.items()
    }


def _all_instances_of(types: TypesByLocation, type_class: type) -> bool:
    return all(isinstance(dtype, type_class) for dtype in types.values())
