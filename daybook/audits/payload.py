"""Schema inference, drift detection and field profiling for payloads with no declared schema.

All functions take raw objects and analyze only their valid records; corrupt lines are ignored.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NullType, StructType, VariantType

from daybook.functions.json_lines import truncate_long_numbers
from daybook.functions.variants import NUMERIC_JSON_TYPES, is_present, get_json_type
from daybook.operators.inference import observe_schemas_by_day
from daybook.operators.records import split_valid_records
from daybook.sources.datasets import create_small_df
from daybook.sources.scratch import materialize

_LEVELS_PER_PASS = 3
_DEFAULT_SAMPLE_SIZE = 20_000
_REPORTED_TYPES = {"long": "bigint", "decimal": "double", "variant": "string"}


def compare_schemas(objects_df: DataFrame) -> DataFrame:
    """Return each path's number of days, daily inferred types and inferred type across all days."""
    schemas = {
        day: observed.fields
        for day, observed in observe_schemas_by_day(objects_df, with_total=True).items()
    }
    overall_types = _get_leaf_types(schemas.pop(None, StructType()))
    day_types = defaultdict(list)
    for schema in schemas.values():
        for path, type_name in _get_leaf_types(schema).items():
            day_types[path].append(type_name)
    rows = [
        (path, len(types), sorted(set(types)), overall_types.get(path))
        for path, types in day_types.items()
    ]
    output_schema = (
        "path string, n_days bigint, day_types array<string>, raw_type string"
    )
    return create_small_df(objects_df.sparkSession, rows, output_schema)


def detect_schema_drift(objects_df: DataFrame) -> DataFrame:
    """Return the top-level fields ``added``, ``removed`` or ``retyped`` since the previous day.

    The previous day is the most recent earlier day that has records.
    """
    bodies_df = objects_df.select(
        "load_day", truncate_long_numbers(F.col("body")).alias("body")
    )
    exploded_df = _explode_variant(
        split_valid_records(bodies_df, VariantType()), "record"
    )
    json_type = get_json_type(F.col("value")).alias("kind")
    field_types_df = exploded_df.select(
        "load_day", F.col("key").alias("field"), json_type
    )
    joined_types = F.array_join(F.sort_array(F.collect_list("kind")), ",")
    type_signature = (
        F.when(joined_types == "", "null").otherwise(joined_types).alias("kinds")
    )
    fields_df = materialize(
        field_types_df.distinct().groupBy("load_day", "field").agg(type_signature)
    )

    # An unpartitioned window is safe here: there is only one row per day.
    previous_day = F.lag("load_day").over(Window.orderBy("load_day"))
    day_pairs_df = (
        fields_df.select("load_day")
        .distinct()
        .withColumn("previous_day", previous_day)
        .dropna()
    )
    fields_df = fields_df.dropna(subset="field")
    old_fields_df = day_pairs_df.join(
        fields_df.toDF("previous_day", "field", "old_kinds"), "previous_day"
    )
    new_fields_df = day_pairs_df.join(
        fields_df.toDF("load_day", "field", "new_kinds"), "load_day"
    )
    change = (
        F.when(F.col("old_kinds").isNull(), "added")
        .when(F.col("new_kinds").isNull(), "removed")
        .when(F.col("old_kinds") != F.col("new_kinds"), "retyped")
    )
    join_keys = ["load_day", "field", "previous_day"]
    return (
        old_fields_df.join(new_fields_df, join_keys, "full")
        .select(*join_keys, change.alias("change"), "old_kinds", "new_kinds")
        .dropna(subset="change")
    )


def profile_fields(objects_df: DataFrame) -> DataFrame:
    """Compute statistics for every scalar path at any depth; ``[]`` denotes an array element.

    Each pass flattens a few levels of nesting; only deeper values require another pass.
    """
    records_df = split_valid_records(objects_df.select("body"), VariantType())
    nodes_df = records_df.select(
        F.lit(None).cast("string").alias("path"),
        F.col("record").alias("node"),
        F.lit(1).alias("n"),
    )
    is_nested = F.col("kind").isin("object", "array")
    scalar_dfs = []
    while True:
        value_counts_df = materialize(_count_values_by_path(nodes_df))
        scalar_dfs.append(value_counts_df.filter(F.col("kind").isNull() | ~is_nested))
        nested_df = value_counts_df.filter(is_nested & ~F.col("text").isin("{}", "[]"))
        nodes_df = nested_df.select("path", F.parse_json("text").alias("node"), "n")
        if nodes_df.isEmpty():
            break
    return (
        reduce(DataFrame.union, scalar_dfs)
        .groupBy("path")
        .agg(
            F.sum("n").alias("n_values"),
            F.sum(F.when(F.col("kind").isNull(), F.col("n")).otherwise(0)).alias(
                "n_nulls"
            ),
            F.count_distinct("text").alias("n_distinct_strings"),
            F.max(F.length("text")).cast("bigint").alias("max_chars"),
            F.min("min_number").alias("min_number"),
            F.max("max_number").alias("max_number"),
        )
    )


def estimate_field_coverage(
    objects_df: DataFrame, sample_size: int = _DEFAULT_SAMPLE_SIZE
) -> DataFrame:
    """Estimate the fraction of records in which each top-level field is populated.

    About ``sample_size`` objects are parsed. Each is sampled with probability proportional to its
    number of opening braces, a cheap proxy for its record count. Inverse probability weighting
    then ensures that very large objects are included without being overrepresented. Hashing the
    object key makes the sample deterministic.
    """
    body = F.col("body")
    brace_count = F.octet_length(body) - F.octet_length(F.replace(body, F.lit("{")))
    total_brace_count = objects_df.agg(F.sum(brace_count)).scalar()
    uniform_hash = F.shiftrightunsigned(F.xxhash64("object_key"), 11) / 2**53
    inclusion_prob = F.least(
        F.try_divide(brace_count, total_brace_count) * sample_size, F.lit(1)
    )
    sample_df = (
        objects_df.withColumn("chance", inclusion_prob)
        .filter(uniform_hash < F.col("chance"))
        .select((1 / F.col("chance")).alias("weight"), body)
    )
    exploded_df = _explode_variant(
        split_valid_records(sample_df, VariantType()), "record"
    )
    # Decimal sums are independent of row order. Each record is counted once, on its first field.
    weight = F.col("weight").cast("decimal(24, 6)")
    fields_df = exploded_df.groupBy(F.col("key").alias("field")).agg(
        F.sum(F.when(is_present(F.col("value")), weight)).alias("with_value"),
        F.sum(F.when(F.zeroifnull("pos") == 0, weight)).alias("n_records"),
    )
    fields_df = materialize(fields_df)
    coverage = (
        F.col("with_value").cast("double") / fields_df.agg(F.sum("n_records")).scalar()
    )
    return fields_df.dropna(subset="with_value").select(
        "field", coverage.alias("approx_share")
    )


def _explode_variant(df: DataFrame, column: str) -> DataFrame:
    """Explode a variant into ``pos``, ``key`` and ``value``, all null if it has no children."""
    return df.lateralJoin(
        df.sparkSession.tvf.variant_explode_outer(F.col(column).outer())
    )


def _count_values_by_path(nodes_df: DataFrame) -> DataFrame:
    """Flatten ``nodes_df`` and count values per path. Values still nested become JSON strings."""
    for _ in range(_LEVELS_PER_PASS):
        path = (
            F.when(F.col("pos").isNull(), F.col("path"))
            .when(F.col("key").isNull(), F.concat("path", F.lit("[]")))
            .otherwise(F.concat_ws(".", "path", "key"))
        )
        node = F.coalesce("value", "node")
        nodes_df = _explode_variant(nodes_df, "node").select(
            path.alias("path"), node.alias("node"), "n"
        )

    json_type, node = F.col("kind"), F.col("node")
    text = F.when(json_type.isin("string", "object", "array"), node.cast("string"))
    number = F.when(json_type.isin(*NUMERIC_JSON_TYPES), node.cast("double"))
    return (
        nodes_df.withColumn("kind", get_json_type(node))
        .groupBy("path", json_type, text.alias("text"))
        .agg(
            F.sum("n").alias("n"),
            F.min(number).alias("min_number"),
            F.max(number).alias("max_number"),
        )
    )


def _get_leaf_types(schema: StructType) -> dict[str, str]:
    """Map each path leading to a scalar to its type. Dotted names can collide with nested paths."""
    nodes = [
        node for field in schema for node in _walk_schema((field.name,), field.dataType)
    ]
    types_by_path = defaultdict(set)
    for path_chain, data_type in nodes:
        if not isinstance(data_type, NullType):
            types_by_path[path_chain[-1]].add(
                _REPORTED_TYPES.get(data_type.typeName(), data_type.typeName())
            )

    def resolve_type(path: str) -> str:
        type_names = (
            types_by_path[path] - {"bigint"}
            if "double" in types_by_path[path]
            else types_by_path[path]
        )
        return min(type_names) if len(type_names) == 1 else "string"

    resolved_types = {}
    for path_chain, _ in nodes:
        *ancestors_are_nested, is_nested = [
            resolve_type(path) in ("struct", "array") for path in path_chain
        ]
        if all(ancestors_are_nested) and not is_nested:
            resolved_types |= {path: resolve_type(path) for path in path_chain}
    return resolved_types


def _walk_schema(
    path_chain: tuple[str, ...], data_type: DataType
) -> Iterator[tuple[tuple, DataType]]:
    """Yield a type and its descendants, each with its ancestors' paths followed by its own."""
    yield path_chain, data_type
    if isinstance(data_type, ArrayType):
        yield from _walk_schema(
            (*path_chain, f"{path_chain[-1]}[]"), data_type.elementType
        )
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _walk_schema(
                (*path_chain, f"{path_chain[-1]}.{field.name}"), field.dataType
            )
