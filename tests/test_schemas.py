"""Test payload schema inference and unions across days with schema drift."""

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from daybook.audits.payload import compare_schemas, detect_schema_drift
from daybook.operators.drift import union_with_schema_drift
from daybook.operators.fields import get_text
from daybook.operators.inference import infer_schema, read_inferred
from daybook.sources import raw_objects
from daybook.sources.datasets import create_small_df
from tests.builders import DAY_1, DAY_2, values
from tests.test_json_framing import expected_rows


def make_bodies_df(spark, *records):
    return create_small_df(
        spark, [[json.dumps(record)] for record in records], "body string"
    )


@pytest.mark.parametrize(
    ("seen", "expected"),
    [
        ([1, None], "struct<x:bigint>"),
        ([1, 1.0], "struct<x:double>"),
        (["2025-04-22T00:00:00Z"], "struct<x:string>"),
        ([None], "struct<x:string>"),
        ([[]], "struct<x:array<string>>"),
        ([{}], "struct<>"),
        ([10**19 + 1, 2], "struct<x:decimal(20,0)>"),
        ([True, "yes"], "struct<x:string>"),
        ([{"b": 1}, {"a": [True]}], "struct<x:struct<a:array<boolean>,b:bigint>>"),
    ],
)
def test_inferred_types(spark, seen, expected):
    assert (
        infer_schema(
            make_bodies_df(spark, *[{"x": value} for value in seen])
        ).simpleString()
        == expected
    )


def test_preserves_fields_that_differ_in_case_or_collide_with_existing_columns(spark):
    objects_df = make_bodies_df(spark, {"id": 1, "ID": 2, "load_day": 3}).withColumn(
        "load_day", F.lit(4)
    )
    row = read_inferred(objects_df).drop("_corrupt_record").first()
    assert (row["id"], row["load_day"], sorted(row)) == (1, 4, [1, 2, 3, 4])


def test_duplicate_json_key_keeps_last_value(spark):
    objects_df = create_small_df(spark, [['{"x":1,"x":2}']], "body string")
    assert values(read_inferred(objects_df), "x", "_corrupt_record") == [(2, None)]


@pytest.mark.parametrize(
    ("first", "second", "sql_type", "expected"),
    [
        ({}, {"x": 1}, "bigint", [None, 1]),
        ({"x": None}, {"x": ["t"]}, "array<string>", [None, ["t"]]),
        ({"x": 1}, {"x": 1.5}, "double", [1.0, 1.5]),
        ({"x": True}, {"x": "yes"}, "string", ["true", "yes"]),
        ({"x": []}, {"x": [{"k": 1}]}, "array<struct<k:bigint>>", [[], [(1,)]]),
        ({"x": {"k": None}}, {"x": {"k": 1}}, "struct<k:bigint>", [(None,), (1,)]),
        (
            {"x": {"a": 1}},
            {"x": {"b": 2}},
            "struct<a:bigint,b:bigint>",
            [(1, None), (None, 2)],
        ),
        ({"X": 1}, {"x": 2}, "bigint", [None, 2]),
    ],
)
def test_union_with_schema_drift_preserves_values(
    spark, first, second, sql_type, expected
):
    daily_dfs = [
        read_inferred(make_bodies_df(spark, {"n": n, **record}))
        for n, record in enumerate([first, second])
    ]
    union_df = union_with_schema_drift(daily_dfs)
    assert dict(union_df.dtypes)["x"] == sql_type
    assert [x for _, x in values(union_df, "n", "x")] == expected


def test_union_distinguishes_json_string_from_object(spark):
    daily_dfs = [
        read_inferred(make_bodies_df(spark, {"x": x})) for x in ('{"k":1}', {"k": 2})
    ]
    union_df = union_with_schema_drift(daily_dfs)
    result_df = union_df.select(
        get_text(union_df, "x").alias("x"), get_text(union_df, "x.k").alias("k")
    )
    assert values(result_df, "x", "k") == [('{"k":1}', None), ('{"k":2}', "2")]


def test_dotted_name_and_nested_field_share_one_path(spark):
    text = '{"a.b":1,"a":{"b":2.5},"hollow":[{}]}'
    objects_df = create_small_df(spark, [(DAY_1, text)], "load_day date, body string")
    assert values(
        compare_schemas(objects_df), "path", "n_days", "day_types", "raw_type"
    ) == [
        ("a", 1, ["struct"], "struct"),
        ("a.b", 1, ["double"], "double"),
    ]


def test_drift_detection_classifies_large_numbers_by_literal_format(spark):
    name = f"x:{10**20}"
    integer = str(10**40)
    fraction = "10000000000000000000.0"
    rows = [(DAY_1, f'{{"{name}":{integer}}}'), (DAY_2, f'{{"{name}":{fraction}}}')]
    drift_df = detect_schema_drift(
        create_small_df(spark, rows, "load_day date, body string")
    )
    assert values(drift_df, "field", "old_kinds", "new_kinds") == [
        (name, "integer", "fraction")
    ]


def infer_path_types(path: str, samples: list) -> dict[str, str]:
    """Infer the types of ``path`` and its nested fields from all values observed at that path."""
    samples = [value for value in samples if value is not None]
    value_types = {type(value) for value in samples}
    if value_types == {dict}:
        nested_types = {}
        for name in {name for value in samples for name in value}:
            nested_types |= infer_path_types(
                f"{path}.{name}", [value.get(name) for value in samples]
            )
        return nested_types and {path: "struct", **nested_types}
    if value_types == {list}:
        nested_types = infer_path_types(f"{path}[]", sum(samples, []))
        return nested_types and {path: "array", **nested_types}
    for allowed, name in [
        ({bool}, "boolean"),
        ({int}, "bigint"),
        ({int, float}, "double"),
    ]:
        if value_types and value_types <= allowed:
            return {path: name}
    return {path: "string"}


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_schema_report_matches_brute_force(spark, request, data):
    objects_df = raw_objects.read_current_objects(spark, request.getfixturevalue(data))
    records_by_day = defaultdict(list)
    for day, body in objects_df.select("load_day", "body").collect():
        for line in body.replace("\r", "\n").split("\n"):
            if None in expected_rows(line):
                value = json.loads(line)
                records_by_day[day] += value if isinstance(value, list) else [value]
    daily_schemas = [
        infer_path_types("", records) for records in records_by_day.values()
    ]
    overall_schema = infer_path_types("", sum(records_by_day.values(), []))
    expected = {}
    for path in {path for schema in daily_schemas for path in schema if path}:
        types = [schema[path] for schema in daily_schemas if path in schema]
        expected[path[1:]] = [len(types), sorted(set(types)), overall_schema.get(path)]

    assert {
        path: rest for path, *rest in compare_schemas(objects_df).collect()
    } == expected
