"""Tests that conversion preserves source values. The edge-case payloads are synthetic."""

import pytest

from daybook.operators.fields import get_text, get_text_array
from daybook.plans.convert import convert
from tests.builders import DAY_1, DAY_2, values, write
from tests.test_zones import write_raw_objects

TYPICAL_RECORD = """{"entry_id":"e","user_id":"u","description":"d","tags":["t"],"approval":{"stage":"s"},
"span":{"start_at":"s"}}""".replace(
    "\n", ""
)
EDGE_CASE_RECORDS = r"""
{"n":1,"entry_id":12345678901234567890,"project_id":1,"description":{"b":1,"a":null},"user_id":{}}
{"n":2,"entry_id":12345678901234567891,"project_id":2.5,"tags":"[\"x\"]"}
{"n":3,"approval":"{\"stage\":\"approved\"}","span":"{\"start_at\":\"never\"}"}
"""


@pytest.mark.parametrize("usual_day", [None, DAY_1, DAY_2])
def test_edge_case_values_are_preserved_with_and_without_typical_records(
    lake, usual_day
):
    write_raw_objects(
        lake,
        write(1, DAY_1, EDGE_CASE_RECORDS),
        *([write(2, usual_day, TYPICAL_RECORD, "other")] if usual_day else [])
    )
    convert(lake.raw, lake.columnar)
    df = lake.columnar.read()
    field_paths = [
        "entry_id",
        "project_id",
        "description",
        "user_id",
        "approval.stage",
        "span.start_at",
    ]
    columns = [
        *(get_text(df, path) for path in field_paths),
        get_text_array(df, "tags"),
    ]
    assert [tuple(row) for row in df.orderBy("n").select(columns).collect()] == [
        *[("e", None, "d", "u", "s", "s", ["t"])] * bool(usual_day),
        ("12345678901234567890", "1", '{"b":1,"a":null}', "{}", None, None, None),
        ("12345678901234567891", "2.5", None, None, None, None, None),
        (None,) * 7,
    ]


def test_integers_beyond_64_bits_keep_full_precision(lake):
    write_raw_objects(
        lake,
        write(1, DAY_1, '[{"big":12345678901234567890},{"big":12345678901234567891}]'),
    )
    convert(lake.raw, lake.columnar)
    assert values(lake.columnar.read(), "big") == [
        12345678901234567890,
        12345678901234567891,
    ]


def test_partition_schema_is_independent_of_other_partitions(lake):
    write_raw_objects(
        lake,
        write(1, DAY_1, '{"billable":true}'),
        write(2, DAY_2, '{"billable":"yes","x":1}'),
    )
    convert(lake.raw, lake.columnar, [DAY_1])
    single_day_schemas = lake.columnar.schemas([DAY_1])
    convert(lake.raw, lake.columnar)
    assert lake.columnar.schemas([DAY_1]) == single_day_schemas
    assert dict(lake.columnar.read([DAY_1]).dtypes)["billable"] == "boolean"
