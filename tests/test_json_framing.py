"""Tests that splitting bodies into records matches a strict JSON parser, line by line.

All corrupted text in this module is synthetic.
"""

import json
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, VariantType

from daybook.functions.json_lines import ENTRY_ID_SCHEMA, EMPTY_SCHEMA, gives_rows
from daybook.operators.records import split_declared_records, split_records
from daybook.sources.datasets import create_small_df
from tests.awkward_data import EDGE_CASE_LINES
from tests.builders import values

MALFORMED_JSON = [
    '{"a":NaN}',
    '{"a":01}',
    '{"a":+1}',
    '{"a":1.}',
    '[{"a":1},]',
    '{"a":1,}',
    "{a:1}",
    '{"a":"\\x"}',
    '{"a":"x\t,"b":1}',
    '{"a":1} // note',
    '\x0c{"a":1}',
    '["\\u007b}"]',
    '{"a":1,"a":2}',
    '[{}],"x":[]',
    '[{}]},"envelope":{"0":[{}]',
    '[{}],"/0":[]}} rest',
    '{}],"x":[{}',
]


def make_corrupted_bodies(n: int) -> list[str]:
    rng = random.Random(1)
    valid_bodies = [
        '[{"a":"x","entry_id":[1,{"b":null}]}, {"a":-2.5e3}]',
        '{"a":{"b":"\\"é"}}\r\n[]',
    ]
    bodies = []
    for _ in range(n):
        text = rng.choice(valid_bodies)
        position = rng.randrange(len(text))
        inserted = rng.choice(["", *'[]{},:"\\ \t\n\r1e'])
        bodies.append(
            text[:position] + inserted + text[position + rng.choice([0, 1, 1, 9]) :]
        )
    return bodies


def expected_rows(body: str) -> list[str | None]:
    """Return None for each valid record and the raw text for each corrupt line."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    rows = []
    for line in re.split("[\r\n]", body):
        if not line.strip(" \t"):
            continue
        try:
            value = json.loads(line, parse_constant=reject_constant)
        except ValueError:
            value = None
        records = value if isinstance(value, list) else [value]
        rows += (
            [None] * len(records)
            if all(isinstance(r, dict) for r in records)
            else [line]
        )
    return rows


BODIES = [*EDGE_CASE_LINES, *MALFORMED_JSON, *make_corrupted_bodies(3000)]


@pytest.mark.parametrize(
    "shape",
    [
        StringType(),
        VariantType(),
        EMPTY_SCHEMA,
        ENTRY_ID_SCHEMA,
        StructType().add("a", "string"),
    ],
    ids=lambda data_type: data_type.simpleString(),
)
def test_records_and_corrupt_lines_are_the_same_for_every_schema(spark, shape):
    records_df = split_records(
        create_small_df(spark, enumerate(BODIES), "n int, body string"), shape
    )
    actual = defaultdict(list)
    for n, has_record, line in records_df.select(
        "n", F.isnotnull("record"), "corrupt_line"
    ).collect():
        assert has_record == (line is None)
        actual[n].append(line)
    assert [(b, actual[n]) for n, b in enumerate(BODIES)] == [
        (b, expected_rows(b)) for b in BODIES
    ]


def test_detects_whether_body_yields_rows_without_parsing(spark):
    bodies = create_small_df(spark, zip(BODIES), "body string")
    actual = dict(bodies.select("body", gives_rows(F.col("body"))).collect())
    assert actual == {body: bool(expected_rows(body)) for body in BODIES}


def test_type_mismatch_nulls_only_the_affected_field(spark):
    body = '[{"id":1,"on":true},{"on":{"x":[1]},"id":2},{"id":3,"on":false}]'
    records_df = split_declared_records(
        create_small_df(spark, [[body]], "body string"), "id int, on boolean"
    )
    assert values(records_df.select("record.*"), "id", "on") == [
        (1, True),
        (2, None),
        (3, False),
    ]
