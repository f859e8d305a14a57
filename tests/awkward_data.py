"""Generators for edge-case datasets that are as malformed as their key constraints allow.

All data here, including the corrupt text, is synthetic.
"""

import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import (
    SCHEMAS,
    make_arrow_table,
    at,
    make_entry,
    make_response,
    scope,
    span,
    write,
)

USERS = ["u1", "u2", "u3", "U1", " u1", "", "ü😀", "{user_id}", "u4", "u5", "u6", "u7"]
WORKSPACES = ["w1", "w1", "w1", "W1", "w 2"]
PROJECTS = [None, "", "p1", "p2", "P1", "p3", "gone"]
DESCRIPTIONS = [
    None,
    "",
    " \t",
    "Plan",
    " plan\r\n",
    "PLAN  b",
    "plan\tb",
    "ÉTÉ",
    "定例 😀",
    "a\xa0",
]
TAGS = [
    None,
    [],
    [None],
    [""],
    ["dev", "Dev", " DEV "],
    ["qa", None, "a,b"],
    ["\tqa"],
    ["É", "é"],
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-02-30T10:00:00Z",
    "2025-03-04T24:00:00Z",
    "2025-03-04T23:59:60Z",
    "2025-03-04T09:15:00",
    "2025-03-04T09:15:00.5Z",
    "2025-03-04T09:15:00+01:00",
    "2025-03-04T09:15:00Z\n",
    " 2025-03-04T09:15:00Z",
    "2025-3-4T09:15:00Z",
    "2025-03-04t09:15:00z",
    "٢٠٢٥-03-04T09:15:00Z",
]
DURATIONS = [
    None,
    "",
    "P",
    "PT",
    "P1DT",
    "P2D",
    "PT0S",
    "P999999999DT5S",
    "PT1234567890S",
    "pt1h",
]
EDGE_CASE_LINES = [
    "",
    " \t ",
    "[]",
    " [ \t] ",
    "{}",
    "[{}, {}]",
    "null",
    "17",
    '"text"',
    "[null]",
    "[[]]",
    '["{}"]',
    '[{"entry_id":"x"},3]',
    '{"entry_id":"x"}{"entry_id":"y"}',
    '{"entry_id":"x"},{"entry_id":"y"}',
    '{"entry_id":"x"},',
    '[{"entry_id":"x"}] tail',
    '[{"entry_id":"x"}],[{"entry_id":"y"}]',
    '[{"entry_id":"x"},{"entry_id":',
    "{'entry_id':'x'}",
    '{"entry_id":"tab\there"}',
    "\ufeff[]",
    "\xa0",
    "  <html> ",
    '{"message":"no","code":4102}',
]
EDGE_CASE_FIELDS = [
    {"entry_id": 7},
    {"entry_id": ""},
    {"entry_id": None, "Entry_ID": "other"},
    {"user_id": 12},
    {"description": {"b": 1.0, "a": [1, None]}},
    {"description": 2.5},
    {"description": False},
    {"description": '{"looks": "nested"} '},
    {"billable": "true"},
    {"billable": 0},
    {"tags": "dev"},
    {"tags": [1, {"k": "v"}, None]},
    {"span": "all day"},
    {"span": {"start_at": 5, "end_at": ["x"]}},
    {"span": []},
    {"rate": "12"},
    {"rate": 1e3},
    {"rate": 4.0},
    {"locked": "true"},
    {"custom_fields": {"label": "x"}},
    {"custom_fields": "[1]"},
    {"custom_fields": [{}, 1]},
    {"approval": "approved"},
    {"approval": {"stage": 3, "Stage": "approved"}},
    {
        "load_day": "mine",
        "_corrupt_record": "mine",
        "fetched_at": 1,
        "_source": 2,
        "record": 3,
    },
    {"a.b": 1, "a b": {"`": [[1.5, 2]]}, "": "", "OBJECT<": {}, "body": "b"},
    {"deep": {"a": {"b": [{"c": {"d": {"e": [None, "end", "end"]}}}]}}},
]


def write_datasets(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all datasets to ``folder`` as Parquet; those missing from ``tables`` are empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "time_entries": _with_duplicates(rng, _random_entries(rng)),
        "api_responses": _with_duplicates(rng, _random_responses(rng)),
        "raw_objects": _random_writes(rng),
        "source_scopes": _with_duplicates(rng, _random_scopes(rng)),
        "task_runs": _random_attempts(rng),
        "people": _random_people(rng),
        "projects": [
            {"project_id": project, "workspace_id": "w1", "budget_hours": budget}
            for project, budget in [
                ("p1", 2),
                ("p2", 0),
                ("p3", None),
                ("", 2**31 - 1),
                ("p9", -1),
            ]
        ],
        "hourly_rates": _random_rates(rng),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _random_span(rng: random.Random, day: date) -> dict | None:
    start = at(
        day, days=rng.choice([0, 0, 0, -1, 1, -2000]), minutes=15 * rng.randrange(96)
    )
    fields = span(
        start, rng.choice([None, 0, -60, 1, 900, 900, 1800, 3600, 86_400, 200_000])
    )
    if rng.random() < 0.2:
        fields[rng.choice(["start_at", "end_at"])] = rng.choice(INVALID_TIMESTAMPS)
    if rng.random() < 0.3:
        fields["duration"] = rng.choice(DURATIONS)
    return fields if rng.random() < 0.97 else None


def _random_content(rng: random.Random, day: date) -> dict:
    return {
        "workspace_id": rng.choice(WORKSPACES),
        "user_id": rng.choice(USERS),
        "project_id": rng.choice(PROJECTS),
        "description": rng.choice(DESCRIPTIONS),
        "billable": rng.choice([True, True, False, None]),
        "tags": rng.choice(TAGS),
        "span": _random_span(rng, day),
    }


def _random_entries(rng: random.Random) -> list[dict]:
    # Sundays, two of them with DST transitions, and a few weekdays.
    days = [
        date(2025, 3, 2) + timedelta(days=n) for n in (-2, 0, 7, 14, 28, 29, 30, 50, 51)
    ]
    rows = []
    for i in range(220):
        content = None
        for day in sorted(rng.sample(days, rng.choice([1, 1, 2, 4]))):
            changes = _random_content(rng, day)
            field = rng.choice(list(changes))
            content = {**content, field: changes[field]} if content else changes
            delay = timedelta(days=rng.choice([1, 1, 4]), minutes=rng.randrange(40))
            fetched_at = at(day, microseconds=day.day) + delay
            rows.append(
                make_entry(f"e{i}" if i else "", day, fetched_at=fetched_at, **content)
            )
    return rows


def _random_body(rng: random.Random, day: date, error_rate: float) -> str:
    def random_record() -> dict:
        drift_fields = {
            "rate": rng.choice([10, 10, 12.25]),
            "locked": rng.choice([True, False]),
            "extras": {},
            "custom_fields": [None, [], [{"label": "a", "text": None}]][day.day % 3],
            "approval": (
                {"stage": rng.choice(["approved", "open"])}
                if day.day % 2 == 0
                else None
            ),
        }
        overrides = rng.choice(EDGE_CASE_FIELDS) if rng.random() < error_rate else {}
        return {
            "entry_id": f"e{rng.randrange(260)}",
            **_random_content(rng, day),
            **drift_fields,
            **overrides,
        }

    def random_line() -> str:
        if rng.random() < error_rate:
            return rng.choice(EDGE_CASE_LINES)
        value = (
            random_record()
            if rng.random() < 0.2
            else [random_record() for _ in range(rng.randrange(4))]
        )
        indent = 2 if rng.random() < error_rate / 4 else None
        return json.dumps(value, indent=indent, ensure_ascii=rng.random() < 0.5)

    line_ending = rng.choice(["\n", "\r", "\r\n"])
    return (
        line_ending.join(random_line() for _ in range(rng.choice([1, 1, 1, 3]))) or " "
    )


def _random_responses(rng: random.Random) -> list[dict]:
    scenarios_by_day = {
        date(2025, 3, 31): ["clean", "empty"],
        date(2025, 4, 1): ["failing"],
        date(2025, 4, 19): ["empty"],
        date(2025, 4, 20): ["clean", "failing"],
        date(2025, 4, 21): ["failing", "dirty", "dirty"],
        date(2025, 4, 23): ["dirty"],
    }
    failures = [
        (None, None),
        (204, ""),
        (429, "Slow down"),
        (200, ""),
        (200, None),
        (500, "[{}]"),
    ]
    rows = []
    for day, scenarios in scenarios_by_day.items():
        for run_no, scenario in enumerate(scenarios, start=1):
            for user in rng.sample(USERS, 10):
                for page in rng.choice([[1], [1], [1, 2], [1, 3], [2], [0, 1]]):
                    status = 200
                    text = _random_body(rng, day, 0.4 if scenario == "dirty" else 0)
                    if scenario == "empty":
                        text = rng.choice(["[]", " ", "[ ]\r\n\t\n[]"])
                    elif scenario == "failing" and rng.random() < 0.5:
                        status, text = rng.choice(failures)
                    fields = {
                        "workspace_id": "w1",
                        "user_id": user,
                        "run_no": run_no,
                        "page": page,
                        "page_size": rng.choice([None, 0, 2, 1000]),
                        "status": status,
                        "received_at": at(
                            day, days=run_no, minutes=rng.randrange(-10, 40)
                        ),
                        "elapsed_ms": rng.choice([None, 5, 700]),
                    }
                    rows.append(make_response(day, text, **fields))
    all_edge_cases = "\n".join([*EDGE_CASE_LINES, json.dumps(EDGE_CASE_FIELDS)])
    return [*rows, make_response(date(2025, 4, 23), all_edge_cases, user_id="odd")]


def _random_writes(rng: random.Random) -> list[dict]:
    error_rate_by_day = {12: 0, 13: 0, 14: 0.05, 17: 0.4, 20: 0.4, 21: 0, 22: 0.5}
    objects = [
        ("2025-04-15", "[]", "u1"),
        ("2025-04-16", "{}", "u1"),
        ("2025-04-18", "{", "u1"),
    ]
    objects += [
        (bad_date, "[{}]", "u2")
        for bad_date in ("2025-02-30", "2025-4-22", "x2025-04-22")
    ]
    objects += [
        ("2025-04-17", text, f"line{n}") for n, text in enumerate(EDGE_CASE_LINES)
    ]
    objects += [
        ("2025-04-22", json.dumps(record), f"field{n}")
        for n, record in enumerate(EDGE_CASE_FIELDS)
    ]
    for day_of_month, error_rate in error_rate_by_day.items():
        day = date(2025, 4, day_of_month)
        objects += [
            (day, _random_body(rng, day, error_rate), user)
            for user in rng.choices(USERS, k=15)
        ]
    objects += rng.choices(objects, k=10)
    put_ids = rng.sample(range(-5, 10**6), len(objects))
    rows = [
        write(put_id, *fields) for put_id, fields in zip(put_ids, objects, strict=True)
    ]
    edge_case_keys = ["_SUCCESS", "w/u2/2025-04-22.json.tmp", "w/", "/2025-04-22.json"]
    for put_id, key in enumerate(edge_case_keys):
        rows.append({**write(10**6 + put_id, "", "{}"), "object_key": key})
    return [
        {**row, "written_at": at(date(2025, 4, 23), hours=rng.randrange(99))}
        for row in rows
    ]


def _random_scopes(rng: random.Random) -> list[dict]:
    def random_day() -> date:
        return date(2025, 3, 25) + timedelta(days=rng.randrange(40))

    return [
        scope(
            rng.choice(USERS),
            random_day(),
            rng.choice([None, random_day()]),
            workspace_id=rng.choice(WORKSPACES),
            page_size=rng.choice([None, -1, 0, 1, 2, 1000]),
        )
        for _ in range(25)
    ]


def _random_attempts(rng: random.Random) -> list[dict]:
    outcomes = ["success"] * 5 + ["failed", "running", "Success", None]
    return [
        {
            "attempt_id": attempt_id,
            "load_day": date(2025, 4, rng.randrange(12, 23)),
            "task": rng.choice(
                ["extract", "extract", "extract", "convert", "publish", "Publish"]
            ),
            "outcome": rng.choice(outcomes),
        }
        for attempt_id in rng.sample(range(1000), 50)
    ]


def _random_people(rng: random.Random) -> list[dict]:
    zones = [
        "America/Havana",
        "Europe/Berlin",
        "Asia/Kathmandu",
        "Pacific/Kiritimati",
        "Etc/GMT+5",
    ]
    zones += [
        "europe/berlin",
        "EST",
        "+05:00",
        "Nowhere/Office",
        "SystemV/EST5",
        "",
        None,
    ]
    return [
        {
            "user_id": user,
            "full_name": rng.choice([None, "", " Made Up "]),
            "workspace_id": "w1",
            "manager_id": rng.choice([*USERS, None, "nobody"]),
            "time_zone": zone,
            "weekly_hours": rng.choice([40, 40, 2**31 - 1, 0, -5, None]),
            "erase_requested": user == "u2" or rng.choice([True, False, False, None]),
        }
        for user, zone in zip([*USERS[:-1], "idle"], zones, strict=True)
    ]


def _random_rates(rng: random.Random) -> list[dict]:
    return [
        {
            "rate_id": rate_id,
            "user_id": rng.choice(USERS[:8]),
            "valid_from": at(
                date(2025, 3, 2),
                days=rng.choice([0, 7, 28, 99]),
                hours=rng.choice([0, 12]),
            ),
            "cents_per_hour": rng.choice([None, 0, 2, -2, 6_250, 2**31 - 1]),
            "currency": rng.choice(["EUR", "EUR", "eur", "", None]),
        }
        for rate_id in rng.sample(range(1000), 50)
    ]
