"""Test that queries return the same rows when hot keys trigger their skew-handling plan."""

import random

import pytest

from daybook.operators.as_of import SHORT_HISTORY_MAX_ROWS
from daybook.operators.running import HOT_KEY_ROWS, find_hot_keys
from daybook.plain_sql import load_sql_queries
from daybook.registry import discover_queries
from daybook.sources.datasets import read_dataset
from tests.awkward_data import generate_edge_case_tables, write_datasets
from tests.builders import DAY_1, at, make_entry, span, write
from tests.comparison import assert_matches_sql


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    rng = random.Random(0)
    tables = generate_edge_case_tables()
    for n in range(2 * HOT_KEY_ROWS):
        hot_entry = make_entry(
            "hot", fetched_at=at(DAY_1, seconds=n), description=rng.choice("aab")
        )
        tables["time_entries"] += [hot_entry] * rng.choice([1, 1, 2])
        busy_span = span(
            at(DAY_1, minutes=rng.randrange(20_000)), rng.choice([1, 60, 120, 100_000])
        )
        tables["time_entries"].append(
            make_entry(f"busy{n}", user_id="busy", span=busy_span)
        )
        tables["raw_objects"].append(
            write(2_000_000 + 3 * n, DAY_1, rng.choice("aab"), "hot")
        )
    for n in range(3 * SHORT_HISTORY_MAX_ROWS):
        billed_span = span(at(DAY_1, hours=rng.randrange(-500, 500)))
        tables["time_entries"].append(
            make_entry(f"billed{n}", billable=True, span=billed_span)
        )
        rate = {
            "cents_per_hour": rng.choice([None, n]),
            "currency": "EUR",
            "user_id": "u",
        }
        valid_from = at(DAY_1, hours=rng.randrange(-400, 400))
        tables["hourly_rates"].append(
            {"rate_id": 1000 + n, "valid_from": valid_from, **rate}
        )
    return write_datasets(tmp_path_factory.mktemp("skewed"), tables)


@pytest.mark.parametrize(
    ("name", "data_set", "key", "hot_rows"),
    [
        ("entry_history", "time_entries", "entry_id", HOT_KEY_ROWS),
        ("overlapping_entries", "time_entries", "user_id", HOT_KEY_ROWS),
        ("raw_zone_manifest", "raw_objects", "object_key", HOT_KEY_ROWS),
        ("billable_amounts", "hourly_rates", "user_id", SHORT_HISTORY_MAX_ROWS),
    ],
)
def test_hot_key_plan_matches_sql(spark, skewed_dir, name, data_set, key, hot_rows):
    assert (
        find_hot_keys(read_dataset(spark, skewed_dir, data_set), key, hot_rows)
        is not None
    )
    assert_matches_sql(
        discover_queries()[name](spark, skewed_dir),
        load_sql_queries()[name],
        skewed_dir,
    )
