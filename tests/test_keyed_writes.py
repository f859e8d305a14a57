"""Tests that upserts keep the latest row per key and minimize shuffles of full rows."""

import re

import pytest

from daybook.sources import keyed_writes
from daybook.sources.datasets import create_small_df
from daybook.sources.keyed_writes import plan_upsert, upsert
from daybook.sources.scratch import application_folder
from daybook.sources.zones import Zone
from tests.builders import DAY_1, DAY_2, DAY_3, values

NOTES_SCHEMA = "name string, version int, note string, load_day date"

EXISTING_ROWS = [
    ("stays", 1, "stored", DAY_1),
    ("edited", 1, "stored", DAY_1),
    ("moves", 1, "stored", DAY_1),
    ("late", 5, "stored", DAY_3),
    (None, 1, "stored", DAY_1),
]
CHANGED_ROWS = [
    *[("edited", version, "changed", DAY_1) for version in (2, 3, 3, None)],
    ("moves", 2, "changed", DAY_1),
    ("moves", 3, "changed", DAY_2),
    ("late", 4, "changed", DAY_2),
    ("new", None, "changed", DAY_2),
    (None, 2, "changed", DAY_2),
    (None, 3, "changed", DAY_1),
]


def make_populated_zone(spark, path):
    zone = Zone(spark, str(path), NOTES_SCHEMA)
    upsert(
        zone, create_small_df(spark, EXISTING_ROWS, NOTES_SCHEMA), ["name"], "version"
    )
    return zone


@pytest.mark.parametrize("part_rows", [2, 1_000])
def test_upsert_keeps_latest_row_per_key_in_its_partition(
    spark, tmp_path, monkeypatch, part_rows
):
    monkeypatch.setattr(keyed_writes, "_PART_ROWS", part_rows, raising=False)
    zone = make_populated_zone(spark, tmp_path)
    assert upsert(
        zone, create_small_df(spark, CHANGED_ROWS, NOTES_SCHEMA), ["name"], "version"
    ) == [DAY_1, DAY_2]
    assert values(zone.read(), *zone.columns) == [
        (None, 1, "stored", DAY_1),
        (None, 3, "changed", DAY_1),
        ("edited", 3, "changed", DAY_1),
        ("late", 5, "stored", DAY_3),
        ("moves", 3, "changed", DAY_2),
        ("new", None, "changed", DAY_2),
        ("stays", 1, "stored", DAY_1),
    ]


def test_full_rows_are_shuffled_once_when_broadcast_is_disabled(
    spark, tmp_path, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    zone = make_populated_zone(session, tmp_path)
    changes = create_small_df(session, CHANGED_ROWS, NOTES_SCHEMA)
    plan_upsert(zone, changes, ["name"], "version").rows.explain("formatted")
    assert len(re.findall(r"\) Exchange\nInput .*note#", capsys.readouterr().out)) == 1


def test_write_plan_does_not_recompute_key_comparison(spark, tmp_path, capsys):
    zone = make_populated_zone(spark, tmp_path)
    changes = create_small_df(spark, CHANGED_ROWS, NOTES_SCHEMA)
    plan_upsert(zone, changes, ["name"], "version").rows.explain()
    assert re.findall("Exchange|Aggregate", capsys.readouterr().out) == ["Exchange"]


def test_empty_or_stale_changes_rewrite_no_partitions_and_leave_no_scratch_table(
    spark, tmp_path
):
    zone = make_populated_zone(spark, tmp_path)
    scratch_before = set(application_folder(spark).names())
    for changes in ([], [("late", 4, "changed", DAY_2)]):
        assert (
            upsert(
                zone, create_small_df(spark, changes, NOTES_SCHEMA), ["name"], "version"
            )
            == []
        )
    assert values(zone.read(), "note") == ["stored"] * len(EXISTING_ROWS)
    assert set(application_folder(spark).names()) == scratch_before
