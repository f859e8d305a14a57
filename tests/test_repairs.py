"""Test merging, quarantine, record recovery and user erasure. The corrupt bodies are synthetic."""

import json
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq

from daybook.audits.repairs import find_scope_days_to_refetch
from daybook.plans.convert import convert
from daybook.plans.daily import run_daily_load
from daybook.plans.erase import erase_users
from daybook.plans.merge import merge_fetches
from daybook.plans.publish import publish_all_days
from daybook.plans.quarantine import load_or_quarantine
from daybook.plans.recover import JsonLinesZone, recover_records
from daybook.sources import raw_objects
from daybook.sources.keyed_table import KeyedTable
from daybook.sources.zones import ColumnarZone
from daybook.staging.upsert import select_stored_content, upsert_responses
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    at,
    body,
    make_entry,
    files_by_day,
    make_df,
    make_response,
    scope,
    span,
    values,
    write,
)


def make_raw_objects_df(spark, *writes):
    return raw_objects.from_writes(make_df(spark, "raw_objects", list(writes)))


def test_invalid_fetch_blocks_only_its_own_scope(spark, lake):
    existing = [
        make_entry(user, DAY_1, user_id=user) for user in ("edits", "deletes", "fails")
    ]
    lake.columnar.write_days(
        make_df(spark, "time_entries", [*existing, make_entry("other", DAY_2)])
    )
    files_before = files_by_day(lake.columnar.folder)
    responses = [
        make_response(DAY_1, body("edited"), user_id="edits"),
        make_response(DAY_1, "[]", user_id="deletes"),
        make_response(DAY_1, body("lost"), user_id="fails"),
        make_response(DAY_1, "[{", user_id="fails", page=2),
        make_response(DAY_2, "{}"),
    ]
    for _ in range(2):
        report = merge_fetches(lake, make_df(spark, "api_responses", responses))
        assert report == ([DAY_1], [DAY_1, DAY_2])
        convert(lake.raw, lake.columnar)
        assert values(lake.columnar.read(), "entry_id") == ["edited", "fails", "other"]
        assert values(lake.quarantine.read(), "body") == ["[{", body("lost"), "{}"]
    assert files_by_day(lake.columnar.folder)[str(DAY_2)] == files_before[str(DAY_2)]


def test_reconverting_a_day_preserves_merged_records(spark, lake):
    initial = [
        make_response(DAY_1, body("old")),
        make_response(DAY_1, body("other"), user_id="other"),
    ]
    run_daily_load(lake, make_df(spark, "api_responses", initial))
    refetched = [
        make_response(DAY_1, "", run_no=2),
        make_response(DAY_1, body("new"), run_no=3),
    ]
    assert merge_fetches(lake, make_df(spark, "api_responses", refetched)) == (
        [DAY_1],
        [],
    )
    convert(lake.raw, lake.columnar)
    assert values(lake.columnar.read(), "entry_id") == ["new", "other"]


def test_upsert_writes_only_changed_rows_until_compaction(spark, lake):
    def upsert(*entry_ids):
        responses_df = make_df(
            spark, "api_responses", [make_response(DAY_2, body(*entry_ids))]
        )
        return values(upsert_responses(table, responses_df), "entry_id", "action")

    table = KeyedTable(lake.warehouse, "staging.entries", "entry_id", compact_share=1)
    initial_df = make_df(
        spark, "time_entries", [make_entry("old", DAY_1), make_entry("new", DAY_3)]
    )
    table.create(
        select_stored_content(initial_df, "fetched_at").withColumnRenamed(
            "fetched_at", "seen_at"
        )
    )
    assert upsert("old", "new", "unseen") == [
        ("old", "updated"),
        ("unseen", "inserted"),
    ]
    assert upsert("old", "new", "unseen") == []
    assert (len(table.base.publishes()), len(table.recent.publishes())) == (1, 2)
    assert values(spark.table(table.name), "entry_id") == ["new", "old", "unseen"]
    upsert("third")
    assert table.base.read().count() == table.read().count() == 4


def test_detects_every_refetch_reason(spark):
    running_span = span(at(DAY_1), seconds=None)
    users = [
        "corrupt",
        "failed",
        "fine",
        "gap",
        "open_timer",
        "stopped",
        "truncated",
        "unasked",
    ]
    responses = [
        make_response(DAY_1, "[{", user_id="corrupt"),
        make_response(DAY_1, "", user_id="failed", status=500),
        make_response(DAY_1, "[]", user_id="fine"),
        make_response(DAY_1, "[]", user_id="gap", page=2),
        make_response(
            DAY_1, body("open_timer", span=span(at(DAY_1))), user_id="open_timer"
        ),
        make_response(DAY_1, body("a"), user_id="truncated", page_size=1),
        make_response(DAY_1, body("stopped", span=span(at(DAY_1))), user_id="stopped")
        | {"received_at": at(DAY_3)},
    ]
    timers = [
        make_entry(user, user_id=user, span=running_span)
        for user in ("open_timer", "stopped")
    ]
    refetch_df = find_scope_days_to_refetch(
        make_df(spark, "source_scopes", [scope(user) for user in users]),
        make_df(spark, "api_responses", responses),
        make_df(spark, "time_entries", timers),
    )
    expected = [(user, [user]) for user in users if user not in ("fine", "stopped")]
    assert values(refetch_df, "user_id", "reasons") == expected


def test_corrected_record_is_removed_from_quarantine(spark, lake, tmp_path):
    quarantine = ColumnarZone(spark, str(tmp_path))
    valid = {
        "entry_id": "a",
        "billable": True,
        "tags": ["t", None],
        "span": span(at(DAY_1)),
    }
    invalid = {**valid, "entry_id": "b", "billable": "yes"}
    mixed_body = json.dumps([valid, invalid])
    load_or_quarantine(
        make_raw_objects_df(spark, write(1, DAY_1, mixed_body)),
        lake.columnar,
        quarantine,
    )
    accepted_df = lake.columnar.read()
    assert values(accepted_df, "entry_id", "billable", "tags") == [
        ("a", True, ["t", None])
    ]
    ((verdict, text),) = values(quarantine.read(), "verdict", "text")
    assert (verdict, json.loads(text)) == ("wrong_type", invalid)

    corrected_body = json.dumps([valid, {**invalid, "billable": False}])
    load_or_quarantine(
        make_raw_objects_df(spark, write(2, DAY_1, corrected_body)),
        lake.columnar,
        quarantine,
    )
    assert values(lake.columnar.read(), "entry_id") == ["a", "b"]
    assert quarantine.read().isEmpty()


def test_recovered_records_are_written_as_json_lines(spark, tmp_path):
    records = [
        {"entry_id": "a", "description": "two\nlines"},
        {"entry_id": "b", "tags": [None]},
    ]
    pretty_printed = write(1, DAY_1, json.dumps(records, indent=2))
    partly_corrupt = write(2, DAY_2, '{"entry_id":"c"}\n{"entry_id":\n')
    zone = JsonLinesZone(spark, str(tmp_path))
    recover_records(make_raw_objects_df(spark, pretty_printed, partly_corrupt), zone)
    lines = [
        (day, json.loads(line))
        for day, line in values(zone.read(), "load_day", "value")
    ]
    assert lines == [
        (DAY_1, records[0]),
        (DAY_1, records[1]),
        (DAY_2, {"entry_id": "c"}),
    ]


def test_erasure_removes_user_from_all_files(spark, lake):
    responses = [
        make_response(DAY_1, body("a", user_id="leaver"), user_id="leaver"),
        make_response(
            DAY_2, '[{"description":"written by the leaver', user_id="leaver"
        ),
        make_response(DAY_2, body("b", user_id="u")),
        make_response(DAY_3, body("c", user_id="u")),
    ]
    run_daily_load(lake, make_df(spark, "api_responses", responses))
    merge_fetches(lake, make_df(spark, "api_responses", responses))
    publish_all_days(lake.columnar, lake.bronze)
    files_before = files_by_day(lake.columnar.folder)

    erase_users(lake, spark.sql("SELECT 'leaver' AS user_id"))
    root = Path(urlsplit(lake.raw.folder.uri).path).parent
    contents = [path.read_text() for path in root.rglob("*.json")]
    contents += [
        str(pq.ParquetFile(path).read().to_pylist()) for path in root.rglob("*.parquet")
    ]
    assert "leaver" not in "".join(contents)
    assert values(lake.bronze.read(), "entry_id") == ["b", "c"]
    assert files_by_day(lake.columnar.folder)[str(DAY_3)] == files_before[str(DAY_3)]


def test_erasure_covers_unpartitioned_table_versions(spark, lake):
    df = make_df(
        spark, "time_entries", [make_entry("a", user_id="leaver"), make_entry("b")]
    )
    lake.bronze.replace(df.drop("load_day"))
    lake.bronze.replace(df)
    erase_users(lake, spark.sql("SELECT 'leaver' AS user_id"))
    assert values(lake.bronze.read(), "entry_id") == ["b"]
    files = Path(urlsplit(lake.bronze.folder.uri).path).rglob("*.parquet")
    assert "leaver" not in "".join(
        str(pq.ParquetFile(path).read().to_pylist()) for path in files
    )
