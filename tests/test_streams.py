"""Test that streaming jobs are independent of arrival order and recover from failures."""

import re
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from daybook.functions.responses import body_bytes
from daybook.plain_sql import load_sql_queries
from daybook.plans.extract import extract
from daybook.schemas import (
    LOADED_ENTRIES_SCHEMA,
    OBJECT_WRITES_SCHEMA,
    RESPONSES_SCHEMA,
)
from daybook.sources.zones import Zone
from daybook.streaming.arrivals import Inbox, process_with_known_days
from daybook.streaming.entries import CurrentEntries, DailyTotals, TimerStops
from daybook.streaming.loads import convert_new_days, load_new_writes
from daybook.streaming.responses import FetchMonitor, ResponseRouter
from tests.awkward_data import generate_edge_case_tables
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
    span,
    values,
    write,
)
from tests.comparison import assert_matches_sql

SCHEMAS = {"time_entries": LOADED_ENTRIES_SCHEMA, "api_responses": RESPONSES_SCHEMA}


def current_fields(entries):
    fields = [
        "user_id",
        "project_id",
        "description",
        "billable",
        "span.start_at",
        "span.end_at",
    ]
    return entries.select("entry_id", *fields, "load_day", "fetched_at")


def totals_by_verdict(responses):
    grouped = responses.groupBy("load_day", "run_no", "verdict")
    return grouped.agg(
        F.count("*").alias("n_responses"), F.sum(body_bytes()).alias("n_bytes")
    )


def crash_after(monkeypatch, method: str) -> None:
    """Patch a ``Zone`` method to raise after writing, simulating an application crash."""
    original = getattr(Zone, method)

    def write_then_crash(*args):
        original(*args)
        raise RuntimeError("made to crash")

    monkeypatch.setattr(Zone, method, write_then_crash)


@pytest.mark.parametrize(
    ("job", "data_set", "statement", "summarize"),
    [
        (CurrentEntries, "time_entries", "stream_current_entries", current_fields),
        (DailyTotals, "time_entries", "stream_daily_totals", None),
        (TimerStops, "time_entries", "stream_timer_stops", None),
        (ResponseRouter, "api_responses", "stream_route_responses", totals_by_verdict),
        (FetchMonitor, "api_responses", "stream_fetch_error_windows", None),
    ],
)
def test_stream_matches_sql_after_out_of_order_batches_and_crash(
    spark, awkward_dir, tmp_path, monkeypatch, job, data_set, statement, summarize
):
    shuffled_rows = generate_edge_case_tables()[data_set]
    inbox = Inbox(spark, f"{tmp_path}/inbox", SCHEMAS[data_set])
    inbox.deliver(make_df(spark, data_set, shuffled_rows[::2]))
    job(spark, str(tmp_path)).consume(inbox.stream())

    inbox.deliver(make_df(spark, data_set, shuffled_rows[1::2]))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_after(patch, "write_days")
        crash_after(patch, "append")
        job(spark, str(tmp_path)).consume(inbox.stream())
    restarted_job = job(spark, str(tmp_path))
    restarted_job.consume(inbox.stream())

    result_df = summarize(restarted_job.read()) if summarize else restarted_job.read()
    assert_matches_sql(result_df, load_sql_queries()[statement], awkward_dir)


def test_entry_changing_partition_leaves_no_stale_rows_after_crash(
    spark, tmp_path, monkeypatch
):
    entries = CurrentEntries(spark, f"{tmp_path}/e")
    totals = DailyTotals(spark, f"{tmp_path}/t")
    for job in (entries, totals):
        job.apply_batch(make_df(spark, "time_entries", [make_entry("a", DAY_1)]))
        moved_df = make_df(spark, "time_entries", [make_entry("a", DAY_2)])
        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            crash_after(patch, "write_days")
            job.apply_batch(moved_df)
        job.apply_batch(moved_df)
    assert (
        values(entries.read(), "load_day")
        == values(totals.read(), "work_day")
        == [DAY_2]
    )


def test_batch_scan_skips_known_days_metadata(spark, tmp_path):
    def count_scanned_rows(batch_df, known_days):
        n_rows = len(batch_df.collect())
        scan = batch_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        batch_stats.append(
            (n_rows, scan.metrics().apply("numOutputRows").value(), known_days)
        )

    inbox = Inbox(spark, f"{tmp_path}/inbox", LOADED_ENTRIES_SCHEMA)
    batch_stats = []
    inbox.deliver(
        make_df(
            spark,
            "time_entries",
            [make_entry("a"), make_entry("a", DAY_2), make_entry("b")],
        )
    )
    process_with_known_days(
        inbox.stream(), "entry_id", f"{tmp_path}/state", count_scanned_rows
    )
    assert batch_stats == [(3, 3, [DAY_1, DAY_2])]


def consume_edge_case_batches(spark, folder, job_class):
    """Run a job on duplicates, an empty batch, and rows with a null ID, day, timestamp or span."""
    first_batch = [
        make_entry(None),
        make_entry("twice"),
        make_entry("twice"),
        make_entry("timeless"),
        make_entry("dayless"),
    ]
    last_batch = [
        *[make_entry(None, DAY_2), make_entry("twice", DAY_2)] * 2,
        make_entry("timeless", DAY_2, fetched_at=None),
        make_entry("dayless", DAY_2, load_day=None),
        make_entry("", DAY_3, span=None),
    ]
    inbox = Inbox(spark, f"{folder}/inbox", LOADED_ENTRIES_SCHEMA)
    for batch in (first_batch, [], last_batch):
        inbox.deliver(make_df(spark, "time_entries", batch))
        job_class(spark, str(folder)).consume(inbox.stream())
    return job_class(spark, str(folder)).read()


def test_current_entries_handles_duplicates_and_nulls(spark, tmp_path):
    entries_df = consume_edge_case_batches(spark, tmp_path, CurrentEntries)
    assert values(entries_df, "entry_id", "load_day") == [
        (None, DAY_1),
        (None, DAY_2),
        ("", DAY_3),
        ("timeless", DAY_1),
        ("twice", DAY_2),
    ]


def test_daily_totals_handles_duplicates_and_nulls(spark, tmp_path):
    totals_df = consume_edge_case_batches(spark, tmp_path, DailyTotals)
    assert values(totals_df, *totals_df.columns) == [
        ("w", day, 2, 7200, 0) for day in (DAY_1, DAY_2)
    ]


def test_totals_are_aggregated_without_recomputing_upsert(
    spark, tmp_path, monkeypatch, capsys
):
    job = DailyTotals(spark, str(tmp_path))
    write_days = job.totals.write_days

    def explain_and_write(totals_df):
        totals_df.explain()
        write_days(totals_df)

    monkeypatch.setattr(job.totals, "write_days", explain_and_write)
    for day in (DAY_1, DAY_2):
        job.apply_batch(make_df(spark, "time_entries", [make_entry("a", day)]))
        assert re.findall("FileScan|Window", capsys.readouterr().out) == ["FileScan"]


@pytest.mark.parametrize("unwritten", ["contributions", "totals"])
def test_totals_recover_when_either_write_fails(
    spark, tmp_path, monkeypatch, unwritten
):
    def crash(*_):
        raise RuntimeError("made to crash")

    inbox = Inbox(spark, f"{tmp_path}/inbox", LOADED_ENTRIES_SCHEMA)
    job = DailyTotals(spark, str(tmp_path))
    inbox.deliver(
        make_df(
            spark,
            "time_entries",
            [make_entry("stays"), make_entry("a"), make_entry("b", DAY_2)],
        )
    )
    job.consume(inbox.stream())

    inbox.deliver(
        make_df(spark, "time_entries", [make_entry("a", DAY_3), make_entry("b", DAY_3)])
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(getattr(job, unwritten), "write_days", crash)
        job.consume(inbox.stream())
    job.consume(inbox.stream())
    assert values(job.read(), "work_day", "n_entries") == [(DAY_1, 1), (DAY_3, 2)]


def corrupt_day_partition(location: str, day) -> None:
    """Overwrite a day partition's files with invalid bytes so that any job reading them fails."""
    files = list(Path(urlsplit(location).path).rglob(f"load_day={day}/part-*"))
    assert files
    for file in files:
        file.write_bytes(b"spoiled")


@pytest.mark.parametrize("job", [CurrentEntries, DailyTotals, TimerStops])
def test_small_batch_does_not_read_or_rewrite_unrelated_partitions(
    spark, tmp_path, job
):
    def run(*entries):
        inbox.deliver(make_df(spark, "time_entries", list(entries)))
        job(spark, str(tmp_path)).consume(inbox.stream())
        return [sorted(tmp_path.glob(f"*/load_day={day}/*")) for day in (DAY_1, DAY_2)]

    inbox = Inbox(spark, f"{tmp_path}/inbox", LOADED_ENTRIES_SCHEMA)
    running_span = span(at(DAY_1), None)
    files_before = run(
        make_entry("a"),
        make_entry("b", span=running_span),
        make_entry("moves", DAY_2, span=running_span),
    )
    corrupt_day_partition(str(tmp_path), DAY_1)
    files_after = run(make_entry("moves", DAY_3))
    assert files_after[0] == files_before[0] and files_after[1] != files_before[1]


def test_new_object_does_not_touch_other_partitions(spark, lake, tmp_path):
    inbox = Inbox(spark, f"{tmp_path}/inbox", OBJECT_WRITES_SCHEMA)
    initial_writes = [write(1, DAY_1, body("a")), write(2, DAY_2, body("b"))]
    for writes in (initial_writes, [write(3, DAY_2, body("c"), "other")]):
        inbox.deliver(make_df(spark, "raw_objects", writes))
        load_new_writes(
            inbox.stream(), lake.raw, lake.columnar, f"{tmp_path}/checkpoint"
        )
        for zone in (lake.raw, lake.columnar):
            corrupt_day_partition(zone.folder.uri, DAY_1)
    assert values(lake.columnar.read([DAY_2]), "entry_id") == ["b", "c"]


def test_object_written_only_to_raw_zone_is_converted_after_restart(
    spark, lake, tmp_path, monkeypatch
):
    inbox = Inbox(spark, f"{tmp_path}/inbox", OBJECT_WRITES_SCHEMA)
    inbox.deliver(make_df(spark, "raw_objects", [write(1, DAY_1, body("a"))]))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(Zone, "replace_days")
        load_new_writes(
            inbox.stream(), lake.raw, lake.columnar, f"{tmp_path}/checkpoint"
        )
    assert (lake.raw.days(), lake.columnar.days()) == ([DAY_1], [])
    load_new_writes(inbox.stream(), lake.raw, lake.columnar, f"{tmp_path}/checkpoint")
    assert (
        values(lake.columnar.read(), "entry_id") == ["a"]
        and lake.raw.read().count() == 1
    )


@pytest.mark.parametrize("cut", [1, 2])
def test_values_are_independent_of_batch_boundaries(spark, lake, tmp_path, cut):
    inbox = Inbox(spark, f"{tmp_path}/inbox", OBJECT_WRITES_SCHEMA)
    writes = [write(1, DAY_1, '{"description":{"b":1,"a":null}}')]
    writes += [write(2, DAY_2, '{"description":"plain"}')]
    for batch in filter(None, [writes[:cut], writes[cut:]]):
        inbox.deliver(make_df(spark, "raw_objects", batch))
        load_new_writes(
            inbox.stream(), lake.raw, lake.columnar, f"{tmp_path}/checkpoint"
        )
    assert values(lake.columnar.read(), "description") == ["plain", '{"b":1,"a":null}']


def test_only_changed_partitions_are_rewritten(spark, lake, tmp_path):
    inbox = Inbox(spark, f"{tmp_path}/inbox", OBJECT_WRITES_SCHEMA)

    def run(*writes):
        if writes:
            inbox.deliver(make_df(spark, "raw_objects", list(writes)))
        load_new_writes(
            inbox.stream(), lake.raw, lake.columnar, f"{tmp_path}/checkpoint"
        )
        return files_by_day(lake.columnar.folder)

    initial_files = run(write(5, DAY_1, body("a")), write(6, DAY_2, body("b")))
    assert run() == initial_files
    assert run(write(1, DAY_1, body("outdated"))) == initial_files
    assert run(write(7, DAY_2, "[]"))[str(DAY_1)] == initial_files[str(DAY_1)]
    assert values(lake.columnar.read(), "entry_id") == ["a"]


def test_reloaded_day_is_reconverted_without_duplicates(spark, lake, tmp_path):
    def run(*responses):
        extract(make_df(spark, "api_responses", list(responses)), lake.raw)
        convert_new_days(lake.raw, lake.columnar, str(tmp_path))
        return files_by_day(lake.columnar.folder)

    assert run() == {}
    initial_files = run(
        make_response(DAY_1, body("a")), make_response(DAY_2, body("b"))
    )
    assert run() == initial_files
    assert (
        run(make_response(DAY_2, body("b", "c"), run_no=2))[str(DAY_1)]
        == initial_files[str(DAY_1)]
    )
    assert values(lake.columnar.read(), "entry_id") == ["a", "b", "c"]
