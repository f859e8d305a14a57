"""Tests for loading API responses into the bronze table: failures, reruns, backfills, restarts."""

import logging
from datetime import UTC, datetime

import pytest

from daybook.audits.stores import reconcile
from daybook.operators.filters import filter_by_days
from daybook.plans import catch_up, daily
from daybook.plans.catch_up import backfill, resume
from daybook.plans.convert import convert
from daybook.plans.daily import run_daily_load
from daybook.plans.extract import ResponseError, extract, validate_responses
from daybook.sources.run_log import TASKS, Attempt
from daybook.sources.tables import PublishError
from daybook.staging.entries import from_bronze, timed_entries
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    at,
    body,
    files_by_day,
    make_df,
    make_response,
    span,
    values,
)


def responses(spark, *rows):
    return make_df(spark, "api_responses", list(rows))


class StubSource:
    """Returns fixed responses and records which days were requested."""

    def __init__(self, spark, *rows):
        self.responses = responses(spark, *rows)
        self.asked = []

    def __call__(self, days):
        self.asked.append(days)
        return filter_by_days(self.responses, days)


def fail_to_publish(*_):
    raise PublishError("made to fail")


@pytest.mark.parametrize(
    ("status", "text", "message"),
    [
        (500, "Broken", "Broken"),
        (200, "", "No data found"),
        (200, None, "No data found"),
    ],
)
def test_strict_mode_raises_before_writing(spark, lake, status, text, message):
    responses_df = responses(
        spark,
        make_response(DAY_1, body("a")),
        make_response(DAY_2, text, status=status),
    )
    with pytest.raises(ResponseError, match=f"^{message}$"):
        validate_responses(responses_df, strict=True)
    with pytest.raises(ResponseError, match=message):
        extract(responses_df, lake.raw, strict=True)
    assert lake.raw.days() == []


def test_failed_run_is_logged_and_writes_nothing(spark, lake, caplog):
    extract(responses(spark, make_response(DAY_1, body("a"))), lake.raw)
    files_before = files_by_day(lake.raw.folder)
    good = make_response(DAY_1, body("b"), run_no=2)
    bad = make_response(DAY_1, "Slow down", run_no=2)
    with caplog.at_level(logging.WARNING):
        (run,) = extract(
            responses(spark, good, bad | {"user_id": "v", "status": 429}), lake.raw
        )
    assert (run.passed, run.status, run.message) == (False, 429, "Slow down")
    assert "Slow down" in caplog.text
    assert files_by_day(lake.raw.folder) == files_before


def test_rerun_fully_overwrites_only_its_partition(spark, lake):
    initial = [
        make_response(DAY_1, "1"),
        make_response(DAY_1, "2", user_id="v"),
        make_response(DAY_2, "3"),
    ]
    extract(responses(spark, *initial), lake.raw)
    reruns = responses(
        spark, make_response(DAY_1, "4", run_no=2), make_response(DAY_2, "5", run_no=2)
    )
    extract(reruns, lake.raw, [DAY_1])
    assert values(lake.raw.read(), "load_day", "body") == [(DAY_1, "4"), (DAY_2, "3")]


def test_empty_rerun_overwrites_raw_zone_but_keeps_bronze_rows(spark, lake):
    responses_df = responses(
        spark,
        make_response(DAY_1, body("a", "a")),
        make_response(DAY_1, "[]", run_no=2),
    )
    for _ in range(2):
        run_daily_load(lake, responses_df)
        assert values(lake.raw.read(), "body") == ["[]"]
        assert values(lake.bronze.read(), "entry_id") == ["a", "a"]


def test_incremental_load_adds_partition_to_published_table(spark, lake):
    for day, entry_id in [(DAY_1, "a"), (DAY_2, "b")]:
        run_daily_load(
            lake, responses(spark, make_response(day, body(entry_id))), incremental=True
        )
    assert values(lake.bronze.read(), "entry_id") == ["a", "b"]
    assert len(lake.bronze.publishes()) == 1


def test_second_backfill_fetches_only_failed_days(spark, lake):
    rows = [
        make_response(DAY_1, "[]"),
        make_response(DAY_2, "", status=503),
        make_response(DAY_3, body("c")),
    ]
    source = StubSource(spark, *rows)
    first, second = [backfill(lake, source, DAY_1, DAY_3) for _ in range(2)]
    assert list(first.actions.values()) == ["empty", "failed", "loaded"]
    assert list(second.actions.values()) == ["skipped", "failed", "skipped"]
    assert source.asked == [[DAY_1, DAY_2, DAY_3], [DAY_2]]
    assert values(lake.bronze.read(), "entry_id") == ["c"]


def test_backfill_rejects_reversed_date_range(spark, lake):
    with pytest.raises(ValueError):
        backfill(lake, StubSource(spark), DAY_2, DAY_1)


def test_day_is_incomplete_until_publish_succeeds(spark, lake, monkeypatch):
    monkeypatch.setattr(daily, "publish_all_days", fail_to_publish)
    with pytest.raises(PublishError):
        backfill(lake, StubSource(spark, make_response(DAY_1, body("a"))), DAY_1, DAY_1)
    assert lake.log.finished_tasks() == {DAY_1: {"extract", "convert"}}
    assert resume(lake) == {DAY_1: "publish"}
    assert values(lake.bronze.read(), "entry_id") == ["a"]


def test_resume_skips_completed_tasks(spark, lake, monkeypatch):
    extract(
        responses(
            spark, make_response(DAY_1, body("a")), make_response(DAY_2, body("b"))
        ),
        lake.raw,
    )
    successful_attempts = [Attempt(DAY_1, task, "success") for task in TASKS]
    failed_attempts = [
        Attempt(DAY_1, "convert", "failed"),
        Attempt(DAY_2, "extract", "failed"),
    ]
    lake.log.record(successful_attempts + failed_attempts, datetime.now(UTC))

    with monkeypatch.context() as patch, pytest.raises(PublishError):
        patch.setattr(catch_up, "publish_all_days", fail_to_publish)
        resume(lake)
    converted_files = files_by_day(lake.columnar.folder)
    assert resume(lake) == {DAY_1: "publish", DAY_2: "extract"}
    assert resume(lake) == {DAY_1: "done", DAY_2: "extract"}
    assert files_by_day(lake.columnar.folder) == converted_files
    assert len(lake.bronze.publishes()) == 1
    assert values(lake.bronze.read(), "entry_id") == ["a"]


def test_reconcile_reports_pipeline_state_per_day(spark, lake):
    run_daily_load(lake, responses(spark, make_response(DAY_1, body("a"))))
    extract(
        responses(
            spark, make_response(DAY_2, body("b")), make_response(DAY_3, body("c"))
        ),
        lake.raw,
    )
    convert(lake.raw, lake.columnar, [DAY_2])
    states = dict(values(reconcile(lake), "load_day", "state"))
    assert states == {DAY_1: "in_step", DAY_2: "unpublished", DAY_3: "unconverted"}


def test_published_bronze_table_is_valid_report_input(spark, lake):
    running_body = (
        body("a", span=span(at(DAY_1), None), billable="yes") + "\n<made-up error page>"
    )
    stopped_body = body("a", span=span(at(DAY_1), 90), billable=True)
    run_daily_load(
        lake,
        responses(
            spark,
            make_response(DAY_1, running_body),
            make_response(DAY_2, stopped_body),
        ),
    )
    timed_df = timed_entries(from_bronze(lake.bronze.read()))
    assert values(timed_df, "entry_id", "seconds", "billable", "tags") == [
        ("a", 90, True, None)
    ]
