"""Tests for stable surrogate keys in the reporting mart and for closed-period adjustments."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from daybook.reports.closing import PeriodClose
from daybook.reports.mart import MartError, ReportingMart
from tests.builders import DAY_1, DAY_2, DAY_3, at, make_entry, make_df, span, values


def test_refresh_inserts_updates_and_deletes_facts_with_stable_surrogate_keys(
    spark, lake
):
    mart = ReportingMart(lake.warehouse)

    def refresh_and_get_keys(entries, user_ids):
        people = [
            {"user_id": user_id, "full_name": user_id.upper()} for user_id in user_ids
        ]
        projects = make_df(spark, "projects", [{"project_id": "p", "title": "P"}])
        entries_df = make_df(spark, "time_entries", entries)
        mart.refresh(entries_df, make_df(spark, "people", people), projects)
        user_keys = values(mart.users.read(), "user_id", "user_key")
        return {*user_keys, *values(mart.projects.read(), "project_id", "project_key")}

    initial = [
        make_entry("edited", project_id="p"),
        make_entry("withdrawn", user_id="gone"),
        make_entry("kept"),
    ]
    changes = [
        make_entry("edited", DAY_3, project_id="q"),
        make_entry("withdrawn", DAY_2, span=None),
    ]
    changes += [make_entry("added", DAY_3, user_id="a", project_id="p")]
    assert refresh_and_get_keys(initial, ["u", "idle"]) < refresh_and_get_keys(
        initial + changes, ["u", "b"]
    )

    columns = [
        "entry_id",
        "full_name",
        "user_state",
        "title",
        "project_state",
        "work_day",
    ]
    assert values(mart.read(), *columns, "week_start", "seconds") == [
        ("added", None, "unknown", "P", "known", DAY_3, DAY_1, 3600),
        ("edited", "U", "known", None, "unknown", DAY_3, DAY_1, 3600),
        ("kept", "U", "known", None, "none", DAY_1, DAY_1, 3600),
    ]
    assert values(mart.calendar.read(), "work_day") == [DAY_1, DAY_2, DAY_3]
    assert len(set(values(mart.users.read(), "user_key"))) == 5
    with pytest.raises(MartError, match="user_key -1"):
        mart.validate(mart.facts.read().withColumn("user_key", F.lit(-1)))


def test_adjustments_distinguish_late_entries_from_corrections(spark):
    period_close = PeriodClose(period_end=DAY_2, closed_at=at(DAY_3))
    hour_span = span(at(DAY_1))
    entries = [
        make_entry("same", project_id="quiet"),
        make_entry("moved", project_id="p"),
    ]
    entries += [
        make_entry("moved", DAY_3, span=hour_span),
        make_entry("late", DAY_3, span=span(at(DAY_1), 60)),
    ]
    entries_df = make_df(
        spark, "time_entries", [*entries, make_entry("next period", DAY_3)]
    )
    adjustments = period_close.adjustments(entries_df, period_close.totals(entries_df))
    assert values(adjustments, *adjustments.columns[1:]) == [
        (None, date(2025, 4, 1), 0, 60, 3600, 3660),
        ("p", date(2025, 4, 1), 3600, 0, -3600, 0),
    ]
