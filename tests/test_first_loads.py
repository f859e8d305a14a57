"""Tests for initial loads from legacy files or from a fake service's history."""

import json
import re
import sys
from dataclasses import dataclass

import pytest
from pyspark import cloudpickle

from daybook import cli
from daybook.operators.filters import days_of
from daybook.plans import history
from daybook.plans.erase import erase_users
from daybook.plans.extract import ResponseError
from daybook.plans.history import load_history
from daybook.plans.requests import OPEN_START, plan_history
from daybook.plans.takeover import migrate_legacy_lake
from daybook.sources.http_client import PageResponse, PageRequest
from tests.builders import DAY_1, DAY_2, DAY_3, at, body, make_df, scope, span, values

cloudpickle.register_pickle_by_value(sys.modules[__name__])

URL = "https://service.invalid/{workspace_id}/{user_id}"
SPANS = [span(at(DAY_1, hours=23)), span(at(DAY_2), seconds=None), None]


@dataclass
class HistoryService:
    """Returns one entry per item in ``SPANS`` for every user; truncates page 2 for user ``cut``."""

    def get(self, request: PageRequest) -> PageResponse:
        user = request.url.rpartition("/")[2]
        offset = (request.page - 1) * request.page_size
        entries = [
            {"entry_id": f"{user}{n}", "span": entry_span}
            for n, entry_span in enumerate(SPANS)
        ]
        text = json.dumps(entries[offset : offset + request.page_size])
        return PageResponse(
            200, text[:-1] if (user, request.page) == ("cut", 2) else text
        )

    def close(self) -> None:
        pass


@dataclass
class StaticService:
    """Returns the same synthetic ``entries`` for every request."""

    entries: list[dict]

    def get(self, request: PageRequest) -> PageResponse:
        return PageResponse(200, json.dumps(self.entries))

    def close(self) -> None:
        pass


def load_static_entries(lake, users, *entries):
    plan = plan_history(
        make_df(lake.spark, "source_scopes", list(map(scope, users))), URL
    )
    records = [
        {"entry_id": entry_id, "span": entry_span} for entry_id, entry_span in entries
    ]
    return load_history(lake, plan, StaticService(records))


def run_cli(lake, *args):
    root = lake.raw.folder.uri.removesuffix("/raw")
    return cli.main(
        [*map(str, args), "--lake", root, "--prefix", lake.warehouse.prefix]
    )


def test_history_is_partitioned_by_start_day_and_overwrites_only_its_scope(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(cli, "HttpClient", lambda *_, **__: HistoryService())
    for user, page_size in [("a", 9), ("b", 9), ("a", 2)]:
        options = [
            "--scope",
            "w",
            user,
            "--url-template",
            URL,
            "--page-size",
            page_size,
        ]
        assert run_cli(lake, "history", *options) == 0
    bronze_df = lake.bronze.read().select("entry_id", "load_day", "_source.page")
    assert values(bronze_df, *bronze_df.columns) == [
        *[("a0", DAY_1, 1), ("a1", DAY_2, 1), ("a2", OPEN_START, 2)],
        *[("b0", DAY_1, 1), ("b1", DAY_2, 1), ("b2", OPEN_START, 1)],
    ]
    erase_users(lake, spark.sql("SELECT 'a' AS user_id"))
    assert values(lake.history.read(), "user_id") == ["b"]


def test_history_is_written_compressed_and_unchanged_with_one_shuffle(
    spark, lake, monkeypatch, capsys
):
    write_days = lake.history.write_days
    users = [f"u{n}" for n in range(300)]

    def explain_and_write(pages):
        pages.explain("formatted")
        write_days(pages)

    monkeypatch.setattr(lake.history, "write_days", explain_and_write)
    plan = plan_history(
        make_df(spark, "source_scopes", list(map(scope, users))), URL, page_size=9
    )
    load_history(lake, plan, HistoryService())
    expected_bodies = [
        HistoryService().get(PageRequest(user, None, None, 1, 9)).body for user in users
    ]
    assert values(lake.history.read(), "body") == sorted(expected_bodies)
    files = (
        lake.history.read()
        .select("_metadata.file_path", "_metadata.file_size")
        .distinct()
    )
    assert sum(values(files, "file_size")) < sum(map(len, expected_bodies)) / 4
    assert len(re.findall(r"\) Exchange\nInput .*body#", capsys.readouterr().out)) == 1


def test_initial_load_uses_single_scan_without_intermediate_copy_or_join(
    lake, monkeypatch, capsys
):
    write_days = lake.columnar.write_days

    def explain_and_write(df):
        df.explain()
        write_days(df)

    def explain_and_list_days(df):
        if "entry_id" in df.columns:
            df.explain()
        return days_of(df)

    monkeypatch.setattr(lake.columnar, "write_days", explain_and_write)
    monkeypatch.setattr(history, "days_of", explain_and_list_days)
    assert load_static_entries(lake, ["a"], ("x", SPANS[0])) == [DAY_1]
    assert re.findall(r"FileScan \w+|Join", capsys.readouterr().out) == [
        "FileScan json"
    ]


def test_history_load_is_idempotent_for_edge_case_entries_and_scopes(lake):
    entries = [
        ("twice", SPANS[0]),
        ("twice", SPANS[0]),
        (None, SPANS[1]),
        ("", {"start_at": ""}),
    ]
    assert load_static_entries(lake, []) == []
    for _ in range(2):
        assert load_static_entries(lake, ["a", "a", None], *entries) == [
            OPEN_START,
            DAY_1,
            DAY_2,
        ]
        assert values(
            lake.bronze.read(), "entry_id", "load_day", "_source.user_id"
        ) == [
            (None, DAY_2, "a"),
            ("", OPEN_START, "a"),
            *[("twice", DAY_1, "a")] * 2,
        ]


def test_subsequent_load_returns_only_written_days(lake):
    first, second, third = [span(at(day)) for day in (DAY_1, DAY_2, DAY_3)]
    assert load_static_entries(lake, ["a"], ("a2", second), ("a3", third)) == [
        DAY_2,
        DAY_3,
    ]
    assert load_static_entries(lake, ["b"], ("b1", first), ("b2", second)) == [
        DAY_1,
        DAY_2,
    ]
    assert load_static_entries(lake, ["c"]) == []
    assert values(lake.bronze.read(), "entry_id") == ["a2", "a3", "b1", "b2"]


def test_history_load_fails_and_reports_malformed_page(spark, lake):
    plan = plan_history(
        make_df(spark, "source_scopes", [scope("a"), scope("cut")]), URL, page_size=2
    )
    with pytest.raises(ResponseError, match="w cut page 2"):
        load_history(lake, plan, HistoryService())
    assert lake.history.days() == lake.columnar.days() == []


def test_migration_keeps_legacy_parquet_and_converts_remaining_days(
    spark, lake, tmp_path
):
    bodies_by_day = {
        DAY_1: body("outdated"),
        DAY_2: body("b"),
        DAY_3: "[]",
        "2025-02-30": body("stray"),
    }
    for day, text in bodies_by_day.items():
        (tmp_path / f"{day}.json").write_text(text)
    legacy_df = spark.sql("SELECT 'a' AS entry_id, 5 AS rate, 'own' AS load_day")
    legacy_df.write.parquet(f"{tmp_path}/parquet/{DAY_1}.parquet")
    files_before = sorted(tmp_path.rglob("*"))

    assert migrate_legacy_lake(lake, str(tmp_path)) == (
        [DAY_1],
        [DAY_2, DAY_3],
        ["2025-02-30.json"],
    )
    assert run_cli(lake, "take-over", tmp_path, "--scope", "w", "u") == 0
    rows = values(lake.bronze.read(), "load_day", "entry_id", "rate")
    assert rows == [(DAY_1, "a", 5), (DAY_2, "b", None)]
    assert "own" in list(lake.columnar.read([DAY_1]).first())
    assert values(lake.raw.read(), "user_id") == ["u"] * 3
    assert sorted(tmp_path.rglob("*")) == files_before
