"""Tests for the CLI commands, run in sequence as a scheduler would run them."""

import pytest

from daybook.cli import main
from tests.builders import DAY_1, DAY_2, body, make_df, make_response, values


@pytest.fixture
def run(lake):
    root = lake.raw.folder.uri.removesuffix("/raw")
    options = ["--lake", root, "--prefix", lake.warehouse.prefix]
    return lambda *args: main([*map(str, args), *options])


@pytest.fixture
def recorded(spark, tmp_path):
    rows = [make_response(DAY_1, body("a")), make_response(DAY_2, "", status=500)]
    make_df(spark, "api_responses", rows).write.parquet(f"{tmp_path}/responses")
    return f"{tmp_path}/responses"


def test_load_publishes_successful_days_and_reports_failed_day(
    run, lake, recorded, capsys
):
    assert run("load", DAY_1, DAY_2, "--responses", recorded) == 1
    assert f"Unfinished days: {DAY_2}" in capsys.readouterr().out
    assert values(lake.bronze.read(), "entry_id") == ["a"]


def test_extract_convert_and_publish_run_as_separate_commands(
    spark, run, lake, recorded, tmp_path
):
    assert (
        run("extract", DAY_1, "--responses", recorded, "--raw-compression", "gzip") == 0
    )
    assert lake.raw.day_folder(DAY_1).any_data_file().endswith(".json.gz")
    assert run("convert", DAY_1) == 0
    assert run("publish") == 0
    assert (
        run(
            "sql",
            f"SELECT entry_id FROM {lake.bronze.name}",
            "--output",
            tmp_path / "out",
        )
        == 0
    )
    assert values(spark.read.parquet(f"{tmp_path}/out"), "entry_id") == ["a"]


def test_import_merge_erase_and_audit_end_to_end(
    spark, run, lake, recorded, tmp_path, capsys
):
    (tmp_path / f"{DAY_2}.json").write_text(body("b", user_id="leaver"))
    spark.sql("SELECT 'leaver' AS user_id, true AS erase_requested").write.parquet(
        f"{tmp_path}/p"
    )
    commands = [
        ("import", "json", tmp_path, "--scope", "w", "leaver"),
        ("convert-new",),
        ("publish",),
        ("merge", DAY_1, DAY_2, "--responses", recorded),
        ("publish",),
        ("erase", tmp_path / "p"),
        ("register", tmp_path / "p", "db.people"),
        ("resume",),
        ("inventory",),
        ("obsolete",),
        ("reconcile",),
    ]
    assert [command[0] for command in commands if run(*command)] == ["merge"]
    assert values(lake.bronze.read(), "entry_id") == ["a"]
    assert values(lake.quarantine.read(), "status") == [500]
    assert "leaver" not in "".join(values(lake.raw.read(), "body"))
    output = capsys.readouterr().out
    assert f"Unfinished days: {DAY_2}" in output
    assert all(word in output for word in ("people", "v000001", "n_columnar"))


def test_rejects_invalid_date(run):
    with pytest.raises(SystemExit):
        run("convert", "2025-02-30")


def test_query_command_prints_registered_query_result(spark, sample_dir, capsys):
    assert main(["query", "preview_entries", sample_dir]) == 0
    assert "row_no" in capsys.readouterr().out
