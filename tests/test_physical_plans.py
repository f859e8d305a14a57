"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from daybook.plans.convert import to_columnar_rows
from daybook.plans.daily import run_daily_load
from daybook.plans.extract import validate_runs, land_runs
from daybook.registry import discover_queries
from daybook.sources.zones import RawZone
from tests.builders import DAY_1, DAY_2, body, make_df, make_response


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", ["weekly_timesheet", "top_activities", "first_page_loss"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, plan_of, name):
    plan = plan_of(discover_queries()[name](spark, sample_dir))
    assert re.search(r"row_number\(\), \d+, Partial", plan)


def test_report_prunes_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(discover_queries()["project_budget_burn"](spark, sample_dir))
    read_schemas = " ".join(re.findall(r"ReadSchema: .*", plan))
    assert "start_at" in read_schemas and not re.search(
        "description|tags|duration", read_schemas
    )


@pytest.mark.parametrize("name", ["page_chain_audit", "raw_day_counts"])
def test_audits_parse_each_body_once(spark, sample_dir, plan_of, name):
    assert plan_of(discover_queries()[name](spark, sample_dir)).count("from_json(") == 1


def test_conversion_parses_once_without_shuffle_and_reads_prune_partitions(
    spark, lake, plan_of
):
    responses = [
        make_response(DAY_1, body("a", rate=1)),
        make_response(DAY_2, body("b")),
    ]
    run_daily_load(lake, make_df(spark, "api_responses", responses))
    conversion_plan = plan_of(to_columnar_rows(lake.raw.read(), lake.columnar))
    assert (
        conversion_plan.count("from_json(") == 1 and "Exchange" not in conversion_plan
    )
    single_day_plan = plan_of(lake.bronze.read().filter(F.col("load_day") == DAY_2))
    assert re.search(rf"PartitionFilters: .*{DAY_2}", single_day_plan)


def test_landing_shuffles_bodies_once(spark, lake, plan_of, monkeypatch):
    responses_df = make_df(spark, "api_responses", [make_response(DAY_1, body("a"))])
    written_dfs = []
    monkeypatch.setattr(lake.raw, "write_days", written_dfs.append)
    land_runs(responses_df, lake.raw, validate_runs(responses_df))
    assert len(re.findall(r"\(\d+\) Exchange", plan_of(*written_dfs))) == 1


def test_landing_splits_only_large_partitions_into_multiple_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    large_day_rows = [
        make_response(DAY_1, body("a"), user_id=str(n)) for n in range(200)
    ]
    small_day_rows = [make_response(DAY_2, body("b"), user_id=str(n)) for n in range(3)]
    responses_df = make_df(
        session, "api_responses", large_day_rows * 2 + small_day_rows
    )
    raw_zone = RawZone(session, str(tmp_path / "raw"))
    land_runs(responses_df, raw_zone, validate_runs(responses_df), part_bytes=5_000)
    by_day = raw_zone.read().withColumn("file", F.input_file_name()).groupBy("load_day")
    large_stats, small_stats = sorted(
        by_day.agg(F.count("*"), F.count_distinct("file")).collect()
    )
    assert large_stats[:2] == (DAY_1, 200) and large_stats[2] > 4
    assert small_stats[:] == (DAY_2, 3, 1)
