"""Tests that AQE splits skewed join partitions when broadcast joins are disabled."""

import hashlib
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from daybook.operators.components import _large_star, _small_star
from daybook.registry import discover_queries
from tests.awkward_data import write_datasets
from tests.builders import DAY_1, at, make_entry, scope, span

AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture(scope="module")
def splitting(spark):
    session = spark.newSession()
    for name, value in AGGRESSIVE_SKEW_JOIN_CONF.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="module")
def lopsided_dir(spark, tmp_path_factory):
    """Skewed data: one user has half the entries; all share a workspace, project and description."""
    entry_ids = [hashlib.md5(str(n).encode()).hexdigest() for n in range(4_000)]
    common_fields = {"project_id": "p", "description": "meeting", "billable": True}
    entries = [
        make_entry(
            entry_id,
            DAY_1 if n % 3 else date(2025, 3, 3),
            user_id=entry_id if n % 2 else "u",
            **common_fields,
        )
        for n, entry_id in enumerate(entry_ids)
    ]
    for entry in entries[::2]:
        id_hash = int(entry["entry_id"], 16)
        entry["span"] = span(at(DAY_1, seconds=id_hash % 10**8), id_hash % 99_991 + 1)
    rate = {
        "rate_id": 1,
        "user_id": "u",
        "valid_from": at(DAY_1),
        "cents_per_hour": 100,
    }
    tables = {
        "time_entries": entries,
        "source_scopes": [scope()],
        "hourly_rates": [rate],
    }
    single_file_dir = write_datasets(tmp_path_factory.mktemp("one_file"), tables)
    output_dir = tmp_path_factory.mktemp("lopsided")
    for name in tables:
        df = spark.read.parquet(f"{single_file_dir}/{name}.parquet")
        df.repartition(4).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def get_skew_join_keys(df):
    """Return the keys of the skew joins in the executed plan. Collect ``df`` first."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    matches = re.findall(r"Join\(skew=true\) \[(.*?)\]", plan)
    return {re.sub(r"#\d+L?", "", keys) for keys in matches}


@pytest.mark.parametrize(
    ("name", "hot_joins"),
    [
        ("entries_in_scope", {"workspace_id, user_id"}),
        ("billable_amounts", {"user_id"}),
        ("suggest_project", {"workspace_id, cue"}),
        (
            "predict_billable",
            {"workspace_id", "workspace_id, project_key", "word, leaning"},
        ),
        ("collaboration_groups", {"group_id"}),
    ],
)
def test_skewed_joins_are_split_without_changing_results(
    spark, splitting, lopsided_dir, name, hot_joins
):
    skew_join_df, baseline_df = [
        discover_queries()[name](session, lopsided_dir)
        for session in (splitting, spark)
    ]
    assert sorted(skew_join_df.collect()) == sorted(baseline_df.collect())
    assert hot_joins <= get_skew_join_keys(skew_join_df)


@pytest.mark.parametrize(("step", "hub"), [(_large_star, "low"), (_small_star, "high")])
def test_skewed_join_on_high_degree_node_is_split(splitting, step, hub):
    node = F.xxhash64("id")
    endpoints = {
        "high": node,
        "low": node,
        hub: F.when(F.col("id") % 2 == 0, node).otherwise(0),
    }
    edges = step(
        splitting.range(20_000, numPartitions=4).withColumns(endpoints).drop("id")
    )
    edges.collect()
    assert get_skew_join_keys(edges) == {hub}
