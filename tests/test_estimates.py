"""Tests that approximate aggregations stay within their documented error bounds."""

import json
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from daybook.audits.payload import estimate_field_coverage
from daybook.reports import estimates, queries
from daybook.sources.datasets import read_dataset, create_small_df
from daybook.staging.entries import current_entries, timed_entries

DATASET_FIXTURES = ["larger_sample_dir", "awkward_dir"]


@pytest.mark.parametrize("data", DATASET_FIXTURES)
def test_rolling_7_day_distinct_counts_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    entries = read_dataset(spark, data_dir, "time_entries").collect()
    result = queries.approx_active_users(spark, data_dir).collect()
    assert sorted(row.load_day for row in result) == sorted(
        {row.load_day for row in entries}
    )
    for day, n_rows, n_users, n_entries in result:
        window_rows = [
            row for row in entries if day - timedelta(days=6) <= row.load_day <= day
        ]
        assert n_rows == len(window_rows)
        assert n_users == pytest.approx(
            len({row.user_id for row in window_rows}), rel=0.05
        )
        assert n_entries == pytest.approx(
            len({row.entry_id for row in window_rows}), rel=0.05
        )


@pytest.mark.parametrize("data", DATASET_FIXTURES)
def test_quantiles_are_observed_values_within_rank_error(spark, request, data):
    data_dir = request.getfixturevalue(data)
    durations = defaultdict(list)
    timed_df = timed_entries(read_dataset(spark, data_dir, "time_entries"))
    for workspace, seconds in (
        timed_df.select("workspace_id", "seconds").orderBy("seconds").collect()
    ):
        durations[workspace].append(seconds)
        durations[None].append(seconds)

    result = queries.approx_duration_quantiles(spark, data_dir).collect()
    assert {row[0]: row[1] for row in result} == {
        key: len(group) for key, group in durations.items()
    }
    for workspace, n, *quantiles in result:
        for probability, value in zip([0.5, 0.9, 0.99], quantiles, strict=True):
            ranks = [
                rank
                for rank, duration in enumerate(durations[workspace], 1)
                if duration == value
            ]
            assert min(abs(rank - probability * n) for rank in ranks) <= 0.005 * n + 1


def assert_frequency_estimates(result_df, exact_counts):
    total = sum(exact_counts.values())
    estimated_counts = dict(result_df.collect())
    assert {
        text for text, count in exact_counts.items() if count >= 0.005 * total
    } <= estimated_counts.keys()
    for text, estimate in estimated_counts.items():
        assert exact_counts[text] >= 0.004 * total
        assert abs(estimate - exact_counts[text]) <= 0.001 * total


@pytest.mark.parametrize("data", DATASET_FIXTURES)
def test_finds_all_frequent_descriptions(spark, request, data):
    data_dir = request.getfixturevalue(data)
    entries = current_entries(read_dataset(spark, data_dir, "time_entries")).collect()
    counts = Counter(row.description for row in entries if row.description)
    assert_frequency_estimates(
        queries.approx_frequent_descriptions(spark, data_dir), counts
    )


def test_finds_frequent_descriptions_when_cardinality_exceeds_sketch_capacity(spark):
    n = F.col("id")
    text = F.when(n < 300_000, F.floor(F.pow(n, 0.4))).otherwise(n).cast("string")
    entries = spark.range(600_000).select(text.alias("description")).repartition(8)
    counts = dict(entries.groupBy("description").count().collect())
    assert_frequency_estimates(estimates.frequent_descriptions(entries), counts)


def test_sampled_field_coverage_is_not_biased_by_one_large_object(spark):
    rng = random.Random(0)
    templates = [
        {"id": 1, "note": "x"},
        {"id": 1, "note": None, "never": None},
        {"Id": {"a": {}}},
        {},
    ]
    bodies = [rng.choices(templates, k=rng.choice([0, 1, 1, 5])) for _ in range(30_000)]
    bodies.append([{"id": 1, "bulk": True}] * 25_000)
    records = [record for records in bodies for record in records]
    non_null_counts = Counter(
        name for record in records for name in record if record[name] is not None
    )

    rows = [(f"key{n}", json.dumps(records)) for n, records in enumerate(bodies)]
    objects = create_small_df(spark, rows, "object_key string, body string")
    coverage = dict(estimate_field_coverage(objects, sample_size=5_000).collect())
    assert coverage == pytest.approx(
        {name: n / len(records) for name, n in non_null_counts.items()}, abs=0.03
    )
    assert coverage == dict(
        estimate_field_coverage(objects.repartition(3), 5_000).collect()
    )
