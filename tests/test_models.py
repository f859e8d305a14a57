"""Test that the models beat simple baselines on held-out entries without label leakage."""

from collections import Counter, defaultdict
from datetime import timedelta
from statistics import mean

import pytest

from daybook.models import queries
from daybook.models.queries import CUTOFF
from daybook.models.unusual import rank_unusual_entries
from daybook.sources.datasets import read_dataset
from daybook.staging.entries import current_entries, timed_entries
from tests.awkward_data import generate_edge_case_tables, write_datasets
from tests.builders import DAY_1, at, make_entry, make_df, span, values


def split(spark, data_dir, label):
    """Return the training entries and a dict of held-out entries keyed by entry ID."""
    entries = current_entries(read_dataset(spark, data_dir, "time_entries")).collect()
    training = [
        row for row in entries if row.load_day < CUTOFF and row[label] is not None
    ]
    training_ids = {row.entry_id for row in training}
    return training, {
        row.entry_id: row for row in entries if row.entry_id not in training_ids
    }


@pytest.fixture(scope="module")
def relabelled_dir(tmp_path_factory):
    """Return a factory that writes edge-case entries, relabelling those loaded from the cutoff on."""

    def write_relabelled(**labels):
        rows = generate_edge_case_tables()["time_entries"]
        relabelled_rows = [
            row if row["load_day"] < CUTOFF else row | labels for row in rows
        ]
        return write_datasets(
            tmp_path_factory.mktemp("relabelled"), {"time_entries": relabelled_rows}
        )

    return write_relabelled


def test_billable_predictions_beat_base_rate(spark, larger_sample_dir):
    training, _ = split(spark, larger_sample_dir, "billable")
    base_rate = mean(row.billable for row in training)
    predictions = queries.predict_billable(spark, larger_sample_dir).dropna().collect()
    brier_score = mean((row.probability - row.billable) ** 2 for row in predictions)
    assert brier_score <= 0.75 * mean(
        (base_rate - row.billable) ** 2 for row in predictions
    )


def test_billable_predictions_cover_holdout_without_leakage(
    spark, awkward_dir, relabelled_dir
):
    _, holdout = split(spark, awkward_dir, "billable")
    predictions = values(
        queries.predict_billable(spark, awkward_dir), "entry_id", "probability"
    )
    assert [entry_id for entry_id, _ in predictions] == sorted(holdout)
    assert all(0 < probability < 1 for _, probability in predictions)
    relabelled_df = queries.predict_billable(spark, relabelled_dir(billable=False))
    assert values(relabelled_df, "entry_id", "probability") == predictions


def test_models_return_defaults_without_training_data(spark, tmp_path):
    data_dir = write_datasets(
        tmp_path, {"time_entries": [make_entry("a", billable=True)]}
    )
    assert queries.predict_billable(spark, data_dir).collect() == [("a", True, 0.5)]
    assert queries.suggest_project(spark, data_dir).collect() == [("a", None, None)]


def test_suggestions_beat_most_frequent_project_baseline(spark, larger_sample_dir):
    training, holdout = split(spark, larger_sample_dir, "project_id")
    project_counts = defaultdict(Counter)
    for row in training:
        project_counts[row.workspace_id, row.user_id][row.project_id] += 1
    gains = []
    for entry_id, project, suggested in queries.suggest_project(
        spark, larger_sample_dir
    ).collect():
        counts = project_counts[
            holdout[entry_id].workspace_id, holdout[entry_id].user_id
        ]
        if project is not None and counts:
            gains.append(
                (suggested == project)
                - (max(sorted(counts), key=counts.get) == project)
            )
    assert len(gains) >= 1000 and mean(gains) >= 0.10


def test_suggestions_stay_within_workspace_without_leakage(
    spark, awkward_dir, relabelled_dir
):
    training, holdout = split(spark, awkward_dir, "project_id")
    allowed = {(row.workspace_id, row.project_id) for row in training}
    columns = ["entry_id", "suggested_project_id"]
    suggested = values(queries.suggest_project(spark, awkward_dir), *columns)
    assert [entry_id for entry_id, _ in suggested] == sorted(holdout)
    assert {
        (holdout[entry_id].workspace_id, project) for entry_id, project in suggested
    } <= allowed
    relabelled_df = queries.suggest_project(spark, relabelled_dir(project_id="p3"))
    assert values(relabelled_df, *columns) == suggested


def test_forecast_beats_four_week_mean_baseline(spark, larger_sample_dir):
    daily_seconds = Counter()
    for row in timed_entries(
        read_dataset(spark, larger_sample_dir, "time_entries")
    ).collect():
        daily_seconds[row.workspace_id, row.work_day] += row.seconds
    model_error = baseline_error = 0
    result = queries.forecast_workspace_hours(spark, larger_sample_dir).collect()
    for workspace, day, actual, forecast in result:
        assert actual == daily_seconds[workspace, day] and forecast >= 0
        baseline = mean(
            daily_seconds[workspace, CUTOFF - timedelta(days=n)] for n in range(1, 29)
        )
        model_error += abs(forecast - actual)
        baseline_error += abs(baseline - actual)
    assert len(result) == 7 * len(
        {workspace for workspace, day in daily_seconds if day < CUTOFF}
    )
    assert model_error <= 0.85 * baseline_error


def test_forecast_handles_short_histories_and_ignores_holdout_week(spark, tmp_path):
    def make_offset_entry(workspace, offset):
        day = CUTOFF + timedelta(days=offset)
        return make_entry(f"{workspace}{offset}", day, workspace_id=workspace)

    rows = [
        make_offset_entry("dormant", -900),
        make_offset_entry("dormant", 0),
        make_offset_entry("young", -1),
        make_offset_entry("new", 2),
    ]
    data_dir = write_datasets(tmp_path, {"time_entries": rows})
    result_df = queries.forecast_workspace_hours(spark, data_dir)
    forecasts = defaultdict(list)
    for workspace, _, seconds in values(
        result_df, "workspace_id", "work_day", "forecast_seconds"
    ):
        forecasts[workspace].append(seconds)
    assert forecasts == {
        "dormant": [0] * 7,
        "young": [3600, 3600, 3600, 3600, 0, 0, 3600],
    }


def test_ranks_injected_anomalies_and_ignores_regular_patterns(spark):
    def make_timed_entry(entry_id, day, hour, minutes, **fields):
        return make_entry(
            entry_id, span=span(at(DAY_1, days=day, hours=hour), 60 * minutes), **fields
        )

    rows = [
        make_timed_entry(f"usual{n}", n // 3, 9 + n % 3, 40 + n % 40)
        for n in range(600)
    ]
    rows += [
        make_timed_entry(f"shift{n}", n, 22, 720 + n % 30, user_id="nights")
        for n in range(60)
    ]
    rows += [
        make_timed_entry("forgotten", 3, 10, 3000),
        make_timed_entry("at night", 4, 2, 60),
    ]
    rows += [
        make_timed_entry("first", 0, 9, 60, user_id="newcomer"),
        make_entry("no span", span=None),
    ]
    anomalies_df = rank_unusual_entries(
        timed_entries(make_df(spark, "time_entries", rows))
    )
    assert values(anomalies_df, "place", "entry_id", "reason") == [
        (1, "forgotten", "too_long"),
        (2, "at night", "odd_hour"),
    ]
