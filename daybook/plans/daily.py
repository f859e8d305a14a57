"""The daily load: validate, land, convert and publish any number of days in one batch."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from daybook.days import Day, normalize_days
from daybook.operators.filters import filter_by_days
from daybook.plans.convert import convert
from daybook.plans.extract import Run, validate_runs, land_runs, latest_run_per_day
from daybook.plans.publish import publish_all_days, publish_changes
from daybook.sources.lake import Lake
from daybook.sources.run_log import FAILED, RUNNING, SUCCESS, build_attempts


@dataclass(frozen=True)
class LoadReport:
    """The load outcome for each day, and the runs that failed validation.

    A day is ``loaded``, ``empty`` if its passing runs had no rows, ``failed`` if no run passed,
    or ``skipped`` if a backfill found it already complete. Rows change only for loaded days.
    """

    actions: dict[date, str]
    failed_runs: list[Run]

    def days_that_are(self, *actions: str) -> list[date]:
        return sorted(day for day, action in self.actions.items() if action in actions)


def run_daily_load(
    lake: Lake,
    responses: DataFrame,
    days: Iterable[Day] | None = None,
    incremental: bool = False,
) -> LoadReport:
    """Load ``days``, or every day in ``responses``, and publish the bronze table once.

    By default the table is fully refreshed; ``incremental`` publishes only the changes from these
    days. A day is marked complete in the run log only after the publish. If the publish fails,
    ``resume`` can finish the day without refetching.
    """
    started_at = datetime.now(UTC)
    report = load_zones(lake, responses, days)
    landed_days = report.days_that_are("loaded", "empty")
    lake.log.record(
        build_attempts(report.days_that_are("failed"), extract=FAILED)
        + build_attempts(
            landed_days, extract=SUCCESS, convert=SUCCESS, publish=RUNNING
        ),
        started_at,
    )
    if lake.columnar.days():
        if incremental:
            publish_changes(lake.columnar, lake.bronze, landed_days)
        else:
            publish_all_days(lake.columnar, lake.bronze)
    lake.log.record(build_attempts(landed_days, publish=SUCCESS), started_at)
    return report


def load_zones(
    lake: Lake, responses: DataFrame, days: Iterable[Day] | None = None
) -> LoadReport:
    """Update the raw and columnar zones as if every run had been landed and converted in order.

    The raw zone gets each day's latest passing run. Converting an empty run is a no-op, so the
    columnar zone gets the latest non-empty passing run. Only those runs are written.
    """
    days = None if days is None else normalize_days(days)
    responses = filter_by_days(responses, days)
    runs = validate_runs(responses)
    latest_passing_runs = latest_run_per_day(run for run in runs if run.passed)
    latest_nonempty_runs = latest_run_per_day(
        run for run in runs if run.passed and run.has_rows
    )

    if latest_nonempty_runs:
        land_runs(responses, lake.raw, latest_nonempty_runs)
        convert(lake.raw, lake.columnar, [run.load_day for run in latest_nonempty_runs])
    land_runs(
        responses, lake.raw, [run for run in latest_passing_runs if not run.has_rows]
    )

    actions = dict.fromkeys(days or [run.load_day for run in runs], "failed")
    actions.update({run.load_day: "empty" for run in latest_passing_runs})
    actions.update({run.load_day: "loaded" for run in latest_nonempty_runs})
    return LoadReport(actions, [run for run in runs if not run.passed])
