"""Backfill date ranges and resume interrupted loads, based on the run log."""

import logging
from datetime import UTC, date, datetime

from daybook.days import Day, day_range
from daybook.plans.convert import convert
from daybook.plans.daily import LoadReport, run_daily_load
from daybook.plans.extract import ResponseSource
from daybook.plans.publish import publish_all_days
from daybook.sources.lake import Lake
from daybook.sources.run_log import (
    CONVERT,
    EXTRACT,
    PUBLISH,
    RUNNING,
    SUCCESS,
    TASKS,
    build_attempts,
)

logger = logging.getLogger(__name__)

DONE = "done"


def backfill(
    lake: Lake,
    source: ResponseSource,
    first_day: Day,
    last_day: Day,
    force: bool = False,
    incremental: bool = False,
) -> LoadReport:
    """Load the incomplete days in an inclusive date range, or all of them with ``force``.

    Pending days are fetched, landed and converted in one batch and published once. A failed day
    does not block the others, and the next backfill retries only the failed days.
    """
    days = day_range(first_day, last_day)
    finished_by_day = {} if force else lake.log.finished_tasks()
    pending_days = [day for day in days if PUBLISH not in finished_by_day.get(day, ())]
    default_actions = dict.fromkeys(days, "skipped")
    if not pending_days:
        if lake.columnar.days() and not lake.bronze.exists():
            publish_all_days(lake.columnar, lake.bronze)
        return LoadReport(default_actions, [])
    report = run_daily_load(lake, source(pending_days), pending_days, incremental)
    return LoadReport(default_actions | report.actions, report.failed_runs)


def resume(lake: Lake) -> dict[date, str]:
    """Finish the days that were landed but not published, without fetching anything.

    Returns each logged day's first unfinished task, or ``done``, as of the start of the call.
    Days that still need an extract are logged and left for a backfill.
    """
    started_at = datetime.now(UTC)
    next_task_by_day = {
        day: next((task for task in TASKS if task not in finished), DONE)
        for day, finished in sorted(lake.log.finished_tasks().items())
    }

    def get_pending_days(*tasks: str) -> list[date]:
        return [day for day, task in next_task_by_day.items() if task in tasks]

    if days_to_extract := get_pending_days(EXTRACT):
        logger.warning(
            "Days that still need an extract: %s", ", ".join(map(str, days_to_extract))
        )
    if days_to_convert := get_pending_days(CONVERT):
        convert(lake.raw, lake.columnar, days_to_convert)
        # Mark the publish as running so that an earlier success is not mistaken for this one.
        lake.log.record(
            build_attempts(days_to_convert, convert=SUCCESS, publish=RUNNING),
            started_at,
        )
    days_to_publish = get_pending_days(CONVERT, PUBLISH)
    if (days_to_publish or not lake.bronze.exists()) and lake.columnar.days():
        publish_all_days(lake.columnar, lake.bronze)
    lake.log.record(build_attempts(days_to_publish, publish=SUCCESS), started_at)
    return next_task_by_day
