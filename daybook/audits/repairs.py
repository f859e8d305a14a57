"""Use audit findings to identify the scopes and days that need a refetch."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.audits.fetches import audit_pagination, get_due_days_in_fetch_range
from daybook.functions.responses import has_ok_status
from daybook.operators.versions import latest_per_key
from daybook.schemas import SCOPE_DAY_KEY
from daybook.staging.entries import current_entries
from daybook.staging.upsert import parse_fetched_content


def find_scope_days_to_refetch(
    scopes_df: DataFrame, responses_df: DataFrame, bronze_df: DataFrame
) -> DataFrame:
    """Return one row per scope and day that needs a refetch, with a sorted list of ``reasons``.

    A reason is ``unasked`` for a due day with no response, the latest fetch's verdict if its
    pagination is incomplete, or ``open_timer`` if an entry's latest version is still running.
    Timers that a later response shows as stopped are excluded, as they only need a merge.
    Refetching and merging only these scopes and days is far cheaper than rerunning whole days.
    """
    requested_df = responses_df.select(*SCOPE_DAY_KEY).distinct()
    unrequested_df = get_due_days_in_fetch_range(scopes_df, responses_df).join(
        requested_df, SCOPE_DAY_KEY, "left_anti"
    )

    latest_fetches_df = latest_per_key(
        audit_pagination(responses_df), SCOPE_DAY_KEY, "run_no"
    )
    incomplete_df = latest_fetches_df.filter(F.col("verdict") != "complete")

    is_running = F.col("span.start_at").isNotNull() & F.col("span.end_at").isNull()
    open_timers_df = current_entries(
        bronze_df.withColumn("is_running", is_running)
    ).filter("is_running")
    fetched_df = parse_fetched_content(
        responses_df.filter(has_ok_status()), "received_at"
    )
    stopped_timers_df = fetched_df.filter(F.col("end_at").isNotNull()).select(
        "entry_id", "received_at"
    )
    has_stopped = F.expr("stopped_id = entry_id AND stop_seen_at > fetched_at")
    open_timers_df = open_timers_df.join(
        stopped_timers_df.toDF("stopped_id", "stop_seen_at"), has_stopped, "anti"
    )

    reason_dfs = [
        unrequested_df.select(*SCOPE_DAY_KEY, F.lit("unasked").alias("reason")),
        incomplete_df.select(*SCOPE_DAY_KEY, "verdict"),
        open_timers_df.select(*SCOPE_DAY_KEY, F.lit("open_timer")),
    ]
    reasons = F.sort_array(F.collect_set("reason")).alias("reasons")
    return reduce(DataFrame.union, reason_dfs).groupBy(*SCOPE_DAY_KEY).agg(reasons)
