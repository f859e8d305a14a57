"""Fetch completeness audits: incomplete pagination, coverage gaps and changed entries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.json_lines import (
    ENTRY_ID_SCHEMA,
    flatten_records,
    count_corrupt,
    parse_lines,
    extract_string_entry_ids,
)
from daybook.functions.responses import has_ok_status, is_accepted
from daybook.operators.filters import days_of, filter_by_days
from daybook.operators.versions import first_n_per_key, latest_per_key
from daybook.plans.extract import (
    validate_runs,
    latest_run_per_day,
    filter_responses_by_runs,
)
from daybook.plans.requests import expand_scope_days
from daybook.schemas import FETCH_KEY, RESPONSE_KEY, SCOPE_KEY, SCOPE_DAY_KEY
from daybook.staging.upsert import (
    CONTENT_COLUMNS,
    parse_fetched_content,
    select_stored_content,
)


def audit_pagination(responses_df: DataFrame) -> DataFrame:
    """Return one row per fetch with its page, record and entry counts and a ``verdict``.

    The first matching verdict applies: ``failed`` if a page was rejected, ``corrupt`` if a page
    has a corrupt line, ``gap`` if a page is missing, ``truncated`` if the last page is full,
    and otherwise ``complete``.
    """
    body = F.when(has_ok_status(), F.col("body"))
    lines = F.col("lines")
    parsed_df = responses_df.withColumn(
        "lines", parse_lines(F.coalesce(body, F.lit("")), ENTRY_ID_SCHEMA)
    )
    pages_df = parsed_df.select(
        *RESPONSE_KEY,
        "page_size",
        "received_at",
        is_accepted().alias("is_accepted"),
        count_corrupt(lines).alias("n_corrupt"),
        F.size(flatten_records(lines)).alias("n_records"),
        extract_string_entry_ids(flatten_records(lines)).alias("entry_ids"),
    )
    # Explode the ids for the distinct count; page-level totals use only each page's first row.
    exploded_df = latest_per_key(pages_df, RESPONSE_KEY, "received_at").select(
        *pages_df.drop("entry_ids").columns,
        F.posexplode_outer("entry_ids").alias("position", "entry_id"),
    )
    is_first_row = F.zeroifnull("position") == 0
    n_pages = F.count_if(is_first_row)
    is_full = (F.col("page_size") > 0) & (F.col("n_records") >= F.col("page_size"))
    verdict = (
        F.when(~F.bool_and("is_accepted"), "failed")
        .when(F.max("n_corrupt") > 0, "corrupt")
        .when((F.min("page") != 1) | (F.max("page") != n_pages), "gap")
        .when(F.max_by(is_full, "page"), "truncated")
        .otherwise("complete")
    )
    return exploded_df.groupBy(*FETCH_KEY).agg(
        n_pages.alias("n_pages"),
        F.sum(F.when(is_first_row, F.col("n_records"))).alias("n_records"),
        F.count_distinct("entry_id").alias("n_entries"),
        verdict.alias("verdict"),
    )


def compute_loss_without_pagination(
    bronze_df: DataFrame, page_sizes: Sequence[int]
) -> DataFrame:
    """Count entries received and lost by a first-page-only fetch, per scope, day and page size."""
    entries_df = bronze_df.select(*SCOPE_DAY_KEY, "entry_id").distinct()
    entry_counts_df = entries_df.groupBy(*SCOPE_DAY_KEY).agg(
        F.count("*").alias("n_entries")
    )
    first_page_df = first_n_per_key(
        entries_df, SCOPE_DAY_KEY, [F.asc("entry_id")], max(page_sizes), "position"
    )
    received_df = (
        first_page_df.withColumn("page_size", F.explode(F.lit(list(page_sizes))))
        .filter(F.col("position") <= F.col("page_size"))
        .groupBy(*SCOPE_DAY_KEY, "page_size")
        .agg(F.count("*").alias("n_received"), F.max("entry_id").alias("last_entry_id"))
    )
    n_lost = (F.col("n_entries") - F.col("n_received")).alias("n_lost")
    return received_df.join(entry_counts_df, SCOPE_DAY_KEY).select(
        *SCOPE_DAY_KEY, "page_size", "n_received", n_lost, "last_entry_id"
    )


def get_due_days_in_fetch_range(
    scopes_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    """Return the days on which each scope is due, within the date range of ``responses_df``."""
    first_day = responses_df.agg(F.min("load_day")).scalar()
    last_day = responses_df.agg(F.max("load_day")).scalar()
    return expand_scope_days(
        scopes_df.filter(first_day.isNotNull()), first_day, last_day
    )


def find_coverage_gaps(scopes_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Return each scope's ranges of consecutive due days that have no accepted first page."""
    covered_days_df = (
        responses_df.filter((F.col("page") == 1) & is_accepted())
        .select(*SCOPE_DAY_KEY)
        .distinct()
    )
    missing_days_df = get_due_days_in_fetch_range(scopes_df, responses_df).join(
        covered_days_df, SCOPE_DAY_KEY, "left_anti"
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    row_number = F.row_number().over(Window.partitionBy(*SCOPE_KEY).orderBy("load_day"))
    return (
        missing_days_df.withColumn("stretch", F.date_sub("load_day", row_number))
        .groupBy(*SCOPE_KEY, "stretch")
        .agg(
            F.min("load_day").alias("gap_start"),
            F.max("load_day").alias("gap_end"),
            F.count("*").cast("int").alias("n_days"),
        )
        .drop("stretch")
    )


def compare_with_refetch(bronze_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Return entries ``added``, ``missing`` or ``changed`` in each stored day's last valid run."""
    runs = latest_run_per_day(run for run in validate_runs(responses_df) if run.passed)
    bronze_df = filter_by_days(bronze_df, [run.load_day for run in runs])
    stored_days = set(days_of(bronze_df))
    refetched_df = filter_responses_by_runs(
        responses_df, [run for run in runs if run.load_day in stored_days]
    )

    stored_df = select_stored_content(bronze_df, "load_day").withColumn(
        "is_stored", F.lit(True)
    )
    fetched_df = parse_fetched_content(refetched_df, "load_day").withColumn(
        "is_stored", F.lit(False)
    )
    is_stored = F.col("is_stored")
    is_fetched = F.col("is_fetched")
    versions_df = (
        stored_df.union(fetched_df)
        .groupBy("load_day", "entry_id", *CONTENT_COLUMNS)
        .agg(
            F.bool_or(is_stored).alias("is_stored"),
            F.bool_or(~is_stored).alias("is_fetched"),
        )
    )
    difference = (
        F.when(~F.bool_or(is_stored), "added")
        .when(~F.bool_or(is_fetched), "missing")
        .when(F.bool_or(is_stored != is_fetched), "changed")
    )
    diff_df = versions_df.groupBy("load_day", "entry_id").agg(
        difference.alias("difference")
    )
    return diff_df.dropna(subset="difference")
