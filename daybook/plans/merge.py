"""Merge fetched data by scope and day instead of overwriting whole day partitions.

With many scopes, nearly every run has a failed fetch. Here a failure blocks only its own scope.
"""

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.json_lines import ENTRY_ID_SCHEMA, parse_lines
from daybook.functions.responses import is_accepted
from daybook.functions.variants import string_value
from daybook.operators.fields import get_text
from daybook.operators.filters import days_of, filter_by_days
from daybook.operators.skew import enable_skew_join
from daybook.operators.versions import latest_per_key
from daybook.plans.convert import SOURCE_COLUMN, convert_and_merge_days
from daybook.schemas import FETCH_KEY, RESPONSE_KEY, SCOPE_KEY, SCOPE_DAY_KEY
from daybook.sources import raw_objects
from daybook.sources.keyed_writes import append_new
from daybook.sources.lake import Lake
from daybook.sources.scratch import ScratchTable
from daybook.sources.zones import rebalance_by_day
from daybook.threads import run_concurrently


class MergeReport(NamedTuple):
    """The rewritten days, and the days on which any scope's latest fetch failed validation."""

    rewritten_days: list[date]
    unfinished_days: list[date]


def merge_fetches(lake: Lake, responses: DataFrame) -> MergeReport:
    """Replace each scope and day with its latest valid fetch in the raw and columnar zones.

    A fetch is valid if every page was accepted, has no corrupt lines, and has a string
    ``entry_id`` in each record. A valid fetch with no records deletes the existing rows.
    Responses from invalid fetches are appended to the quarantine.
    """
    with ScratchTable() as scratch:
        fetches = scratch.save(validate_fetches(responses))
        valid_fetches = fetches.filter("is_good")
        invalid_fetches = fetches.filter("NOT is_good")
        rejected_responses = responses.join(invalid_fetches, FETCH_KEY, "left_semi")
        rewritten_days, unfinished_days, _ = run_concurrently(
            lake.spark,
            [
                lambda: _replace_scope_days(lake, responses, valid_fetches),
                lambda: days_of(
                    latest_per_key(fetches, SCOPE_DAY_KEY, "run_no").filter(
                        "NOT is_good"
                    )
                ),
                lambda: append_new(
                    lake.quarantine, rejected_responses, [*RESPONSE_KEY, "received_at"]
                ),
            ],
        )
    return MergeReport(rewritten_days, unfinished_days)


def scope_columns(df: DataFrame) -> list[Column]:
    """Return the scope key columns from the fetch metadata, falling back to the record's fields."""
    return [
        F.coalesce(get_text(df, f"{SOURCE_COLUMN}.{name}"), get_text(df, name)).alias(
            name
        )
        for name in SCOPE_KEY
    ]


def outside_scopes(scopes: DataFrame, stored: DataFrame) -> DataFrame:
    """Anti-join ``stored`` with ``scopes`` on the scope key and, if in ``scopes``, ``load_day``."""
    excluded_keys = scopes.withColumn("_scope", F.array(*SCOPE_KEY)).drop(*SCOPE_KEY)
    keyed_df = stored.withColumn("_scope", F.array(*scope_columns(stored)))
    return keyed_df.join(excluded_keys, excluded_keys.columns, "left_anti").drop(
        "_scope"
    )


def validate_fetches(responses: DataFrame) -> DataFrame:
    """Return one row per fetch with an ``is_good`` flag. Bodies are validated before the shuffle."""
    all_records_valid = F.forall(
        parse_lines(F.col("body"), ENTRY_ID_SCHEMA),
        lambda records: records.isNotNull()
        & F.forall(
            records, lambda record: string_value(record["entry_id"]).isNotNull()
        ),
    )
    is_valid = F.bool_and(is_accepted() & all_records_valid)
    return responses.groupBy(*FETCH_KEY).agg(is_valid.alias("is_good"))


def _replace_scope_days(
    lake: Lake, responses: DataFrame, valid_fetches: DataFrame
) -> list[date]:
    days = days_of(valid_fetches)
    if not days:
        return days
    latest_fetches = valid_fetches.groupBy(*SCOPE_DAY_KEY).agg(
        F.max("run_no").alias("run_no")
    )
    with ScratchTable() as scratch:
        objects = raw_objects.from_responses(
            responses.join(latest_fetches, FETCH_KEY, "left_semi")
        )
        objects = scratch.save(rebalance_by_day(objects))
        replaced_keys = enable_skew_join(latest_fetches.select(*SCOPE_DAY_KEY))
        _land_pages(lake, objects, replaced_keys, days)
        convert_and_merge_days(
            objects, lake.columnar, days, partial(outside_scopes, replaced_keys)
        )
    return days


def _land_pages(
    lake: Lake, objects: DataFrame, replaced_keys: DataFrame, days: list[date]
) -> None:
    """Merge the selected pages into the raw zone so that reconverting their days preserves them.

    Days that exist only as Parquet are skipped: reconverting them would drop their other scopes.
    """
    parquet_only_days = set(lake.columnar.days()) - set(lake.raw.days())
    if days := [day for day in days if day not in parquet_only_days]:
        retained_df = rebalance_by_day(
            lake.raw.read(days).join(replaced_keys, SCOPE_DAY_KEY, "left_anti")
        )
        lake.raw.write_days(
            retained_df.unionByName(
                filter_by_days(objects, days), allowMissingColumns=True
            )
        )
