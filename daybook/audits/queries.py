"""Audit queries, each exposed as a function of ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession

from daybook.audits import bronze, fetches, payload, raw_zone, repairs, stores
from daybook.plans.daily import run_daily_load
from daybook.plans.requests import DEFAULT_PAGE_SIZE
from daybook.sources import raw_objects
from daybook.sources.datasets import read_dataset
from daybook.sources.lake import Lake

COMPARED_PAGE_SIZES = (DEFAULT_PAGE_SIZE, 5)


def page_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each fetch for pagination problems that may have lost entries."""
    return fetches.audit_pagination(read_dataset(spark, data_dir, "api_responses"))


def first_page_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries that a fetch without pagination would silently lose."""
    bronze_df = read_dataset(spark, data_dir, "time_entries")
    return fetches.compute_loss_without_pagination(bronze_df, COMPARED_PAGE_SIZES)


def scope_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges that need a backfill for each scope."""
    scopes_df = read_dataset(spark, data_dir, "source_scopes")
    return fetches.find_coverage_gaps(
        scopes_df, read_dataset(spark, data_dir, "api_responses")
    )


def refetch_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries that differ between stored days and a later fetch of the same days."""
    bronze_df = read_dataset(spark, data_dir, "time_entries")
    return fetches.compare_with_refetch(
        bronze_df, read_dataset(spark, data_dir, "api_responses")
    )


def refetch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scopes and days that need a refetch, with the reasons for each."""
    dataset_names = ("source_scopes", "api_responses", "time_entries")
    return repairs.find_scope_days_to_refetch(
        *[read_dataset(spark, data_dir, name) for name in dataset_names]
    )


def raw_zone_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw zone's current objects with their load day, size and checksum."""
    return raw_zone.build_manifest(read_dataset(spark, data_dir, "raw_objects"))


def raw_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw objects and rows per day, including empty and missing days."""
    return raw_zone.count_rows_by_day(read_dataset(spark, data_dir, "raw_objects"))


def zone_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the schema inferred for the whole raw zone with the per-day schemas."""
    return payload.compare_schemas(raw_objects.read_current_objects(spark, data_dir))


def schema_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which payload fields were added, were removed or changed type."""
    return payload.detect_schema_drift(
        raw_objects.read_current_objects(spark, data_dir)
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every payload field to help define an explicit schema."""
    return payload.profile_fields(raw_objects.read_current_objects(spark, data_dir))


def sampled_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how often each payload field is populated, from a sample of objects."""
    return payload.estimate_field_coverage(
        raw_objects.read_current_objects(spark, data_dir)
    )


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load and reconcile daily row counts across both zones and the bronze table."""
    lake = Lake.scratch(spark)
    run_daily_load(lake, read_dataset(spark, data_dir, "api_responses"))
    return stores.reconcile(lake)


def bronze_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, superseded, malformed and orphaned rows per load day."""
    dataset_names = ("time_entries", "people", "projects")
    return bronze.compute_daily_quality_metrics(
        *[read_dataset(spark, data_dir, name) for name in dataset_names]
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival lag distribution, to help choose the lookback window for reruns."""
    return bronze.compute_arrival_lag_distribution(
        read_dataset(spark, data_dir, "time_entries")
    )


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a workspace's volume deviates sharply from its weekday baseline."""
    return bronze.detect_volume_anomalies(read_dataset(spark, data_dir, "time_entries"))
