"""Ingestion jobs that run end to end on a folder of Parquet datasets.

Each function takes ``(spark, data_dir)``, runs against a new lake in the shared work folder, and
returns the result read back from that lake.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.instants import parse_instant, seconds_between
from daybook.functions.variants import NUMERIC_JSON_TYPES, get_json_type, string_value
from daybook.operators.fields import (
    get_text,
    get_text_array,
    get_text_columns,
    get_variant,
)
from daybook.operators.filters import filter_by_days
from daybook.operators.inference import CORRUPT_RECORD, infer_schema, read_inferred
from daybook.plans.catch_up import backfill, resume
from daybook.plans.convert import SOURCE_COLUMN, convert
from daybook.plans.daily import load_zones, run_daily_load
from daybook.plans.erase import erase_users, get_users_to_erase
from daybook.plans.extract import extract, validate_responses
from daybook.plans.merge import merge_fetches, scope_columns
from daybook.plans.normalize import RECORD_KEY, normalize
from daybook.plans.publish import publish_all_days, publish_parquet
from daybook.plans.quarantine import ACCEPTED, load_or_quarantine
from daybook.plans.recover import JsonLinesZone, describe_framing, recover_records
from daybook.plans.requests import EXAMPLE_URL_TEMPLATE, plan_requests
from daybook.plans.seeding import seed_columnar_zone, seed_raw_zone, seed_run_log
from daybook.schemas import SCOPE_KEY, SCOPE_DAY_KEY
from daybook.sources import raw_objects
from daybook.sources.datasets import read_dataset, create_small_df
from daybook.sources.lake import Lake
from daybook.sources.scratch import new_work_folder
from daybook.sources.zones import ColumnarZone
from daybook.threads import run_concurrently

FIRST_DAY = date(2025, 2, 24)
LAST_DAY = date(2025, 4, 23)
SCANNED_DAY = date(2025, 4, 22)

_ENTRY_PATHS = ("entry_id", "user_id", "description", "span.start_at", "span.end_at")


def request_plan(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Plan one request per configured scope and day, with a URL and midnight-to-midnight window."""
    scopes = read_dataset(spark, data_dir, "source_scopes")
    return plan_requests(scopes, EXAMPLE_URL_TEMPLATE, None, last_day)


def response_verdicts(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return every API response with its validation result."""
    return validate_responses(read_dataset(spark, data_dir, "api_responses"), strict)


def extract_and_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each day's latest valid run and return the size and checksum of every landed body."""
    raw_zone = Lake.scratch(spark).raw
    extract(read_dataset(spark, data_dir, "api_responses"), raw_zone)
    return raw_zone.read().select(
        *SCOPE_DAY_KEY,
        "page",
        "run_no",
        F.octet_length("body").cast("bigint").alias("n_bytes"),
        F.sha2("body", 256).alias("body_sha256"),
    )


def scan_raw_day(
    spark: SparkSession, data_dir: str, day: date = SCANNED_DAY
) -> DataFrame:
    """Read one day partition of the raw zone, inferring the schema from that partition only."""
    lake = Lake.scratch(spark)
    seed_raw_zone(lake, data_dir)
    df = read_inferred(lake.raw.read([day]).select("body"))
    return df.select(
        *get_text_columns(df, *_ENTRY_PATHS[:4], "span.duration"),
        get_text(df, "approval.stage").alias("approval_stage"),
        _corrupt_line_column(df),
    )


def scan_raw_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw zone's fields with schema drift, using one schema inferred across all days."""
    lake = Lake.scratch(spark)
    seed_raw_zone(lake, data_dir)
    objects = lake.raw.read().select("load_day", "body")
    df = read_inferred(objects, infer_schema(objects, keep_variants=True))

    def get_typed_field(path: str, sql_type: str, *json_types: str) -> Column:
        value = get_variant(df, path)
        return F.when(get_json_type(value).isin(*json_types), value.cast(sql_type))

    return df.select(
        "load_day",
        F.col(CORRUPT_RECORD).isNotNull().alias("is_corrupt"),
        string_value(get_variant(df, "entry_id")).alias("entry_id"),
        get_typed_field("rate", "double", *NUMERIC_JSON_TYPES).alias("rate"),
        get_typed_field("locked", "boolean", "boolean").alias("locked"),
        string_value(get_variant(df, "approval.stage")).alias("approval_stage"),
        F.array_size(get_typed_field("custom_fields", "array<variant>", "array")).alias(
            "n_custom_fields"
        ),
    )


def convert_raw_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every raw zone partition to Parquet and return the converted rows."""
    lake = Lake.scratch(spark)
    seed_raw_zone(lake, data_dir)
    convert(lake.raw, lake.columnar)
    df = lake.columnar.read()
    return df.select(
        "load_day",
        *get_text_columns(df, *_ENTRY_PATHS),
        get_text_array(df, "tags").alias("tags"),
        _corrupt_line_column(df),
    )


def union_drifted_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each day with its own schema, union the days, and aggregate drifted fields by day."""
    lake = Lake.scratch(spark, keep_variants=True)
    seed_raw_zone(lake, data_dir)
    convert(lake.raw, lake.columnar)
    df = lake.columnar.read()
    rate = get_variant(df, "rate")
    numeric_rate = F.when(
        get_json_type(rate).isin(*NUMERIC_JSON_TYPES), rate.cast("double")
    )
    n_custom_fields = F.array_size(
        get_variant(df, "custom_fields").try_cast("array<variant>")
    )
    return (
        df.filter(get_text(df, CORRUPT_RECORD).isNull())
        .groupBy("load_day")
        .agg(
            F.count("*").alias("n_records"),
            F.sum(numeric_rate).alias("rate_sum"),
            F.count_if(get_text(df, "locked") == "true").alias("n_locked"),
            F.count_if(get_text(df, "billable") == "true").alias("n_billable"),
            F.sum(F.coalesce(n_custom_fields, F.lit(0))).alias("n_custom_fields"),
            F.count_if(get_text(df, "approval.stage") == "approved").alias(
                "n_approved"
            ),
        )
    )


def refresh_bronze_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the bronze table from the columnar zone and read it back by name."""
    lake = Lake.scratch(spark)
    seed_columnar_zone(lake, data_dir)
    publish_all_days(lake.columnar, lake.bronze)
    fields = [
        "entry_id",
        *SCOPE_KEY,
        "project_id",
        "description",
        "billable",
        "tags",
        "span.*",
    ]
    return lake.bronze.read().select(*fields, "load_day", "fetched_at")


def replace_table_and_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all entries, then overwrite the table with billable entries and a narrower schema."""
    table = Lake.scratch(spark).bronze
    entries = read_dataset(spark, data_dir, "time_entries")
    table.replace(entries)
    n_tags = F.coalesce(F.array_size("tags"), F.lit(0)).alias("n_tags")
    table.replace(
        entries.filter("billable").select("entry_id", "user_id", "load_day", n_tags)
    )
    return table.read()


def register_parquet_as_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``people.parquet`` as a catalog table and query it with SQL."""
    table = Lake.scratch(spark).warehouse.table("db.people")
    publish_parquet(f"{data_dir}/people.parquet", table)
    return spark.sql(f"SELECT * FROM {table.name}")


def warehouse_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish three tables and return the warehouse's namespaces and tables with their sizes."""
    warehouse = Lake.scratch(spark).warehouse
    for namespace in ("bronze", "db", "staging"):
        warehouse.namespace(namespace).create()

    def publish(namespace: str, name: str) -> None:
        publish_parquet(
            f"{data_dir}/{name}.parquet", warehouse.table(f"{namespace}.{name}")
        )

    run_concurrently(
        spark,
        [
            lambda: publish("bronze", "time_entries"),
            lambda: publish("bronze", "projects"),
            lambda: publish("db", "people"),
        ],
    )
    return warehouse.inventory()


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily load on empty zones and return the bronze table's rows."""
    lake = Lake.scratch(spark)
    run_daily_load(lake, read_dataset(spark, data_dir, "api_responses"))
    df = lake.published()
    return df.select(
        "load_day", *get_text_columns(df, *_ENTRY_PATHS), _corrupt_line_column(df)
    )


def daily_logged_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load and return the entry count, distinct users and logged time per day."""
    lake = Lake.scratch(spark, keep_variants=True)
    run_daily_load(lake, read_dataset(spark, data_dir, "api_responses"))
    df = lake.published()
    seconds = seconds_between(
        parse_instant(get_text(df, "span.start_at")),
        parse_instant(get_text(df, "span.end_at")),
    )
    return (
        df.filter(get_text(df, CORRUPT_RECORD).isNull())
        .groupBy("load_day")
        .agg(
            F.count("*").alias("n_entries"),
            F.count_distinct(string_value(get_variant(df, "user_id"))).alias("n_users"),
            F.sum(F.greatest(seconds, F.lit(0))).alias("total_seconds"),
        )
    )


def rerun_loaded_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite newly fetched days in a seeded columnar zone and return all of its rows."""
    lake = Lake.scratch(spark)
    seed_columnar_zone(lake, data_dir)
    load_zones(lake, read_dataset(spark, data_dir, "api_responses"))
    df = lake.columnar.read()
    fields = get_text_columns(df, "entry_id", "description", "span.end_at")
    return df.select("load_day", _origin_column(df), *fields)


def merge_scope_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge valid fetches into a seeded columnar zone by scope and return all of its rows."""
    lake = Lake.scratch(spark)
    seed_columnar_zone(lake, data_dir)
    responses = read_dataset(spark, data_dir, "api_responses")
    merge_fetches(lake, responses)
    df = lake.columnar.read()
    return df.select(
        *scope_columns(df),
        "load_day",
        *get_text_columns(df, "entry_id", "description"),
        _origin_column(df),
    )


def backfill_catch_up(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Backfill the incomplete days in a date range and return each day's action and row count."""
    lake = Lake.scratch(spark)
    run_concurrently(
        spark,
        [
            lambda: seed_columnar_zone(lake, data_dir),
            lambda: seed_run_log(lake, data_dir),
        ],
    )
    responses = read_dataset(spark, data_dir, "api_responses")
    report = backfill(
        lake, lambda days: filter_by_days(responses, days), first_day, last_day
    )
    actions = create_small_df(
        spark, report.actions.items(), "load_day date, action string"
    )
    return _with_published_row_counts(actions, lake)


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from a scheduler's run log and return each day's resume point and row count."""
    lake = Lake.scratch(spark)
    run_concurrently(
        spark,
        [
            lambda: seed_raw_zone(lake, data_dir),
            lambda: seed_columnar_zone(lake, data_dir),
            lambda: seed_run_log(lake, data_dir),
        ],
    )
    resume_points = create_small_df(
        spark, resume(lake).items(), "load_day date, resume_at string"
    )
    return _with_published_row_counts(resume_points, lake)


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw records into accepted and quarantine zones and return the rows of both."""
    accepted_zone = Lake.scratch(spark).columnar
    quarantine_zone = ColumnarZone(spark, new_work_folder(spark).uri)
    load_or_quarantine(
        raw_objects.read_current_objects(spark, data_dir),
        accepted_zone,
        quarantine_zone,
    )
    accepted_df = accepted_zone.read()
    rejected_df = quarantine_zone.read()
    return accepted_df.select(
        *get_text_columns(accepted_df, "object_key", "entry_id"),
        F.lit(ACCEPTED).alias("verdict"),
    ).union(
        rejected_df.select(
            *get_text_columns(rejected_df, "object_key", "entry_id", "verdict")
        )
    )


def recover_multiline_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite raw objects of any JSON framing as JSON Lines and return a summary per object."""
    objects = raw_objects.read_current_objects(spark, data_dir)
    recover_records(objects, JsonLinesZone(spark, new_work_folder(spark).uri))
    return describe_framing(objects)


def normalize_payload_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the payload into record and list tables and return the unpivoted list elements."""
    objects = raw_objects.read_current_objects(spark, data_dir)
    tables = normalize(objects, Lake.scratch(spark).warehouse, "staging.records")
    records = tables.records.read()
    entry_id = string_value(get_variant(records, "entry_id")).alias("entry_id")
    cells = tables.cells().join(
        records.select(*RECORD_KEY, "load_day", entry_id), RECORD_KEY
    )
    id_columns = [
        "object_key",
        "load_day",
        "record_no",
        "entry_id",
        "list_name",
        "element_no",
    ]
    return cells.select(*id_columns, "field_name", "value")


def erase_user_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erasure requests to a seeded lake and return remaining row counts by store and user."""
    lake = Lake.scratch(spark)

    def seed_and_publish() -> None:
        seed_columnar_zone(lake, data_dir)
        if lake.columnar.days():
            publish_all_days(lake.columnar, lake.bronze)

    run_concurrently(
        spark,
        [lambda: seed_raw_zone(lake, data_dir, keep_strays=True), seed_and_publish],
    )
    erase_users(lake, get_users_to_erase(read_dataset(spark, data_dir, "people")))

    def select_user_ids(store: str, rows: DataFrame) -> DataFrame:
        return rows.select(
            F.lit(store).alias("store"), *get_text_columns(rows, "user_id")
        )

    return (
        select_user_ids("raw", lake.raw.read([*lake.raw.days(), None]))
        .union(select_user_ids("columnar", lake.columnar.read()))
        .union(select_user_ids("bronze", lake.published()))
        .groupBy("store", "user_id")
        .agg(F.count("*").alias("n_items"))
    )


def _with_published_row_counts(days: DataFrame, lake: Lake) -> DataFrame:
    counts = lake.published().groupBy("load_day").agg(F.count("*").alias("n_rows"))
    return days.join(counts, "load_day", "left").fillna({"n_rows": 0})


def _corrupt_line_column(rows: DataFrame) -> Column:
    return get_text(rows, CORRUPT_RECORD).alias("corrupt_line")


def _origin_column(rows: DataFrame) -> Column:
    return (
        F.when(get_text(rows, CORRUPT_RECORD).isNotNull(), "corrupt")
        .when(get_text(rows, f"{SOURCE_COLUMN}.run_no").isNotNull(), "fetched")
        .otherwise("stored")
        .alias("origin")
    )
